"""Parsing stored documents and bot messages; de-duplicating exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlens.functions.documents import is_object, parse_round_result, parsed_in_list
from wagerlens.session import ensure_utc
from wagerlens.sources.tables import distinct_rounds

ROUND_COLUMNS = ["id", "user_id", "game_id", "bet_amount", "result", "payout", "is_win", "server_seed",
                 "client_seed", "nonce", "created_at"]

# Stored result field -> typed output column.
RESULT_FIELDS = [("hash", "hash"), ("float", "float"), ("roll", "roll"), ("target", "target"),
                 ("condition", "condition"), ("choice", "choice"), ("reels", "reels"),
                 ("crashPoint", "crash_point"), ("position", "position"), ("maxPos", "max_pos"),
                 ("risk", "risk"), ("rows", "rows"), ("picks", "picks"), ("safePicks", "safe_picks"),
                 ("hitMine", "hit_mine"), ("mineCount", "mine_count"), ("gridSize", "grid_size")]


def dedupe_rounds(rounds: DataFrame) -> DataFrame:
    """One row per round id; repeated rows are exact copies."""
    return distinct_rounds(rounds).select(*ROUND_COLUMNS)


def parse_round_results(rounds: DataFrame) -> DataFrame:
    """Each round's result document as one typed record (union of all games)."""
    doc = parse_round_result(F.col("result"))
    return (distinct_rounds(rounds.select("id", "game_id", "result"))
            .select("id", "game_id", *[doc.getField(src).alias(dst) for src, dst in RESULT_FIELDS]))


def parse_result_messages(messages: DataFrame) -> DataFrame:
    """Well-formed ``play_game`` messages with win flag, payout and new balance.

    Each message is parsed once and its fields are converted one by one, so one
    odd value never blanks the rest of the message.
    """
    ensure_utc(messages.sparkSession)
    doc = F.col("__doc")

    def text(path: str) -> Column:
        return F.try_variant_get(doc, f"$[0].{path}", "string")

    has_result = F.schema_of_variant(F.try_variant_get(doc, "$[0].result", "variant")).startswith("OBJECT")
    keep = is_object(doc, F.col("data")) & (text("action") == "play_game") & F.coalesce(has_result, F.lit(False))
    win = text("result.isWin")
    return (messages.withColumn("__doc", parsed_in_list(F.col("data"))).filter(keep)
            .select("seq", "ts", "user_id",
                    F.when(win == "true", F.lit(True)).when(win == "false", F.lit(False)).alias("is_win"),
                    text("result.payout").try_cast("double").alias("payout"),
                    text("newBalance").try_cast("double").alias("new_balance"))
            .dropDuplicates(["seq"]))


# Reference SQL (DuckDB) for the de-duplicated round table.
DEDUPE_ROUNDS_SQL = """
SELECT DISTINCT id, user_id, game_id, bet_amount, result, payout, is_win, server_seed, client_seed, nonce, created_at
FROM game_rounds
"""
