"""Repairing balances that counted money which was never there."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlens.functions.ordered import DEFAULT_BUCKET_WIDTH, ordered_scan
from wagerlens.operators.ledger import OPENING_BALANCE, round_ledger_rows
from wagerlens.session import ship_library
from wagerlens.sources.sinks import write_table

ROW = ["id", "user_id", "type", "amount", "game_session_id", "created_at", "description"]


def complete_ledger(ledger: DataFrame, rounds: DataFrame, catalog: DataFrame) -> DataFrame:
    """The stored rows and the bet and win rows that the rounds imply but the ledger lacks, with their ``place``.

    A missing row goes beside its round's other row, the bet before the win;
    where both are missing they go after all stored rows, by round id.  Every
    stored id has three places around it, so a place is one whole number.
    """
    stored = ledger.select(*ROW, (F.col("id") * 4 + 2).alias("place"))
    known = (ledger.filter(F.col("type").isin("bet", "win") & F.col("game_session_id").isNotNull())
             .groupBy("game_session_id").agg(F.min(F.when(F.col("type") == "bet", F.col("id"))).alias("__bet"),
                                             F.min(F.when(F.col("type") == "win", F.col("id"))).alias("__win")))
    end = ledger.agg(F.max("id")).first()[0] or 0
    is_bet = F.col("type") == "bet"
    place = F.coalesce(F.when(is_bet, F.col("__win") * 4 + 1).otherwise(F.col("__bet") * 4 + 3),
                       (F.col("game_session_id") + end + 1) * 4 + F.col("seq_in_round"))
    missing = (round_ledger_rows(rounds, catalog).join(known, "game_session_id", "left")
               .filter(F.when(is_bet, F.col("__bet")).otherwise(F.col("__win")).isNull())
               .withColumn("id", F.lit(None).cast("bigint")).select(*ROW, place.alias("place")))
    return stored.unionByName(missing).filter(F.col("user_id").isNotNull())


def fold_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``void`` and ``balance_after`` to rows that come by player and place.

    ``balance_before`` of a player's first row is where the fold starts.  Only
    void bets whose win is still to come are remembered."""
    player, balance, void_rounds = None, 0, set()
    for batch in batches:
        void, after = [], []
        for user, kind, amount, game, before in zip(*(batch.column(c).to_pylist() for c in (
                "user_id", "type", "amount", "game_session_id", "balance_before"))):
            if user != player:
                player, balance, void_rounds = user, before, set()
            dropped = -amount > balance if kind == "bet" else kind == "win" and game in void_rounds
            if dropped and kind == "bet" and game is not None:
                void_rounds.add(game)
            balance += 0 if dropped else amount
            void.append(dropped)
            after.append(balance)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(void, pa.bool_()), pa.array(after, pa.int64())],
                                         [*batch.schema.names, "void", "balance_after"])


def judge_rows(rows: DataFrame, opening: int = OPENING_BALANCE, bucket_width: int = 4 * DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """``rows`` of :func:`complete_ledger` with ``balance_before, void, balance_after``.

    A bet is void if its stake exceeds the balance at that point, and a win if
    its round's bet before it is; void rows move no money.  Up to a player's
    first uncovered bet the balance is a plain running sum, taken in buckets.
    What follows depends on each decision before it and is folded in order, a
    batch at a time.
    """
    uncovered = (F.col("type") == "bet") & (-F.col("amount") > F.col("balance_before"))
    summed = ordered_scan(rows, "user_id", "place", sums={"__before": "amount"}, inclusive=False,
                          bucket_width=bucket_width).withColumn("balance_before", F.col("__before") + opening).drop("__before")
    marked = ordered_scan(summed, "user_id", "place", maxes={"__short": uncovered.cast("int")}, bucket_width=bucket_width)
    names = [*ROW, "place", "balance_before"]
    covered = marked.filter("__short = 0").select(*names, F.lit(False).alias("void"),
                                                  (F.col("balance_before") + F.col("amount")).alias("balance_after"))
    rest = marked.filter("__short = 1").select(*names).repartition("user_id").sortWithinPartitions("user_id", "place")
    folded = rest.mapInArrow(fold_rows, covered.schema)
    moved = F.when(F.col("void"), 0).otherwise(F.col("amount"))
    return covered.unionByName(folded.withColumn("balance_before", F.col("balance_after") - moved))


def repair_balances(ledger: DataFrame, rounds: DataFrame, players: DataFrame, catalog: DataFrame, folder: str) -> DataFrame:
    """Each player's balance had every bet been covered by real money, and the bets and wins that were not.

    A balance to which a bonus was once joined as text is far too high, and bets
    placed on it, with their winnings, are void.  Written to ``folder``:
    ``judged`` (the completed ledger, every row), ``ledger`` (the rows that
    stand, with corrected balances), ``void`` (those set apart) and ``players``
    (with corrected balances; players without ledger rows as they were).
    """
    spark = ledger.sparkSession
    ship_library(spark)
    write_table(judge_rows(complete_ledger(ledger, rounds, catalog)), f"{folder}/judged")
    judged = spark.read.parquet(f"{folder}/judged")
    write_table(judged.filter("not void").drop("void"), f"{folder}/ledger")
    write_table(judged.filter("void").select(*ROW, "place"), f"{folder}/void")

    def void_sum(kind: str):
        return F.coalesce(F.sum(F.when(F.col("void") & (F.col("type") == kind), F.abs("amount"))), F.lit(0))

    found = judged.groupBy("user_id").agg(
        F.max_by("balance_after", "place").alias("true_balance"),
        F.count_if(F.col("void") & (F.col("type") == "bet")).alias("void_bets"),
        void_sum("bet").alias("void_stake"), void_sum("win").alias("void_winnings"))
    both = players.join(found, players["id"] == found["user_id"], "left")
    write_table(both.withColumn("balance", F.coalesce("true_balance", players["balance"])).select(*players.columns), f"{folder}/players")
    return both.filter(F.col("user_id").isNotNull()).select(
        "user_id", "true_balance", (F.col("true_balance") - F.col("balance")).alias("correction"),
        "void_bets", "void_stake", "void_winnings")
