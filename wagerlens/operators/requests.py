"""Bet requests: parsing raw bodies and admission checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlens.functions.documents import is_missing, is_object, parsed_in_list, whole_number
from wagerlens.functions.sizing import broadcast_if_small
from wagerlens.session import ensure_utc

PARSED_COLUMNS = ["seq", "ts", "user_id", "game_id", "bet_amount", "client_seed", "target",
                  "condition", "choice", "risk", "mines", "clicks", "status"]
ADMITTED_COLUMNS = ["seq", "user_id", "game_id", "bet_amount", "status"]

# A play request body and its game inputs; text holds any kind of JSON value.
BET_BODY = "struct<game_id: string, bet_amount: string, client_seed: string, game_data: variant>"
GAME_DATA = "struct<target: string, condition: string, choice: string, risk: string, mines: string, clicks: variant>"

# Admission verdicts in the order they are checked.
ADMISSION_STATUSES = ("malformed", "missing_params", "user_not_found", "banned",
                      "insufficient_balance", "game_not_found", "bet_out_of_range", "ok")


def parse_bet_requests(requests: DataFrame) -> DataFrame:
    """Typed requests with the service's defaults; status malformed,
    missing_params or ok.  Values are kept exactly as sent.

    Each body is parsed once, into a variant from which every field is read.
    Of a repeated key the last value counts, as in the service.  Clicks are
    read one by one, so a click sent as ``2.0`` or ``"2"`` is tile 2 and an
    unreadable one is null.
    """
    ensure_utc(requests.sparkSession)
    doc, top, game = F.col("__doc"), F.col("__top"), F.col("__game")
    risk, mines = game.getField("risk"), whole_number(game.getField("mines")).try_cast("int")
    clicks = F.transform(F.try_variant_get(game.getField("clicks"), "$", "array<string>"),
                         lambda c: whole_number(c).try_cast("int"))
    fields = {
        "game_id": top.getField("game_id"),
        "bet_amount": whole_number(top.getField("bet_amount")),
        "client_seed": top.getField("client_seed"),
        "target": game.getField("target").try_cast("double"),
        "condition": game.getField("condition"),
        "choice": game.getField("choice"),
        "risk": F.when(risk.isNull() | (risk == ""), F.lit("medium")).otherwise(risk),
        "mines": F.when(mines.isNull() | (mines == 0), F.lit(3)).otherwise(mines),
        "clicks": F.coalesce(clicks, F.array().cast("array<int>")),
    }
    missing = reduce(Column.__or__, [is_missing(top.getField(name), doc, f"$[0].{name}")
                                     for name in ("game_id", "bet_amount", "client_seed")])
    status = (F.when(~F.col("__object"), F.lit("malformed")).when(missing, F.lit("missing_params"))
              .otherwise(F.lit("ok")))
    return (requests.withColumn("__doc", parsed_in_list(F.col("body")))
            .withColumns({"__object": is_object(doc, F.col("body")), "__top": F.try_variant_get(doc, "$[0]", BET_BODY)})
            .withColumn("__game", F.try_variant_get(top.getField("game_data"), "$", GAME_DATA))
            .select("seq", "ts", "user_id", *[F.when(F.col("__object"), c).alias(name) for name, c in fields.items()],
                    status.alias("status")))


def admit_bets(parsed: DataFrame, players: DataFrame, catalog: DataFrame,
               check_funds: bool = True) -> DataFrame:
    """Label each parsed request with its first failing check, else ok.

    Keeps every parsed column so later stages need no second join.  The
    player snapshot is joined on ``user_id`` (a shuffle join that adaptive
    execution splits if one player is hot); the game catalog is broadcast after
    a size check.
    """
    people = players.select(F.col("id").alias("__player_id"), F.col("is_banned").alias("__banned"),
                            F.col("balance").alias("__balance"))
    games = broadcast_if_small(catalog.select(
        F.col("id").alias("__game_id"), F.col("is_active").alias("__active"),
        F.col("min_bet").alias("__min_bet"), F.col("max_bet").alias("__max_bet")))
    joined = (parsed.join(people, parsed["user_id"] == people["__player_id"], "left")
              .join(games, F.col("game_id") == F.col("__game_id"), "left"))
    bet = F.col("bet_amount")
    funds_short = F.coalesce(F.col("__balance") < bet, F.lit(False)) if check_funds else F.lit(False)
    out_of_range = F.coalesce((bet < F.col("__min_bet")) | (bet > F.col("__max_bet")), F.lit(True))
    status = (F.when(F.col("status") != "ok", F.col("status"))
              .when(F.col("__player_id").isNull(), F.lit("user_not_found"))
              .when(F.coalesce(F.col("__banned"), F.lit(False)), F.lit("banned"))
              .when(funds_short, F.lit("insufficient_balance"))
              .when(F.col("__game_id").isNull() | ~F.coalesce(F.col("__active"), F.lit(False)),
                    F.lit("game_not_found"))
              .when(out_of_range, F.lit("bet_out_of_range"))
              .otherwise(F.lit("ok")))
    return (joined.withColumn("status", status)
            .drop("__player_id", "__banned", "__balance", "__game_id", "__active", "__min_bet", "__max_bet"))
