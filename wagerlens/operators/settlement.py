"""Settlement: turning accepted, seeded bets into rounds, and cash-outs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlens.functions import games
from wagerlens.functions.documents import config_int, parse_round_result
from wagerlens.functions.sizing import broadcast_if_small
from wagerlens.operators.requests import admit_bets, parse_bet_requests
from wagerlens.operators.seeds import seed_and_nonce

SETTLED_COLUMNS = ["seq", "user_id", "game_id", "bet_amount", "nonce", "server_seed", "client_seed",
                   "status", "is_win", "multiplier", "payout", "result"]
BET_LOG_COLUMNS = ["seq", "user_id", "game_id", "bet_amount", "status", "nonce", "server_seed",
                   "is_win", "multiplier", "payout"]


def _outcome_struct(outcome: games.Outcome) -> F.Column:
    return F.struct(outcome.is_win.alias("is_win"), outcome.multiplier.alias("multiplier"),
                    F.to_json(F.struct(*[c.alias(k) for k, c in outcome.details.items()])).alias("result"))


def game_outcome(game_id, server_seed, client_seed, nonce, target, condition, choice, risk,
                 mines, clicks, plinko_rows, grid_size, nonce_mode: str = "add") -> tuple[dict, F.Column]:
    """The stage columns to add first and one CASE over the game id returning
    ``struct(is_win, multiplier, result)``; each game's draws run only on its
    own rows."""
    ss, cs, n = server_seed, client_seed, nonce
    outcomes = {
        "dice": games.dice(ss, cs, n, target, condition),
        "coinflip": games.coinflip(ss, cs, n, choice),
        "slots": games.slots(ss, cs, n, nonce_mode),
        "crash": games.crash(ss, cs, n),
        "plinko": games.plinko(ss, cs, n, plinko_rows, risk, nonce_mode),
        "mines": games.mines(ss, cs, n, grid_size, mines, clicks, nonce_mode),
    }
    case = None
    for game, outcome in outcomes.items():
        branch = _outcome_struct(outcome)
        case = F.when(game_id == game, branch) if case is None else case.when(game_id == game, branch)
    return games.gated_stage(outcomes, game_id), case


def settle_rounds(bets: DataFrame, catalog: DataFrame, nonce_mode: str = "add") -> DataFrame:
    """Settle accepted, seeded bets of all six games.

    ``bets`` carries the parsed request columns plus ``nonce`` and
    ``server_seed``.  Plinko rows and the mines grid come from the game's
    catalog config (16 and 5 when absent or 0).  An unknown game or plinko risk
    gives status ``error`` and a null outcome, as the service rolls back; so does
    a null nonce, which only such bets have.
    """
    config = broadcast_if_small(catalog.select(F.col("id").alias("__cfg_id"), F.col("config").alias("__config")))
    rows = config_int(F.col("__config"), "rows")
    grid = config_int(F.col("__config"), "grid_size")
    x = bets.join(config, F.col("game_id") == F.col("__cfg_id"), "left")
    stage, outcome = game_outcome(
        F.col("game_id"), F.col("server_seed"), F.col("client_seed"), F.col("nonce"),
        F.col("target"), F.col("condition"), F.col("choice"), F.col("risk"), F.col("mines"),
        F.col("clicks"),
        F.when(F.coalesce(rows, F.lit(0)) != 0, rows).otherwise(F.lit(games.DEFAULT_PLINKO_ROWS)),
        F.when(F.coalesce(grid, F.lit(0)) != 0, grid).otherwise(F.lit(games.DEFAULT_GRID_SIZE)),
        nonce_mode)
    error = F.col("nonce").isNull() | ~games.can_settle(F.col("game_id"), F.col("risk"))
    settled = x.withColumns({name: F.when(~error, c) for name, c in stage.items()}).withColumn("__o", F.when(~error, outcome)).withColumn(
        "status", F.when(error, F.lit("error")).otherwise(F.lit("settled")))
    is_win = F.col("__o.is_win")
    multiplier = F.col("__o.multiplier")
    return settled.select(
        "seq", "user_id", "game_id", "bet_amount", "nonce", "server_seed", "client_seed", "status",
        is_win.alias("is_win"), multiplier.alias("multiplier"),
        F.when(~error, games.floored_payout(F.col("bet_amount"), is_win, multiplier)).alias("payout"),
        F.col("__o.result").alias("result"),
        *[c for c in bets.columns if c not in SETTLED_COLUMNS])


def settle_bet_log(requests: DataFrame, players: DataFrame, catalog: DataFrame,
                   seed_events: DataFrame, rounds: DataFrame, nonce_mode: str = "add",
                   levels: int | None = None) -> DataFrame:
    """Raw requests to settled rounds, as the live service would, without the funds check.

    Stages: parse, admit (no funds check), resolve the seed and number the
    nonce from the stored rounds (one ordered pass per player), settle.
    ``status`` is the first non-ok verdict: the parse or admission status,
    ``no_seed`` when the seed is revealed or missing, ``error`` from
    settlement, else ``settled``.  One row per request seq; all rows flow through
    the stages in one stream with all their columns, so nothing upstream is
    repeated and no stage joins back on seq.  The
    internal columns ``ts``, ``client_seed`` and ``result`` feed the round and
    ledger writers.
    """
    admitted = admit_bets(parse_bet_requests(requests), players, catalog, check_funds=False)
    seeded = seed_and_nonce(admitted, seed_events, rounds, levels, active=F.col("status") == "ok",
                            settles=games.can_settle(F.col("game_id"), F.col("risk")))
    has_seed = F.coalesce(F.col("seed_status").isin("own", "shared"), F.lit(False))
    settled = settle_rounds(seeded.withColumnRenamed("status", "__admission"), catalog, nonce_mode)
    status = (F.when(F.col("__admission") != "ok", F.col("__admission")).when(~has_seed, F.lit("no_seed"))
              .otherwise(F.col("status")))
    ok = F.col("status") == "settled"
    return settled.withColumn("__status", status).select(
        "seq", "user_id", "game_id", "bet_amount", F.col("__status").alias("status"),
        *[F.when(ok, F.col(c)).alias(c) for c in ("nonce", "server_seed", "is_win", "multiplier", "payout",
                                                  "client_seed", "result")], "ts")


def settled_round_rows(bet_log: DataFrame) -> DataFrame:
    """Round rows for the settled entries of a bet log (round id = request seq,
    created_at = request time)."""
    return (bet_log.filter(F.col("status") == "settled")
            .select(F.col("seq").alias("id"), "user_id", "game_id", "bet_amount", "result", "payout",
                    "is_win", "server_seed", "client_seed", "nonce", F.col("ts").alias("created_at")))


def settle_cashouts(cashouts: DataFrame, rounds: DataFrame) -> DataFrame:
    """Pay a crash round's cash-out target if the rocket reached it, else nothing.

    One row per distinct ``(round_id, cashout)`` of a known crash round.
    """
    crash_rounds = (rounds.filter(F.col("game_id") == "crash")
                    .dropDuplicates(["id"])
                    .select(F.col("id").alias("round_id"), "bet_amount",
                            parse_round_result(F.col("result")).getField("crashPoint").alias("crash_point")))
    multiplier = F.when(F.col("cashout") <= F.col("crash_point"), F.col("cashout")).otherwise(F.lit(0.0))
    return (cashouts.dropDuplicates(["round_id", "cashout"])
            .join(crash_rounds, "round_id")
            .select("round_id", "cashout", "crash_point", multiplier.alias("multiplier"),
                    F.floor(F.col("bet_amount").cast("double") * multiplier).cast("bigint").alias("payout"),
                    (multiplier > 0).alias("won")))


# Reference SQL (DuckDB) for cash-outs applied to crash rounds.
SETTLE_CASHOUTS_SQL = """
WITH r AS (SELECT DISTINCT id, bet_amount, CAST(json_extract(result, '$.crashPoint') AS DOUBLE) AS crash_point
           FROM game_rounds WHERE game_id = 'crash'),
c AS (SELECT DISTINCT round_id, cashout FROM cashouts)
SELECT c.round_id, c.cashout, r.crash_point,
       CASE WHEN c.cashout <= r.crash_point THEN c.cashout ELSE 0.0 END AS multiplier,
       CAST(floor(r.bet_amount * CASE WHEN c.cashout <= r.crash_point THEN c.cashout ELSE 0.0 END) AS BIGINT) AS payout,
       CASE WHEN c.cashout <= r.crash_point THEN c.cashout ELSE 0.0 END > 0 AS won
FROM c JOIN r ON r.id = c.round_id
"""
