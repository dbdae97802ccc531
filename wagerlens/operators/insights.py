"""Further reports over rounds: cash-out returns, plinko landings, seed reuse, retention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlens.functions.documents import parse_round_result
from wagerlens.functions.games import DEFAULT_PLINKO_ROWS, plinko_table
from wagerlens.operators.audit import audit_commitments
from wagerlens.operators.settlement import settle_cashouts
from wagerlens.sources.tables import distinct_rounds


def cashout_rtp(rounds: DataFrame, cashouts: DataFrame) -> DataFrame:
    """Per UTC day of crash rounds: how many rounds had a cash-out target, how
    many reached it, and the return once those cash-outs are paid."""
    crash = (distinct_rounds(rounds.select("id", "game_id", "created_at"))
             .filter((F.col("game_id") == "crash") & F.col("created_at").isNotNull())
             .select(F.col("id").alias("round_id"), F.to_date("created_at").alias("date")))
    settled = settle_cashouts(cashouts, rounds).join(crash, "round_id")
    bets = (distinct_rounds(rounds.select("id", "bet_amount")).select(F.col("id").alias("round_id"), "bet_amount"))
    per_day = (settled.join(bets, "round_id").groupBy("date").agg(
        F.count(F.lit(1)).alias("cashouts"), F.count_if("won").alias("reached"),
        F.sum("bet_amount").alias("wagered"), F.sum("payout").alias("paid")))
    rounds_per_day = crash.groupBy("date").agg(F.count(F.lit(1)).alias("crash_rounds"))
    return (rounds_per_day.join(per_day, "date", "left")
            .select("date", "crash_rounds", F.coalesce("cashouts", F.lit(0)).alias("cashouts"),
                    F.coalesce("reached", F.lit(0)).alias("reached"),
                    F.coalesce("wagered", F.lit(0)).alias("wagered"), F.coalesce("paid", F.lit(0)).alias("paid"),
                    F.try_divide(F.col("paid").cast("double"), F.col("wagered").cast("double")).alias("realised_rtp")))


def _binomial(n, k):
    """C(n, k) / 2^n as a product, for 0 <= k <= n."""
    return F.aggregate(F.sequence(F.lit(1), F.greatest(k, F.lit(1))), F.lit(1.0),
                       lambda acc, i: F.when(k >= i, acc * (n - k + i) / i / F.lit(2.0)).otherwise(acc)) \
        / F.pow(F.lit(2.0), n - k)


def plinko_landing(rounds: DataFrame) -> DataFrame:
    """Landing positions per risk and row count against the fair-board
    expectation: position k of n rows has probability C(n, k) / 2^n, and the
    last slot of a table also collects every position beyond it."""
    doc = parse_round_result(F.col("result"))
    landed = (distinct_rounds(rounds.select("id", "game_id", "result")).filter(F.col("game_id") == "plinko")
              .select(F.coalesce(doc.getField("risk"), F.lit("medium")).alias("risk"),
                      F.coalesce(doc.getField("rows"), F.lit(DEFAULT_PLINKO_ROWS)).alias("rows"),
                      doc.getField("position").alias("position"))
              .filter(F.col("position").isNotNull()))
    counts = landed.groupBy("risk", "rows", "position").agg(F.count(F.lit(1)).alias("rounds"))
    totals = landed.groupBy("risk", "rows").agg(F.count(F.lit(1)).alias("__total"))
    last = F.size(plinko_table(F.col("risk"))) - 1
    n, k = F.col("rows"), F.col("position")
    below_last = F.aggregate(F.sequence(F.lit(0), F.greatest(last - 1, F.lit(0))), F.lit(0.0),
                             lambda acc, j: F.when(j < last, acc + _binomial(n, j)).otherwise(acc))
    expected = (F.when(k < last, F.when(k <= n, _binomial(n, k)).otherwise(F.lit(0.0)))
                .when(k == last, F.lit(1.0) - below_last))
    return (counts.join(totals, ["risk", "rows"])
            .select("risk", "rows", "position", "rounds",
                    (F.col("rounds") / F.col("__total")).alias("share"), expected.alias("expected_share")))


def seed_reuse_report(rounds: DataFrame, seed_commits: DataFrame) -> DataFrame:
    """Per player and UTC day: rounds settled on a seed shared with another
    player, after its reveal, or never registered, and the stake on them."""
    audit = audit_commitments(rounds, seed_commits)
    bets = distinct_rounds(rounds.select("id", "bet_amount", "created_at"))
    x = audit.join(bets, "id").filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    revealed_first = F.col("registered") & ~F.coalesce(F.col("unrevealed_at_bet"), F.lit(True))
    flagged = F.col("shared") | revealed_first | ~F.col("registered")
    return (x.groupBy("user_id", F.to_date("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("rounds"),
        F.count_if("shared").alias("shared_seed"),
        F.count_if(revealed_first).alias("after_reveal"),
        F.count_if(~F.col("registered")).alias("unregistered"),
        F.coalesce(F.sum(F.when(flagged, F.col("bet_amount"))), F.lit(0)).alias("stake_at_risk")))


def player_retention(players: DataFrame, rounds: DataFrame) -> DataFrame:
    """Per weekly sign-up cohort and later week: how many of its players bet.

    Weeks start on Monday, UTC; week 0 is the sign-up week.  Rounds from before
    a player's cohort week, and players or rounds without a time, are left out.
    """
    week = F.date_trunc("week", "created_at").cast("date")
    cohorts = (players.filter(F.col("created_at").isNotNull())
               .select(F.col("id").alias("user_id"), week.alias("cohort_week")))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (rounds.filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
              .select("user_id", week.alias("__week")).distinct())
    number = F.expr("datediff(__week, cohort_week) div 7").cast("int")
    return (active.join(cohorts, "user_id").filter(F.col("__week") >= F.col("cohort_week"))
            .groupBy("cohort_week", number.alias("week_number")).agg(F.count(F.lit(1)).alias("active_players"))
            .join(sizes, "cohort_week")
            .select("cohort_week", "week_number", "cohort_size", "active_players",
                    (F.col("active_players") / F.col("cohort_size")).alias("retention")))


# Reference SQL (DuckDB) for weekly retention by sign-up cohort.
PLAYER_RETENTION_SQL = """
WITH p AS (SELECT id, CAST(date_trunc('week', timezone('UTC', created_at)) AS DATE) AS cohort_week FROM players
           WHERE created_at IS NOT NULL),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM p GROUP BY cohort_week)
SELECT cohort_week, CAST((CAST(date_trunc('week', timezone('UTC', r.created_at)) AS DATE) - cohort_week) // 7 AS INT) AS week_number,
       any_value(cohort_size) AS cohort_size, count(DISTINCT p.id) AS active_players,
       count(DISTINCT p.id) / any_value(cohort_size) AS retention
FROM game_rounds r JOIN p ON p.id = r.user_id JOIN sizes USING (cohort_week)
WHERE date_trunc('week', timezone('UTC', r.created_at)) >= cohort_week
GROUP BY ALL
"""
