"""Which players are about to stop betting."""

from __future__ import annotations

from datetime import UTC, datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlens.sources.tables import distinct_rounds

AS_OF = datetime(2026, 4, 15, tzinfo=UTC)
# A player who places no bet for this many days has stopped.
QUIET_DAYS = 14
# Bets of this many days before a date count as recent.
RECENT_DAYS = 28
# Earlier dates to learn from, QUIET_DAYS apart.
SNAPSHOTS = 6


def snapshots(rounds: DataFrame, as_of: datetime) -> DataFrame:
    """Each player as they looked on ``as_of`` (``back`` 0) and on earlier dates (1 and up).

    ``gap`` and ``recent`` are the logarithms of the days since the last bet and
    of the number of recent bets, to one decimal; ``stopped`` tells whether the
    player was quiet in the QUIET_DAYS that followed (always true for ``back`` 0,
    whose future is not looked at).  Rounds are first counted per player and day,
    so a busy player is a few rows.
    """
    ago = F.lit(int(as_of.timestamp()) * 1_000_000) - F.unix_micros("created_at")
    days = (distinct_rounds(rounds.select("id", "user_id", ago.alias("ago")).filter("ago > 0"))
            .filter(F.col("user_id").isNotNull())
            .groupBy("user_id", F.expr("(ago - 1) div 86400000000").alias("age")).agg(F.count(F.lit(1)).alias("n")))
    seen = days.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(SNAPSHOTS)))).withColumn(
        "before", F.col("age") - F.col("back") * QUIET_DAYS).filter(F.col("before") >= -QUIET_DAYS)
    past = F.col("before") >= 0
    recent = F.coalesce(F.sum(F.when(past & (F.col("before") < RECENT_DAYS), F.col("n"))), F.lit(0))
    return (seen.groupBy("user_id", "back").agg(
        F.round(F.log1p(F.min(F.when(past, F.col("before")))), 1).alias("gap"),
        F.round(F.log1p(recent), 1).alias("recent"), F.min(past).alias("stopped"))
        .filter(F.col("gap").isNotNull()))


def fit(cells: np.ndarray) -> np.ndarray:
    """Weights of a logistic model from rows ``gap, recent, players, stopped``.

    One imagined player who stops and one who stays, both average, keep the
    chances inside 0 and 1 however few players there are; a slope needs evidence.
    """
    middle = np.average(cells[:, :2], axis=0, weights=cells[:, 2]) if len(cells) else np.zeros(2)
    cells = np.vstack([cells, [*middle, 2, 1]])
    x, n, stopped = np.column_stack([np.ones(len(cells)), cells[:, :2] - middle]), cells[:, 2], cells[:, 3]
    weights, ridge = np.zeros(3), np.diag([0.0, 1.0, 1.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (stopped - n * chance) - ridge @ weights
        step = np.linalg.solve(x.T @ (x * (n * chance * (1 - chance))[:, None]) + ridge + 1e-9 * np.eye(3), slope)
        weights = weights + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return np.array([weights[0] - weights[1:] @ middle, *weights[1:]])


def predict_churn(rounds: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """For each player with a bet before ``as_of``, the chance of none in the QUIET_DAYS from then on.

    Learned from earlier dates, on which it is known who stopped: a logistic
    model of how long ago the last bet was and how many there were recently.
    Players are counted per pair of these rounded values, so what the model is
    fitted on does not grow with the log.
    """
    players = snapshots(rounds, as_of)
    cells = (players.filter("back > 0").groupBy("gap", "recent")
             .agg(F.count(F.lit(1)), F.count_if("stopped")).orderBy("gap", "recent").collect())
    base, gap, recent = (F.lit(float(w)) for w in fit(np.array([tuple(c) for c in cells], float).reshape(-1, 4)))
    score: Column = base + gap * F.col("gap") + recent * F.col("recent")
    return players.filter("back = 0").select("user_id", (F.lit(1.0) / (F.lit(1.0) + F.exp(-score))).alias("churn_chance"))
