"""Churn chances against what players then did."""

from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from wagerlens.operators.churn import AS_OF, fit, predict_churn
from wagerlens.session import ensure_utc
from wagerlens.sources.tables import read_table

ROUND = "id bigint, user_id bigint, created_at timestamp"


def gain(rounds, as_of):
    """By how much the log loss lies below that of the share that really stopped."""
    end = as_of + timedelta(days=14)
    after = rounds.filter((F.col("created_at") >= F.lit(as_of)) & (F.col("created_at") < F.lit(end))).select("user_id").distinct()
    came = {r.user_id for r in after.collect()}
    rows = predict_churn(rounds, as_of).collect()
    chance, stopped = np.array([r.churn_chance for r in rows]), np.array([r.user_id not in came for r in rows])

    def loss(p):
        return -np.mean(np.where(stopped, np.log(p), np.log(1 - p)))

    return len(rows), 1 - loss(chance) / loss(np.full(len(rows), stopped.mean()))


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_chances_beat_the_real_share(spark, data_root, size):
    ensure_utc(spark)
    players, better = gain(read_table(spark, f"{data_root}/{size}", "game_rounds"), AS_OF)
    assert players >= 100 and better > 0.1


def test_later_and_repeated_rounds_do_not_matter(spark, small):
    ensure_utc(spark)
    rounds = read_table(spark, small, "game_rounds")
    expected = sorted(predict_churn(rounds).collect())
    known = rounds.filter(F.col("created_at") < F.lit(AS_OF))
    assert sorted(predict_churn(known.union(known)).collect()) == expected
    assert len(expected) == known.select("user_id").dropna().distinct().count()


def test_few_rounds_still_give_chances(spark):
    ensure_utc(spark)
    # Made-up rounds: one just before the date, one at it, one without a time and one without a player.
    rows = [(1, 7, AS_OF - timedelta(microseconds=1)), (2, 8, AS_OF), (3, 9, None), (4, None, datetime(2026, 1, 1, tzinfo=UTC))]
    found = predict_churn(spark.createDataFrame(rows, ROUND)).collect()
    assert [r.user_id for r in found] == [7] and 0 < found[0].churn_chance < 1
    assert predict_churn(spark.createDataFrame([], ROUND)).count() == 0


def test_the_model_recovers_known_weights():
    grid = np.array([(g, r) for g in np.arange(0, 4, 0.5) for r in np.arange(0, 4, 0.5)])
    chance = 1 / (1 + np.exp(-(0.5 + grid @ [1.0, -1.5])))
    cells = np.column_stack([grid, np.full(len(grid), 1e5), 1e5 * chance])
    assert fit(cells) == pytest.approx([0.5, 1.0, -1.5], abs=0.01)
