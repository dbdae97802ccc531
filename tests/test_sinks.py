"""Writers: reruns change nothing, replayed batches are refused or add nothing."""

from pyspark.sql import functions as F

from tests.conftest import rows
from wagerlens.operators import players
from wagerlens.sources import store
from wagerlens.sources.tables import distinct_rounds, read_table


def test_round_store_appends_once(spark, small, tmp_path):
    rounds = read_table(spark, small, "game_rounds")
    path = str(tmp_path / "store")
    first = store.append_rounds(spark, path, rounds.filter(F.col("id") < 100))
    added = store.append_rounds(spark, path, rounds)
    again = store.append_rounds(spark, path, rounds)
    stored = spark.read.parquet(path)
    n = rounds.select("id").distinct().count()
    assert (first + added, again, stored.count(), stored.select("id").distinct().count()) == (n, 0, n, n)
    assert rows(stored.drop("date")) == rows(distinct_rounds(rounds).select(*stored.drop("date").columns))


def test_round_store_handles_rounds_without_a_time(spark, odd, tmp_path):
    rounds = read_table(spark, odd, "game_rounds")
    path = str(tmp_path / "store")
    store.append_rounds(spark, path, rounds)
    assert store.append_rounds(spark, path, rounds) == 0
    assert spark.read.parquet(path).count() == rounds.select("id").distinct().count()
