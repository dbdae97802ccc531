"""Skew-safe ordered scans and the interval lookup against direct computation."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import rows
from wagerlens.functions.intervals import stab_best
from wagerlens.functions.ordered import last_non_null, previous_value, running_sum


def _events(spark):
    rnd = random.Random(3)
    data = []
    for seq in range(1, 400):
        user = 1 if rnd.random() < 0.4 else rnd.randint(2, 9)   # one hot key
        value = None if rnd.random() < 0.3 else rnd.randint(-50, 50)
        data.append((seq * 3, user, value))
    return spark.createDataFrame(data, "o bigint, k bigint, v bigint")


def test_running_sum_matches_window_across_buckets(spark):
    df = _events(spark)
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expect = df.withColumn("s", F.coalesce(F.sum(F.coalesce("v", F.lit(0))).over(w), F.lit(0)))
    for width in (5, 64, 1 << 22):
        got = running_sum(df, "k", "o", "v", "s", bucket_width=width)
        assert rows(got.select("o", "k", "v", "s")) == rows(expect.select("o", "k", "v", "s"))
        excl = running_sum(df, "k", "o", "v", "s", inclusive=False, bucket_width=width)
        assert rows(excl.select("o", (F.col("s") + F.coalesce("v", F.lit(0))).alias("s"))) == \
            rows(expect.select("o", "s"))


def test_previous_value_matches_lag(spark):
    df = _events(spark)
    expect = df.withColumn("p", F.lag("v").over(Window.partitionBy("k").orderBy("o")))
    for width in (4, 100, 1 << 22):
        got = previous_value(df, "k", "o", "v", "p", bucket_width=width)
        assert rows(got.select("o", "p")) == rows(expect.select("o", "p"))


def test_last_non_null_matches_window(spark):
    df = _events(spark)
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wx = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    inc = df.withColumn("x", F.last("v", ignorenulls=True).over(w))
    exc = df.withColumn("x", F.last("v", ignorenulls=True).over(wx))
    for width in (7, 1 << 22):
        assert rows(last_non_null(df, "k", "o", "v", "x", bucket_width=width).select("o", "x")) == \
            rows(inc.select("o", "x"))
        assert rows(last_non_null(df, "k", "o", "v", "x", inclusive=False, bucket_width=width)
                    .select("o", "x")) == rows(exc.select("o", "x"))


def test_stab_best_matches_brute_force(spark):
    rnd = random.Random(5)
    intervals = []
    for i in range(150):
        lo = rnd.randint(0, 1000)
        hi = lo + rnd.choice([0, 1, 3, 50, 400, 1023 - lo if lo < 1023 else 0])
        intervals.append((lo, min(hi, 1023), rnd.randint(0, 30), i))
    intervals.append((10, 9, 99, 999))  # empty interval
    points = [(p, rnd.randint(0, 1023)) for p in range(300)]
    idf = spark.createDataFrame(intervals, "lo bigint, hi bigint, score int, tag int").select(
        "lo", "hi", F.struct("score", "tag").alias("best"))
    pdf = spark.createDataFrame(points, "pid bigint, at bigint")
    got = {r.pid: (None if r.best is None else (r.best.score, r.best.tag))
           for r in stab_best(idf, "lo", "hi", "best", pdf, "pid", "at", "best", 10).collect()}
    for pid, at in points:
        cover = [(s, t) for lo, hi, s, t in intervals if lo <= at <= hi]
        assert got[pid] == (max(cover) if cover else None)


def test_running_max_matches_window(spark):
    from wagerlens.functions.ordered import ordered_scan
    df = _events(spark)
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    expect = df.withColumn("m", F.max("v").over(w))
    for width in (6, 1 << 22):
        got = ordered_scan(df, "k", "o", maxes={"m": "v"}, inclusive=False, bucket_width=width)
        assert rows(got.select("o", "m")) == rows(expect.select("o", "m"))


def test_stab_best_on_the_full_axis(spark):
    top = (1 << 62) - 1
    intervals = spark.createDataFrame([(1, top, 5), (10, 20, 9), (3, 3, 7)], "lo bigint, hi bigint, s int")
    points = spark.createDataFrame([(1, 0), (2, 3), (3, 15), (4, top), (5, 1 << 40)], "pid bigint, at bigint")
    got = {r.pid: r.best for r in stab_best(intervals.select("lo", "hi", F.col("s").alias("best")), "lo", "hi",
                                            "best", points, "pid", "at", "best", 62).collect()}
    assert got == {1: None, 2: 7, 3: 9, 4: 5, 5: 5}
