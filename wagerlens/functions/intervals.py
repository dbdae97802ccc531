"""Interval stabbing with a best-of aggregate, without pairing rows.

Given intervals ``[lo, hi]`` over an integer axis, each with an orderable
``best`` value, and points on the same axis, find for every point the largest
``best`` among intervals that contain it.  A keyless range join would compare
every point with every interval; instead each interval is cut into its
canonical dyadic blocks (at most two per level), blocks are reduced to their
best value, and each point looks up its one ancestor block per level.  Work is
``O((intervals + points) * levels)`` with equi-joins only, and the number of
levels is the bit length of the axis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dyadic_blocks(intervals: DataFrame, lo: str, hi: str, levels: int) -> DataFrame:
    """Explode ``[lo, hi]`` into canonical dyadic blocks ``(__level, __block)``.

    At level L block j covers ``[j * 2^L, (j + 1) * 2^L - 1]``.  A block is kept
    when it lies inside the interval and its parent does not (at the top level
    every inside block is kept), so the blocks partition the interval.
    """
    lvl = F.col("__level")

    def first_inside(level: str):
        return F.expr(f"shiftright(`{lo}` + shiftleft(cast(1 as bigint), {level}) - 1, {level})")

    def last_inside(level: str):
        return F.expr(f"shiftright(`{hi}` + 1, {level}) - 1")

    exploded = (intervals
                .withColumn("__level", F.explode(F.sequence(F.lit(0), F.lit(levels))))
                .withColumn("__a", first_inside("__level"))
                .withColumn("__b", last_inside("__level"))
                .withColumn("__pa", F.when(lvl < levels, first_inside("(__level + 1)")))
                .withColumn("__pb", F.when(lvl < levels, last_inside("(__level + 1)")))
                .withColumn("__block", F.explode(F.array_distinct(F.array("__a", "__b")))))
    parent = F.expr("shiftright(__block, 1)")
    keep = ((F.col("__a") <= F.col("__b"))
            & (F.col("__block") >= F.col("__a")) & (F.col("__block") <= F.col("__b"))
            & ((lvl == levels) | ~F.coalesce((parent >= F.col("__pa")) & (parent <= F.col("__pb")), F.lit(False))))
    return exploded.filter(keep).drop("__a", "__b", "__pa", "__pb")


def stab_best(intervals: DataFrame, lo: str, hi: str, best: str,
              points: DataFrame, key: str, at: str, out: str, levels: int) -> DataFrame:
    """Add ``out`` to ``points``: the max ``best`` over intervals containing ``at``.

    ``best`` is usually a struct whose first fields order it and whose last
    fields carry the payload.  Points with no covering interval get null.
    Intervals must satisfy ``0 <= lo`` and ``hi < 2^levels``, with ``levels`` at
    most 62 so every block bound fits a signed 64-bit integer.
    """
    block_best = (dyadic_blocks(intervals.select(lo, hi, best), lo, hi, levels)
                  .groupBy("__level", "__block").agg(F.max(best).alias("__best")))
    probes = (points.select(key, F.col(at).alias("__at"))
              .filter(F.col("__at").isNotNull())
              .withColumn("__level", F.explode(F.sequence(F.lit(0), F.lit(levels))))
              .withColumn("__block", F.expr("shiftright(__at, __level)")))
    found = (probes.join(block_best, ["__level", "__block"])
             .groupBy(key).agg(F.max("__best").alias(out)))
    return points.join(found, key, "left")
