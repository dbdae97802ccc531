"""Skew-safe ordered scans per key.

A plain ``Window.partitionBy(key).orderBy(order)`` sends all rows of a key to
one task.  With one player holding a large share of all rows that task bounds
the whole job.  These helpers split each key's rows into buckets of the
(global, integer) order column, scan inside ``(key, bucket)`` and combine the
per-bucket summaries with a window over buckets only, which has
``rows / bucket_width`` entries per key.  The join back to the rows and the
in-bucket window share the ``(key, bucket)`` partitioning, so the rows are
shuffled once; several running sums and carried values share that one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ids and sequence numbers are global serials: a bucket holds at most this many
# rows of any one key.
DEFAULT_BUCKET_WIDTH = 1 << 22

BUCKET = "__bucket"


def _bucket_of(order: str, width: int) -> Column:
    """Integer bucket of the order column (exact integer division)."""
    return F.expr(f"`{order}` div {int(width)}")


def in_buckets(df: DataFrame, key: str, order: str, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """``df`` dealt out by ``(key, bucket)``, ready for any number of :func:`scan_buckets` without another shuffle."""
    return df.withColumn(BUCKET, _bucket_of(order, bucket_width)).repartition(key, BUCKET)


def ordered_scan(df: DataFrame, key: str, order: str, sums: dict | None = None, lasts: dict | None = None,
                 inclusive: bool = True, base: DataFrame | None = None,
                 bucket_width: int = DEFAULT_BUCKET_WIDTH, maxes: dict | None = None) -> DataFrame:
    """Add running sums, running maxima and carried-forward values per ``key`` in ``order``; see :func:`scan_buckets`."""
    return scan_buckets(in_buckets(df, key, order, bucket_width), key, order, sums, lasts, inclusive, base,
                        maxes).drop(BUCKET)


def scan_buckets(b: DataFrame, key: str, order: str, sums: dict | None = None, lasts: dict | None = None,
                 inclusive: bool = True, base: DataFrame | None = None, maxes: dict | None = None) -> DataFrame:
    """The ordered scan over rows from :func:`in_buckets`, which stay as they are dealt.

    ``sums`` maps an output name to a column (nulls count as 0); ``maxes`` maps
    an output name to a column whose running maximum is kept (nulls ignored);
    ``lasts`` maps an output name to a column whose latest non-null value is carried.  With
    ``inclusive=False`` the current row is left out.  ``base`` (``key`` plus one
    column per sum output) adds a starting value per key; it is joined to the
    per-bucket summary, not to the rows.  The summary, the join and the
    in-bucket window all read the rows' one shuffle, so upstream work is not
    repeated per branch.
    """
    sums = sums or {}
    lasts = lasts or {}
    maxes = maxes or {}
    for i, (_, col) in enumerate(sums.items()):
        b = b.withColumn(f"__v{i}", F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(0)))
    for j, (_, col) in enumerate(lasts.items()):
        b = b.withColumn(f"__x{j}", F.col(col) if isinstance(col, str) else col)
    for m, (_, col) in enumerate(maxes.items()):
        b = b.withColumn(f"__y{m}", F.col(col) if isinstance(col, str) else col)
    summary = b.groupBy(key, BUCKET).agg(
        *[F.sum(f"__v{i}").alias(f"__s{i}") for i in range(len(sums))],
        *[F.max(f"__y{m}").alias(f"__m{m}") for m in range(len(maxes))],
        *[F.max_by(f"__x{j}", F.when(F.col(f"__x{j}").isNotNull(), F.col(order))).alias(f"__l{j}")
          for j in range(len(lasts))])
    before = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        key, BUCKET,
        *[F.coalesce(F.sum(f"__s{i}").over(before), F.lit(0)).alias(f"__o{i}") for i in range(len(sums))],
        *[F.last(f"__l{j}", ignorenulls=True).over(before).alias(f"__c{j}") for j in range(len(lasts))],
        *[F.max(f"__m{m}").over(before).alias(f"__p{m}") for m in range(len(maxes))])
    if base is not None:
        names = list(sums)
        offsets = offsets.join(base.select(key, *[F.col(n).alias(f"__b{i}") for i, n in enumerate(names)]),
                               key, "left")
        for i in range(len(names)):
            offsets = offsets.withColumn(f"__o{i}", F.col(f"__o{i}") + F.coalesce(f"__b{i}", F.lit(0)))
        offsets = offsets.drop(*[f"__b{i}" for i in range(len(names))])
    end = Window.currentRow if inclusive else -1
    inside = Window.partitionBy(key, BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    out = b.join(offsets, [key, BUCKET])
    for i, name in enumerate(sums):
        out = out.withColumn(name, F.col(f"__o{i}") + F.coalesce(F.sum(f"__v{i}").over(inside), F.lit(0)))
    for j, name in enumerate(lasts):
        out = out.withColumn(name, F.coalesce(F.last(f"__x{j}", ignorenulls=True).over(inside), F.col(f"__c{j}")))
    for m, name in enumerate(maxes):
        out = out.withColumn(name, F.greatest(F.max(f"__y{m}").over(inside), F.col(f"__p{m}")))
    helpers = ([f"__v{i}" for i in range(len(sums))] + [f"__o{i}" for i in range(len(sums))]
               + [f"__x{j}" for j in range(len(lasts))] + [f"__c{j}" for j in range(len(lasts))]
               + [f"__y{m}" for m in range(len(maxes))] + [f"__p{m}" for m in range(len(maxes))])
    return out.drop(*helpers)


def running_sum(df: DataFrame, key: str, order: str, value: Column | str, out: str,
                inclusive: bool = True, base: DataFrame | None = None,
                bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to this one."""
    return ordered_scan(df, key, order, sums={out: value}, inclusive=inclusive, base=base,
                        bucket_width=bucket_width)


def last_non_null(df: DataFrame, key: str, order: str, value: str, out: str,
                  inclusive: bool = True, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``out``: the latest non-null ``value`` of the key at or before this row
    (strictly before with ``inclusive=False``).  ``value`` may be a struct."""
    return ordered_scan(df, key, order, lasts={out: value}, inclusive=inclusive, bucket_width=bucket_width)


def previous_value(df: DataFrame, key: str, order: str, value: str, out: str,
                   bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``out``: ``value`` of the key's previous row by ``order`` (null for the first)."""
    b = df.withColumn(BUCKET, _bucket_of(order, bucket_width))
    last = b.groupBy(key, BUCKET).agg(
        F.max_by(F.struct(F.col(value).alias("v")), F.col(order)).alias("__last"),
        F.min(order).alias("__first_order"))
    over_buckets = Window.partitionBy(key).orderBy(BUCKET)
    carry = last.select(key, BUCKET, "__first_order",
                        F.lag("__last").over(over_buckets).getField("v").alias("__prev_bucket"))
    inside = Window.partitionBy(key, BUCKET).orderBy(order)
    return (b.join(carry, [key, BUCKET])
            .withColumn(out, F.when(F.col(order) == F.col("__first_order"), F.col("__prev_bucket"))
                        .otherwise(F.lag(value).over(inside)))
            .drop("__first_order", "__prev_bucket", BUCKET))
