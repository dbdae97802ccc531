"""Append-only round and ledger stores partitioned by UTC date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROUND_STORE_COLUMNS = ["id", "user_id", "game_id", "bet_amount", "result", "payout", "is_win", "server_seed",
                       "client_seed", "nonce", "created_at", "date"]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_store(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    if not _exists(spark, path):
        return None
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def append_by_key(spark: SparkSession, path: str, batch: DataFrame, keys: list[str],
                  date_from: str = "created_at") -> int:
    """Append the batch rows whose ``keys`` are not stored yet (null-safe key
    equality), partitioned by the UTC date of ``date_from``.  Repeated rows
    within the batch are exact copies and count once, so replaying a batch adds
    nothing.

    A stored copy of a row has the same date, so only the store partitions of
    the batch's days are read for the duplicate check (the day list is bounded
    by the calendar).  Returns the number of rows added.
    """
    rows = batch.dropDuplicates(keys).withColumn("date", F.to_date(F.col(date_from)))
    stored = read_store(spark, path)
    if stored is not None:
        # Repeated rows change no day, so only the dates are read here.
        days = [r[0] for r in batch.select(F.to_date(F.col(date_from))).distinct().collect()]
        dated = [d for d in days if d is not None]
        wanted = F.col("date").isin(dated) if dated else F.lit(False)
        if len(dated) < len(days):
            wanted = wanted | F.col("date").isNull()
        known = (stored.filter(wanted)
                 .select(*[F.col(k).alias(f"__known_{k}") for k in keys], F.col("date").alias("__known_date")))
        same = F.col("date").eqNullSafe(F.col("__known_date"))
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"__known_{k}"))
        rows = rows.join(known, same, "left_anti")
    rows = rows.persist()
    added = rows.count()
    if added:
        # Few files for a small day, several for a large one.
        rows.hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(path)
    rows.unpersist()
    return added


def append_by_id(spark: SparkSession, path: str, batch: DataFrame, key: str = "id",
                 date_from: str = "created_at") -> int:
    """:func:`append_by_key` with a single key column."""
    return append_by_key(spark, path, batch, [key], date_from)


def append_rounds(spark: SparkSession, store_path: str, batch: DataFrame) -> int:
    """Append settled rounds to the round store (one row per id)."""
    return append_by_id(spark, store_path, batch.select(*ROUND_STORE_COLUMNS[:-1]))


def append_ledger(spark: SparkSession, store_path: str, ledger_rows: DataFrame) -> int:
    """Append ledger rows to the ledger store the same way (one row per id)."""
    return append_by_id(spark, store_path, ledger_rows)
