"""Moving a whole database export into typed tables, with a quarantine and a manifest.

The target enforces its constraints, so a row that breaks one is refused, and
so are the rows that refer to it: refusals cascade along the foreign keys.
Tables are therefore delivered parents first, and each one is checked against
the keys that its parents really delivered; the cascade then needs one pass.
"""

from __future__ import annotations

from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, TimestampType

from wagerlens.operators.audit import FOREIGN_KEYS, MAX_LENGTHS, NOT_NULL, UNIQUE_KEYS
from wagerlens.session import ensure_utc
from wagerlens.sources.exports import CANONICAL, canonicalise

DELIVERED, REFUSED = "delivered", "refused"


def delivery_order(tables: dict) -> list[str]:
    """The names of ``tables``, each after those that its foreign keys refer to."""
    parents = {name: {parent for child, _, parent, _ in FOREIGN_KEYS if child == name and parent in tables} for name in tables}
    return list(TopologicalSorter(parents).static_order())


def typed_rows(exported: DataFrame, table: str) -> DataFrame:
    """Distinct rows in their original types; ``__reasons`` lists values that
    cannot be read as such, missing ones that are required, and too long texts."""
    names = [name for name, _, _ in CANONICAL[table]]
    present = [name for name in names if name in exported.columns]
    given = exported.withColumns({f"__given_{name}": F.col(name).isNotNull() for name in present})
    rows = canonicalise(given, table, [f"__given_{name}" for name in present])

    def reason(breaks: Column, rule: str, column: str) -> Column:
        return F.when(breaks, F.lit(f"{rule} {column}"))

    reasons = [reason(F.col(name).isNull() & F.col(f"__given_{name}"), "unreadable", name) for name in present]
    reasons += [reason(F.col(c).isNull() & ~(F.col(f"__given_{c}") if c in present else F.lit(False)), "not_null", c)
                for t, c in NOT_NULL if t == table]
    reasons += [reason(F.char_length(c) > most, "length", c) for t, c, most in MAX_LENGTHS if t == table]
    return rows.select(*names, F.array_compact(F.array(*reasons)).alias("__reasons")).distinct()


def check_references(rows: DataFrame, table: str, delivered: dict[str, DataFrame]) -> DataFrame:
    """Add a reason for each non-null foreign key without a delivered row."""
    for child, column, parent, key in FOREIGN_KEYS:
        if child == table and parent in delivered:
            keys = delivered[parent].select(F.col(key).alias("__key"), F.lit(True).alias("__found")).distinct()
            orphan = F.col(column).isNotNull() & F.col("__found").isNull()
            rows = (rows.join(keys, F.col(column) == F.col("__key"), "left")
                    .withColumn("__reasons", F.when(orphan, F.array_append("__reasons", F.lit(f"foreign_key {column}")))
                                .otherwise(F.col("__reasons"))).drop("__key", "__found"))
    return rows


def keep_first(rows: DataFrame, table: str) -> DataFrame:
    """Of otherwise acceptable rows with one value in a unique column, refuse all but that with the smallest id."""
    for t, column in UNIQUE_KEYS:
        if t == table:
            good = F.size("__reasons") == 0
            place = F.row_number().over(Window.partitionBy(column, good).orderBy("id", *[c for c in rows.columns if c != "__reasons"]))
            repeated = good & F.col(column).isNotNull() & (F.col("__place") > 1)
            rows = (rows.withColumn("__place", place)
                    .withColumn("__reasons", F.when(repeated, F.array(F.lit(f"unique {column}"))).otherwise(F.col("__reasons")))
                    .drop("__place"))
    return rows


def value_text(rows: DataFrame, column: str) -> Column:
    """The text whose hash stands for a value, the same in every system."""
    kind = rows.schema[column].dataType
    if isinstance(kind, TimestampType):
        return F.unix_micros(column).cast("string")
    if isinstance(kind, DecimalType):
        return F.col(column).cast("decimal(38,4)").cast("string")
    if isinstance(kind, BooleanType):
        return F.when(F.col(column), "true").when(~F.col(column), "false")
    return F.col(column).cast("string")


def manifest(rows: DataFrame, table: str) -> DataFrame:
    """Per column of a table: rows, nulls, and a checksum that does not depend on the order of rows.

    The checksum adds up, over the non-null values, the first 8 hex digits of
    the SHA-256 of each value's text."""
    def part(column: str) -> Column:
        digits = F.substring(F.sha2(value_text(rows, column).cast("binary"), 256), 1, 8)
        return F.struct(F.lit(column).alias("column_name"), F.count_if(F.col(column).isNull()).alias("nulls"),
                        F.coalesce(F.sum(F.conv(digits, 16, 10).cast("bigint")), F.lit(0)).alias("checksum"))

    return (rows.agg(F.count(F.lit(1)).alias("rows"), F.array(*map(part, rows.columns)).alias("columns"))
            .select(F.lit(table).alias("table_name"), "rows", F.inline("columns"))
            .select("table_name", "column_name", "rows", "nulls", "checksum"))


def migrate_database(spark: SparkSession, exported: dict[str, DataFrame], folder: str) -> DataFrame:
    """Deliver exported tables to ``folder``, which must be new, and return the manifest.

    ``exported`` maps table names to exports in either dialect.  Accepted rows
    go to ``delivered/<table>``, refused ones to ``refused/<table>`` with their
    ``reasons``.  Exact repeated rows load once.  The manifest is computed from
    the delivered files as read back, so it vouches for what arrived.
    """
    ensure_utc(spark)
    delivered: dict[str, DataFrame] = {}
    for table in delivery_order(exported):
        rows = keep_first(check_references(typed_rows(exported[table], table), table, delivered), table).persist()
        good = F.size("__reasons") == 0
        rows.filter(good).drop("__reasons").write.parquet(f"{folder}/{DELIVERED}/{table}")
        rows.filter(~good).withColumnRenamed("__reasons", "reasons").write.parquet(f"{folder}/{REFUSED}/{table}")
        rows.unpersist()
        delivered[table] = spark.read.schema(rows.drop("__reasons").schema).parquet(f"{folder}/{DELIVERED}/{table}")
    return reduce(DataFrame.unionByName, [manifest(rows, table) for table, rows in delivered.items()])
