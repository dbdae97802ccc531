"""Loading table exports from either source database dialect into one schema.

PostgreSQL exports carry native types.  SQLite exports carry booleans as 0/1,
timestamps as text and decimals as REAL; CSV and JSON exports carry text.  Every
column is cast to its canonical type.  Columns absent from an export get the
DDL default; stored nulls stay null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Canonical columns per table: (name, Spark type, default or None).
CANONICAL = {
    "players": [
        ("id", "bigint", None), ("username", "string", None), ("first_name", "string", None),
        ("last_name", "string", None), ("language_code", "string", "en"), ("balance", "bigint", 10000),
        ("total_wagered", "bigint", 0), ("total_won", "bigint", 0), ("games_played", "int", 0),
        ("created_at", "timestamp", None), ("updated_at", "timestamp", None), ("is_banned", "boolean", False),
        ("is_admin", "boolean", False)],
    "game_catalog": [
        ("id", "string", None), ("name", "string", None), ("description", "string", None),
        ("min_bet", "bigint", 100), ("max_bet", "bigint", 1000000), ("house_edge", "decimal(5,4)", "0.05"),
        ("rtp", "decimal(5,4)", "0.95"), ("is_active", "boolean", True), ("config", "string", "{}"),
        ("created_at", "timestamp", None)],
    "game_rounds": [
        ("id", "bigint", None), ("user_id", "bigint", None), ("game_id", "string", None),
        ("bet_amount", "bigint", None), ("result", "string", None), ("payout", "bigint", 0),
        ("is_win", "boolean", False), ("server_seed", "string", None), ("client_seed", "string", None),
        ("nonce", "bigint", None), ("created_at", "timestamp", None)],
    "wallet_ledger": [
        ("id", "bigint", None), ("user_id", "bigint", None), ("type", "string", None),
        ("amount", "bigint", None), ("balance_before", "bigint", None), ("balance_after", "bigint", None),
        ("game_session_id", "bigint", None), ("description", "string", None), ("metadata", "string", "{}"),
        ("created_at", "timestamp", None)],
    "seed_commits": [
        ("id", "bigint", None), ("seed_hash", "string", None), ("seed", "string", None),
        ("revealed_at", "timestamp", None), ("created_at", "timestamp", None)],
}

# The source system's table names, for exports taken straight from it.
SOURCE_NAMES = {"players": "users", "game_catalog": "games", "game_rounds": "game_sessions",
                "wallet_ledger": "transactions", "seed_commits": "server_seeds"}

FORMATS = ("parquet", "csv", "json")
DIALECTS = ("postgres", "sqlite")


def _canonical(c: Column, type_name: str) -> Column:
    """Cast one exported column, accepting either dialect's representation."""
    if type_name == "boolean":
        text = F.lower(F.trim(c.cast("string")))
        return (F.when(text.isin("1", "true", "t"), F.lit(True))
                .when(text.isin("0", "false", "f"), F.lit(False)))
    if type_name == "timestamp":
        return F.coalesce(c.try_cast("timestamp"), F.try_to_timestamp(c.cast("string")))
    if type_name.startswith("decimal"):
        return c.cast("string").try_cast("double").cast(type_name)
    if type_name == "string":
        return c.cast("string")
    text = c.cast("string")
    return F.coalesce(text.try_cast(type_name), text.try_cast("double").try_cast(type_name))


def canonicalise(df: DataFrame, table: str, also: Sequence[str] = ()) -> DataFrame:
    """Cast an export of ``table`` to the canonical schema; absent columns get DDL defaults.

    Nulls stay null, and values that cannot be read as the column's type become null.  ``also`` names further columns to keep."""
    present = set(df.columns)
    cols = []
    for name, type_name, default in CANONICAL[table]:
        if name in present:
            value = _canonical(F.col(name), type_name)
        else:
            value = F.lit(default).cast(type_name)
        cols.append(value.alias(name))
    return df.select(*cols, *also)


def column_report(raw: DataFrame, table: str) -> DataFrame:
    """Per canonical column of an export: rows, nulls after loading, and values that could not be read."""
    stored = {name: F.col(name) if name in raw.columns else F.lit(None) for name, _, _ in CANONICAL[table]}
    both = canonicalise(raw.withColumns({f"__{name}": c.isNotNull() for name, c in stored.items()}), table,
                        [f"__{name}" for name in stored])
    counts = [F.struct(F.lit(name).alias("column_name"), F.count_if(F.col(name).isNull()).alias("nulls"),
                       F.count_if(F.col(name).isNull() & F.col(f"__{name}")).alias("unreadable")) for name in stored]
    return (both.agg(F.count(F.lit(1)).alias("rows"), F.array(*counts).alias("counts"))
            .select(F.lit(table).alias("table_name"), "rows", F.inline("counts"))
            .select("table_name", "column_name", "rows", "nulls", "unreadable"))


def load_tables(spark: SparkSession, path: str, table: str, fmt: str = "parquet",
                dialect: str = "postgres") -> DataFrame:
    """Read an export of ``table`` (Parquet, CSV with a header, or JSON lines)
    from either dialect into the canonical schema."""
    return canonicalise(read_export(spark, path, fmt, dialect), canonical_name(table))


def canonical_name(table: str) -> str:
    """The table's name here, also when given the source system's."""
    return {v: k for k, v in SOURCE_NAMES.items()}.get(table, table)


def read_export(spark: SparkSession, path: str, fmt: str = "parquet", dialect: str = "postgres") -> DataFrame:
    """An export as it is stored."""
    if fmt not in FORMATS or dialect not in DIALECTS:
        raise ValueError(f"format must be one of {FORMATS} and dialect one of {DIALECTS}")
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return spark.read.option("primitivesAsString", True).json(path)
