"""Loading exports from either dialect and format into the canonical schema."""

from pyspark.sql import functions as F

from tests.conftest import rows
from wagerlens.sources.exports import CANONICAL, canonicalise, column_report, load_tables
from wagerlens.sources.tables import read_table


def test_sqlite_csv_and_json_exports_load_like_parquet(spark, small, tmp_path):
    for table in ("players", "game_catalog", "game_rounds"):
        native = read_table(spark, small, table)
        canonical = load_tables(spark, f"{small}/{table}.parquet", table)
        assert [f.name for f in canonical.schema] == [c for c, _, _ in CANONICAL[table]]
        # A SQLite-style export: booleans as 0/1, timestamps as text.
        sqlite_like = native.select(*[
            F.col(f.name).cast("int").alias(f.name) if f.dataType.simpleString() == "boolean" else
            F.date_format(f.name, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(f.name)
            if f.dataType.simpleString() == "timestamp" else F.col(f.name)
            for f in native.schema])
        csv_path, json_path = str(tmp_path / f"{table}_csv"), str(tmp_path / f"{table}_json")
        # Database exports double embedded quotes (RFC 4180) instead of escaping them.
        (sqlite_like.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(csv_path))
        sqlite_like.write.json(json_path)
        for fmt, path in (("csv", csv_path), ("json", json_path)):
            loaded = load_tables(spark, path, table, fmt=fmt, dialect="sqlite")
            assert loaded.schema == canonical.schema
            assert rows(loaded) == rows(canonical), (table, fmt)


def test_missing_columns_take_defaults(spark):
    df = spark.createDataFrame([(1, "amy")], "id bigint, username string")
    row = canonicalise(df, "players").first()
    assert (row.balance, row.language_code, row.is_banned, row.games_played) == (10000, "en", False, 0)


def test_stored_nulls_stay_and_unreadable_values_are_counted(spark):
    """Made-up players with a null language and a balance that is no number."""
    df = spark.createDataFrame([(1, None, "oops"), (2, "de", "250")], "id bigint, language_code string, balance string")
    assert [(r.language_code, r.balance) for r in canonicalise(df, "players").orderBy("id").collect()] == [
        (None, None), ("de", 250)]
    report = {r.column_name: (r.rows, r.nulls, r.unreadable) for r in column_report(df, "players").collect()}
    assert len(report) == len(CANONICAL["players"])
    assert report["balance"] == (2, 1, 1) and report["language_code"] == (2, 1, 0)
    assert report["is_banned"] == (2, 0, 0) and report["username"] == (2, 2, 0)
