"""The game catalog: listing and insert-if-absent seeding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOG_COLUMNS = ["id", "name", "is_active", "min_bet", "max_bet", "house_edge", "rtp", "config"]

# The six default games: id, name, description, min_bet, max_bet, house_edge, rtp, config.
DEFAULT_GAMES = [
    ("dice", "Dice", "Pick a number and bet on a roll above or below it", 100, 1000000, "0.01", "0.99",
     '{"multiplier_range": [1.01, 9900]}'),
    ("coinflip", "Coin Flip", "Call heads or tails", 100, 500000, "0.02", "0.98", "{}"),
    ("slots", "Slots", "Three reels; matching symbols pay", 100, 200000, "0.05", "0.95",
     '{"reels": 3, "symbols": ["🍒", "🍋", "🍊", "🍇", "⭐", "7️⃣"]}'),
    ("crash", "Crash", "A growing multiplier that ends without warning", 100, 500000, "0.03",
     "0.97", '{"max_multiplier": 1000, "crash_rate": 0.03}'),
    ("plinko", "Plinko", "A ball falls through rows of pegs into a pay slot", 100, 500000, "0.04", "0.96",
     '{"rows": 16, "risk_levels": ["low", "medium", "high"]}'),
    ("mines", "Mines", "Open safe tiles on a grid with hidden mines", 100, 500000, "0.03", "0.97",
     '{"grid_size": 5, "max_mines": 24}'),
]

HOUSE_ACCOUNT_ID = 900000001

CATALOG_DDL = ("id string, name string, description string, min_bet bigint, max_bet bigint, "
               "house_edge decimal(5,4), rtp decimal(5,4), is_active boolean, config string, "
               "created_at timestamp")


def default_games(spark: SparkSession, created_at: dt.datetime | None = None) -> DataFrame:
    rows = [(g, n, d, lo, hi, Decimal(e), Decimal(r), True, c, created_at)
            for g, n, d, lo, hi, e, r, c in DEFAULT_GAMES]
    return spark.createDataFrame(rows, CATALOG_DDL)


def insert_if_absent(existing: DataFrame, defaults: DataFrame, key: str) -> DataFrame:
    """Rows of ``existing`` unchanged, plus defaults whose key is absent
    (exact, case-sensitive).  Applying it to its own output changes nothing."""
    missing = defaults.join(existing.select(key), key, "left_anti")
    return existing.unionByName(missing.select(*existing.columns), allowMissingColumns=False)


def seed_catalog(catalog: DataFrame, defaults: DataFrame | None = None) -> DataFrame:
    """Add the default games where their id is absent; stored rows win."""
    if defaults is None:
        defaults = default_games(catalog.sparkSession)
    return insert_if_absent(catalog, defaults.select(*catalog.columns), "id")


def house_account(spark: SparkSession, players: DataFrame, account_id: int = HOUSE_ACCOUNT_ID,
                  username: str = "house_account", first_name: str = "House") -> DataFrame:
    """The house account row with the player table's defaults."""
    row = spark.createDataFrame(
        [(account_id, username, first_name, True, 0)],
        "id bigint, username string, first_name string, is_admin boolean, balance bigint")
    return (row.withColumn("last_name", F.lit(None).cast("string"))
            .withColumn("language_code", F.lit("en"))
            .withColumn("total_wagered", F.lit(0).cast("bigint"))
            .withColumn("total_won", F.lit(0).cast("bigint"))
            .withColumn("games_played", F.lit(0))
            .withColumn("created_at", F.lit(None).cast("timestamp"))
            .withColumn("updated_at", F.lit(None).cast("timestamp"))
            .withColumn("is_banned", F.lit(False))
            .select(*players.columns))


def seed_players(players: DataFrame, account_id: int = HOUSE_ACCOUNT_ID) -> DataFrame:
    """Insert the house account if its id is absent."""
    return insert_if_absent(players, house_account(players.sparkSession, players, account_id), "id")


def write_seeded(catalog: DataFrame, players: DataFrame, folder: str) -> None:
    """Write the seeded catalog and player tables under ``folder``."""
    seed_catalog(catalog).write.mode("overwrite").parquet(f"{folder}/game_catalog")
    seed_players(players).write.mode("overwrite").parquet(f"{folder}/players")


def active_games(catalog: DataFrame, game_id: str | None = None) -> DataFrame:
    """Active games ordered by id, or the one active game with that exact id."""
    out = catalog.filter(F.col("is_active") == F.lit(True))
    if game_id is not None:
        out = out.filter(F.col("id") == F.lit(game_id))
    return out.orderBy("id")


# Reference SQL (DuckDB) for the active game list.
ACTIVE_GAMES_SQL = """
SELECT * FROM game_catalog WHERE is_active ORDER BY id
"""
