"""Migration of made-up exports: refusals that cascade, and a manifest recounted in plain Python."""

import datetime as dt
import hashlib
from decimal import Decimal

from wagerlens.operators.migration import delivery_order, migrate_database

# Made-up rows as SQLite holds them.
PLAYERS = [(1, "ann", 1, "2026-02-01 10:00:00.000001"), (1, "ann", 1, "2026-02-01 10:00:00.000001"),
           (2, "x" * 256, 0, None), (3, None, None, "not a time")]
GAMES = [("dice", "Dice", 0.01, None), ("slots", None, 0.05, None)]
ROUNDS = [(10, 1, "dice", 5, "{}", 0, 0), (11, 1, "slots", 5, "{}", 0, 0), (12, 2, "dice", 5, "{}", 0, 1),
          (13, None, None, 5, "{}", 0, 1), (14, 1, "dice", None, "{}", 0, 1)]
LEDGER = [(i, u, "bet", -5, 10, 5, r) for i, (u, r) in enumerate([(1, 10), (1, 11), (1, 12), (None, 13), (None, None), (3, 10), (1, 99)])]
SEEDS = [(7, "h", "s"), (5, "h", "s"), (4, "h", None), (6, None, "s"), (8, "other", "s")]


def export(spark):
    return {
        "wallet_ledger": spark.createDataFrame(LEDGER, "id long, user_id long, type string, amount long, balance_before long, "
                                                       "balance_after long, game_session_id long"),
        "game_rounds": spark.createDataFrame(ROUNDS, "id long, user_id long, game_id string, bet_amount long, result string, "
                                                     "payout long, is_win int"),
        "players": spark.createDataFrame(PLAYERS, "id long, username string, is_banned int, created_at string"),
        "game_catalog": spark.createDataFrame(GAMES, "id string, name string, house_edge double, config string"),
        "seed_commits": spark.createDataFrame(SEEDS, "id long, seed_hash string, seed string"),
    }


def text(value):
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, Decimal):
        return f"{value:.4f}"
    if isinstance(value, dt.datetime):
        return str((value.astimezone(dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1))
    return str(value)


def test_refusals_cascade_and_the_manifest_adds_up(spark, tmp_path):
    folder = str(tmp_path / "moved")
    found = {(r.table_name, r.column_name): (r.rows, r.nulls, r.checksum) for r in migrate_database(spark, export(spark), folder).collect()}

    def refused(table):
        return {r.id: r.reasons for r in spark.read.parquet(f"{folder}/refused/{table}").collect()}

    assert refused("players") == {2: ["length username"], 3: ["unreadable created_at"]}
    assert refused("game_catalog") == {"slots": ["not_null name"]}
    assert refused("game_rounds") == {11: ["foreign_key game_id"], 12: ["foreign_key user_id"], 14: ["not_null bet_amount"]}
    assert refused("wallet_ledger") == {1: ["foreign_key game_session_id"], 2: ["foreign_key game_session_id"],
                                        5: ["foreign_key user_id"], 6: ["foreign_key game_session_id"]}
    assert refused("seed_commits") == {7: ["unique seed_hash"], 4: ["not_null seed"], 6: ["not_null seed_hash"]}

    expected = {}
    for table in export(spark):
        rows = spark.read.parquet(f"{folder}/delivered/{table}")
        for name in rows.columns:
            values = [r[name] for r in rows.select(name).collect()]
            full = [v for v in values if v is not None]
            total = sum(int(hashlib.sha256(text(v).encode()).hexdigest()[:8], 16) for v in full)
            expected[table, name] = len(values), len(values) - len(full), total
    assert found == expected and found["players", "id"][0] == 1


def test_parents_come_first():
    order = delivery_order({"wallet_ledger": 0, "game_rounds": 0, "game_catalog": 0, "players": 0})
    assert order.index("players") < order.index("game_rounds") < order.index("wallet_ledger") and order.index("game_catalog") < 3
