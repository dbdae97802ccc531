"""Ledger derivation and reconciliation, profile merges and daily bonuses."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import rows
from wagerlens.operators import players
from wagerlens.sources.tables import read_table

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def test_upsert_rules_and_idempotence(spark, medium):
    stored = spark.createDataFrame(
        [(5, "old", "Ann", "Lee", "am", 700, 1, 2, 3, T0, T0, False, False)],
        ", ".join(f"{c} {t}" for c, t in [
            ("id", "bigint"), ("username", "string"), ("first_name", "string"), ("last_name", "string"),
            ("language_code", "string"), ("balance", "bigint"), ("total_wagered", "bigint"),
            ("total_won", "bigint"), ("games_played", "int"), ("created_at", "timestamp"),
            ("updated_at", "timestamp"), ("is_banned", "boolean"), ("is_admin", "boolean")]))
    upd = spark.createDataFrame([
        (1, T0 + dt.timedelta(hours=1), 5, "new", None, None, None),
        (2, T0 + dt.timedelta(hours=2), 5, None, "", None, "ru"),
        (3, T0 + dt.timedelta(hours=3), 5, None, None, None, None),
        (3, T0 + dt.timedelta(hours=3), 5, None, None, None, None),
        (4, T0 + dt.timedelta(hours=4), 6, "fresh", "F", None, "EN"),
    ], "seq bigint, ts timestamp, user_id bigint, username string, first_name string, last_name string, "
       "language_code string")
    got = {r.id: r for r in players.upsert_users(stored, upd).collect()}
    a = got[5]
    assert (a.username, a.first_name, a.last_name, a.language_code) == ("new", "", "Lee", "en")
    assert (a.balance, a.updated_at, a.created_at) == (700, T0 + dt.timedelta(hours=3), T0)
    b = got[6]
    assert (b.balance, b.total_wagered, b.games_played, b.is_banned, b.language_code, b.created_at) == \
        (10000, 0, 0, False, "EN", T0 + dt.timedelta(hours=4))
    real_players = read_table(spark, medium, "players")
    real_updates = read_table(spark, medium, "profile_updates")
    once = players.upsert_users(real_players, real_updates)
    assert rows(players.upsert_users(once, real_updates)) == rows(once)


def test_bonus_days_are_calendar_days(spark):
    known = spark.createDataFrame([(1,)], "id bigint")
    claims = spark.createDataFrame([
        (1, dt.datetime(2026, 3, 1, 23, 59), 1), (2, dt.datetime(2026, 3, 2, 0, 1), 1),
        (3, dt.datetime(2026, 3, 2, 0, 1), 1), (4, dt.datetime(2026, 3, 2, 5, 0), 9),
        (5, dt.datetime(2026, 3, 1, 8, 0), 1)], "seq bigint, ts timestamp, user_id bigint")
    got = {r.seq: (r.status, r.granted_amount) for r in players.grant_daily_bonus(claims, known).collect()}
    assert got == {1: ("already_claimed", 0), 2: ("granted", 10000), 3: ("already_claimed", 0),
                   4: ("user_not_found", 0), 5: ("granted", 10000)}
