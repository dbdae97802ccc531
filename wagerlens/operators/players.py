"""Players: profile merges, daily bonus grants and eligibility."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPENING_BALANCE = 10000
DAILY_BONUS = 10000
PLAYER_COLUMNS = ["id", "username", "first_name", "last_name", "language_code", "balance", "total_wagered",
                  "total_won", "games_played", "created_at", "updated_at", "is_banned", "is_admin"]
BONUS_DESCRIPTION = "Daily login bonus"


def upsert_users(players: DataFrame, updates: DataFrame, opening: int = OPENING_BALANCE) -> DataFrame:
    """Merge profile sightings into the player table.

    Per id, in seq order (exact repeated rows count once): names take the last
    non-null update value, else the stored one; the language takes the last
    update's value, ``en`` when that is null or empty; ``updated_at`` is the
    last update time.  New ids open with the default balance and counters and
    ``created_at`` at their first update.  The per-id reduction is a partial
    aggregation, so a very active id never gathers in one task.  Merging the
    same updates twice gives the same table.
    """
    u = updates.dropDuplicates(["seq"])

    def last_set(c):
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("seq"))).alias(f"__{c}")

    merged = u.groupBy(F.col("user_id").alias("id")).agg(
        last_set("username"), last_set("first_name"), last_set("last_name"),
        F.max_by("language_code", "seq").alias("__lang"),
        F.min_by("ts", "seq").alias("__first_ts"), F.max_by("ts", "seq").alias("__last_ts"),
        F.lit(True).alias("__seen"))
    x = players.withColumn("__stored", F.lit(True)).join(merged, "id", "full")
    seen = F.col("__seen").isNotNull()
    known = F.col("__stored").isNotNull()
    lang = F.when(F.coalesce(F.col("__lang"), F.lit("")) == "", F.lit("en")).otherwise(F.col("__lang"))

    def keep_or_new(c, default):
        return F.when(known, F.col(c)).otherwise(F.lit(default))

    return x.select(
        "id",
        F.coalesce("__username", "username").alias("username"),
        F.coalesce("__first_name", "first_name").alias("first_name"),
        F.coalesce("__last_name", "last_name").alias("last_name"),
        F.when(seen, lang).otherwise(F.col("language_code")).alias("language_code"),
        keep_or_new("balance", opening).cast("bigint").alias("balance"),
        keep_or_new("total_wagered", 0).cast("bigint").alias("total_wagered"),
        keep_or_new("total_won", 0).cast("bigint").alias("total_won"),
        keep_or_new("games_played", 0).cast("int").alias("games_played"),
        F.when(known, F.col("created_at")).otherwise(F.col("__first_ts")).alias("created_at"),
        F.when(seen, F.col("__last_ts")).otherwise(F.col("updated_at")).alias("updated_at"),
        keep_or_new("is_banned", False).alias("is_banned"),
        keep_or_new("is_admin", False).alias("is_admin"),
    )


def grant_daily_bonus(claims: DataFrame, players: DataFrame, amount: int = DAILY_BONUS) -> DataFrame:
    """Label each claim: ``granted`` for a known player's earliest claim of each
    UTC day (ties by smaller seq), ``already_claimed`` for the rest and
    ``user_not_found`` for unknown callers.  Bans are not checked."""
    known = players.select(F.col("id").alias("user_id")).distinct()
    c = (claims.select("seq", "ts", "user_id").withColumn("day", F.to_date("ts"))
         .join(known.withColumn("__known", F.lit(True)), "user_id", "left"))
    winners = (c.filter(F.col("__known"))
               .groupBy("user_id", "day")
               .agg(F.min(F.struct("ts", "seq")).getField("seq").alias("seq"))
               .select("seq", F.lit(True).alias("__granted")))
    status = (F.when(F.col("__known").isNull(), F.lit("user_not_found"))
              .when(F.col("__granted"), F.lit("granted"))
              .otherwise(F.lit("already_claimed")))
    return (c.join(winners, "seq", "left")
            .select("seq", "user_id", "day", status.alias("status"),
                    F.when(F.col("__granted") & F.col("__known"), F.lit(amount)).otherwise(F.lit(0))
                    .cast("bigint").alias("granted_amount"), "ts"))


def bonus_ledger_rows(grants: DataFrame) -> DataFrame:
    """A ``bonus`` ledger row per granted claim."""
    return (grants.filter(F.col("status") == "granted")
            .select(F.lit("bonus").alias("type"), F.lit(None).cast("bigint").alias("game_session_id"),
                    "user_id", F.col("ts").alias("created_at"), F.lit(0).alias("seq_in_round"),
                    F.col("granted_amount").alias("amount"), F.lit(BONUS_DESCRIPTION).alias("description")))


def bonus_eligibility(players: DataFrame, ledger: DataFrame, as_of: dt.date | str = "2026-04-15") -> DataFrame:
    """Players with no bonus ledger row strictly after ``as_of`` 00:00 UTC."""
    start = F.to_timestamp(F.lit(str(as_of)))
    claimed = (ledger.filter((F.col("type") == "bonus") & (F.col("created_at") > start))
               .select("user_id"))
    return (players.select(F.col("id").alias("user_id"))
            .join(claimed, "user_id", "left_anti"))


# Reference SQL (DuckDB): bonus grants per claim, and eligibility on 2026-04-15.
GRANT_DAILY_BONUS_SQL = """
WITH c AS (
  SELECT b.seq, b.ts, b.user_id, CAST(timezone('UTC', b.ts) AS DATE) AS day,
         EXISTS (SELECT 1 FROM players p WHERE p.id = b.user_id) AS known
  FROM bonus_claims b),
first AS (
  SELECT seq, row_number() OVER (PARTITION BY user_id, day ORDER BY ts, seq) AS k FROM c WHERE known)
SELECT c.seq, c.user_id, c.day,
       CASE WHEN NOT c.known THEN 'user_not_found' WHEN f.k = 1 THEN 'granted' ELSE 'already_claimed' END AS status,
       CAST(CASE WHEN c.known AND f.k = 1 THEN 10000 ELSE 0 END AS BIGINT) AS granted_amount
FROM c LEFT JOIN first f USING (seq)
"""

BONUS_ELIGIBILITY_SQL = """
SELECT p.id AS user_id FROM players p
WHERE NOT EXISTS (SELECT 1 FROM wallet_ledger l WHERE l.user_id = p.id AND l.type = 'bonus'
                  AND l.created_at > TIMESTAMPTZ '2026-04-15 00:00:00+00')
"""
