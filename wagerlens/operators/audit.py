"""Audits of stored tables: seed commitments, seed use, nonces, counters, constraints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlens.functions.ordered import previous_value
from wagerlens.operators.reports import user_totals
from wagerlens.sources.tables import distinct_rounds

OPENING_BALANCE = 10000


def _commitments(seed_commits: DataFrame) -> DataFrame:
    """One commitment per seed hash: the earliest registration if repeated
    (registrations without a time last), flagged ``registered``."""
    first = F.min(F.struct(F.col("created_at").isNull().alias("undated"), "created_at", "revealed_at"))
    return (seed_commits.groupBy("seed_hash").agg(first.alias("__c"))
            .select("seed_hash", F.lit(True).alias("registered"), F.col("__c.created_at").alias("committed_at"),
                    F.col("__c.revealed_at").alias("revealed_at")))


def _seed_players(rounds: DataFrame) -> DataFrame:
    return (rounds.filter(F.col("server_seed").isNotNull() & F.col("user_id").isNotNull())
            .groupBy("server_seed").agg(F.count_distinct("user_id").alias("__players")))


def audit_commitments(rounds: DataFrame, seed_commits: DataFrame) -> DataFrame:
    """Per round: is its seed a registered commitment, made before the bet and
    unrevealed at it, and not shared between players?"""
    r = distinct_rounds(rounds.select("id", "user_id", "server_seed", "created_at"))
    with_hash = r.withColumn("seed_hash", F.sha2(F.col("server_seed"), 256))
    x = (with_hash.join(_commitments(seed_commits), "seed_hash", "left")
         .join(_seed_players(r), "server_seed", "left"))
    registered = F.coalesce(F.col("registered"), F.lit(False))
    before = F.when(registered, F.coalesce(F.col("committed_at") <= F.col("created_at"), F.lit(False)))
    unrevealed = F.when(registered, F.col("revealed_at").isNull()
                        | F.coalesce(F.col("revealed_at") > F.col("created_at"), F.lit(False)))
    shared = F.coalesce(F.col("__players") > 1, F.lit(False))
    return x.select("id", "user_id", registered.alias("registered"), before.alias("committed_before"),
                    unrevealed.alias("unrevealed_at_bet"), shared.alias("shared"),
                    (registered & F.coalesce(before, F.lit(False)) & F.coalesce(unrevealed, F.lit(False))
                     & ~shared).alias("ok"))


def seed_usage(rounds: DataFrame, seed_commits: DataFrame) -> DataFrame:
    """Per server seed used in rounds: players, rounds, first and last use,
    registration and rounds played after its reveal."""
    r = (distinct_rounds(rounds.select("id", "user_id", "server_seed", "created_at"))
         .filter(F.col("server_seed").isNotNull())
         .withColumn("seed_hash", F.sha2(F.col("server_seed"), 256)))
    x = r.join(_commitments(seed_commits), "seed_hash", "left")
    return x.groupBy("server_seed", "seed_hash").agg(
        F.count_distinct("user_id").alias("players"), F.count(F.lit(1)).alias("rounds"),
        F.min("created_at").alias("first_used"), F.max("created_at").alias("last_used"),
        F.coalesce(F.max("registered"), F.lit(False)).alias("registered"),
        F.max("revealed_at").alias("revealed_at"),
        F.count_if(F.col("created_at") > F.col("revealed_at")).alias("after_reveal"))


def audit_nonces(rounds: DataFrame) -> DataFrame:
    """Per player: nonce range, repeats, gaps and descents along the round ids.

    Repeats come from a (player, nonce) count, descents from a skew-safe
    previous-row lookup; no step holds a player's rounds in one task.
    """
    r = distinct_rounds(rounds.select("id", "user_id", "nonce")).filter(F.col("user_id").isNotNull())
    counted = r.groupBy("user_id").agg(F.count(F.lit(1)).alias("rounds"))
    with_nonce = r.filter(F.col("nonce").isNotNull())
    per_nonce = with_nonce.groupBy("user_id", "nonce").agg(F.count(F.lit(1)).alias("__n"))
    spread = per_nonce.groupBy("user_id").agg(
        F.min("nonce").alias("min_nonce"), F.max("nonce").alias("max_nonce"),
        F.sum(F.col("__n") - 1).alias("repeated"), F.count(F.lit(1)).alias("__distinct"))
    descents = (previous_value(with_nonce, "user_id", "id", "nonce", "__prev")
                .groupBy("user_id").agg(F.count_if(F.col("nonce") < F.col("__prev")).alias("descents")))
    return (counted.join(spread, "user_id", "left").join(descents, "user_id", "left")
            .select("user_id", "rounds", "min_nonce", "max_nonce",
                    F.coalesce("repeated", F.lit(0)).alias("repeated"),
                    F.coalesce(F.col("max_nonce") - F.col("min_nonce") + 1 - F.col("__distinct"), F.lit(0))
                    .alias("gaps"),
                    F.coalesce("descents", F.lit(0)).alias("descents")))


def audit_player_counters(players: DataFrame, rounds: DataFrame, ledger: DataFrame,
                          opening: int = OPENING_BALANCE) -> DataFrame:
    """Stored balance and counters minus the values recomputed from ledger and rounds."""
    totals = user_totals(rounds)
    sums = (ledger.filter(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.sum("amount").alias("__ledger_sum")))
    p = players.select(F.col("id").alias("user_id"), "balance", "total_wagered", "total_won", "games_played")
    x = (p.join(totals.withColumnsRenamed({"total_wagered": "__w", "total_won": "__won", "games_played": "__g"}),
                "user_id", "left")
         .join(sums, "user_id", "left"))
    return x.select(
        "user_id",
        (F.col("balance") - (F.lit(opening) + F.coalesce("__ledger_sum", F.lit(0)))).alias("balance_diff"),
        (F.col("total_wagered") - F.coalesce("__w", F.lit(0))).alias("wagered_diff"),
        (F.col("total_won") - F.coalesce("__won", F.lit(0))).alias("won_diff"),
        (F.col("games_played") - F.coalesce("__g", F.lit(0))).alias("played_diff"))


# Declared constraints of the exported tables.
PRIMARY_KEYS = [("players", "id"), ("game_catalog", "id"), ("game_rounds", "id"), ("wallet_ledger", "id"),
                ("seed_commits", "id")]
UNIQUE_KEYS = [("seed_commits", "seed_hash")]
NOT_NULL = [("game_catalog", "name"), ("game_rounds", "bet_amount"), ("game_rounds", "result"),
            ("game_rounds", "payout"), ("game_rounds", "is_win"), ("wallet_ledger", "type"),
            ("wallet_ledger", "amount"), ("wallet_ledger", "balance_before"), ("wallet_ledger", "balance_after"),
            ("seed_commits", "seed_hash"), ("seed_commits", "seed")]
FOREIGN_KEYS = [("game_rounds", "user_id", "players", "id"), ("wallet_ledger", "user_id", "players", "id"),
                ("game_rounds", "game_id", "game_catalog", "id"),
                ("wallet_ledger", "game_session_id", "game_rounds", "id")]
MAX_LENGTHS = [("players", "username", 255), ("players", "first_name", 255), ("players", "last_name", 255),
               ("players", "language_code", 10), ("game_rounds", "server_seed", 64),
               ("game_rounds", "client_seed", 64), ("seed_commits", "seed", 64), ("game_rounds", "game_id", 50),
               ("wallet_ledger", "type", 20)]


def _rule_row(df: DataFrame, table: str, column: str, rule: str, count_col) -> DataFrame:
    return df.agg(count_col.cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
        F.coalesce("violations", F.lit(0)).alias("violations"))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Count violations of the declared constraints, one row per rule (zeros included).

    Key rules count rows minus distinct non-null values plus nulls; foreign
    keys count non-null child values without a parent (anti join); lengths are
    in characters.  Single-table rules of a table share one aggregation pass.
    """
    parts = []
    per_table: dict[str, list] = {}
    for table, column in PRIMARY_KEYS + UNIQUE_KEYS:
        rule = "primary_key" if (table, column) in PRIMARY_KEYS else "unique"
        expr = (F.count(F.lit(1)) - F.count_distinct(F.col(column)) + F.count_if(F.col(column).isNull()))
        per_table.setdefault(table, []).append((column, rule, expr))
    for table, column in NOT_NULL:
        per_table.setdefault(table, []).append((column, "not_null", F.count_if(F.col(column).isNull())))
    for table, column, limit in MAX_LENGTHS:
        per_table.setdefault(table, []).append((column, "length", F.count_if(F.char_length(column) > limit)))
    for table, rules in per_table.items():
        agg = tables[table].agg(*[e.cast("bigint").alias(f"r{i}") for i, (_, _, e) in enumerate(rules)])
        stacked = ", ".join(f"'{c}', '{r}', r{i}" for i, (c, r, _) in enumerate(rules))
        parts.append(agg.selectExpr(f"stack({len(rules)}, {stacked}) as (column_name, rule, violations)")
                     .select(F.lit(table).alias("table_name"), "column_name", "rule",
                             F.coalesce("violations", F.lit(0)).alias("violations")))
    for child, column, parent, key in FOREIGN_KEYS:
        values = tables[child].select(F.col(column).alias("__v")).filter(F.col("__v").isNotNull())
        orphans = values.join(tables[parent].select(F.col(key).alias("__v")), "__v", "left_anti")
        parts.append(_rule_row(orphans, child, column, "foreign_key", F.count(F.lit(1))))
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB) for the audits above.
_COMMITS = """commits AS (
  SELECT seed_hash, true AS registered,
         (list(created_at ORDER BY created_at NULLS LAST))[1] AS committed_at,
         (list(revealed_at ORDER BY created_at NULLS LAST))[1] AS revealed_at
  FROM seed_commits GROUP BY seed_hash)"""

AUDIT_COMMITMENTS_SQL = f"""
WITH r AS (SELECT DISTINCT id, user_id, server_seed, created_at FROM game_rounds),
{_COMMITS},
sharing AS (SELECT server_seed, count(DISTINCT user_id) AS players FROM r
            WHERE server_seed IS NOT NULL AND user_id IS NOT NULL GROUP BY server_seed)
SELECT r.id, r.user_id, coalesce(c.registered, false) AS registered,
       CASE WHEN c.registered IS NULL THEN NULL ELSE coalesce(c.committed_at <= r.created_at, false) END
         AS committed_before,
       CASE WHEN c.registered IS NULL THEN NULL
            ELSE c.revealed_at IS NULL OR coalesce(c.revealed_at > r.created_at, false) END AS unrevealed_at_bet,
       coalesce(s.players > 1, false) AS shared,
       coalesce(c.registered, false) AND coalesce(c.committed_at <= r.created_at, false)
         AND (c.revealed_at IS NULL OR coalesce(c.revealed_at > r.created_at, false))
         AND NOT coalesce(s.players > 1, false) AS ok
FROM r LEFT JOIN commits c ON c.seed_hash = sha256(r.server_seed)
       LEFT JOIN sharing s ON s.server_seed = r.server_seed
"""

SEED_USAGE_SQL = f"""
WITH r AS (SELECT DISTINCT id, user_id, server_seed, created_at FROM game_rounds WHERE server_seed IS NOT NULL),
{_COMMITS}
SELECT r.server_seed, sha256(r.server_seed) AS seed_hash, count(DISTINCT r.user_id) AS players,
       count(*) AS rounds, min(r.created_at) AS first_used, max(r.created_at) AS last_used,
       coalesce(bool_or(c.registered), false) AS registered, max(c.revealed_at) AS revealed_at,
       count(*) FILTER (WHERE r.created_at > c.revealed_at) AS after_reveal
FROM r LEFT JOIN commits c ON c.seed_hash = sha256(r.server_seed)
GROUP BY r.server_seed
"""

AUDIT_NONCES_SQL = """
WITH r AS (SELECT DISTINCT id, user_id, nonce FROM game_rounds WHERE user_id IS NOT NULL),
d AS (SELECT user_id, nonce, lag(nonce) OVER (PARTITION BY user_id ORDER BY id) AS prev
      FROM r WHERE nonce IS NOT NULL)
SELECT r.user_id, count(*) AS rounds, min(r.nonce) AS min_nonce, max(r.nonce) AS max_nonce,
       count(r.nonce) - count(DISTINCT r.nonce) AS repeated,
       coalesce(max(r.nonce) - min(r.nonce) + 1 - count(DISTINCT r.nonce), 0) AS gaps,
       coalesce((SELECT count(*) FROM d WHERE d.user_id = r.user_id AND d.nonce < d.prev), 0) AS descents
FROM r GROUP BY r.user_id
"""

AUDIT_PLAYER_COUNTERS_SQL = """
WITH t AS (SELECT user_id, sum(bet_amount) AS w, sum(payout) AS won, count(*) AS g
           FROM (SELECT DISTINCT * FROM game_rounds) r WHERE user_id IS NOT NULL GROUP BY user_id),
l AS (SELECT user_id, sum(amount) AS s FROM wallet_ledger WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT p.id AS user_id,
       CAST(p.balance - (10000 + coalesce(l.s, 0)) AS BIGINT) AS balance_diff,
       CAST(p.total_wagered - coalesce(t.w, 0) AS BIGINT) AS wagered_diff,
       CAST(p.total_won - coalesce(t.won, 0) AS BIGINT) AS won_diff,
       CAST(p.games_played - coalesce(t.g, 0) AS BIGINT) AS played_diff
FROM players p LEFT JOIN t ON t.user_id = p.id LEFT JOIN l ON l.user_id = p.id
"""
