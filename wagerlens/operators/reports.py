"""Reports over rounds and players: daily totals, per-player and per-game figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagerlens.functions.sizing import broadcast_if_small
from wagerlens.sources.tables import distinct_rounds

DAILY_COLUMNS = ["date", "total_bets", "total_wins", "total_wagered", "total_payout", "house_profit",
                 "games_played"]
TOTALS_COLUMNS = ["user_id", "total_wagered", "total_won", "games_played"]


def _rounds(rounds: DataFrame, *cols: str) -> DataFrame:
    """Distinct rounds, pruned to the needed columns before the id shuffle."""
    return distinct_rounds(rounds.select("id", *cols))


def day_totals(rounds: DataFrame, *keys) -> DataFrame:
    """Counters of already distinct rounds per ``keys`` (partial aggregation)."""
    return (rounds.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_bets"),
        F.count_if(F.col("is_win")).alias("total_wins"),
        F.coalesce(F.sum("bet_amount"), F.lit(0)).alias("total_wagered"),
        F.coalesce(F.sum("payout"), F.lit(0)).alias("total_payout"))
        .withColumn("house_profit", F.col("total_wagered") - F.col("total_payout"))
        .withColumn("games_played", F.col("total_bets")))


def daily_stats(rounds: DataFrame) -> DataFrame:
    """Per UTC day of ``created_at``: bets, wins, wagered, paid, house profit.
    Rounds without a time have no day and are left out."""
    r = _rounds(rounds, "created_at", "is_win", "bet_amount", "payout").filter(F.col("created_at").isNotNull())
    return day_totals(r.withColumn("date", F.to_date("created_at")), "date").select(*DAILY_COLUMNS)


def daily_from_settled(bet_log: DataFrame) -> DataFrame:
    """Daily totals of the settled entries of a bet log, by UTC day of the request."""
    settled = bet_log.filter(F.col("status") == "settled").withColumn("date", F.to_date("ts"))
    return day_totals(settled, "date").select(*DAILY_COLUMNS)


def game_daily_stats(rounds: DataFrame) -> DataFrame:
    """Per UTC day and game: the daily counters and realised return to player."""
    r = _rounds(rounds, "game_id", "created_at", "is_win", "bet_amount", "payout").filter(
        F.col("created_at").isNotNull())
    return (day_totals(r.withColumn("date", F.to_date("created_at")), "date", "game_id")
            .withColumn("realised_rtp", F.try_divide(F.col("total_payout").cast("double"),
                                                     F.col("total_wagered").cast("double")))
            .select("date", "game_id", *DAILY_COLUMNS[1:6], "realised_rtp"))


def merge_daily_stats(prior: DataFrame, batch_rounds: DataFrame) -> DataFrame:
    """Add a batch of new rounds onto a prior daily table; equals a full recompute
    when the batch holds exactly the rounds the prior table has not seen."""
    added = daily_stats(batch_rounds)
    return (prior.select(*DAILY_COLUMNS).unionByName(added)
            .groupBy("date").agg(*[F.sum(c).alias(c) for c in DAILY_COLUMNS[1:]]))


def user_totals(rounds: DataFrame) -> DataFrame:
    """Lifetime wagered, gross payout and rounds per player."""
    r = _rounds(rounds, "user_id", "bet_amount", "payout").filter(F.col("user_id").isNotNull())
    return r.groupBy("user_id").agg(
        F.coalesce(F.sum("bet_amount"), F.lit(0)).alias("total_wagered"),
        F.coalesce(F.sum("payout"), F.lit(0)).alias("total_won"),
        F.count(F.lit(1)).alias("games_played"))


def merge_user_totals(prior: DataFrame, batch_rounds: DataFrame) -> DataFrame:
    """Add a batch of rounds onto a prior per-player totals snapshot."""
    return (prior.select(*TOTALS_COLUMNS).unionByName(user_totals(batch_rounds))
            .groupBy("user_id").agg(*[F.sum(c).alias(c) for c in TOTALS_COLUMNS[1:]]))


def daily_users(players: DataFrame, rounds: DataFrame) -> DataFrame:
    """Per UTC day: distinct bettors, players created that day and up to it.

    The cumulative count runs over the day-level table (one row per calendar
    day), so its single ordered window is bounded by the calendar, not the data.
    """
    active = (_rounds(rounds, "user_id", "created_at")
              .filter(F.col("user_id").isNotNull())
              .select(F.to_date("created_at").alias("date"), "user_id")
              .filter(F.col("date").isNotNull())
              .groupBy("date").agg(F.count_distinct("user_id").alias("active_users")))
    created = (players.filter(F.col("created_at").isNotNull())
               .groupBy(F.to_date("created_at").alias("date"))
               .agg(F.count(F.lit(1)).alias("new_users")))
    days = active.join(created, "date", "full")
    to_date = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "date", F.coalesce("active_users", F.lit(0)).alias("active_users"),
        F.coalesce("new_users", F.lit(0)).alias("new_users"),
        F.sum(F.coalesce("new_users", F.lit(0))).over(to_date).alias("total_users"))


def approx_daily_active_users(rounds: DataFrame, relative_sd: float = 0.01,
                              exact_below: int = 1000) -> DataFrame:
    """Distinct bettors per UTC day from a HyperLogLog++ sketch.

    Days whose estimate is below ``exact_below`` are recounted exactly over the
    pairs of that day only, so small days are exact and large days cost one
    sketch.  Repeated rounds do not change a distinct count, so no dedupe.
    """
    bettors = (rounds.filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
               .select(F.to_date("created_at").alias("date"), "user_id"))
    sketch = bettors.groupBy("date").agg(F.approx_count_distinct("user_id", relative_sd).alias("estimate"))
    small = sketch.filter(F.col("estimate") < exact_below).select("date")
    exact = (bettors.join(F.broadcast(small), "date", "left_semi")
             .groupBy("date").agg(F.count_distinct("user_id").alias("exact")))
    return (sketch.join(exact, "date", "left")
            .select("date", F.coalesce("exact", "estimate").cast("bigint").alias("active_users")))


def game_rtp(rounds: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per game: rounds, hit rate, realised return and its gap to the declared
    ``rtp`` and the displayed ``round((1 - house_edge) * 100)``."""
    r = _rounds(rounds, "game_id", "is_win", "bet_amount", "payout")
    per_game = r.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("rounds"), F.count_if(F.col("is_win")).alias("wins"),
        F.coalesce(F.sum("bet_amount"), F.lit(0)).alias("wagered"),
        F.coalesce(F.sum("payout"), F.lit(0)).alias("paid"))
    games = broadcast_if_small(catalog.select(F.col("id").alias("game_id"), "rtp", "house_edge"))
    realised = F.try_divide(F.col("paid").cast("double"), F.col("wagered").cast("double"))
    declared = F.col("rtp").cast("double")
    return per_game.join(games, "game_id", "left").select(
        "game_id", "rounds", "wins", (F.col("wins") / F.col("rounds")).alias("hit_rate"),
        "wagered", "paid", realised.alias("realised_rtp"), declared.alias("declared_rtp"),
        (realised - declared).alias("rtp_gap"),
        F.round((F.lit(1) - F.col("house_edge")) * 100).cast("int").alias("displayed_rtp"))


def user_stats(players: DataFrame, rounds: DataFrame) -> DataFrame:
    """Stored balance and counters per player with wins, winnings, win rate
    (half-up to one decimal, 0 with no games) and net."""
    r = _rounds(rounds, "user_id", "is_win", "payout").filter(F.col("user_id").isNotNull())
    wins = r.groupBy("user_id").agg(
        F.count_if(F.col("is_win")).alias("wins"),
        F.coalesce(F.sum(F.when(F.col("is_win"), F.col("payout"))), F.lit(0)).alias("total_winnings"))
    p = players.select(F.col("id").alias("user_id"), "balance", "total_wagered", "total_won",
                       "games_played", "created_at")
    x = p.join(wins, "user_id", "left").fillna(0, ["wins", "total_winnings"])
    rate = F.when(F.coalesce(F.col("games_played"), F.lit(0)) == 0, F.lit(0).cast("decimal(10,1)")).otherwise(
        F.round(F.col("wins").cast("decimal(20,0)") * F.lit(100) / F.col("games_played").cast("decimal(20,0)"), 1)
        .cast("decimal(10,1)"))
    return x.select("user_id", "balance", "total_wagered", "total_won", "games_played", "created_at",
                    "wins", "total_winnings", rate.alias("win_rate"),
                    (F.col("total_winnings") - F.col("total_wagered")).alias("net"))


def user_balances(ids: DataFrame, players: DataFrame) -> DataFrame:
    """Balance for each requested ``user_id``, 0 for an unknown player."""
    p = players.select(F.col("id").alias("user_id"), "balance")
    return (ids.select("user_id").distinct().join(p, "user_id", "left")
            .select("user_id", F.coalesce("balance", F.lit(0)).alias("balance")))


def leaderboard(players: DataFrame, limit: int = 10, exclude_ids=(900000001,)) -> DataFrame:
    """Top players by stored gross winnings, without banned or excluded ids.

    Ties break by id.  The top-N is a single ``TakeOrderedAndProject``; ranks are
    numbered over those N rows only.
    """
    top = (players.filter(~F.coalesce(F.col("is_banned"), F.lit(False)))
           .filter(~F.col("id").isin(*exclude_ids) if exclude_ids else F.lit(True))
           .orderBy(F.col("total_won").desc_nulls_last(), F.col("id").asc())
           .limit(limit))
    rank = F.row_number().over(Window.orderBy(F.col("total_won").desc_nulls_last(), F.col("id").asc()))
    name = F.when(F.coalesce(F.col("username"), F.lit("")) == "", F.lit("Anonymous")).otherwise(F.col("username"))
    return top.select(rank.cast("int").alias("rank"), F.col("id").alias("user_id"), name.alias("username"),
                      "balance", "total_won", "games_played")


def history_page(rounds: DataFrame, limit: int = 50, offset: int = 0, user_id: int | None = None) -> DataFrame:
    """Newest-first page of rounds for every player (or one player).

    The row-number filter lets Spark apply a per-partition group limit before
    the shuffle, so a very active player's older rounds never travel.
    """
    limit = limit or 50
    r = _rounds(rounds, "user_id", "game_id", "bet_amount", "payout", "is_win", "nonce", "created_at")
    r = r.filter(F.col("user_id").isNotNull())
    if user_id is not None:
        r = r.filter(F.col("user_id") == F.lit(user_id))
    w = Window.partitionBy("user_id").orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc())
    return (r.withColumn("position", F.row_number().over(w))
            .filter((F.col("position") > offset) & (F.col("position") <= offset + limit))
            .select("user_id", F.col("position").cast("int").alias("position"), "id", "game_id",
                    "bet_amount", "payout", "is_win", "nonce", "created_at"))


def recent_days(players: DataFrame, rounds: DataFrame, n: int = 7) -> DataFrame:
    """The latest ``n`` daily rows (days with rounds, gaps skipped) with active users."""
    daily = daily_stats(rounds)
    active = daily_users(players, rounds).select("date", "active_users")
    return (daily.join(active, "date", "left")
            .orderBy(F.col("date").desc()).limit(n)
            .select("date", F.coalesce("active_users", F.lit(0)).alias("active_users"),
                    "games_played", "house_profit"))


def filter_history(rounds: DataFrame, user_id: int = 900000017, game_id: str | None = None,
                   outcome: str | None = None) -> DataFrame:
    """Rounds of a player, optionally of one game, only wins or only losses.

    The predicates are applied before the de-duplication so they reach the
    Parquet scan as pushed filters.
    """
    r = rounds.filter(F.col("user_id") == F.lit(user_id))
    if game_id is not None:
        r = r.filter(F.col("game_id") == F.lit(game_id))
    if outcome == "win":
        r = r.filter(F.col("is_win") == F.lit(True))
    elif outcome == "loss":
        r = r.filter(F.col("is_win") == F.lit(False))
    return distinct_rounds(r).select("id", "user_id", "game_id", "bet_amount", "result", "payout", "is_win",
                                     "server_seed", "client_seed", "nonce", "created_at")


def user_profiles(players: DataFrame, owner_ids=(900000003,)) -> DataFrame:
    """Profile report: display name, language, join date, games played, money in
    whole units (exact decimals) and owner flag."""
    name = F.concat(F.coalesce(F.col("first_name"), F.lit("")),
                    F.when(F.col("last_name").isNotNull(), F.concat(F.lit(" "), F.col("last_name")))
                    .otherwise(F.lit("")))
    lang = F.when(F.coalesce(F.col("language_code"), F.lit("")) == "", F.lit("en")).otherwise(F.col("language_code"))

    def units(c):
        return (F.col(c).cast("decimal(20,0)") / F.lit(100)).cast("decimal(20,2)")

    return players.select("id", name.alias("display_name"), lang.alias("language"),
                          F.to_date("created_at").alias("joined"), "games_played",
                          units("balance").alias("balance_units"), units("total_wagered").alias("wagered_units"),
                          F.col("id").isin(*owner_ids).alias("is_owner"))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the reports above return; the tests compare each report with it.

_DAY = "CAST(timezone('UTC', created_at) AS DATE)"

DAILY_STATS_SQL = f"""
SELECT {_DAY} AS date, count(*) AS total_bets, count(*) FILTER (WHERE is_win) AS total_wins,
       CAST(sum(bet_amount) AS BIGINT) AS total_wagered, CAST(sum(payout) AS BIGINT) AS total_payout,
       CAST(sum(bet_amount) - sum(payout) AS BIGINT) AS house_profit, count(*) AS games_played
FROM (SELECT DISTINCT * FROM game_rounds) r
WHERE created_at IS NOT NULL
GROUP BY 1
"""

GAME_DAILY_STATS_SQL = f"""
SELECT {_DAY} AS date, game_id, count(*) AS total_bets, count(*) FILTER (WHERE is_win) AS total_wins,
       CAST(sum(bet_amount) AS BIGINT) AS total_wagered, CAST(sum(payout) AS BIGINT) AS total_payout,
       CAST(sum(bet_amount) - sum(payout) AS BIGINT) AS house_profit,
       CASE WHEN sum(bet_amount) = 0 THEN NULL ELSE CAST(sum(payout) AS DOUBLE) / CAST(sum(bet_amount) AS DOUBLE) END
         AS realised_rtp
FROM (SELECT DISTINCT * FROM game_rounds) r
WHERE created_at IS NOT NULL
GROUP BY 1, 2
"""

USER_TOTALS_SQL = """
SELECT user_id, CAST(sum(bet_amount) AS BIGINT) AS total_wagered, CAST(sum(payout) AS BIGINT) AS total_won,
       count(*) AS games_played
FROM (SELECT DISTINCT * FROM game_rounds) r
WHERE user_id IS NOT NULL
GROUP BY user_id
"""

DAILY_USERS_SQL = f"""
WITH active AS (
  SELECT {_DAY} AS date, count(DISTINCT user_id) AS active_users
  FROM game_rounds WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1),
created AS (
  SELECT {_DAY} AS date, count(*) AS new_users FROM players WHERE created_at IS NOT NULL GROUP BY 1),
days AS (SELECT date FROM active UNION SELECT date FROM created)
SELECT d.date, coalesce(a.active_users, 0) AS active_users, coalesce(c.new_users, 0) AS new_users,
       (SELECT count(*) FROM players p WHERE p.created_at IS NOT NULL
          AND CAST(timezone('UTC', p.created_at) AS DATE) <= d.date) AS total_users
FROM days d LEFT JOIN active a USING (date) LEFT JOIN created c USING (date)
"""

GAME_RTP_SQL = """
WITH g AS (
  SELECT game_id, count(*) AS rounds, count(*) FILTER (WHERE is_win) AS wins,
         CAST(sum(bet_amount) AS BIGINT) AS wagered, CAST(sum(payout) AS BIGINT) AS paid
  FROM (SELECT DISTINCT * FROM game_rounds) r GROUP BY game_id)
SELECT g.game_id, rounds, wins, CAST(wins AS DOUBLE) / rounds AS hit_rate, wagered, paid,
       CASE WHEN wagered = 0 THEN NULL ELSE CAST(paid AS DOUBLE) / CAST(wagered AS DOUBLE) END AS realised_rtp,
       CAST(c.rtp AS DOUBLE) AS declared_rtp,
       CASE WHEN wagered = 0 THEN NULL ELSE CAST(paid AS DOUBLE) / CAST(wagered AS DOUBLE) END
         - CAST(c.rtp AS DOUBLE) AS rtp_gap,
       CAST(round((1 - c.house_edge) * 100) AS INTEGER) AS displayed_rtp
FROM g LEFT JOIN game_catalog c ON c.id = g.game_id
"""

USER_STATS_SQL = """
WITH w AS (
  SELECT user_id, count(*) FILTER (WHERE is_win) AS wins,
         CAST(coalesce(sum(payout) FILTER (WHERE is_win), 0) AS BIGINT) AS total_winnings
  FROM (SELECT DISTINCT * FROM game_rounds) r WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT p.id AS user_id, p.balance, p.total_wagered, p.total_won, p.games_played, p.created_at,
       coalesce(w.wins, 0) AS wins, coalesce(w.total_winnings, 0) AS total_winnings,
       CASE WHEN coalesce(p.games_played, 0) = 0 THEN CAST(0 AS DECIMAL(10, 1))
            ELSE CAST(((coalesce(w.wins, 0) * 2000 + p.games_played) // (2 * p.games_played)) / 10.0
                      AS DECIMAL(10, 1)) END AS win_rate,
       coalesce(w.total_winnings, 0) - p.total_wagered AS net
FROM players p LEFT JOIN w ON w.user_id = p.id
"""

USER_BALANCES_SQL = """
SELECT r.user_id, coalesce(p.balance, 0) AS balance
FROM (SELECT DISTINCT user_id FROM bet_requests) r LEFT JOIN players p ON p.id = r.user_id
"""

LEADERBOARD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_won DESC NULLS LAST, id) AS INTEGER) AS rank, id AS user_id,
       CASE WHEN coalesce(username, '') = '' THEN 'Anonymous' ELSE username END AS username,
       balance, total_won, games_played
FROM players
WHERE NOT coalesce(is_banned, false) AND id <> 900000001
ORDER BY total_won DESC NULLS LAST, id
LIMIT 10
"""

HISTORY_PAGE_SQL = """
SELECT user_id, CAST(position AS INTEGER) AS position, id, game_id, bet_amount, payout, is_win, nonce, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, id DESC) AS position
      FROM (SELECT DISTINCT * FROM game_rounds) r WHERE user_id IS NOT NULL) x
WHERE position <= 50
"""

RECENT_DAYS_SQL = f"""
WITH d AS (
  SELECT {_DAY} AS date, count(*) AS games_played, CAST(sum(bet_amount) - sum(payout) AS BIGINT) AS house_profit
  FROM (SELECT DISTINCT * FROM game_rounds) r WHERE created_at IS NOT NULL GROUP BY 1),
a AS (
  SELECT {_DAY} AS date, count(DISTINCT user_id) AS active_users
  FROM game_rounds WHERE user_id IS NOT NULL GROUP BY 1)
SELECT d.date, coalesce(a.active_users, 0) AS active_users, d.games_played, d.house_profit
FROM d LEFT JOIN a USING (date)
ORDER BY d.date DESC
LIMIT 7
"""

FILTER_HISTORY_SQL = """
SELECT DISTINCT id, user_id, game_id, bet_amount, result, payout, is_win, server_seed, client_seed, nonce, created_at
FROM game_rounds WHERE user_id = 900000017
"""

USER_PROFILES_SQL = """
SELECT id,
       coalesce(first_name, '') || CASE WHEN last_name IS NOT NULL THEN ' ' || last_name ELSE '' END AS display_name,
       CASE WHEN coalesce(language_code, '') = '' THEN 'en' ELSE language_code END AS language,
       CAST(timezone('UTC', created_at) AS DATE) AS joined, games_played,
       CAST(balance / 100 AS DECIMAL(20, 2)) AS balance_units,
       CAST(total_wagered / 100 AS DECIMAL(20, 2)) AS wagered_units,
       id IN (900000003) AS is_owner
FROM players
"""
