"""The service's books: posting rounds to the ledger, rebuilding all tables from
the raw logs, and comparing stored player balances with the rebuilt ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.functions.ordered import running_sum
from wagerlens.functions.sizing import broadcast_if_small
from wagerlens.operators.ledger import OPENING_BALANCE, round_ledger_rows
from wagerlens.operators.reports import daily_stats
from wagerlens.operators.requests import parse_bet_requests
from wagerlens.operators.settlement import settle_rounds, settled_round_rows
from wagerlens.operators.wallets import DAILY_BONUS, replay_wallets_fast, wallet_events
from wagerlens.session import run_folder
from wagerlens.sources.store import read_store
from wagerlens.sources.tables import SCHEMAS

POSTED_COLUMNS = ["id", "game_session_id", "type", "user_id", "amount", "balance_before", "balance_after",
                  "description", "created_at"]
BOOKED_COLUMNS = ["seq", "type", "user_id", "amount", "balance_before", "balance_after", "description", "created_at"]


def owed_rows(ledger: DataFrame, rounds: DataFrame, catalog: DataFrame) -> DataFrame:
    """Bet and win rows that ``rounds`` owe and ``ledger`` lacks.

    A row is there already if the ledger has its round and type, whatever the
    amount.  Rounds without a player are not posted.
    """
    stored = ledger.filter(F.col("game_session_id").isNotNull()).select("game_session_id", "type").distinct()
    return (round_ledger_rows(rounds.filter(F.col("user_id").isNotNull()), catalog)
            .join(stored, ["game_session_id", "type"], "left_anti"))


def rows_to_post(ledger: DataFrame, rounds: DataFrame, owed: DataFrame) -> DataFrame:
    """The :func:`owed_rows` of ``rounds`` with ids and running balances.

    A player's new rows follow the stored ones by round id, bet before win, and
    start from the balance after the stored row of the largest id.
    """
    owed = owed.withColumn("__order", F.col("game_session_id") * 2 + F.col("seq_in_round"))
    closing = (ledger.filter(F.col("user_id").isNotNull()).groupBy("user_id")
               .agg((F.max_by("balance_after", "id") - OPENING_BALANCE).alias("__through")))
    after = F.col("__through") + OPENING_BALANCE
    last = ledger.agg(F.max("id")).first()[0] or 0
    lowest = rounds.agg(F.min("id")).first()[0] or 0
    return (running_sum(owed, "user_id", "__order", "amount", "__through", base=closing)
            .withColumn("id", F.col("__order") + F.lit(last + 1 - 2 * lowest))
            .withColumn("balance_before", after - F.col("amount")).withColumn("balance_after", after)
            .select(*POSTED_COLUMNS))


def post_rounds(spark: SparkSession, ledger_path: str, rounds: DataFrame, catalog: DataFrame) -> DataFrame:
    """Append the rows that the ledger stored at ``ledger_path`` lacks; return them.

    Posting the same rounds again adds nothing.  The rows owed are stored before
    their balances are summed, which takes them twice; if there are none, neither
    balances nor ids are looked up."""
    schema = SCHEMAS["wallet_ledger"]
    ledger = read_store(spark, ledger_path, schema)
    if ledger is None:
        ledger = spark.createDataFrame([], schema)
    folder = run_folder(spark, "posted-rows")
    owed = owed_rows(ledger, rounds, catalog)
    owed.write.parquet(f"{folder}/owed")
    owed = spark.read.schema(owed.schema).parquet(f"{folder}/owed")
    if owed.isEmpty():
        return spark.createDataFrame([], schema).select(*POSTED_COLUMNS)
    rows_to_post(ledger, rounds, owed).write.parquet(f"{folder}/posted")
    added = spark.read.parquet(f"{folder}/posted")
    (added.withColumn("metadata", F.lit(None).cast("string")).withColumn("date", F.to_date("created_at"))
     .write.mode("append").partitionBy("date").parquet(ledger_path))
    return added


def movements(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ledger rows of replayed events ``(seq, ts, user_id, status, game_id,
    bet_amount, payout, balance_after)``: a bet row per settled bet, a win row
    if it paid, and a row per granted bonus."""
    names = broadcast_if_small(catalog.select(F.col("id").alias("game_id"), F.col("name").alias("__name")))
    bet, payout, end = F.col("bet_amount"), F.col("payout"), F.col("balance_after")

    def leg(kind: str, amount: F.Column, after: F.Column, text: F.Column) -> F.Column:
        return F.struct(F.lit(kind).alias("type"), amount.cast("bigint").alias("amount"),
                        (after - amount).alias("balance_before"), after.alias("balance_after"),
                        text.alias("description"))

    settled, granted = F.col("status") == "settled", F.col("status") == "granted"
    legs = F.array(
        F.when(settled, leg("bet", -bet, end - payout, F.concat(F.lit("Bet on "), F.col("__name")))),
        F.when(settled & (payout > 0), leg("win", payout, end, F.concat(F.lit("Win on "), F.col("__name")))),
        F.when(granted, leg("bonus", F.lit(DAILY_BONUS), end, F.lit("Daily login bonus"))))
    return (events.filter(settled | granted).join(names, "game_id", "left")
            .select("seq", "user_id", F.col("ts").alias("created_at"),
                    F.explode(F.filter(legs, lambda x: x.isNotNull())).alias("__leg"))
            .select("seq", "user_id", "created_at", "__leg.*").select(*BOOKED_COLUMNS))


def player_states(players: DataFrame, events: DataFrame) -> DataFrame:
    """``user_id, balance, total_wagered, total_won, games_played`` of every
    player after all replayed ``events (seq, user_id, status, bet_amount,
    payout, balance_after)``."""
    settled = F.col("status") == "settled"
    states = events.groupBy("user_id").agg(
        F.max_by("balance_after", "seq").alias("balance"),
        F.sum(F.when(settled, F.col("bet_amount"))).alias("total_wagered"),
        F.sum(F.when(settled, F.col("payout"))).alias("total_won"), F.count_if(settled).alias("games_played"))
    return (players.select(F.col("id").alias("user_id")).join(states, "user_id", "left")
            .select("user_id", F.coalesce("balance", F.lit(OPENING_BALANCE)).cast("bigint").alias("balance"),
                    *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("total_wagered", "total_won", "games_played"))))


def rebuild_books(spark: SparkSession, folder: str, requests: DataFrame, claims: DataFrame, players: DataFrame,
                  catalog: DataFrame, seed_events: DataFrame, levels: int | None = None) -> DataFrame:
    """Replay the raw logs and write the books they imply to ``folder``; return the ledger.

    Written are ``rounds``, ``ledger``, ``players`` (balances and counters),
    ``daily`` (totals of the settled rounds) and ``rejected`` (events that
    changed nothing, with their status), next to the replay's own ``prepared``
    and ``events``.
    """
    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    times = requests.select("seq", "ts").unionByName(claims.select("seq", "ts")).dropDuplicates(["seq"])
    prepared = kept(wallet_events(requests, claims, players, catalog, seed_events, levels), "prepared")
    replayed = replay_wallets_fast(prepared).join(prepared.select("seq", "game_id", "bet_amount"), "seq")
    events = kept(replayed.join(times, "seq"), "events")
    bets = prepared.join(events.filter(F.col("status") == "settled").select("seq", "nonce", "ts"), "seq")
    rounds = kept(settled_round_rows(settle_rounds(bets, catalog)), "rounds")
    kept(player_states(players, events), "players")
    kept(daily_stats(rounds), "daily")
    kept(events.filter(~F.col("status").isin("settled", "granted")), "rejected")
    return kept(movements(events, catalog), "ledger")


def wallet_state_audit(players: DataFrame, requests: DataFrame, replayed: DataFrame) -> DataFrame:
    """Stored balance and counters of every player minus those replayed from the logs.

    ``replayed`` has the rows of the wallet replay over ``requests``.  A null
    stored value gives a null difference and counts as diverged.
    """
    stakes = parse_bet_requests(requests).select("seq", "bet_amount")
    states = player_states(players, replayed.join(stakes, "seq", "left"))
    pairs = {"balance_diff": "balance", "wagered_diff": "total_wagered", "won_diff": "total_won",
             "played_diff": "games_played"}
    stored = players.select(F.col("id").alias("user_id"), *(F.col(c).alias(f"__{c}") for c in pairs.values()))
    same = F.lit(True)
    for name in pairs:
        same = same & (F.col(name) == 0)
    return (states.join(stored, "user_id")
            .select("user_id", F.col("balance").alias("replayed_balance"),
                    *((F.col(f"__{c}").cast("bigint") - F.col(c)).alias(name) for name, c in pairs.items()))
            .withColumn("diverged", ~F.coalesce(same, F.lit(False))))
