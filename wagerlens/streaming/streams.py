"""Streaming jobs over append-only table folders.

Each job reads its input table as a file stream, keeps a checkpoint so a
restart resumes where it stopped, and writes idempotently: a micro-batch that
is replayed after a failure rewrites the same output instead of adding to it.
``*_job(spark, folder)`` functions run the stream to completion over what is
available (``availableNow``) into a new folder under the checkpoint root and
return the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.operators import logins, reports, wallets
from wagerlens.operators.requests import ADMITTED_COLUMNS, admit_bets, parse_bet_requests
from wagerlens.session import ensure_utc, run_folder, ship_library
from wagerlens.sources.sinks import VersionedTable, read_versioned
from wagerlens.sources.store import read_store
from wagerlens.sources.tables import read_table

DAY_WATERMARK = "1 day"


def read_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """``<folder>/<table>.parquet`` (a file or a folder of files) as a stream."""
    ensure_utc(spark)
    schema = read_table(spark, folder, table).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = f"{folder.rstrip('/')}/{table}.parquet"
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    if hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hp).isFile():
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)
    return reader.parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


# Daily stats ------------------------------------------------------------------

def daily_stats_stream(rounds: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Keep the per-day totals current as rounds arrive.

    Each micro-batch drops ids already stored (repeats count once across
    batches and restarts), appends the new rounds to an id store partitioned by
    day and batch, and rewrites only the day rows it touched, recomputed from
    those days of the store.  A stored copy of a round has the same day, so
    both the duplicate check and the recompute read only the touched days
    (bounded by the calendar), never the whole store.  Rows behind the one-day
    watermark are not lost: their day is recomputed the same way, which is the
    batch repair of late days.  A replayed micro-batch rewrites its own
    ``(date, batch)`` partitions, so it adds nothing.
    """
    spark = rounds.sparkSession
    store_path = f"{out}/rounds"
    days_path = f"{out}/days"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        fresh = (batch.filter(F.col("created_at").isNotNull())
                 .select("id", "created_at", "is_win", "bet_amount", "payout").dropDuplicates(["id"])
                 .withColumn("date", F.to_date("created_at")).persist())
        touched = [r[0] for r in fresh.select("date").distinct().collect()]
        stored = read_store(spark, store_path)
        if stored is not None and touched:
            earlier = stored.filter(F.col("date").isin(touched) & (F.col("batch") != F.lit(batch_id)))
            fresh = fresh.join(earlier.select("id", "date"), ["id", "date"], "left_anti")
        (fresh.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("date", "batch").parquet(store_path))
        if touched:
            days = spark.read.parquet(store_path).filter(F.col("date").isin(touched))
            (reports.day_totals(days, "date").select(*reports.DAILY_COLUMNS).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(days_path))
        fresh.unpersist()

    stream = rounds.withWatermark("created_at", DAY_WATERMARK)
    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def stream_daily_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream-daily-stats")
    _run(daily_stats_stream(read_stream(spark, folder, "game_rounds"), f"{root}/out", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out/days").select(*reports.DAILY_COLUMNS)


# Daily bonus --------------------------------------------------------------------

GRANT_DDL = ("user_id bigint, amount bigint, type string, created_at timestamp, description string, day date, "
             "batch bigint")


def daily_bonus_stream(claims: DataFrame, players: DataFrame, out: str, checkpoint: str, once: bool = True):
    """One grant per known player and UTC day, never emitted twice.

    A stream-static semi join keeps known players.  A claim counts however late
    it arrives, since repeats are found in the stored grants of its day.  Each micro-batch writes its grants to its own folder, so a replayed
    batch overwrites instead of duplicating; a grant already written by an
    earlier batch is skipped.
    """
    spark = claims.sparkSession
    known = players.select(F.col("id").alias("user_id")).distinct()
    grants = (claims.join(known, "user_id", "left_semi")
              .withColumn("day", F.to_date("ts")))

    def emit(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("user_id", "day", "ts").dropDuplicates(["user_id", "day"]).persist()
        days = [r[0] for r in rows.select("day").distinct().collect()]
        earlier = read_store(spark, f"{out}/grants", GRANT_DDL)
        if earlier is not None and days:
            earlier = earlier.filter(F.col("day").isin(days) & (F.col("batch") != F.lit(batch_id)))
            rows = rows.join(earlier.select("user_id", "day"), ["user_id", "day"], "left_anti")
        (rows.select("user_id", "day", F.lit(wallets.DAILY_BONUS).cast("bigint").alias("amount"),
                     F.lit("bonus").alias("type"), F.col("ts").alias("created_at"),
                     F.lit("Daily login bonus").alias("description"), F.lit(batch_id).alias("batch"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch").parquet(f"{out}/grants"))
        rows.unpersist()

    writer = grants.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def stream_daily_bonus_job(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream-daily-bonus")
    _run(daily_bonus_stream(read_stream(spark, folder, "bonus_claims"), read_table(spark, folder, "players"),
                            f"{root}/out", f"{root}/checkpoint"))
    return spark.read.schema(GRANT_DDL).parquet(f"{root}/out/grants").select("user_id", "day", "amount")


# Bet requests -------------------------------------------------------------------

def bet_requests_stream(requests: DataFrame, players: DataFrame, catalog: DataFrame, out: str,
                        checkpoint: str, once: bool = True):
    """Parse and admit requests as they arrive against player and catalog
    snapshots; malformed bodies go, as received, to a quarantine table."""
    def admit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(["seq"]).persist()
        admitted = admit_bets(parse_bet_requests(batch), players, catalog, check_funds=False)
        admitted.select(*ADMITTED_COLUMNS).write.mode("overwrite").parquet(_batch_path(f"{out}/admitted", batch_id))
        bad = admitted.filter(F.col("status") == "malformed").select("seq")
        (batch.join(bad, "seq", "left_semi").write.mode("overwrite")
         .parquet(_batch_path(f"{out}/quarantine", batch_id)))
        batch.unpersist()

    writer = requests.writeStream.foreachBatch(admit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def stream_bet_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream-bet-requests")
    _run(bet_requests_stream(read_stream(spark, folder, "bet_requests"), read_table(spark, folder, "players"),
                             read_table(spark, folder, "game_catalog"), f"{root}/out", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out/admitted").select(*ADMITTED_COLUMNS).dropDuplicates(["seq"])


# Login audit --------------------------------------------------------------------

def login_audit_stream(login_log: DataFrame, token: str, out: str, checkpoint: str, once: bool = True):
    """Classify logins as they arrive.  The signing secret stays inside the
    signing function's closure: it is not part of the plan or the logs."""
    audited = logins.audit_logins(login_log, token)
    writer = (audited.writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def stream_login_audit_job(spark: SparkSession, folder: str, token: str | None = None) -> DataFrame:
    from wagerlens.plans.jobs import DEFAULT_LOGIN_TOKEN
    root = run_folder(spark, "stream-login-audit")
    _run(login_audit_stream(read_stream(spark, folder, "login_log"), token or DEFAULT_LOGIN_TOKEN,
                            f"{root}/out", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out").select("seq", "status", "user_id")


# Wallets ------------------------------------------------------------------------

WALLET_STATE = ("user_id bigint, balance bigint, last_nonce bigint, total_wagered bigint, total_won bigint, "
                "games_played bigint, last_bonus_day date, last_seq bigint, bonus_days array<date>")
WALLET_COLUMNS = ["user_id", "balance", "last_nonce", "total_wagered", "total_won", "games_played", "last_bonus_day"]


def continue_wallets(events: DataFrame, state: DataFrame) -> DataFrame:
    """Events with their player's balance and nonce from ``state``.

    An event at or below the player's last processed seq gets the status
    ``late``.  Of the other claims of a day only the first counts, and none if
    the day was granted before."""
    before = state.select("user_id", F.col("balance").alias("start_balance"), F.col("last_nonce").alias("start_nonce"),
                          F.col("last_seq").alias("__last_seq"), F.col("bonus_days").alias("__days"))
    x = events.dropDuplicates(["seq"]).join(before, "user_id", "left")
    late = F.coalesce(F.col("known") & (F.col("seq") <= F.col("__last_seq")), F.lit(False))
    open_claim = ((F.col("kind") == "bonus") & (F.col("static_status") == "ok") & ~late
                  & ~F.coalesce(F.array_contains("__days", F.col("day")), F.lit(False)))
    x = x.withColumns({"__late": late, "__open": open_claim})
    first = x.filter("__open").groupBy("user_id", "day").agg(F.min("seq").alias("seq")).select("seq", F.lit(True).alias("__first"))
    repeated = (F.col("kind") == "bonus") & (F.col("static_status") == "ok") & F.col("__first").isNull()
    status = F.when(F.col("__late"), "late").when(repeated, "already_claimed").otherwise(F.col("static_status"))
    return x.join(first, "seq", "left").withColumn("static_status", status).drop("__last_seq", "__days", "__late", "__open", "__first")


def wallet_changes(statuses: DataFrame, events: DataFrame) -> DataFrame:
    """What a batch's statuses add to each known player's wallet."""
    settled, granted = F.col("status") == "settled", F.col("status") == "granted"
    x = (statuses.filter(F.col("balance_after").isNotNull() & (F.col("status") != "late"))
         .join(events.select("seq", "bet_amount", "day"), "seq", "left"))
    return x.groupBy("user_id").agg(
        F.max_by("balance_after", "seq").alias("balance"),
        F.coalesce(F.max(F.when(settled, F.col("nonce"))), F.lit(0)).alias("last_nonce"),
        F.coalesce(F.sum(F.when(settled, F.col("bet_amount"))), F.lit(0)).alias("total_wagered"),
        F.coalesce(F.sum(F.when(settled, F.col("payout"))), F.lit(0)).alias("total_won"),
        F.count_if(settled).alias("games_played"), F.max(F.when(granted, F.col("day"))).alias("last_bonus_day"),
        F.max("seq").alias("last_seq"), F.collect_set(F.when(granted, F.col("day"))).alias("bonus_days"))


def merge_wallets(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Add a batch's changes onto the wallets; granted days are bounded by the calendar."""
    return state.unionByName(changes).groupBy("user_id").agg(
        F.max_by("balance", "last_seq").alias("balance"), F.max("last_nonce").alias("last_nonce"),
        *[F.sum(c).alias(c) for c in ("total_wagered", "total_won", "games_played")],
        F.max("last_bonus_day").alias("last_bonus_day"), F.max("last_seq").alias("last_seq"),
        F.array_distinct(F.flatten(F.collect_list("bonus_days"))).alias("bonus_days"))


def wallets_stream(events: DataFrame, out: str, checkpoint: str, nonce_mode: str = "add",
                   opening: int = wallets.OPENING_BALANCE, bonus: int = wallets.DAILY_BONUS, once: bool = True):
    """Keep a table of current wallets under ``out`` over a stream of enriched events.

    Each micro-batch goes on from the stored wallets through the wallet replay:
    Spark columns settle what the balance covers, and the rest is folded in seq
    order as a stream of Arrow batches, so no player's events are ever held as
    one group.  An event at or below its player's last processed seq is
    ``late`` and changes nothing.  Statuses are written per batch and the
    wallets as a new version that names its batch, so a batch that is replayed
    after a failure changes nothing either.
    """
    spark = events.sparkSession
    ship_library(spark)
    stored = VersionedTable(spark, f"{out}/wallets")

    def fold(batch: DataFrame, batch_id: int) -> None:
        _, state, applied = stored.current()
        if str(batch_id) in applied:
            return
        state = state if state is not None else spark.createDataFrame([], WALLET_STATE)
        ready = continue_wallets(batch, state).persist()
        late = F.col("static_status") == "late"
        statuses = wallets.replay_wallets_fast(ready.filter(~late), nonce_mode, opening, bonus).unionByName(
            ready.filter(late).select("seq", "user_id", "kind", F.lit("late").alias("status"), F.lit(None).cast("bigint").alias("nonce"),
                                      F.lit(None).cast("bigint").alias("payout"), F.col("start_balance").alias("balance_after")))
        path = _batch_path(f"{out}/statuses", batch_id)
        statuses.write.mode("overwrite").parquet(path)
        changes = wallet_changes(spark.read.schema(wallets.EVENT_SCHEMA).parquet(path), ready)
        stored.apply(str(batch_id), lambda _: merge_wallets(state, changes))
        ready.unpersist()

    writer = events.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def current_wallets(spark: SparkSession, out: str) -> DataFrame:
    """The wallets of every known player with an event, as of the last complete batch."""
    wallets_now = read_versioned(spark, f"{out}/wallets")
    return (wallets_now if wallets_now is not None else spark.createDataFrame([], WALLET_STATE)).select(*WALLET_COLUMNS)


def enrich_wallet_stream(requests: DataFrame, claims: DataFrame, players: DataFrame, catalog: DataFrame,
                         seed_events: DataFrame, out: str, checkpoint: str, once: bool = True):
    """First stage: attach every balance-independent verdict to arriving bets
    and claims (micro-batch joins against the static snapshots), written per
    batch so a replay overwrites."""
    def enrich(batch: DataFrame, batch_id: int) -> None:
        bets = batch.filter(F.col("kind") == "bet").select("seq", "ts", "user_id", "body")
        taps = batch.filter(F.col("kind") == "bonus").select("seq", "ts", "user_id")
        wallets.wallet_events(bets, taps, players, catalog, seed_events).write.mode("overwrite").parquet(
            _batch_path(out, batch_id))

    arriving = (requests.select("seq", "ts", "user_id", "body", F.lit("bet").alias("kind"))
                .unionByName(claims.select("seq", "ts", "user_id", F.lit(None).cast("string").alias("body"),
                                           F.lit("bonus").alias("kind"))))
    writer = arriving.writeStream.foreachBatch(enrich).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


WALLET_EVENT_DDL = ("seq bigint, user_id bigint, kind string, known boolean, static_status string, bet_amount bigint, "
                    "day date, seed_status string, server_seed string, client_seed string, game_id string, "
                    "target double, condition string, choice string, risk string, mines int, "
                    "clicks array<int>, plinko_rows int, grid_size int")


def stream_wallets_job(spark: SparkSession, folder: str, nonce_mode: str = "add") -> DataFrame:
    """Current wallet of every known player after streaming bets and claims.

    All enriched events are folded in one micro-batch: their files are not in
    order of ``seq``, so a limit on files would make earlier events late."""
    root = run_folder(spark, "stream-wallets")
    _run(enrich_wallet_stream(read_stream(spark, folder, "bet_requests"), read_stream(spark, folder, "bonus_claims"),
                              read_table(spark, folder, "players"), read_table(spark, folder, "game_catalog"),
                              read_table(spark, folder, "seed_events"), f"{root}/events", f"{root}/cp-enrich"))
    enriched = spark.readStream.schema(WALLET_EVENT_DDL).parquet(f"{root}/events")
    _run(wallets_stream(enriched, f"{root}/out", f"{root}/cp-fold", nonce_mode))
    return current_wallets(spark, f"{root}/out")
