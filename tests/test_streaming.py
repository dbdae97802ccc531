"""Streaming jobs equal their batch versions, across restarts and replays."""

from pyspark.sql import functions as F

from tests.conftest import rows
from wagerlens.operators import players, reports, wallets
from wagerlens.operators.requests import ADMITTED_COLUMNS, admit_bets, parse_bet_requests
from wagerlens.streaming import streams
from wagerlens.sources.tables import read_table


def _write_part(df, folder, table, part):
    df.write.mode("overwrite").parquet(f"{folder}/{table}.parquet/part={part}")


def test_daily_stats_stream_restarts_and_counts_repeats_once(spark, medium, tmp_path):
    rounds = read_table(spark, medium, "game_rounds")
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    early = F.col("id") <= 2000
    _write_part(rounds.filter(early), src, "game_rounds", 1)
    streams._run(streams.daily_stats_stream(streams.read_stream(spark, src, "game_rounds"), out, cp))
    # The second part repeats some rows of the first, and brings rows far behind the watermark.
    _write_part(rounds.filter(~early).unionByName(rounds.filter(F.col("id") <= 50)), src, "game_rounds", 2)
    streams._run(streams.daily_stats_stream(streams.read_stream(spark, src, "game_rounds"), out, cp))
    streams._run(streams.daily_stats_stream(streams.read_stream(spark, src, "game_rounds"), out, cp))
    got = spark.read.parquet(f"{out}/days").select(*reports.DAILY_COLUMNS)
    assert rows(got) == rows(reports.daily_stats(rounds))


def test_daily_bonus_stream_never_repeats_a_grant(spark, medium, tmp_path):
    claims = read_table(spark, medium, "bonus_claims")
    known = read_table(spark, medium, "players")
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    cut = F.to_timestamp(F.lit("2026-03-20 12:00:00"))
    held = (F.col("ts") >= cut - F.expr("INTERVAL 30 HOURS")) & (F.col("ts") < cut) & (F.col("seq") % 2 == 0)
    _write_part(claims.filter((F.col("ts") < cut) & ~held), src, "bonus_claims", 1)
    streams._run(streams.daily_bonus_stream(streams.read_stream(spark, src, "bonus_claims"), known, out, cp))
    # The second delivery holds claims up to 30 hours late and repeats earlier ones.
    _write_part(claims.filter((F.col("ts") >= cut) | held | (F.col("seq") % 7 == 0)), src, "bonus_claims", 2)
    streams._run(streams.daily_bonus_stream(streams.read_stream(spark, src, "bonus_claims"), known, out, cp))
    got = spark.read.parquet(f"{out}/grants")
    assert got.groupBy("user_id", "day").count().filter(F.col("count") > 1).count() == 0
    expect = (players.grant_daily_bonus(claims, known).filter(F.col("status") == "granted")
              .select("user_id", "day", F.col("granted_amount").alias("amount")))
    assert rows(got.select("user_id", "day", "amount")) == rows(expect)


def test_bet_request_stream_quarantines_malformed(spark, small, tmp_path):
    req = read_table(spark, small, "bet_requests")
    p, g = read_table(spark, small, "players"), read_table(spark, small, "game_catalog")
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    _write_part(req.filter(F.col("seq") < 300), src, "bet_requests", 1)
    streams._run(streams.bet_requests_stream(streams.read_stream(spark, src, "bet_requests"), p, g, out, cp))
    _write_part(req.filter(F.col("seq") >= 300), src, "bet_requests", 2)
    streams._run(streams.bet_requests_stream(streams.read_stream(spark, src, "bet_requests"), p, g, out, cp))
    got = spark.read.parquet(f"{out}/admitted").select(*ADMITTED_COLUMNS)
    expect = admit_bets(parse_bet_requests(req), p, g, check_funds=False).select(*ADMITTED_COLUMNS)
    assert rows(got) == rows(expect)
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.count() == expect.filter(F.col("status") == "malformed").count()
    assert set(req.columns) <= set(quarantined.columns)


def test_wallets_stay_current_over_batches_and_restarts(spark, small, tmp_path):
    t = {n: read_table(spark, small, n) for n in
         ("bet_requests", "bonus_claims", "players", "game_catalog", "seed_events")}
    events = wallets.wallet_events(t["bet_requests"], t["bonus_claims"], t["players"], t["game_catalog"],
                                   t["seed_events"]).cache()
    src, out, cp = str(tmp_path / "events"), str(tmp_path / "out"), str(tmp_path / "cp")
    cuts = [-1, *events.agg(F.percentile_approx("seq", [0.3, 0.6])).first()[0], 2**62]
    for part, (low, high) in enumerate(zip(cuts, cuts[1:])):
        own = events.filter((F.col("seq") > low) & (F.col("seq") <= high))
        if part == 1:
            # One event of the first part comes again: it is late.
            own = own.unionByName(events.filter((F.col("seq") <= low) & F.col("known")).orderBy(F.col("seq").desc()).limit(1))
        own.repartition(3, F.rand(1)).write.parquet(f"{src}/part={part}")
        stream = spark.readStream.schema(streams.WALLET_EVENT_DDL).parquet(src)
        streams._run(streams.wallets_stream(stream, out, cp))
    # Without its own progress log the stream starts anew and finds the first batches applied.
    streams._run(streams.wallets_stream(spark.readStream.schema(streams.WALLET_EVENT_DDL).parquet(src), out, str(tmp_path / "lost")))
    expect = wallets.fold_wallets(events, final_state=True).drop("last_seq")
    assert rows(streams.current_wallets(spark, out)) == rows(expect)
    statuses = spark.read.parquet(f"{out}/statuses").drop("batch")
    assert statuses.filter("status = 'late'").count() == 1
    assert rows(statuses.filter("status <> 'late'")) == rows(wallets.fold_wallets(events))
