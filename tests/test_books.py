"""Ledger posting, rebuilt books and the audit of stored balances."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wagerlens.operators import books
from wagerlens.plans import jobs
from wagerlens.session import run_folder
from wagerlens.sources.store import append_by_id
from wagerlens.sources.tables import SCHEMAS, read_table

CATALOG = "id string, name string"
ROUNDS = "id bigint, user_id bigint, game_id string, bet_amount bigint, payout bigint, created_at timestamp"


def test_posting_adds_missing_rows_once(spark):
    catalog = spark.createDataFrame([("dice", "Dice")], CATALOG)
    rounds = spark.createDataFrame([
        (1, 7, "dice", 100, 0, None), (2, 7, "dice", 50, 90, None), (2, 7, "dice", 50, 90, None),
        (3, 8, "dice", 20000, 5, None), (4, None, "dice", 10, 0, None), (5, 7, "gone", 1, 0, None)], ROUNDS)
    ledger = spark.createDataFrame(
        [(40, 7, "bet", -999, 10000, 9900, 1, None, None, None), (12, 7, "bonus", 5, 0, 77, None, None, None, None)],
        SCHEMAS["wallet_ledger"])
    path = run_folder(spark, "ledger")
    ledger.withColumn("date", F.to_date("created_at")).write.partitionBy("date").parquet(path)
    added = books.post_rounds(spark, path, rounds, catalog).orderBy("user_id", "id").collect()
    assert [(r.user_id, r.game_session_id, r.type, r.balance_before, r.balance_after, r.description) for r in added] == [
        (7, 2, "bet", 9900, 9850, "Bet on Dice"), (7, 2, "win", 9850, 9940, "Win on Dice"), (7, 5, "bet", 9940, 9939, None),
        (8, 3, "bet", 10000, -10000, "Bet on Dice"), (8, 3, "win", -10000, -9995, "Win on Dice")]
    assert len({r.id for r in added} | {12, 40}) == len(added) + 2
    assert books.post_rounds(spark, path, rounds, catalog).count() == 0
    assert spark.read.parquet(path).count() == len(added) + 2


def test_posting_to_a_new_ledger(spark):
    path = run_folder(spark, "ledger")
    rounds = spark.createDataFrame([(-3, 7, "dice", 100, 0, None)], ROUNDS)
    added = books.post_rounds(spark, path, rounds, spark.createDataFrame([], CATALOG)).collect()
    assert [(r.balance_before, r.balance_after) for r in added] == [(10000, 9900)]


def test_a_replayed_batch_is_read_once(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(i):
        reads.add(1)
        return i

    rounds = spark.range(50).select(
        counted("id").alias("id"), F.lit(7).cast("bigint").alias("user_id"), F.lit("dice").alias("game_id"),
        F.lit(5).cast("bigint").alias("bet_amount"), F.lit(0).cast("bigint").alias("payout"),
        F.timestamp_seconds(F.col("id") * 40_000).alias("created_at"))
    catalog, ledger, stored = spark.createDataFrame([], CATALOG), run_folder(spark, "ledger"), run_folder(spark, "rounds")
    assert books.post_rounds(spark, ledger, rounds, catalog).count() == append_by_id(spark, stored, rounds) == 50
    for again in (lambda: books.post_rounds(spark, ledger, rounds, catalog).count(), lambda: append_by_id(spark, stored, rounds)):
        before = reads.value
        assert again() == 0 and reads.value == before + 50


@pytest.fixture(scope="module")
def replayed(spark, small):
    return jobs.replay_wallets(spark, small).collect()


def test_rebuilt_books_follow_the_replay(spark, small, replayed):
    folder = run_folder(spark, "books")
    tables = [read_table(spark, small, t) for t in ("bet_requests", "bonus_claims", "players", "game_catalog", "seed_events")]
    ledger = books.rebuild_books(spark, folder, *tables).collect()
    closing = {}
    for r in sorted(replayed, key=lambda r: r.seq):
        if r.balance_after is not None:
            closing[r.user_id] = r.balance_after
    chain = defaultdict(lambda: 10000)
    for r in sorted(ledger, key=lambda r: (r.seq, r.type)):
        assert r.balance_before == chain[r.user_id] and r.balance_after == r.balance_before + r.amount
        chain[r.user_id] = r.balance_after
    assert all(chain[user] == balance for user, balance in closing.items())
    settled = {r.seq: (r.nonce, r.payout) for r in replayed if r.status == "settled"}
    rounds = spark.read.parquet(f"{folder}/rounds").collect()
    assert {r.id: (r.nonce, r.payout) for r in rounds} == settled and len(rounds) == len(settled)
    moved = sum(r.status in ("settled", "granted") for r in replayed)
    assert spark.read.parquet(f"{folder}/rejected").count() == len(replayed) - moved
    assert spark.read.parquet(f"{folder}/daily").agg(F.sum("total_bets")).first()[0] == len(settled)
    states = {r.user_id: r.balance for r in spark.read.parquet(f"{folder}/players").collect()}
    assert len(states) == tables[2].count()
    assert all(balance == closing.get(user, 10000) for user, balance in states.items())


def test_state_audit_finds_every_difference(spark):
    players = spark.createDataFrame(
        [(1, 10050, 100, 150, 1), (2, 10000, 0, 0, 0), (3, None, 0, 0, 0), (4, 9, 0, 0, 0)],
        "id bigint, balance bigint, total_wagered bigint, total_won bigint, games_played int")
    body = '{"user_id": 1, "game_id": "dice", "bet_amount": 100, "client_seed": "a"}'
    requests = spark.createDataFrame([(5, None, 1, body), (6, None, 1, body)],
                                     SCHEMAS["bet_requests"])
    replayed = spark.createDataFrame(
        [(5, 1, "bet", "settled", 1, 150, 10050), (6, 1, "bet", "no_seed", None, None, 10050),
         (7, 4, "bonus", "granted", None, None, 20000)],
        "seq bigint, user_id bigint, kind string, status string, nonce bigint, payout bigint, balance_after bigint")
    found = {r.user_id: tuple(r)[1:] for r in books.wallet_state_audit(players, requests, replayed).collect()}
    assert found == {1: (10050, 0, 0, 0, 0, False), 2: (10000, 0, 0, 0, 0, False),
                     3: (10000, None, 0, 0, 0, True), 4: (20000, -19991, 0, 0, 0, True)}
