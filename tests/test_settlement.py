"""Settling the request log: consistency with the independent Python rules,
with the round replay, and the nonce law."""

from collections import defaultdict

from pyspark.sql import functions as F

from wagerlens.functions import rules
from wagerlens.operators import reports, settlement
from wagerlens.operators.requests import parse_bet_requests
from wagerlens.plans import jobs
from wagerlens.sources.tables import read_table

STATUSES = {"malformed", "missing_params", "user_not_found", "banned", "game_not_found", "bet_out_of_range",
            "no_seed", "error", "settled"}


def _log(spark, folder):
    t = {n: read_table(spark, folder, n) for n in
         ("bet_requests", "players", "game_catalog", "seed_events", "game_rounds")}
    return settlement.settle_bet_log(t["bet_requests"], t["players"], t["game_catalog"], t["seed_events"],
                                     t["game_rounds"]), t


def test_bet_log_statuses_and_payouts(spark, medium):
    log, t = _log(spark, medium)
    log = log.cache()
    assert log.count() == t["bet_requests"].count()
    assert {r.status for r in log.select("status").distinct().collect()} <= STATUSES
    parsed = {r.seq: r for r in parse_bet_requests(t["bet_requests"]).collect()}
    settled = log.filter(F.col("status") == "settled").collect()
    assert settled
    for r in settled:
        q = parsed[r.seq]
        out = rules.settle(r.game_id, r.server_seed, q.client_seed, r.nonce, r.bet_amount, target=q.target,
                           condition=q.condition, choice=q.choice, risk=q.risk, mines_count=q.mines,
                           clicks=q.clicks, plinko_rows=16, grid_size=5)
        assert (out[0], out[2]) == (r.is_win, r.payout), r
    unsettled = log.filter(F.col("status") != "settled")
    assert unsettled.filter(F.col("nonce").isNotNull() | F.col("payout").isNotNull()).count() == 0


def test_nonces_are_consecutive_and_the_same_in_every_job(spark, medium):
    first = {r.user_id: r.next_nonce for r in jobs.next_nonces(spark, medium).collect()}
    given = {r.seq: (r.user_id, r.nonce) for r in jobs.assign_nonces(spark, medium).collect()}
    per_user = defaultdict(list)
    for seq in sorted(given):
        per_user[given[seq][0]].append(given[seq][1])
    for user, nonces in per_user.items():
        assert nonces == list(range(first[user], first[user] + len(nonces)))
    rounds = jobs.settle_rounds(spark, medium).collect()
    assert {r.seq: (r.user_id, r.nonce) for r in rounds if r.status == "settled"} == given
    assert [r.nonce for r in rounds if r.status == "error"] == [None] * (len(rounds) - len(given)) != []
    log = jobs.settle_bet_log(spark, medium).collect()
    assert {r.seq: (r.user_id, r.nonce) for r in log if r.status == "settled"} == given


def test_house_daily_take_sums_settled_rows(spark, small):
    log, _ = _log(spark, small)
    daily = reports.daily_from_settled(log)
    s = log.filter(F.col("status") == "settled").agg(
        F.count(F.lit(1)).alias("n"), F.sum("bet_amount").alias("w"), F.sum("payout").alias("p")).first()
    d = daily.agg(F.sum("total_bets").alias("n"), F.sum("total_wagered").alias("w"),
                  F.sum("total_payout").alias("p"), F.sum(F.col("house_profit") + F.col("total_payout")
                                                          - F.col("total_wagered")).alias("z")).first()
    assert (d.n, d.w, d.p, d.z) == (s.n, s.w, s.p, 0)


def test_cashouts_pay_only_when_reached(spark, medium):
    out = settlement.settle_cashouts(read_table(spark, medium, "cashouts"), read_table(spark, medium, "game_rounds"))
    bad = out.filter((F.col("won") & (F.col("cashout") > F.col("crash_point")))
                     | (~F.col("won") & (F.col("payout") != 0)))
    assert out.count() > 0 and bad.count() == 0
