"""Further reports against direct computation over the collected tables."""

import hashlib
import json
import math
from collections import defaultdict

from pyspark.sql import functions as F

from wagerlens.operators import insights
from wagerlens.sources.tables import read_table


def test_plinko_expectation_sums_to_one(spark, medium):
    got = insights.plinko_landing(read_table(spark, medium, "game_rounds")).collect()
    assert got
    by_board = defaultdict(float)
    for r in got:
        limit = {"low": 14, "medium": 16, "high": 21}[r.risk]
        k = r.position
        fair = math.comb(r.rows, k) / 2 ** r.rows if k < limit else \
            1 - sum(math.comb(r.rows, j) / 2 ** r.rows for j in range(limit))
        assert abs(r.expected_share - fair) < 1e-12
        by_board[(r.risk, r.rows)] += r.share
    assert all(abs(v - 1) < 1e-9 for v in by_board.values())


def test_seed_reuse_matches_direct_count(spark, odd):
    rounds = read_table(spark, odd, "game_rounds")
    commits = {}
    registrations = read_table(spark, odd, "seed_commits").collect()
    for r in sorted(registrations, key=lambda c: (c.created_at is None, c.created_at)):
        commits.setdefault(r.seed_hash, r)
    distinct = {r.id: r for r in rounds.collect()}
    users_per_seed = defaultdict(set)
    for r in distinct.values():
        if r.server_seed is not None and r.user_id is not None:
            users_per_seed[r.server_seed].add(r.user_id)
    expect = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in distinct.values():
        if r.user_id is None or r.created_at is None:
            continue
        c = commits.get(hashlib.sha256(r.server_seed.encode()).hexdigest()) if r.server_seed else None
        shared = len(users_per_seed.get(r.server_seed, ())) > 1
        after = c is not None and c.revealed_at is not None and not (
            r.created_at is not None and c.revealed_at > r.created_at)
        row = expect[(r.user_id, None if r.created_at is None else r.created_at.date())]
        row[0] += 1
        row[1] += shared
        row[2] += after
        row[3] += c is None
        row[4] += r.bet_amount if (shared or after or c is None) else 0
    got = {(r.user_id, r.date): [r.rounds, r.shared_seed, r.after_reveal, r.unregistered, r.stake_at_risk]
           for r in insights.seed_reuse_report(rounds, read_table(spark, odd, "seed_commits")).collect()}
    assert got == dict(expect)


def test_cashout_rtp_totals(spark, medium):
    rounds = read_table(spark, medium, "game_rounds")
    got = insights.cashout_rtp(rounds, read_table(spark, medium, "cashouts"))
    crash = {r.id: r for r in rounds.filter(F.col("game_id") == "crash").collect()}
    pays = 0
    for c in {(r.round_id, r.cashout) for r in read_table(spark, medium, "cashouts").collect()}:
        r = crash.get(c[0])
        if r is not None:
            point = json.loads(r.result)["crashPoint"]
            pays += math.floor(r.bet_amount * (c[1] if c[1] <= point else 0.0))
    total = got.agg(F.sum("paid"), F.sum("crash_rounds")).first()
    assert (total[0], total[1]) == (pays, len(crash))


def test_approximate_active_users_within_bounds(spark, medium):
    from wagerlens.operators import reports
    rounds = read_table(spark, medium, "game_rounds")
    exact = {r.date: r.active_users for r in reports.daily_users(read_table(spark, medium, "players"), rounds)
             .filter(F.col("active_users") > 0).collect()}
    approx = {r.date: r.active_users for r in reports.approx_daily_active_users(rounds).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert approx[day] == n if n < 100 else abs(approx[day] - n) <= 0.05 * n
