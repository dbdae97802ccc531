"""The ordered wallet fold: transitions, settlement against the Python rules,
and agreement with the settlement path when funds never run out."""

from collections import defaultdict

from pyspark.sql import functions as F

from wagerlens.functions import rules
from wagerlens.operators import settlement, wallets
from wagerlens.operators.requests import parse_bet_requests
from wagerlens.sources.tables import read_table


def _tables(spark, folder):
    return {n: read_table(spark, folder, n) for n in
            ("bet_requests", "bonus_claims", "players", "game_catalog", "seed_events", "game_rounds")}


def test_every_transition_is_consistent(spark, odd):
    t = _tables(spark, odd)
    events = wallets.wallet_events(t["bet_requests"], t["bonus_claims"], t["players"], t["game_catalog"],
                                   t["seed_events"])
    out = wallets.fold_wallets(events).join(events.select("seq", "bet_amount", "server_seed", "client_seed",
                                                          "game_id"), "seq")
    known = {r.id for r in t["players"].select("id").collect()}
    parsed = {r.seq: r for r in parse_bet_requests(t["bet_requests"]).collect()}
    per_user = defaultdict(list)
    for r in out.collect():
        per_user[r.user_id].append(r)
    assert per_user
    for user, evs in per_user.items():
        balance, nonce = wallets.OPENING_BALANCE, 0
        for e in sorted(evs, key=lambda x: x.seq):
            if user not in known:
                assert e.balance_after is None
                continue
            if e.status == "granted":
                balance += wallets.DAILY_BONUS
            elif e.status == "settled":
                nonce += 1
                assert e.nonce == nonce and balance >= e.bet_amount
                q = parsed[e.seq]
                expect = rules.settle(e.game_id, e.server_seed, q.client_seed, nonce, e.bet_amount,
                                      target=q.target, condition=q.condition, choice=q.choice, risk=q.risk,
                                      mines_count=q.mines, clicks=q.clicks)
                assert e.payout == expect[2]
                balance += e.payout - e.bet_amount
            elif e.status == "insufficient_balance":
                assert balance < e.bet_amount
            assert e.balance_after == balance, (user, e)


def test_matches_settlement_path_when_funds_never_run_out(spark, small):
    t = _tables(spark, small)
    no_rounds = t["game_rounds"].limit(0)
    log = {r.seq: r for r in settlement.settle_bet_log(t["bet_requests"], t["players"], t["game_catalog"],
                                                      t["seed_events"], no_rounds).collect()}
    events = wallets.wallet_events(t["bet_requests"], t["bonus_claims"], t["players"], t["game_catalog"],
                                   t["seed_events"])
    folded = {r.seq: r for r in wallets.fold_wallets(events, opening=10**15).filter(F.col("kind") == "bet").collect()}
    assert set(folded) == set(log)
    for seq, f in folded.items():
        assert f.status == log[seq].status
        if f.status == "settled" and f.nonce == log[seq].nonce:
            assert f.payout == log[seq].payout


def test_final_state_agrees_with_statuses(spark, small):
    t = _tables(spark, small)
    events = wallets.wallet_events(t["bet_requests"], t["bonus_claims"], t["players"], t["game_catalog"],
                                   t["seed_events"]).cache()
    statuses = wallets.fold_wallets(events)
    state = {r.user_id: r for r in wallets.fold_wallets(events, final_state=True).collect()}
    last = {r.user_id: r.b for r in statuses.filter(F.col("balance_after").isNotNull())
            .groupBy("user_id").agg(F.max_by("balance_after", "seq").alias("b")).collect()}
    assert {u: s.balance for u, s in state.items()} == last


def test_fast_path_equals_sequential_fold(spark, medium, odd):
    for folder in (medium, odd):
        t = _tables(spark, folder)
        events = wallets.wallet_events(t["bet_requests"], t["bonus_claims"], t["players"], t["game_catalog"],
                                       t["seed_events"]).cache()
        sequential = {r.seq: tuple(r) for r in wallets.fold_wallets(events).collect()}
        fast = {r.seq: tuple(r) for r in wallets.replay_wallets_fast(events).collect()}
        assert fast == sequential
        assert any(r[3] == "insufficient_balance" for r in fast.values())


def test_bonus_days_and_unknown_players(spark, small):
    """Made-up claims: late ones count for their own day; unknown players have no balance."""
    t = _tables(spark, small)
    player = t["players"].filter(~F.col("is_banned")).first().id
    claims = spark.createDataFrame(
        [(1, "2026-04-03 10:00:00", player), (2, "2026-04-01 10:00:00", player), (3, "2026-04-01 09:00:00", player),
         (4, "2026-04-03 11:00:00", player), (5, "2026-04-03 11:00:00", -5)],
        "seq bigint, ts string, user_id bigint").withColumn("ts", F.col("ts").cast("timestamp"))
    requests = spark.createDataFrame([(6, None, -5, "{}"), (7, None, player, "junk")],
                                     "seq bigint, ts timestamp, user_id bigint, body string")
    events = wallets.wallet_events(requests, claims, t["players"], t["game_catalog"], t["seed_events"])
    expected = {1: ("granted", 20000), 2: ("granted", 30000), 3: ("already_claimed", 30000),
                4: ("already_claimed", 30000), 5: ("user_not_found", None), 6: ("missing_params", None),
                7: ("malformed", 30000)}
    for out in (wallets.fold_wallets(events), wallets.replay_wallets_fast(events)):
        assert {r.seq: (r.status, r.balance_after) for r in out.collect()} == expected
