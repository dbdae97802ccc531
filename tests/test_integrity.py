"""Wins beyond chance, seed rings and changes of return, on made-up rounds and against plain Python."""

import itertools
import json
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wagerlens.functions.documents import parse_round_result
from wagerlens.functions.games import PLINKO_TABLES
from wagerlens.functions.odds import win_chance
from wagerlens.operators.integrity import expected_returns, improbable_wins, rtp_drift, seed_rings
from wagerlens.sources.tables import read_table

ROUND = ("id bigint, user_id bigint, game_id string, bet_amount bigint, result string, payout bigint, is_win boolean, "
         "server_seed string, created_at timestamp")


def chances(spark, cases):
    df = spark.createDataFrame([(i, g, json.dumps(r)) for i, (g, r) in enumerate(cases)], "id int, game_id string, result string")
    df = df.withColumn("r", parse_round_result(F.col("result")))
    return [r.c for r in df.select("id", win_chance(F.col("game_id"), F.col("r")).alias("c")).orderBy("id").collect()]


def safe_by_enumeration(grid, mines, picks):
    """Sum the chances of every way to lay mines that spares the picks."""
    tiles, total = grid * grid, 0.0
    for laid in itertools.product((False, True), repeat=tiles):
        chance, placed = 1.0, 0
        for tile, mined in enumerate(laid):
            p = min(1.0, mines / (tiles - tile)) if placed < mines else 0.0
            chance *= p if mined else 1 - p
            placed += mined
        if not any(laid[p] for p in picks if 0 <= p < tiles):
            total += chance
    return total


def test_mines_chances_equal_enumeration(spark):
    cases = [(g, m, p) for g in (2, 3) for m in (0, 1, 3, 9) for p in ([], [0], [1, 1], [3, 0], [-1, 99], [2, 3, 1])]
    got = chances(spark, [("mines", {"gridSize": g, "mineCount": m, "picks": p}) for g, m, p in cases])
    assert got == pytest.approx([safe_by_enumeration(*c) for c in cases])


def test_plinko_chances_equal_binomial_sums(spark):
    cases = [(risk, rows) for risk in PLINKO_TABLES for rows in (0, 1, 8, 16, 40, 3000)]
    expected = []
    for risk, rows in cases:
        table = PLINKO_TABLES[risk]
        expected.append(sum(math.comb(rows, k) / 2**rows for k in range(rows + 1) if table[min(k, len(table) - 1)] * 0.96 > 1))
    got = chances(spark, [("plinko", {"risk": risk, "rows": rows}) for risk, rows in cases])
    assert got == pytest.approx(expected, abs=1e-12)


def test_other_chances_and_missing_settings(spark):
    under, over = ([sum(r < t for r in range(10000)) / 10000 for t in ts] for ts in ((0, 50.5, 20000), ()))
    cases = [("dice", {"target": t, "condition": "under"}) for t in (0, 50.5, 20000)]
    cases += [("dice", {"target": t, "condition": "over"}) for t in (-5, 50.5, 9998, 9999)]
    cases += [("coinflip", {"choice": c}) for c in ("heads", "Heads")] + [("slots", {}), ("crash", {})]
    cases += [("dice", {"target": 5}), ("coinflip", {}), ("mines", {"picks": [1]}), ("plinko", {"risk": "x"}), ("keno", {})]
    expected = under + over + [1, 0.9949, 0.0001, 0] + [0.5, 0, 0.3**3 + 0.25**3 + 0.2**3 + 0.15**3 + 0.07**3 + 0.03**3, 0]
    got = chances(spark, cases)
    assert got[:11] == pytest.approx(expected) and got[11:] == [None] * 5


def test_a_player_who_knows_the_seed_stands_out(spark):
    draw = random.Random(1)
    # Made-up rounds: player 1 wins 60 of 60 coin flips, player 2 about half, player 3 wins where no win is possible.
    rows = [(i, 1 + i % 2, "coinflip", 100, '{"choice":"heads"}', 0, i % 2 == 0 or draw.random() < 0.5, "s", None) for i in range(120)]
    rows += [(200, 3, "crash", 1, "{}", 0, True, "s", None), (201, 4, "crash", 1, "{}", 0, False, "s", None), (202, None, "crash", 1, "{}", 0, True, "s", None)]
    found = {r.user_id: r for r in improbable_wins(spark.createDataFrame(rows + rows[:30], ROUND)).collect()}
    assert (found[1].rounds, found[1].wins, found[1].expected_wins) == (60, 60, 30.0)
    assert found[1].surprise == pytest.approx(60 * math.log(2)) and found[3].surprise == math.inf
    assert {u: r.suspicious for u, r in found.items()} == {1: True, 2: False, 3: True, 4: False}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_rings_equal_a_walk_over_shared_seeds(spark, data_root, name):
    rounds = read_table(spark, f"{data_root}/{name}", "game_rounds")
    players, seeds = defaultdict(set), defaultdict(lambda: defaultdict(set))
    for r in rounds.select("id", "user_id", "server_seed").collect():
        if r.user_id is not None and r.server_seed is not None:
            players[r.server_seed].add(r.user_id)
            seeds[r.user_id][r.server_seed].add(r.id)
    expected = {}
    for user in sorted(seeds):
        ring, todo = set(), [user]
        while todo:
            own = todo.pop()
            if own not in ring:
                ring.add(own)
                todo += [p for s in seeds[own] for p in players[s]]
        if len(ring) > 1:
            own = [ids for s, ids in seeds[user].items() if len(players[s]) > 1]
            expected[user] = (min(ring), len(ring), len(own), sum(map(len, own)))
    assert {r.user_id: tuple(r)[1:] for r in seed_rings(rounds).collect()} == expected


def test_a_long_chain_is_one_ring(spark):
    # Made-up: each player shares one seed with the next, in shuffled order.
    order = random.Random(2).sample(range(300), 300)
    rows = [(2 * i + k, order[i + k], "dice", 1, "{}", 0, False, f"seed{i}", None) for i in range(299) for k in (0, 1)]
    found = seed_rings(spark.createDataFrame(rows, ROUND)).collect()
    assert {(r.ring_id, r.players) for r in found} == {(0, 300)} and len(found) == 300


def test_a_planted_change_is_dated(spark):
    draw = random.Random(3)
    # Made-up rounds: the game pays 1.9 for a win up to round 2999, then 1.2; the other one never changes.
    rows = [(i, 1, "coinflip", 100, "{}", (190 if i < 3000 else 120) * (draw.random() < 0.5), False, "s", None) for i in range(5000)]
    rows += [(i, 1, "dice", 100, "{}", 100, True, "s", None) for i in range(6000, 6010)]
    rows += [(7000, 1, "free", 0, "{}", 5, True, "s", None), (7001, 1, None, 10, "{}", 5, True, "s", None)]
    found = {r.game_id: r for r in rtp_drift(spark.createDataFrame(rows + rows[:99], ROUND)).collect()}
    assert set(found) == {"coinflip", "dice"}
    assert abs(found["coinflip"].change_id - 3000) < 150 and found["coinflip"].drifted
    assert found["coinflip"].rtp_before > 0.9 > 0.65 > found["coinflip"].rtp_after
    assert tuple(found["dice"])[1:] == (None, None, None, None, 0.0, False)
    paid, bets = sum(r[5] for r in rows[:5000]), 500_000
    run = list(itertools.accumulate(r[5] * bets - paid * r[3] for r in rows[:5000]))
    at = max(range(5000), key=lambda i: (abs(run[i]), -i))
    assert found["coinflip"].change_id == at + 1
    spread = math.sqrt(sum((r[5] - paid / bets * r[3]) ** 2 for r in rows[:5000]))
    assert found["coinflip"].score == pytest.approx(abs(run[at]) / bets / spread)


def test_expected_returns_follow_the_rules(spark):
    # Made-up rounds, two of a game at most; the second dice round is repeated and the third lacks its target.
    rows = [(1, "dice", 1000, {"target": 5000, "condition": "under"}, 1960), (2, "dice", 500, {"target": 7498.5, "condition": "over"}, 0),
            (2, "dice", 500, {"target": 7498.5, "condition": "over"}, 0), (3, "dice", 700, {"condition": "under"}, 9),
            (4, "coinflip", 101, {"choice": "heads"}, 199), (5, "coinflip", 100, {"choice": "edge"}, 0),
            (6, "slots", 100, {}, 0), (7, "crash", 100, {}, 0), (8, "plinko", 100, {"risk": "low", "rows": 3}, 0),
            (9, "plinko", 100, {"risk": "none"}, 0), (10, "mines", 100, {"gridSize": 2, "mineCount": 1, "picks": [0, 0]}, 151)]
    rounds = spark.createDataFrame([(i, 1, g, bet, json.dumps(r), paid, paid > 0, "s", None) for i, g, bet, r, paid in rows], ROUND)
    catalog = spark.createDataFrame([("dice", 0.99)], "id string, rtp double")
    found = {r.game_id: r for r in expected_returns(rounds, catalog).collect()}

    slots = [((n / 100) ** 3, math.floor(100 * (pay * 0.95))) for n, pay in zip((30, 25, 20, 15, 7, 3), (2, 3, 5, 8, 20, 100))]
    low = [(math.comb(3, k) / 8, math.floor(100 * (PLINKO_TABLES["low"][k] * 0.96))) for k in (2, 3)]
    ways = {"dice": [[(0.5, math.floor(1000 * (9900 / 5000 * 0.99)))], [(0.2501, math.floor(500 * (9900 / (9999 - 7498.5) * 0.99)))]],
            "coinflip": [[(0.5, 199)], []], "slots": [slots], "crash": [[]], "plinko": [low],
            "mines": [[(safe_by_enumeration(2, 1, [0]), math.floor(100 * (1.25**2 * 0.97)))]]}
    for game, rounds_of_game in ways.items():
        means = [sum(p * x for p, x in own) for own in rounds_of_game]
        spread = math.sqrt(sum(sum(p * x * x for p, x in own) - m * m for own, m in zip(rounds_of_game, means)))
        got = found[game]
        assert got.rounds == len(rounds_of_game) and got.expected == pytest.approx(sum(means))
        assert got.luck == (pytest.approx((got.paid - sum(means)) / spread) if spread else None)
        assert got.expected_rtp == pytest.approx(sum(means) / got.wagered)
    assert found["dice"].declared_rtp == 0.99 and found["dice"].wagered == 1500 and found["slots"].declared_rtp is None


def test_games_without_rounds_have_zeros(spark):
    nothing = expected_returns(spark.createDataFrame([], ROUND), spark.createDataFrame([], "id string, rtp double")).collect()
    assert len(nothing) == 6 and all(r.rounds == 0 and r.luck is None and r.paid_rtp is None for r in nothing)


def test_results_are_parsed_once_and_incomplete_copies_hide_no_round(spark):
    # Made-up rounds: of each id, one row lacks the side that was chosen.
    rows = [(i, 1, "coinflip", 100, json.dumps({"choice": "heads"} if known else {}), 0, False, "s", None)
            for i, known in ((1, False), (1, True), (2, True), (2, False), (None, False), (None, True), (3, False))]
    found = expected_returns(spark.createDataFrame(rows, ROUND).coalesce(1), spark.createDataFrame([], "id string, rtp double"))
    assert {r.game_id: r.rounds for r in found.collect()}["coinflip"] == 3
    assert found._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
