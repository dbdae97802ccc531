"""Parsing and admission of bet requests on hand-made rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from wagerlens.operators.requests import admit_bets, parse_bet_requests

TS = dt.datetime(2026, 2, 1, 12, 0, 0)

# Request bodies made up for the test, including malformed and padded ones.
BODIES = [
    (1, 7, '  {"game_id":"dice","bet_amount":100,"client_seed":"x","game_data":{"target":50,"condition":"under"}}\n'),
    (2, 7, '{"game_id":"dice","bet_amount":100,"client_seed":"x","game_data":{"tar'),
    (3, 7, '[1, 2]'),
    (4, 7, '{"game_id":"dice","bet_amount":0,"client_seed":"x"}'),
    (5, 7, '{"game_id":"","bet_amount":100,"client_seed":"x"}'),
    (6, 7, '{"game_id":"mines","bet_amount":100,"client_seed":"x","game_data":{"mineCount":5}}'),
    (7, 7, '{"game_id":"plinko","bet_amount":100,"client_seed":"x","game_data":{"risk":null}}'),
    (8, 7, '{"game_id":"plinko","bet_amount":100,"client_seed":"x","game_data":{"risk":""}}'),
    (9, 7, '{"game_id":"mines","bet_amount":100,"client_seed":"x","game_data":{"mines":0,"clicks":[1,1,30]}}'),
    (10, 7, '{"game_id":false,"bet_amount":100,"client_seed":"x"}'),
    (11, 7, '{"game_id":"dice","bet_amount":100,"client_seed":" x "}'),
    (12, 7, '{"game_id":"coinflip","bet_amount":100,"client_seed":"x"}'),
    (13, 7, ''),
    (14, 7, '{"game_id":"dice","bet_amount":100,"client_seed":null}'),
    (15, 7, '{"game_id":"dice","game_id":"mines","bet_amount":1e2,"client_seed":"x","game_data":{"mines":4,"mines":2.0}}'),
    (16, 7, '{"game_id":"mines","bet_amount":"0","client_seed":"false","game_data":{"clicks":[1,2.0,"3",null,"x",4.5]}}'),
    (17, 7, '{"game_id":"mines","bet_amount":0.0,"client_seed":"x"}'),
    (18, 7, '{"game_id":"mines","bet_amount":5,"client_seed":"x","game_data":[1]} {}'),
    (19, 7, '{"game_id":"mines","bet_amount":5,"client_seed":7.50,"game_data":"text"}'),
]


def _parsed(spark):
    df = spark.createDataFrame([(s, TS, u, b) for s, u, b in BODIES],
                               "seq bigint, ts timestamp, user_id bigint, body string")
    return {r.seq: r for r in parse_bet_requests(df).collect()}


def test_parse_statuses_and_defaults(spark):
    p = _parsed(spark)
    assert p[1].status == "ok" and p[1].target == 50.0 and p[1].condition == "under" and p[1].risk == "medium"
    assert p[2].status == "malformed" and p[2].game_id is None and p[2].mines is None
    assert p[3].status == "malformed" and p[13].status == "malformed"
    assert [p[i].status for i in (4, 5, 10, 14)] == ["missing_params"] * 4
    assert p[6].mines == 3 and p[6].clicks == []
    assert p[7].risk == "medium" and p[8].risk == "medium"
    assert p[9].mines == 3 and p[9].clicks == [1, 1, 30]
    assert p[11].client_seed == " x "
    assert (p[15].status, p[15].game_id, p[15].bet_amount, p[15].mines) == ("ok", "mines", 100, 2)
    assert (p[16].status, p[16].bet_amount, p[16].clicks) == ("ok", 0, [1, 2, 3, None, None, None])
    assert (p[17].status, p[18].status) == ("missing_params", "malformed")
    assert (p[19].status, p[19].client_seed, p[19].risk, p[19].clicks) == ("ok", "7.5", "medium", [])
    assert p[12].status == "ok" and p[12].choice is None and p[12].target is None


def test_admission_order(spark):
    players = spark.createDataFrame(
        [(1, False, 500), (2, True, 0), (3, False, 99)],
        "id bigint, is_banned boolean, balance bigint")
    games = spark.createDataFrame(
        [("dice", True, 100, 1000), ("keno", False, 100, 1000)],
        "id string, is_active boolean, min_bet bigint, max_bet bigint").withColumn(
        "house_edge", F.lit(Decimal("0.01")).cast("decimal(5,4)"))
    cases = [
        (1, 9, '{"game_id":"nope","bet_amount":100,"client_seed":"x"}', "user_not_found"),
        (2, 2, '{"game_id":"dice","bet_amount":100,"client_seed":"x"}', "banned"),
        (3, 3, '{"game_id":"nope","bet_amount":100,"client_seed":"x"}', "insufficient_balance"),
        (4, 1, '{"game_id":"Dice","bet_amount":100,"client_seed":"x"}', "game_not_found"),
        (5, 1, '{"game_id":"keno","bet_amount":100,"client_seed":"x"}', "game_not_found"),
        (6, 1, '{"game_id":"dice","bet_amount":99,"client_seed":"x"}', "bet_out_of_range"),
        (7, 1, '{"game_id":"dice","bet_amount":100,"client_seed":"x"}', "ok"),
        (8, 1, '{"game_id":"dice","bet_amount":500,"client_seed":"x"}', "ok"),
        (9, 1, '{"game_id":"dice","bet_amount":501,"client_seed":"x"}', "insufficient_balance"),
        (10, 9, '{"game_id":"dice"', "malformed"),
    ]
    req = spark.createDataFrame([(s, TS, u, b) for s, u, b, _ in cases],
                                "seq bigint, ts timestamp, user_id bigint, body string")
    got = {r.seq: r.status for r in admit_bets(parse_bet_requests(req), players, games).collect()}
    assert got == {s: st for s, _, _, st in cases}
    unfunded = {r.seq: r.status for r in admit_bets(parse_bet_requests(req), players, games,
                                                      check_funds=False).collect()}
    assert unfunded[3] == "game_not_found" and unfunded[9] == "ok"


def test_bodies_are_read_strictly_and_by_json_type(spark):
    start = '{"game_id": "dice", "bet_amount": 100, "client_seed": '
    bodies = [start + '"0"}', start + '"false"}', start + '0}', start + 'false}', start + '""}', start + 'null}',
              start + '"a"} junk', start + '"a"}{}', "{'game_id': 'dice', 'bet_amount': 1, 'client_seed': 'a'}",
              '{"game_id": "mines", "bet_amount": 1e3, "client_seed": "a", "game_data": {"mines": 5.0, "target": "50"}}']
    rows = [(i, None, 1, body) for i, body in enumerate(bodies)]
    found = parse_bet_requests(spark.createDataFrame(rows, "seq long, ts timestamp, user_id long, body string"))
    found = found.orderBy("seq").collect()
    assert [r.status for r in found] == ["ok"] * 2 + ["missing_params"] * 4 + ["malformed"] * 3 + ["ok"]
    assert (found[-1].bet_amount, found[-1].mines, found[-1].target) == (1000, 5, 50.0)
