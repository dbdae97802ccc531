"""Bot result messages and stored result documents on hand-made rows."""

import datetime as dt

from wagerlens.operators.parsing import parse_result_messages, parse_round_results

TS = dt.datetime(2026, 3, 1, 12, 0, 0)


def test_result_messages(spark):
    # Bot messages made up for the test, including truncated and repeated ones.
    data = [
        (1, TS, 7, '{"action":"play_game","result":{"isWin":true,"payout":146},"newBalance":1548269}'),
        (1, TS, 7, '{"action":"play_game","result":{"isWin":true,"payout":146},"newBalance":1548269}'),
        (2, TS, 7, '{"action":"play_game","result":{"isWin":false,"payout":12.5}}'),
        (3, TS, 7, '{"action":"share","game":"dice"}'),
        (4, TS, 7, '{"action":"play_game","newBalance":5}'),
        (5, TS, 7, '{"action":"play_game","result":{"isWin":tr'),
        (6, TS, 7, '{"newBalance":1,"result":{"payout":3},"action":"play_game"}'),
        (7, TS, 7, '{"action":"Play_Game","result":{"isWin":true}}'),
    ]
    df = spark.createDataFrame(data, "seq bigint, ts timestamp, user_id bigint, data string")
    got = {r.seq: (r.is_win, r.payout, r.new_balance) for r in parse_result_messages(df).collect()}
    assert got == {1: (True, 146.0, 1548269.0), 2: (False, 12.5, None), 6: (None, 3.0, 1.0)}


def test_round_results_read_by_field_name(spark):
    mines = '{"picks":[7,2,24],"hitMine":true,"gridSize":5,"mineCount":5,"safePicks":2,"hash":"ef","float":0.1}'
    docs = [
        (1, "dice", '{"hash":"ab","roll":8360,"float":0.8,"target":2253,"condition":"under"}'),
        (2, "slots", '{"reels":["\\ud83c\\udf52","7\\ufe0f\\u20e3","\\u2b50"],"float":0.3,"hash":"cd"}'),
        (3, "mines", mines),
        (3, "mines", mines),
    ]
    df = spark.createDataFrame(docs, "id bigint, game_id string, result string")
    got = {r.id: r for r in parse_round_results(df).collect()}
    assert len(got) == 3
    assert (got[1].roll, got[1].target, got[1].condition, got[1].reels) == ("8360", 2253.0, "under", None)
    assert got[2].reels == ["\U0001F352", "7️⃣", "⭐"]
    assert (got[3].picks, got[3].hit_mine, got[3].safe_picks, got[3].grid_size) == ([7, 2, 24], True, 2, 5)
