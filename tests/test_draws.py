"""Draw hashes, unit values, HMAC and the game rules against fixed vectors and
an independent Python model."""

import hashlib
import hmac
import random

import pytest
from pyspark.sql import functions as F

from wagerlens.functions import games, rules
from wagerlens.functions.draws import draw_hash, hmac_sha256_hex, unit_value
from wagerlens.operators.settlement import game_outcome

SERVER = "a" * 64
CLIENT = "client-seed-123"


def test_commitment_and_first_draw(spark):
    row = spark.range(1).select(
        F.sha2(F.lit(SERVER), 256).alias("commit"),
        draw_hash(F.lit(SERVER), F.lit(CLIENT), F.lit("1")).alias("h"),
    ).first()
    assert row.commit == "ffe054fe7ae0cb6dc65c3af9b61d5209f439851db43d0ba5997337df154668eb"
    assert row.h == "b35d513dc782dd8777e52a304665a0f36cc3122a342e8e9b9193214d704bbbc9"


def test_unit_values_of_first_six_nonces(spark):
    df = spark.range(1, 7).select(
        F.col("id").alias("n"),
        unit_value(draw_hash(F.lit(SERVER), F.lit(CLIENT), F.col("id").cast("string"))).alias("u"))
    got = {r.n: r.u for r in df.collect()}
    assert got[1] == pytest.approx(0.7006426597248396, abs=0)
    assert got[6] == pytest.approx(0.33529905051349174, abs=0)


def test_unit_value_bounds(spark):
    df = spark.createDataFrame([("ffffffff" + "0" * 56,), ("00000000" + "f" * 56,)], "h string")
    got = [r.u for r in df.select(unit_value(F.col("h")).alias("u")).collect()]
    assert got == [1.0, 0.0]


def test_hmac_matches_python(spark):
    rnd = random.Random(7)
    data = []
    for _ in range(50):
        key = "".join(rnd.choice("0123456789abcdef") for _ in range(rnd.choice([0, 5, 64, 65, 100])))
        msg = "".join(rnd.choice("xyz:0123") for _ in range(rnd.randint(0, 80)))
        data.append((key, msg))
    df = spark.createDataFrame(data, "k string, m string")
    got = df.select("k", "m", hmac_sha256_hex(F.encode("k", "UTF-8"), F.encode("m", "UTF-8")).alias("h")).collect()
    for r in got:
        assert r.h == hmac.new(r.k.encode(), r.m.encode(), hashlib.sha256).hexdigest()


def test_hmac_fixed_vector(spark):
    h = spark.range(1).select(hmac_sha256_hex(F.encode(F.lit(SERVER), "UTF-8"),
                                              F.encode(F.lit(CLIENT + ":1"), "UTF-8")).alias("h")).first().h
    assert h == "3c93c5e0519e0919cb49b2c8e247d4c2dc82d9df01887b99a2c26eb53807bb80"
    assert int(h[:6], 16) % 1000000 == 969989


def _bets():
    rnd = random.Random(11)
    out = []
    for i in range(400):
        game = games.GAMES[i % 6]
        out.append((game, "%064x" % rnd.getrandbits(256), f"c{rnd.randint(0, 10**6)}", rnd.randint(0, 300),
                    rnd.choice([100, 257, 1000, 99999]), float(rnd.choice([0, 1, 50, 4999, 9998, 9999, 7050.5])),
                    rnd.choice(["under", "over", None]), rnd.choice(["heads", "tails", "Heads"]),
                    rnd.choice(["low", "medium", "high"]), rnd.choice([1, 3, 24]),
                    [rnd.randint(-1, 26) for _ in range(rnd.randint(0, 4))], rnd.choice([8, 16]), 5))
    return out


@pytest.mark.parametrize("mode", ["add", "concat"])
def test_python_rules_match_spark_expressions(spark, mode):
    """The wallet fold's Python rules and the Spark expressions are two copies
    of the same rules; they must agree bet for bet."""
    schema = ("game_id string, ss string, cs string, nonce bigint, bet bigint, target double, "
              "condition string, choice string, risk string, mines int, clicks array<int>, rows int, grid int")
    data = _bets()
    df = spark.createDataFrame(data, schema)
    stage, o = game_outcome(F.col("game_id"), F.col("ss"), F.col("cs"), F.col("nonce"), F.col("target"),
                            F.col("condition"), F.col("choice"), F.col("risk"), F.col("mines"), F.col("clicks"),
                            F.col("rows"), F.col("grid"), mode)
    got = (df.withColumns(stage).withColumn("o", o)
           .select(F.col("o.is_win").alias("w"), F.col("o.multiplier").alias("m"),
                   games.floored_payout(F.col("bet"), F.col("o.is_win"), F.col("o.multiplier")).alias("p"))
           .collect())
    for bet, r in zip(data, got):
        g, ss, cs, n, b, target, cond, choice, risk, m, clicks, rows_, grid = bet
        expect = rules.settle(g, ss, cs, n, b, target=target, condition=cond, choice=choice, risk=risk,
                              mines_count=m, clicks=clicks, plinko_rows=rows_, grid_size=grid, nonce_mode=mode)
        assert (r.w, r.p) == (expect[0], expect[2]), bet
        if expect[1] is None:
            assert r.m is None
        else:
            assert r.m == pytest.approx(expect[1], rel=1e-15)


def test_slots_nonce_70_pays_284_in_doubles():
    win, mult, payout = rules.settle("slots", SERVER, CLIENT, 70, 100)
    assert win and payout == 284


def test_edge_rules():
    # A draw of exactly 1 and plinko caps are covered through the Python model.
    assert rules.plinko(SERVER, CLIENT, 1, 0, "low") == (False, 0.48)
    assert rules.mines(SERVER, CLIENT, 1, 5, 3, []) == (True, 0.97)
    assert rules.settle("mines", SERVER, CLIENT, 1, 100, mines_count=3, clicks=[])[2] == 97
    assert rules.settle("roulette", SERVER, CLIENT, 1, 100) is None
    assert rules.settle("plinko", SERVER, CLIENT, 1, 100, risk="extreme") is None
