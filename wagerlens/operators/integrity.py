"""Game integrity: wins beyond chance, players tied by shared seeds, and what a game returns against its rules and over time."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlens.functions.components import components
from wagerlens.functions.documents import parse_round_result
from wagerlens.functions.games import GAMES
from wagerlens.functions.odds import possible_payouts, win_chance
from wagerlens.functions.ordered import ordered_scan
from wagerlens.functions.sizing import broadcast_if_small
from wagerlens.sources.tables import distinct_rounds

# A chance of one in a million.
ONE_IN_A_MILLION = math.log(1_000_000)
# A log without a change stays below this score 99 times in 100 (Kolmogorov's distribution).
DRIFT_SCORE = 1.63


def improbable_wins(rounds: DataFrame, threshold: float = ONE_IN_A_MILLION) -> DataFrame:
    """Players who win a game more often than its rules allow by chance.

    Whoever knows the server seed in force can compute a round before betting
    on it.  Such a player's wins exceed the sum of the rounds' own chances: so
    many wins or more have a probability of at most ``exp(-surprise)``, the
    Chernoff bound, which holds whatever mix of settings was played.
    ``suspicious`` marks a surprise above ``threshold``.  Rounds whose result
    lacks a setting are left out.  Chances are computed before repeated rounds
    are removed, so only narrow rows are shuffled.
    """
    chance = win_chance(F.col("game_id"), F.col("__result"))
    played = distinct_rounds(
        rounds.filter(F.col("user_id").isNotNull()).withColumn("__result", parse_round_result(F.col("result")))
        .select("id", "user_id", "game_id", "is_win", chance.alias("chance"))).filter(F.col("chance").isNotNull())
    sums = played.groupBy("user_id", "game_id").agg(
        F.count(F.lit(1)).alias("rounds"), F.count_if("is_win").alias("wins"), F.sum("chance").alias("__expected"))
    n, w = F.col("rounds").cast("double"), F.col("wins").cast("double")
    e = F.when(F.col("__expected") < 1e-6, 0.0).otherwise(F.least(F.col("__expected"), n))
    x = sums.withColumn("expected_wins", e)
    e = F.col("expected_wins")
    lost = F.when((w < n) & (e < n), (n - w) * F.ln((n - w) / (n - e))).otherwise(F.lit(0.0))
    surprise = F.when(w <= e, 0.0).when(e == 0, float("inf")).otherwise(w * F.ln(w / e) + lost)
    return (x.withColumn("surprise", F.when(surprise < 0.001, 0.0).otherwise(surprise))
            .select("user_id", "game_id", "rounds", "wins", "expected_wins", "surprise",
                    (F.col("surprise") > threshold).alias("suspicious")))


def seed_rings(rounds: DataFrame) -> DataFrame:
    """Groups of players tied by server seeds that they used in common.

    Knowledge of a disclosed seed can have spread this far.  Players of a seed
    are tied to the least of them, so a seed that everybody used costs one link
    each.  ``shared_seeds`` and ``shared_rounds`` count the player's own seeds
    that others used too, and the rounds on them.
    """
    used = (distinct_rounds(rounds.select("id", "user_id", "server_seed"))
            .filter(F.col("user_id").isNotNull() & F.col("server_seed").isNotNull())
            .groupBy("server_seed", "user_id").agg(F.count(F.lit(1)).alias("rounds")))
    seeds = (used.groupBy("server_seed").agg(F.min("user_id").alias("first"), F.max("user_id").alias("last"))
             .filter("first <> last").select("server_seed", "first"))
    shared = used.join(seeds, "server_seed").checkpoint()
    rings = components(shared.select(F.col("user_id").alias("a"), F.col("first").alias("b")))
    sizes = rings.groupBy("component").agg(F.count(F.lit(1)).alias("players"))
    own = shared.groupBy("user_id").agg(F.count(F.lit(1)).alias("shared_seeds"), F.sum("rounds").alias("shared_rounds"))
    return (rings.join(sizes, "component").join(own, rings["node"] == own["user_id"])
            .select("user_id", F.col("component").alias("ring_id"), "players", "shared_seeds", "shared_rounds"))


def rtp_drift(rounds: DataFrame, threshold: float = DRIFT_SCORE) -> DataFrame:
    """Per game, the round from which its return to player changed most.

    The running sum of what each round paid beyond the game's overall return
    drifts away from 0 up to a change and back after it, so its farthest point
    dates the change.  ``score`` sets that distance against what chance gives.
    A game has few keys and many rows, so the sums are taken in buckets of the
    round id.  Distances are compared as whole numbers, scaled by the game's
    total stake.
    """
    played = distinct_rounds(rounds.select("id", "game_id", "bet_amount", "payout", "created_at")).filter(
        F.col("game_id").isNotNull())
    totals = broadcast_if_small(played.groupBy("game_id").agg(
        F.sum("bet_amount").alias("__bets"), F.sum("payout").alias("__paid")).filter("__bets <> 0"))
    x = ordered_scan(played, "game_id", "id", sums={"__bets_so_far": "bet_amount", "__paid_so_far": "payout"}).join(totals, "game_id")

    def whole(name: str):
        return F.col(name).cast("decimal(19,0)")

    ahead = F.abs(whole("__paid_so_far") * whole("__bets") - whole("__paid") * whole("__bets_so_far"))
    excess = F.col("payout") - F.col("__paid") / F.col("__bets") * F.col("bet_amount")
    exact = whole("payout") * whole("__bets") - whole("__paid") * whole("bet_amount")
    farthest = x.groupBy("game_id").agg(
        F.max(F.struct(ahead.alias("distance"), (-F.col("id")).alias("minus_id"), "__bets_so_far", "__paid_so_far", "__bets", "__paid")).alias("f"),
        F.sqrt(F.sum(excess * excess)).alias("spread"), F.max(exact != 0).alias("varies"))
    after = (played.join(broadcast_if_small(farthest.select("game_id", (-F.col("f.minus_id")).alias("__at"))), "game_id")
             .filter("id > __at").groupBy("game_id").agg(F.min(F.struct("id", "created_at")).alias("next")))
    score = F.when(F.col("varies"), F.col("f.distance").cast("double") / F.abs(F.col("f.__bets")) / F.col("spread")).otherwise(0.0)
    before = F.try_divide(F.col("f.__paid_so_far"), F.col("f.__bets_so_far"))
    since = F.try_divide(F.col("f.__paid") - F.col("f.__paid_so_far"), F.col("f.__bets") - F.col("f.__bets_so_far"))
    return farthest.join(after, "game_id", "left").select(
        "game_id", F.when(F.col("varies"), F.col("next.id")).alias("change_id"),
        F.when(F.col("varies"), F.col("next.created_at")).alias("changed_at"),
        F.when(F.col("varies"), before).alias("rtp_before"), F.when(F.col("varies"), since).alias("rtp_after"),
        score.alias("score"), (score > threshold).alias("drifted"))


def expected_returns(rounds: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per game, what its rules pay on average for the bets really made, beside what was declared and paid.

    Every round has its own mean and variance, from its stake and settings, so
    the mix of bets plays no part in ``luck``: how many standard deviations the
    payouts lie above their mean.  A return far from the declared one with
    little luck points to the pay table.  Rounds whose result lacks a setting
    are left out; a game without rounds has zeros.  Rounds are reduced to four
    numbers before repeats are removed.  Those to leave out are repeats only of
    each other and go last: a filter ahead of the shuffle would sink below the
    parser and run it again for every setting that it reads.
    """
    ways = F.col("__ways")
    mean = F.aggregate(ways, F.lit(0.0), lambda a, w: a + w["chance"] * w["payout"])
    square = F.aggregate(ways, F.lit(0.0), lambda a, w: a + w["chance"] * w["payout"] * w["payout"])
    played = distinct_rounds(
        rounds.filter(F.col("game_id").isin(*GAMES)).withColumn("__result", parse_round_result(F.col("result")))
        .withColumn("__ways", possible_payouts(F.col("game_id"), F.col("bet_amount"), F.col("__result")))
        .withColumn("complete", ways.isNotNull())
        .select(F.struct("id", "complete").alias("id"), "complete", "game_id", "bet_amount", "payout",
                mean.alias("mean"), square.alias("square"))).filter("complete")
    sums = played.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("rounds"), F.sum("bet_amount").alias("wagered"), F.sum("payout").alias("paid"),
        F.sum("mean").alias("expected"),
        F.sqrt(F.sum(F.greatest(F.lit(0.0), F.col("square") - F.col("mean") * F.col("mean")))).alias("__spread"))
    every = rounds.sparkSession.createDataFrame([(g,) for g in GAMES], "game_id string")
    declared = catalog.select(F.col("id").alias("game_id"), F.col("rtp").cast("double").alias("declared_rtp"))
    x = every.join(sums, "game_id", "left").join(declared, "game_id", "left").fillna(
        0, ["rounds", "wagered", "paid", "expected", "__spread"])
    return x.select("game_id", "rounds", "wagered", "paid", "expected",
                    F.try_divide("expected", "wagered").alias("expected_rtp"), F.try_divide("paid", "wagered").alias("paid_rtp"),
                    "declared_rtp", F.try_divide(F.col("paid") - F.col("expected"), F.col("__spread")).alias("luck"))
