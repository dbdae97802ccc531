"""The chance that a round is won, and what it can pay, from its recorded settings alone.

Every draw counts as independent and uniform on [0, 1]; seeds, nonce and payout
play no part.  ``result`` is a document parsed by
:func:`wagerlens.functions.documents.parse_round_result`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagerlens.functions import games


def dice_chance(target: Column, condition: Column) -> Column:
    """Share of the rolls 0..9999 that win."""
    below = F.greatest(F.lit(0.0), F.least(F.lit(10000.0), F.ceil(target).cast("double")))
    above = F.greatest(F.lit(0.0), F.least(F.lit(10000.0), F.lit(9999.0) - F.floor(target).cast("double")))
    return F.when(condition == "under", below).when(condition.isNotNull(), above) / F.lit(10000.0)


def slots_chance() -> float:
    """Three reels show the same symbol."""
    cuts = [0, *games.SLOT_CUTOFFS]
    return sum(((high - low) / 100) ** 3 for low, high in zip(cuts, cuts[1:]))


def landing_chances(rows: Column, last: Column) -> Column:
    """Chance of each plinko position 0..last: a binomial count of ``rows`` fair
    steps, whose upper tail all lands on the last position."""
    start = F.struct(F.array(F.pow(F.lit(0.5), F.greatest(rows, F.lit(0)).cast("double"))).alias("chances"))
    lower = F.aggregate(
        F.sequence(F.lit(1), last - 1), start,
        lambda s, k: F.struct(F.concat(s["chances"], F.array(
            F.element_at(s["chances"], -1) * F.greatest(rows - k + 1, F.lit(0)).cast("double") / k.cast("double"))).alias("chances")),
        lambda s: s["chances"])
    tail = F.greatest(F.lit(0.0), F.lit(1.0) - F.aggregate(lower, F.lit(0.0), lambda a, x: a + x))
    return F.concat(lower, F.array(tail))


def plinko_chance(rows: Column, risk: Column) -> Column:
    """The ball lands where the pay table, after the house factor, returns more than the stake."""
    table = games.plinko_table(risk)
    landed = F.zip_with(landing_chances(rows, F.size(table) - 1), table,
                        lambda p, pay: F.when(pay * F.lit(0.96) > 1.0, p).otherwise(F.lit(0.0)))
    return F.when(table.isNotNull(), F.aggregate(landed, F.lit(0.0), lambda a, x: a + x))


def mines_chance(grid_size: Column, mine_count: Column, picks: Column) -> Column:
    """No pick is mined.

    Mines are laid tile by tile, each with a chance that depends on the tile and
    only while some are left, so the state is the number of mines laid so far.
    It is followed over the tiles up to the last pick; a mined pick ends a path.
    """
    tiles, mines = grid_size * grid_size, F.greatest(mine_count, F.lit(0))
    on_grid = F.filter(picks, lambda p: (p >= 0) & (p < tiles))
    last = F.array_max(on_grid)
    none_laid = F.transform(F.sequence(F.lit(0), F.least(mines, last + 1)), lambda j: F.when(j == 0, 1.0).otherwise(0.0))

    def next_tile(paths: Column, tile: Column) -> Column:
        mined = F.least(F.lit(1.0), mines.cast("double") / (tiles - tile).cast("double"))
        return F.transform(paths, lambda p, j: (
            p * F.when(j < mines, F.lit(1.0) - mined).otherwise(F.lit(1.0))
            + F.when((j == 0) | F.array_contains(on_grid, tile), F.lit(0.0)).otherwise(F.get(paths, j - 1) * mined)))

    left = F.aggregate(F.sequence(F.lit(0), last), none_laid, next_tile,
                       lambda paths: F.aggregate(paths, F.lit(0.0), lambda a, x: a + x))
    return F.when(picks.isNotNull() & mine_count.isNotNull() & grid_size.isNotNull(),
                  F.when(last.isNull() | (mines == 0), F.lit(1.0)).otherwise(left))


def win_chance(game_id: Column, result: Column) -> Column:
    """The chance that the round's rules give a win; null if its result lacks a
    field that the chance needs, or names an unknown plinko risk or game."""
    rows = F.coalesce(result["rows"], F.lit(games.DEFAULT_PLINKO_ROWS))
    risk = F.coalesce(result["risk"], F.lit("medium"))
    side = F.when(result["choice"].isin("heads", "tails"), 0.5).when(result["choice"].isNotNull(), 0.0)
    return (F.when(game_id == "dice", dice_chance(result["target"], result["condition"]))
            .when(game_id == "coinflip", side)
            .when(game_id == "slots", F.lit(slots_chance()))
            .when(game_id == "crash", F.lit(0.0))
            .when(game_id == "plinko", plinko_chance(rows, risk))
            .when(game_id == "mines", mines_chance(result["gridSize"], result["mineCount"], result["picks"])))


def possible_payouts(game_id: Column, bet_amount: Column, result: Column) -> Column:
    """Every payout above 0 that the round's rules allow, as an array of ``(chance, payout)``.

    What is missing from a chance of 1 pays nothing.  Null where the result
    lacks a field that the rules need, or names an unknown plinko risk or game.
    """
    def pays(chance: Column, multiplier: Column) -> Column:
        return F.struct(chance.cast("double").alias("chance"),
                        games.floored_payout(bet_amount, F.lit(True), multiplier).alias("payout"))

    target, condition = result["target"], result["condition"]
    room = F.when(condition == "under", target).otherwise(F.lit(9999.0) - target)
    dice = F.array(pays(dice_chance(target, condition), F.try_divide(F.lit(9900.0), room) * F.lit(0.99)))
    coin = F.array(pays(F.when(result["choice"].isin("heads", "tails"), 0.5).otherwise(0.0), F.lit(1.98)))
    cuts = [0, *games.SLOT_CUTOFFS]
    slots = F.array(*[pays(F.lit(((high - low) / 100) ** 3), F.lit(pay) * F.lit(0.95))
                      for low, high, pay in zip(cuts, cuts[1:], games.SLOT_PAYS)])
    rows, risk = F.coalesce(result["rows"], F.lit(games.DEFAULT_PLINKO_ROWS)), F.coalesce(result["risk"], F.lit("medium"))
    table = games.plinko_table(risk)
    landed = F.zip_with(landing_chances(rows, F.size(table) - 1), table, lambda chance, pay: pays(
        F.when(pay * F.lit(0.96) > 1.0, chance).otherwise(F.lit(0.0)), pay * F.lit(0.96)))
    grid, mines, picks = result["gridSize"], result["mineCount"], result["picks"]
    growth = F.lit(1.0) + F.try_divide(mines.cast("double"), (grid * grid).cast("double"))
    safe = F.array(pays(mines_chance(grid, mines, picks), F.pow(growth, F.size(picks).cast("double")) * F.lit(0.97)))
    return (F.when((game_id == "dice") & target.isNotNull() & condition.isNotNull(), dice)
            .when((game_id == "coinflip") & result["choice"].isNotNull(), coin)
            .when(game_id == "slots", slots)
            .when(game_id == "crash", F.array(pays(F.lit(0.0), F.lit(0.0))))
            .when((game_id == "plinko") & table.isNotNull(), landed)
            .when((game_id == "mines") & grid.isNotNull() & mines.isNotNull() & picks.isNotNull(), safe))
