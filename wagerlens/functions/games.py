"""The six game rules as Spark column expressions.

Each function takes the seeds, the nonce and the game's inputs as columns and
returns a :class:`Outcome`: the win flag, the payout multiplier (an IEEE
double, applied in the same order of operations as the live service) and the
recorded details.  Multi-draw games (slots, plinko, mines) derive their extra
draws from ``client_seed:i`` (``client_seed:mine:i`` for mines) and the nonce
shifted by ``i`` as :func:`wagerlens.functions.draws.nonce_text` describes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagerlens.functions.draws import draw_hash, nonce_text, unit_draw, unit_value

GAMES = ("dice", "coinflip", "slots", "crash", "plinko", "mines")

# Slot symbols in weight order: cherry, lemon, orange, grapes, star, seven.
SLOT_SYMBOLS = ["🍒", "🍋", "🍊", "🍇", "⭐", "7️⃣"]
# Reel weights 30, 25, 20, 15, 7, 3 as cumulative cut-offs out of 100.
SLOT_CUTOFFS = [30, 55, 75, 90, 97, 100]
# Three-alike pay multipliers per symbol, before the 0.95 house factor.
SLOT_PAYS = [2.0, 3.0, 5.0, 8.0, 20.0, 100.0]

# Plinko pay tables by risk, landing position 0 first, before the 0.96 factor.
PLINKO_TABLES = {
    "low": [0.5, 1, 2, 5, 10, 20, 50, 100, 50, 20, 10, 5, 2, 1, 0.5],
    "medium": [0.2, 0.5, 1, 2, 5, 10, 25, 50, 100, 250, 50, 10, 5, 2, 1, 0.5, 0.2],
    "high": [0.1, 0.2, 0.5, 1, 2, 5, 10, 20, 50, 100, 200, 500, 1000, 500, 100, 20, 5, 2, 1, 0.5, 0.2, 0.1],
}

DEFAULT_PLINKO_ROWS = 16
DEFAULT_GRID_SIZE = 5


@dataclass
class Outcome:
    """A game's result as columns.

    ``stage`` holds the expensive intermediate columns (draw hashes, mined
    tiles, plinko steps) by name; callers add them once with ``withColumns``
    before selecting ``is_win``, ``multiplier`` and ``details``, which only
    refer to those names.  Each hash is then computed once per row instead of
    once per reference (or once per array element inside a lambda).
    """
    is_win: Column
    multiplier: Column
    details: dict = field(default_factory=dict)
    stage: dict = field(default_factory=dict)


BASE_HASH = "__draw_hash"


def base_stage(server_seed: Column, client_seed: Column, nonce: Column) -> dict:
    """The round's base draw hash, shared by every game."""
    return {BASE_HASH: draw_hash(server_seed, client_seed, nonce.cast("string"))}


def floored_payout(bet_amount: Column, is_win: Column, multiplier: Column) -> Column:
    """``floor(bet * multiplier)`` in doubles on a win, else 0."""
    return (F.when(is_win, F.coalesce(F.floor(bet_amount.cast("double") * multiplier), F.lit(0)))
            .otherwise(F.lit(0)).cast("bigint"))


def _double_array(values) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def _base():
    h = F.col(BASE_HASH)
    return h, unit_value(h)


def dice(server_seed: Column, client_seed: Column, nonce: Column,
         target: Column, condition: Column) -> Outcome:
    """Roll 0..10000; ``under`` wins below the target, anything else above it."""
    h, u = _base()
    roll = F.floor(u * F.lit(10000.0))
    under = condition == F.lit("under")
    is_win = F.coalesce(F.when(under, roll < target).otherwise(roll > target), F.lit(False))
    multiplier = F.when(
        under, F.try_divide(F.lit(9900.0), target.cast("double")) * F.lit(0.99)
    ).otherwise(F.try_divide(F.lit(9900.0), F.lit(9999.0) - target.cast("double")) * F.lit(0.99))
    return Outcome(is_win, multiplier, {
        "roll": roll, "target": target, "condition": condition, "hash": h, "float": u},
        base_stage(server_seed, client_seed, nonce))


def coinflip(server_seed: Column, client_seed: Column, nonce: Column, choice: Column) -> Outcome:
    """Heads below one half; wins when the side equals the choice exactly."""
    h, u = _base()
    roll = F.when(u < F.lit(0.5), F.lit("heads")).when(u.isNotNull(), F.lit("tails"))
    is_win = F.coalesce(roll == choice, F.lit(False))
    return Outcome(is_win, F.lit(1.98), {"roll": roll, "choice": choice, "hash": h, "float": u},
                   base_stage(server_seed, client_seed, nonce))


def _reel_index(hash_col: Column) -> Column:
    k = F.floor(unit_value(hash_col) * F.lit(100.0))
    index = sum((k >= F.lit(c)).cast("int") for c in SLOT_CUTOFFS[:-1])
    return F.when(k < F.lit(SLOT_CUTOFFS[-1]), index)


def slots(server_seed: Column, client_seed: Column, nonce: Column, nonce_mode: str = "add") -> Outcome:
    """Three weighted reels; three alike pay by symbol.

    A draw of exactly 1 yields no symbol for that reel, so the round loses.
    The recorded hash and float are those of the third reel.
    """
    names = [f"__slots_reel{i}" for i in range(3)]
    stage = {name: draw_hash(server_seed, F.concat(client_seed, F.lit(f":{i}")), nonce_text(nonce, i, nonce_mode))
             for i, name in enumerate(names)}
    j0, j1, j2 = (_reel_index(F.col(n)) for n in names)
    symbols = F.array(*[F.lit(s) for s in SLOT_SYMBOLS])
    shown = F.filter(F.array(*[F.get(symbols, j) for j in (j0, j1, j2)]), lambda s: s.isNotNull())
    is_win = F.coalesce((j0 == j1) & (j1 == j2), F.lit(False))
    multiplier = F.when(is_win, F.get(_double_array(SLOT_PAYS), j0) * F.lit(0.95)).otherwise(F.lit(0.0))
    last = F.col(names[2])
    return Outcome(is_win, multiplier, {"reels": shown, "hash": last, "float": unit_value(last)}, stage)


def crash(server_seed: Column, client_seed: Column, nonce: Column) -> Outcome:
    """Crash point from one draw, capped at 1000; a round never wins by itself."""
    h, u = _base()
    point = (F.when(u < F.lit(0.01), F.lit(1.0))
             .when(u >= F.lit(1.0), F.lit(1000.0))
             .otherwise(F.least(F.floor(F.lit(100.0) / (F.lit(1.0) - u)) / F.lit(100.0), F.lit(1000.0))))
    return Outcome(F.when(u.isNotNull(), F.lit(False)), point, {"crashPoint": point, "hash": h, "float": u},
                   base_stage(server_seed, client_seed, nonce))


def plinko_table(risk: Column) -> Column:
    """The pay table for a risk level, null for an unknown level."""
    pairs = []
    for name, values in PLINKO_TABLES.items():
        pairs += [F.lit(name), _double_array(values)]
    return F.try_element_at(F.create_map(*pairs), risk)


def can_settle(game_id: Column, risk: Column) -> Column:
    """Whether a bet names one of the six games and, for plinko, a known risk."""
    return (F.coalesce(game_id.isin(*GAMES), F.lit(False))
            & ((game_id != "plinko") | plinko_table(risk).isNotNull()))


def plinko(server_seed: Column, client_seed: Column, nonce: Column, rows: Column,
           risk: Column, nonce_mode: str = "add") -> Outcome:
    """One draw per row; each draw of at least one half moves the ball right."""
    h, u = _base()
    rights = F.when(rows > 0, F.size(F.filter(
        F.sequence(F.lit(0), rows - 1),
        lambda i: unit_draw(server_seed, F.concat(client_seed, F.lit(":"), i.cast("string")),
                            nonce_text(nonce, i, nonce_mode)) >= F.lit(0.5),
    ))).otherwise(F.lit(0))
    stage = {**base_stage(server_seed, client_seed, nonce), "__plinko_rights": rights}
    table = plinko_table(risk)
    max_pos = F.size(table) - 1
    position = F.least(F.col("__plinko_rights"), max_pos)
    multiplier = F.get(table, position) * F.lit(0.96)
    is_win = F.coalesce(multiplier > F.lit(1.0), F.lit(False))
    return Outcome(is_win, multiplier, {
        "position": position, "maxPos": max_pos, "risk": risk, "rows": rows, "hash": h, "float": u}, stage)


def mine_tiles(server_seed: Column, client_seed: Column, nonce: Column, tiles: Column,
               mine_count: Column, nonce_mode: str = "add") -> Column:
    """Mined tile numbers: tile i is mined when its draw is below m / (T - i),
    stopping once m mines are placed (the first m such tiles)."""
    candidates = F.filter(
        F.sequence(F.lit(0), tiles - 1),
        lambda i: unit_draw(server_seed, F.concat(client_seed, F.lit(":mine:"), i.cast("string")),
                            nonce_text(nonce, i, nonce_mode))
        < F.try_divide(mine_count.cast("double"), (tiles - i).cast("double")),
    )
    return (F.when((tiles > 0) & (mine_count > 0), F.slice(candidates, F.lit(1), mine_count))
            .otherwise(F.array().cast("array<int>")))


def mines(server_seed: Column, client_seed: Column, nonce: Column, grid_size: Column,
          mine_count: Column, picks: Column, nonce_mode: str = "add") -> Outcome:
    """Any pick on a mine loses; off-grid and repeated picks count as safe."""
    h, u = _base()
    tiles = grid_size * grid_size
    stage = {**base_stage(server_seed, client_seed, nonce),
             "__mines_tiles": mine_tiles(server_seed, client_seed, nonce, tiles, mine_count, nonce_mode)}
    mined = F.col("__mines_tiles")
    picked = F.coalesce(picks, F.array().cast("array<int>"))

    def on_mine(p):
        return F.coalesce(F.array_contains(mined, p), F.lit(False))

    hit = F.exists(picked, on_mine)
    safe = F.size(F.filter(picked, lambda p: ~on_mine(p)))
    growth = F.lit(1.0) + F.try_divide(mine_count.cast("double"), tiles.cast("double"))
    multiplier = F.when(hit, F.lit(0.0)).otherwise(F.pow(growth, safe.cast("double")) * F.lit(0.97))
    is_win = F.when(u.isNotNull(), ~hit)
    return Outcome(is_win, multiplier, {
        "picks": picks, "safePicks": safe, "hitMine": hit, "mineCount": mine_count,
        "gridSize": grid_size, "hash": h, "float": u}, stage)


def gated_stage(outcomes: dict, game_id: Column) -> dict:
    """The stage columns of several games, each computed only on its own rows
    (the shared base hash on every row)."""
    merged = {}
    for game, outcome in outcomes.items():
        for name, col in outcome.stage.items():
            if name == BASE_HASH:
                merged[name] = col
            elif name not in merged:
                merged[name] = F.when(game_id == F.lit(game), col)
    return merged
