"""The six game rules in plain Python, for the ordered wallet fold.

The fold decides admission from a live balance, so it must settle each bet as
it goes, inside a task.  These functions mirror the column expressions of
:mod:`wagerlens.functions.games` (same doubles, same order of operations); the
tests check the two against each other.
"""

from __future__ import annotations

import hashlib
import math

from wagerlens.functions.games import PLINKO_TABLES, SLOT_CUTOFFS, SLOT_PAYS

UNIT_DENOMINATOR = 4294967295.0


def draw(server_seed: str, client_seed: str, nonce_text: str) -> tuple[str, float]:
    h = hashlib.sha256(f"{server_seed}:{client_seed}:{nonce_text}".encode("utf-8")).hexdigest()
    return h, int(h[:8], 16) / UNIT_DENOMINATOR


def _shifted(nonce: int, i: int, nonce_mode: str) -> str:
    return str(nonce + i) if nonce_mode == "add" else f"{nonce}{i}"


def dice(ss, cs, nonce, target, condition):
    _, u = draw(ss, cs, str(nonce))
    roll = math.floor(u * 10000.0)
    if target is None:
        return False, None
    if condition == "under":
        win = roll < target
        mult = None if target == 0 else 9900.0 / target * 0.99
    else:
        win = roll > target
        mult = None if 9999.0 - target == 0 else 9900.0 / (9999.0 - target) * 0.99
    return win, mult


def coinflip(ss, cs, nonce, choice):
    _, u = draw(ss, cs, str(nonce))
    roll = "heads" if u < 0.5 else "tails"
    return roll == choice, 1.98


def slots(ss, cs, nonce, nonce_mode="add"):
    picks = []
    for i in range(3):
        _, u = draw(ss, f"{cs}:{i}", _shifted(nonce, i, nonce_mode))
        k = math.floor(u * 100.0)
        picks.append(None if k >= SLOT_CUTOFFS[-1] else sum(k >= c for c in SLOT_CUTOFFS[:-1]))
    win = picks[0] is not None and picks[0] == picks[1] == picks[2]
    return win, (SLOT_PAYS[picks[0]] * 0.95 if win else 0.0)


def crash(ss, cs, nonce):
    _, u = draw(ss, cs, str(nonce))
    if u < 0.01:
        point = 1.0
    elif u >= 1.0:
        point = 1000.0
    else:
        point = min(math.floor(100.0 / (1.0 - u)) / 100.0, 1000.0)
    return False, point


def plinko(ss, cs, nonce, rows, risk, nonce_mode="add"):
    table = PLINKO_TABLES.get(risk)
    if table is None:
        return None
    rights = 0
    for i in range(max(rows, 0)):
        _, u = draw(ss, f"{cs}:{i}", _shifted(nonce, i, nonce_mode))
        rights += u >= 0.5
    mult = float(table[min(rights, len(table) - 1)]) * 0.96
    return mult > 1.0, mult


def mines(ss, cs, nonce, grid, count, picks, nonce_mode="add"):
    tiles = grid * grid
    mined = set()
    for i in range(max(tiles, 0)):
        if len(mined) >= count:
            break
        _, u = draw(ss, f"{cs}:mine:{i}", _shifted(nonce, i, nonce_mode))
        if u < count / (tiles - i):
            mined.add(i)
    picks = list(picks or [])
    hit = any(p in mined for p in picks if p is not None)
    safe = sum(1 for p in picks if p not in mined)
    mult = 0.0 if hit else math.pow(1.0 + count / tiles, safe) * 0.97
    return not hit, mult


def settle(game_id, ss, cs, nonce, bet_amount, target=None, condition=None, choice=None, risk=None,
           mines_count=3, clicks=None, plinko_rows=16, grid_size=5, nonce_mode="add"):
    """``(is_win, multiplier, payout)`` of one bet, or None for an unknown game or risk."""
    if game_id == "dice":
        out = dice(ss, cs, nonce, target, condition)
    elif game_id == "coinflip":
        out = coinflip(ss, cs, nonce, choice)
    elif game_id == "slots":
        out = slots(ss, cs, nonce, nonce_mode)
    elif game_id == "crash":
        out = crash(ss, cs, nonce)
    elif game_id == "plinko":
        out = plinko(ss, cs, nonce, plinko_rows, risk, nonce_mode)
    elif game_id == "mines":
        out = mines(ss, cs, nonce, grid_size, mines_count, clicks, nonce_mode)
    else:
        out = None
    if out is None:
        return None
    win, mult = out
    payout = 0
    if win and mult is not None:
        payout = int(math.floor(float(bet_amount) * mult))
    return win, mult, payout
