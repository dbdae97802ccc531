"""Repaired balances against a plain fold."""

from collections import defaultdict

from wagerlens.operators.repair import complete_ledger, judge_rows, repair_balances
from wagerlens.session import ensure_utc
from wagerlens.sources.tables import read_table


def plain_repair(ledger, rounds, players):
    """Per player: true balance, correction, void bets, stake and winnings."""
    at = {}
    for r in ledger:
        if r.type in ("bet", "win") and r.game_session_id is not None:
            at[r.game_session_id, r.type] = min(r.id, at.get((r.game_session_id, r.type), r.id))
    rows = [((0, r.id, 0), r.user_id, r.type, r.amount, r.game_session_id) for r in ledger]
    for r in {r.id: r for r in rounds}.values():
        bet, win = at.get((r.id, "bet")), at.get((r.id, "win"))
        if bet is None:
            rows.append(((0, win, -1) if win is not None else (1, r.id, 0), r.user_id, "bet", -r.bet_amount, r.id))
        if win is None and r.payout > 0:
            rows.append(((0, bet, 1) if bet is not None else (1, r.id, 1), r.user_id, "win", r.payout, r.id))
    found, void = defaultdict(lambda: [10000, 0, 0, 0]), set()
    for _, user, kind, amount, game in sorted(rows, key=lambda row: row[0]):
        own = found[user]
        if kind == "bet" and -amount > own[0]:
            void.add((user, game))
            own[1:3] = own[1] + 1, own[2] - amount
        elif kind == "win" and game is not None and (user, game) in void:
            own[3] += amount
        else:
            own[0] += amount
    return {p.id: (found[p.id][0], None if p.balance is None else found[p.id][0] - p.balance, *found[p.id][1:])
            for p in players if p.id in found}


def test_balances_equal_a_plain_fold(spark, small, medium, odd, tmp_path):
    ensure_utc(spark)
    for name, folder in (("small", small), ("medium", medium), ("odd", odd)):
        ledger, rounds, players, catalog = (read_table(spark, folder, t) for t in ("wallet_ledger", "game_rounds", "players", "game_catalog"))
        got = {r.user_id: tuple(r)[1:] for r in repair_balances(ledger, rounds, players, catalog, str(tmp_path / name)).collect()}
        assert got == plain_repair(ledger.collect(), rounds.collect(), players.collect())
        kept = {r.id: r.balance for r in spark.read.parquet(str(tmp_path / name / "players")).collect()}
        assert len(kept) == players.count() and all(kept[user] == own[0] for user, own in got.items())
        assert spark.read.parquet(str(tmp_path / name / "ledger")).filter("balance_after <> balance_before + amount").count() == 0


def test_bets_on_false_money_are_void(spark):
    # Made-up rows: a covered bet without its win row, a bet beyond the balance that won, and a round the ledger lacks.
    ledger = spark.createDataFrame(
        [(1, 5, "bet", -4000, 10), (2, 5, "bet", -90000, 11), (3, 5, "win", 180000, 11), (4, 5, "bonus", 10000, None)],
        "id bigint, user_id bigint, type string, amount bigint, game_session_id bigint").selectExpr(
        "*", "timestamp'2026-01-01' created_at", "'' description")
    rounds = spark.createDataFrame([(10, 5, "dice", 4000, 7000), (11, 5, "dice", 90000, 180000), (12, 5, "dice", 23000, 1)],
                                   "id bigint, user_id bigint, game_id string, bet_amount bigint, payout bigint").selectExpr(
        "*", "timestamp'2026-01-01' created_at")
    names = spark.createDataFrame([("dice", "Dice")], "id string, name string")
    for width in (4, 1 << 24):
        rows = judge_rows(complete_ledger(ledger, rounds, names), bucket_width=width).orderBy("place").collect()
        assert [(r.game_session_id, r.type, r.void, r.balance_after) for r in rows] == [
            (10, "bet", False, 6000), (10, "win", False, 13000), (11, "bet", True, 13000), (11, "win", True, 13000),
            (None, "bonus", False, 23000), (12, "bet", False, 0), (12, "win", False, 1)]
