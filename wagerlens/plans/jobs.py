"""One function per job, each taking ``(spark, folder)``.

``folder`` holds one Parquet dataset per table (``<folder>/<table>.parquet``).
Each job reads only the tables it needs; Catalyst prunes their columns and
pushes filters to the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.functions.games import can_settle
from wagerlens.operators import (audit, catalog, churn, insights, integrity, ledger, logins, parsing, players, replay, repair, reports,
                                 requests, sealing, seeds, settlement)
from wagerlens.session import ensure_utc, run_folder
from wagerlens.sources import sinks
from wagerlens.sources.tables import read_table

# Made-up signing token of the bundled login logs; real deployments pass theirs.
DEFAULT_LOGIN_TOKEN = "4242424242:synthetic-login-token-not-real"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, name)


def _kept(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a job's table to a new folder of the run and return it as stored."""
    out = run_folder(spark, name)
    sinks.write_table(df, out)
    return spark.read.schema(df.schema).parquet(out)


# Replays and round audits ---------------------------------------------------

def recompute_draws(spark, folder):
    """Draw hash and unit value of every stored seed triple; incomplete triples flagged."""
    return replay.recompute_draws(_t(spark, folder, "game_rounds"))


def verify_rounds(spark, folder):
    """Each round's stored hash against its seeds, as the service checks it and per game."""
    return replay.verify_rounds(_t(spark, folder, "game_rounds"))


def replay_dice(spark, folder):
    """Dice rounds replayed from their seeds: roll, win, multiplier, payout, agreement."""
    return replay.replay_game(_t(spark, folder, "game_rounds"), "dice")


def replay_coinflip(spark, folder):
    """Coin flip rounds replayed from their seeds: side, win, payout, agreement."""
    return replay.replay_game(_t(spark, folder, "game_rounds"), "coinflip")


def replay_slots(spark, folder):
    """Slot rounds replayed from their seeds: reels, win, multiplier, payout, agreement."""
    return replay.replay_game(_t(spark, folder, "game_rounds"), "slots")


def replay_crash(spark, folder):
    """Crash rounds replayed from their seeds: crash point (never a win by itself)."""
    return replay.replay_game(_t(spark, folder, "game_rounds"), "crash")


def replay_plinko(spark, folder):
    """Plinko rounds replayed from their seeds: landing position, win, payout, agreement."""
    return replay.replay_game(_t(spark, folder, "game_rounds"), "plinko")


def replay_mines(spark, folder):
    """Mines rounds replayed from their seeds: safe picks, mine hit, payout, agreement."""
    return replay.replay_game(_t(spark, folder, "game_rounds"), "mines")


def audit_round_log(spark, folder):
    """Every stored round of all six games replayed, with the first reason it disagrees."""
    out = run_folder(spark, "round-audit")
    sinks.write_round_audit(replay.audit_round_log(_t(spark, folder, "game_rounds")), out)
    return spark.read.parquet(f"{out}/round_audit")


def verify_hmac_draws(spark, folder):
    """The draw of each round under the published keyed-HMAC scheme."""
    return replay.verify_hmac_draws(_t(spark, folder, "game_rounds"))


def audit_commitments(spark, folder):
    """Per round: registered, committed before, unrevealed at the bet, not shared."""
    return audit.audit_commitments(_t(spark, folder, "game_rounds"), _t(spark, folder, "seed_commits"))


def seed_usage(spark, folder):
    """Per server seed used in rounds: players, rounds, first/last use, registration, use after reveal."""
    return audit.seed_usage(_t(spark, folder, "game_rounds"), _t(spark, folder, "seed_commits"))


def audit_nonces(spark, folder):
    """Per player: nonce range, repeats, gaps and descents along round ids."""
    return audit.audit_nonces(_t(spark, folder, "game_rounds"))


def audit_player_counters(spark, folder):
    """Stored balance and counters minus the values recomputed from ledger and rounds."""
    return audit.audit_player_counters(_t(spark, folder, "players"), _t(spark, folder, "game_rounds"),
                                       _t(spark, folder, "wallet_ledger"))


def check_constraints(spark, folder):
    """Violations of the exported tables' declared constraints, one row per rule."""
    names = ["players", "game_catalog", "game_rounds", "wallet_ledger", "seed_commits"]
    return audit.check_constraints({n: _t(spark, folder, n) for n in names})


# Parsing --------------------------------------------------------------------

def parse_bet_requests(spark, folder):
    """Raw request bodies as typed requests with defaults; malformed and missing flagged."""
    return requests.parse_bet_requests(_t(spark, folder, "bet_requests")).select(*requests.PARSED_COLUMNS)


def parse_result_messages(spark, folder):
    """Well-formed game result messages with win flag, payout and new balance."""
    return parsing.parse_result_messages(_t(spark, folder, "result_messages"))


def parse_round_results(spark, folder):
    """Each round's stored result document as one typed record."""
    return parsing.parse_round_results(_t(spark, folder, "game_rounds"))


def dedupe_rounds(spark, folder):
    """One row per round id."""
    return parsing.dedupe_rounds(_t(spark, folder, "game_rounds"))


# Admission, seeds, nonces, settlement ---------------------------------------

def _admitted(spark, folder, check_funds=True):
    parsed = requests.parse_bet_requests(_t(spark, folder, "bet_requests"))
    return requests.admit_bets(parsed, _t(spark, folder, "players"), _t(spark, folder, "game_catalog"),
                               check_funds=check_funds)


def admit_bets(spark, folder):
    """Each request's first failing admission check against players and catalog, else ok."""
    return _admitted(spark, folder).select(*requests.ADMITTED_COLUMNS)


def _levels(spark, folder):
    return seeds.axis_levels(_t(spark, folder, "bet_requests"), _t(spark, folder, "seed_events"),
                             _t(spark, folder, "bonus_claims"))


def resolve_seeds(spark, folder):
    """The server seed in force for each admitted bet, and whose it is."""
    ok = _admitted(spark, folder, check_funds=False).filter(F.col("status") == "ok")
    return seeds.resolve_seeds(ok.select("seq", "user_id"), _t(spark, folder, "seed_events"),
                               _levels(spark, folder))


def seed_registry(spark, folder):
    """The server seed registry built from issue and reveal events."""
    return _kept(spark, seeds.seed_registry(_t(spark, folder, "seed_events")), "seed-registry").select(*seeds.REGISTRY_COLUMNS)


def _seeded(spark, folder):
    """Admitted bets with their seeds; those that are accepted have a nonce."""
    ok = _admitted(spark, folder, check_funds=False).filter(F.col("status") == "ok")
    return seeds.seed_and_nonce(ok, _t(spark, folder, "seed_events"), _t(spark, folder, "game_rounds"),
                                _levels(spark, folder), settles=can_settle(F.col("game_id"), F.col("risk")))


def assign_nonces(spark, folder):
    """Nonces of each player's accepted bets, continuing from the stored rounds."""
    return _seeded(spark, folder).filter(F.col("nonce").isNotNull()).select("seq", "user_id", "nonce")


def next_nonces(spark, folder):
    """The nonce each player would use next."""
    return seeds.next_nonces(_t(spark, folder, "players"), _t(spark, folder, "game_rounds"))


def _bet_log(spark, folder):
    return settlement.settle_bet_log(
        _t(spark, folder, "bet_requests"), _t(spark, folder, "players"), _t(spark, folder, "game_catalog"),
        _t(spark, folder, "seed_events"), _t(spark, folder, "game_rounds"), levels=_levels(spark, folder))


def settle_bet_log(spark, folder):
    """The request log settled as the live service would (no funds check), one row per request."""
    out = run_folder(spark, "bet-log")
    sinks.write_bet_log(spark, _bet_log(spark, folder), out, _t(spark, folder, "game_catalog"))
    return spark.read.parquet(f"{out}/requests").select(*settlement.BET_LOG_COLUMNS)


def house_daily_take(spark, folder):
    """What the house took and paid each UTC day, settled from the request log."""
    return reports.daily_from_settled(_bet_log(spark, folder))


def settle_rounds(spark, folder):
    """Admitted, seeded bets of all six games settled into round rows."""
    playable = _seeded(spark, folder).filter(F.col("seed_status").isin("own", "shared"))
    return settlement.settle_rounds(playable, _t(spark, folder, "game_catalog")).select(*settlement.SETTLED_COLUMNS)


def settle_cashouts(spark, folder):
    """Cash-out targets applied to crash rounds."""
    return settlement.settle_cashouts(_t(spark, folder, "cashouts"), _t(spark, folder, "game_rounds"))


# Reports ----------------------------------------------------------------------

def daily_stats(spark, folder):
    """Per UTC day: bets, wins, wagered, paid, house profit over the stored rounds."""
    return reports.daily_stats(_t(spark, folder, "game_rounds"))


def game_daily_stats(spark, folder):
    """Per UTC day and game: the daily counters and realised return to player."""
    return reports.game_daily_stats(_t(spark, folder, "game_rounds"))


def daily_users(spark, folder):
    """Per UTC day: active bettors, new players and players so far."""
    return reports.daily_users(_t(spark, folder, "players"), _t(spark, folder, "game_rounds"))


def approx_daily_active_users(spark, folder):
    """Distinct bettors per UTC day from a sketch, exact on small days."""
    return reports.approx_daily_active_users(_t(spark, folder, "game_rounds"))


def game_rtp(spark, folder):
    """Per game: rounds, hit rate, realised return and its gap to the declared and displayed return."""
    return reports.game_rtp(_t(spark, folder, "game_rounds"), _t(spark, folder, "game_catalog"))


def user_totals(spark, folder):
    """Lifetime wagered, gross payout and rounds per player from the rounds."""
    return reports.user_totals(_t(spark, folder, "game_rounds"))


def user_stats(spark, folder):
    """Stored balance and counters per player with wins, winnings, win rate and net."""
    return reports.user_stats(_t(spark, folder, "players"), _t(spark, folder, "game_rounds"))


def user_balances(spark, folder):
    """Balance of every player id seen in the request log, 0 if unknown."""
    return reports.user_balances(_t(spark, folder, "bet_requests"), _t(spark, folder, "players"))


def leaderboard(spark, folder):
    """Top ten players by stored gross winnings, without banned players or the house."""
    return reports.leaderboard(_t(spark, folder, "players"))


def history_page(spark, folder):
    """Newest-first page of 50 rounds for every player."""
    return reports.history_page(_t(spark, folder, "game_rounds"))


def recent_days(spark, folder):
    """The latest seven daily rows with active users, games and profit."""
    return reports.recent_days(_t(spark, folder, "players"), _t(spark, folder, "game_rounds"))


def filter_history(spark, folder):
    """The rounds of the most active player."""
    return reports.filter_history(_t(spark, folder, "game_rounds"))


def active_games(spark, folder):
    """The active games ordered by id."""
    return catalog.active_games(_t(spark, folder, "game_catalog"))


def user_profiles(spark, folder):
    """Profile report per player."""
    return reports.user_profiles(_t(spark, folder, "players"))


def seed_catalog(spark, folder):
    """The catalog with the default games added where absent."""
    out = run_folder(spark, "seeded")
    catalog.write_seeded(_t(spark, folder, "game_catalog"), _t(spark, folder, "players"), out)
    return spark.read.parquet(f"{out}/game_catalog").select(*catalog.CATALOG_COLUMNS)


# Players, bonus, ledger -------------------------------------------------------

def upsert_users(spark, folder):
    """Profile sightings merged into the player table."""
    return _kept(spark, players.upsert_users(_t(spark, folder, "players"), _t(spark, folder, "profile_updates")), "players")


def _grants(spark, folder):
    return players.grant_daily_bonus(_t(spark, folder, "bonus_claims"), _t(spark, folder, "players"))


def grant_daily_bonus(spark, folder):
    """Each bonus claim granted or labelled."""
    grants = _kept(spark, _grants(spark, folder), "bonus-grants")
    sinks.write_bonus_ledger(spark, grants, run_folder(spark, "bonus-ledger"))
    return grants.select("seq", "user_id", "day", "status", "granted_amount")


def bonus_eligibility(spark, folder):
    """Players without a bonus ledger row after the start of 2026-04-15 (UTC)."""
    return players.bonus_eligibility(_t(spark, folder, "players"), _t(spark, folder, "wallet_ledger"))


def ledger_entries(spark, folder):
    """Ledger rows derived from rounds and granted bonuses."""
    return ledger.ledger_entries(_t(spark, folder, "game_rounds"), _t(spark, folder, "game_catalog"),
                                 _grants(spark, folder))


def running_balance(spark, folder):
    """Balances before and after each ledger row, recomputed from the amounts."""
    return ledger.running_balance(_t(spark, folder, "wallet_ledger"))


def reconcile_ledger(spark, folder):
    """Per player, breaks between ledger rows, rounds and the stored player row."""
    return ledger.reconcile_ledger(_t(spark, folder, "wallet_ledger"), _t(spark, folder, "game_rounds"),
                                   _t(spark, folder, "players"))


# Logins -----------------------------------------------------------------------

def audit_logins(spark, folder, token: str = DEFAULT_LOGIN_TOKEN):
    """Each received login string classified by signature and age."""
    return logins.audit_logins(_t(spark, folder, "login_log"), token)


# Wallet fold ------------------------------------------------------------------

def replay_wallets(spark, folder):
    """Exact ordered replay of every player's bets and bonus claims with the live balance."""
    from wagerlens.operators import wallets
    return wallets.replay_wallets(_t(spark, folder, "bet_requests"), _t(spark, folder, "bonus_claims"),
                                  _t(spark, folder, "players"), _t(spark, folder, "game_catalog"),
                                  _t(spark, folder, "seed_events"), levels=_levels(spark, folder))


# Loading exports --------------------------------------------------------------

EXPORTED_TABLES = ("players", "game_catalog", "game_rounds", "wallet_ledger", "seed_commits")


def load_tables(spark, folder, fmt: str = "parquet", dialect: str = "postgres"):
    """Load each exported table into its canonical schema and report every column's nulls and unreadable values."""
    from functools import reduce

    from wagerlens.sources.exports import column_report, read_export
    ensure_utc(spark)
    return reduce(DataFrame.unionByName, [
        column_report(read_export(spark, f"{folder.rstrip('/')}/{name}.{fmt}", fmt, dialect), name)
        for name in EXPORTED_TABLES])


# Further reports ----------------------------------------------------------------

def cashout_rtp(spark, folder):
    """Per UTC day of crash rounds: cash-outs, targets reached and the resulting return."""
    return insights.cashout_rtp(_t(spark, folder, "game_rounds"), _t(spark, folder, "cashouts"))


def plinko_landing(spark, folder):
    """Plinko landing positions against the fair-board expectation."""
    return insights.plinko_landing(_t(spark, folder, "game_rounds"))


def seed_reuse_report(spark, folder):
    """Per player and day: rounds on shared, revealed or unregistered seeds and their stake."""
    return insights.seed_reuse_report(_t(spark, folder, "game_rounds"), _t(spark, folder, "seed_commits"))


def login_sessions(spark, folder, token: str = DEFAULT_LOGIN_TOKEN):
    """Sessions rebuilt from repeated signed login strings."""
    return logins.login_sessions(_t(spark, folder, "login_log"), token)


def player_retention(spark, folder):
    """Per weekly sign-up cohort, how many players still bet in each later week."""
    return insights.player_retention(_t(spark, folder, "players"), _t(spark, folder, "game_rounds"))


def wallet_state_audit(spark, folder):
    """Stored balances and counters against those replayed from the raw logs."""
    from wagerlens.operators import books
    return books.wallet_state_audit(_t(spark, folder, "players"), _t(spark, folder, "bet_requests"),
                                    replay_wallets(spark, folder))


def rebuild_books(spark, folder):
    """Rounds, ledger, player balances and daily totals rebuilt from the raw logs; returns the ledger."""
    from wagerlens.operators import books
    return books.rebuild_books(spark, run_folder(spark, "books"), *(
        _t(spark, folder, name) for name in ("bet_requests", "bonus_claims", "players", "game_catalog", "seed_events")),
        levels=_levels(spark, folder))


# Game integrity -----------------------------------------------------------------

def improbable_wins(spark, folder):
    """Players who win a game more often than its rules allow by chance."""
    return integrity.improbable_wins(_t(spark, folder, "game_rounds"))


def seed_rings(spark, folder):
    """Groups of players tied by server seeds that they used in common."""
    return integrity.seed_rings(_t(spark, folder, "game_rounds"))


def rtp_drift(spark, folder):
    """Per game, the round from which its return to player changed most."""
    return integrity.rtp_drift(_t(spark, folder, "game_rounds"))


def expected_returns(spark, folder):
    """Per game, what its rules pay on average for the bets made, against what was declared and paid."""
    return integrity.expected_returns(_t(spark, folder, "game_rounds"), _t(spark, folder, "game_catalog"))


def seal_round_log(spark, folder):
    """One publishable hash per UTC day that commits to all of its rounds."""
    return sealing.seal_round_log(_t(spark, folder, "game_rounds"), run_folder(spark, "sealed"))


def predict_churn(spark, folder):
    """Each player's chance of placing no bet in the 14 days from 2026-04-15 (UTC)."""
    return churn.predict_churn(_t(spark, folder, "game_rounds"))


def repair_balances(spark, folder):
    """Player balances without the bets that only false money made possible."""
    return repair.repair_balances(*(_t(spark, folder, name) for name in ("wallet_ledger", "game_rounds", "players", "game_catalog")),
                                  run_folder(spark, "repaired"))
