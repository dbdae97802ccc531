"""Exact ordered replay of every player's wallet over bets and bonus claims.

Admission depends on the live balance, the nonce on earlier admissions and
the outcome on the nonce, so no window can express it.  Everything that does
not depend on the balance (parsing, static admission checks, the seed in
force, the claim's day, the game settings) is computed first with DataFrame
operations; then events are hash-partitioned by player, sorted by seq inside
each partition, and one pass over the sorted stream carries each player's
state (balance, nonce, counters, bonus days) across Arrow batches.  A
player's events are streamed, never materialised as one group; players fold in
parallel across partitions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlens.functions import games, rules
from wagerlens.functions.documents import config_int
from wagerlens.functions.ordered import ordered_scan
from wagerlens.functions.sizing import broadcast_if_small
from wagerlens.operators.requests import admit_bets, parse_bet_requests
from wagerlens.operators.seeds import seed_and_nonce
from wagerlens.operators.settlement import game_outcome
from wagerlens.session import checkpoint_root, ship_library

OPENING_BALANCE = 10000
DAILY_BONUS = 10000

EVENT_SCHEMA = ("seq bigint, user_id bigint, kind string, status string, nonce bigint, payout bigint, "
                "balance_after bigint")
STATE_SCHEMA = ("user_id bigint, balance bigint, last_nonce bigint, total_wagered bigint, total_won bigint, "
                "games_played bigint, last_bonus_day date, last_seq bigint")

# Columns with a player's balance and last nonce before the events at hand.
START = ("start_balance", "start_nonce")

# Admission verdicts that come before the funds check.
_BEFORE_FUNDS = ("malformed", "missing_params", "user_not_found", "banned")


def wallet_events(requests: DataFrame, claims: DataFrame, players: DataFrame, catalog: DataFrame,
                  seed_events: DataFrame, levels: int | None = None) -> DataFrame:
    """Bets and claims with every balance-independent verdict precomputed.

    ``known`` tells whether the player exists.  Of a known player's claims in
    one UTC day the first by seq is ``ok``, the others ``already_claimed``.
    """
    known = players.select(F.col("id").alias("user_id"), F.lit(True).alias("__known")).distinct()
    is_known = F.col("__known").isNotNull()
    admitted = admit_bets(parse_bet_requests(requests), players, catalog, check_funds=False)
    seeded = seed_and_nonce(admitted, seed_events, levels=levels, active=F.col("status") == "ok").drop("seed_hash")
    config = broadcast_if_small(catalog.select(F.col("id").alias("__cfg_id"), F.col("config").alias("__config")))
    rows = config_int(F.col("__config"), "rows")
    grid = config_int(F.col("__config"), "grid_size")
    bets = (seeded.join(config, F.col("game_id") == F.col("__cfg_id"), "left").join(known, "user_id", "left")
            .select("seq", "user_id", F.lit("bet").alias("kind"), is_known.alias("known"), F.col("status").alias("static_status"),
                    "bet_amount", F.lit(None).cast("date").alias("day"), "seed_status", "server_seed",
                    "client_seed", "game_id", "target", "condition", "choice", "risk", "mines", "clicks",
                    F.when(F.coalesce(rows, F.lit(0)) != 0, rows).otherwise(F.lit(games.DEFAULT_PLINKO_ROWS))
                    .alias("plinko_rows"),
                    F.when(F.coalesce(grid, F.lit(0)) != 0, grid).otherwise(F.lit(games.DEFAULT_GRID_SIZE))
                    .alias("grid_size")))
    taps = claims.select("seq", "user_id", F.to_date("ts").alias("day")).dropDuplicates(["seq"])
    first = taps.groupBy("user_id", "day").agg(F.min("seq").alias("seq")).select("seq", F.lit(True).alias("__first"))
    bonus = (taps.join(known, "user_id", "left").join(first, "seq", "left")
             .select("seq", "user_id", F.lit("bonus").alias("kind"), is_known.alias("known"),
                     F.when(~is_known, F.lit("user_not_found")).when(F.col("__first"), F.lit("ok"))
                     .otherwise(F.lit("already_claimed")).alias("static_status"),
                     F.lit(None).cast("bigint").alias("bet_amount"), "day"))
    return bets.unionByName(bonus, allowMissingColumns=True)


def _fold(batches, nonce_mode: str, opening: int, bonus: int, emit_state: bool):
    """Fold sorted ``(user_id, seq)`` batches, carrying state across batches."""
    current = None
    state = None

    def fresh(ev):
        state = {"user_id": ev.user_id, "balance": opening, "last_nonce": 0, "total_wagered": 0, "total_won": 0,
                 "games_played": 0, "last_bonus_day": None, "last_seq": None, "bonus_days": [], "events": 0}
        start_balance = _value(getattr(ev, "start_balance", None))
        if start_balance is not None:
            state["balance"] = int(start_balance)
            state["last_nonce"] = int(_value(ev.start_nonce) or 0)
        return state

    for pdf in batches:
        out = []
        states = []
        for ev in pdf.itertuples(index=False):
            if ev.user_id != current:
                if emit_state and state is not None and state["events"]:
                    states.append(state)
                current = ev.user_id
                state = fresh(ev)
            status, nonce, payout, after = _apply(ev, state, nonce_mode, bonus)
            out.append((ev.seq, ev.user_id, ev.kind, status, nonce, payout, after))
        if emit_state:
            if states:
                yield _state_frame(states)
        else:
            yield pd.DataFrame(out, columns=["seq", "user_id", "kind", "status", "nonce", "payout",
                                             "balance_after"])
    if emit_state and state is not None and state["events"]:
        yield _state_frame([state])


def _state_frame(states):
    cols = ["user_id", "balance", "last_nonce", "total_wagered", "total_won", "games_played",
            "last_bonus_day", "last_seq"]
    return pd.DataFrame([{c: s[c] for c in cols} for s in states], columns=cols)


def _as_date(v):
    """A ``datetime.date`` from whatever date type pandas hands over."""
    if v is None or isinstance(v, float) or v is pd.NaT:
        return None
    return v.date() if hasattr(v, "date") and callable(v.date) else v


def _value(v):
    return None if v is None or (isinstance(v, float) and v != v) else v


def _apply(ev, state, nonce_mode, bonus):
    """Apply one event to a player's state; return its status, nonce, payout
    and the balance after it (null for unknown players)."""
    static = ev.static_status
    if not ev.known:
        return static, None, None, None
    state["events"] += 1
    state["last_seq"] = int(ev.seq)
    if ev.kind == "bonus":
        day = _as_date(ev.day)
        number = day.toordinal() if day else 0
        # Earlier runs of a stream may have granted the day.
        if static == "ok" and number not in state["bonus_days"]:
            state["bonus_days"].append(number)
            state["last_bonus_day"] = max(filter(None, (state["last_bonus_day"], day)), default=None)
            state["balance"] += bonus
            return "granted", None, None, state["balance"]
        return "already_claimed", None, None, state["balance"]
    bet = _value(ev.bet_amount)
    bet = None if bet is None else int(bet)
    if static in _BEFORE_FUNDS:
        return static, None, None, state["balance"]
    if bet is not None and state["balance"] < bet:
        return "insufficient_balance", None, None, state["balance"]
    if static != "ok":
        return static, None, None, state["balance"]
    if ev.seed_status not in ("own", "shared"):
        return "no_seed", None, None, state["balance"]
    nonce = state["last_nonce"] + 1
    clicks = ev.clicks
    settled = rules.settle(
        ev.game_id, ev.server_seed, ev.client_seed, nonce, bet, target=_value(ev.target),
        condition=ev.condition, choice=ev.choice, risk=ev.risk, mines_count=int(_value(ev.mines) or 0),
        clicks=[] if clicks is None else [int(c) if c is not None and c == c else None for c in clicks],
        plinko_rows=int(ev.plinko_rows), grid_size=int(ev.grid_size), nonce_mode=nonce_mode)
    if settled is None:
        return "error", None, None, state["balance"]
    _, _, payout = settled
    state["last_nonce"] = nonce
    state["balance"] = state["balance"] - bet + payout
    state["total_wagered"] += bet
    state["total_won"] += payout
    state["games_played"] += 1
    return "settled", nonce, payout, state["balance"]


def fold_wallets(events: DataFrame, nonce_mode: str = "add", opening: int = OPENING_BALANCE,
                 bonus: int = DAILY_BONUS, final_state: bool = False,
                 partitions: int | None = None) -> DataFrame:
    """Run the ordered fold: per-event statuses, or each player's final state."""
    spark = events.sparkSession
    ship_library(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = events.repartition(n, "user_id").sortWithinPartitions("user_id", "seq")

    def run(batches):
        return _fold(batches, nonce_mode, opening, bonus, final_state)

    return ordered.mapInPandas(run, STATE_SCHEMA if final_state else EVENT_SCHEMA)


def _speculate(events: DataFrame, nonce_mode: str, opening: int, bonus: int) -> DataFrame:
    """Every event under the assumption that every playable bet is accepted.

    Bonus grants do not depend on the balance.  With all playable bets accepted, the
    nonce is a running count and the payouts are plain column expressions
    (JVM side, in parallel); the balance before each event is a running sum.
    The result is exact for each player up to the first playable bet that the
    balance cannot cover.
    """
    playable = ((F.col("kind") == "bet") & (F.col("static_status") == "ok")
                & F.coalesce(F.col("seed_status").isin("own", "shared"), F.lit(False))
                & games.can_settle(F.col("game_id"), F.col("risk")))
    first = ordered_scan(events.withColumn("__playable", playable), "user_id", "seq",
                         sums={"__prior_bets": F.col("__playable").cast("int")}, inclusive=False)
    first = (first.withColumn("__prior_bets", F.col("__prior_bets") + F.coalesce("start_nonce", F.lit(0)))
             .withColumn("__nonce", F.col("__prior_bets") + 1))
    stage, outcome = game_outcome(
        F.col("game_id"), F.col("server_seed"), F.col("client_seed"), F.col("__nonce"), F.col("target"),
        F.col("condition"), F.col("choice"), F.col("risk"), F.col("mines"), F.col("clicks"),
        F.col("plinko_rows"), F.col("grid_size"), nonce_mode)
    gated = {k: F.when(F.col("__playable"), v) for k, v in stage.items()}
    settled = (first.withColumns(gated).withColumn("__o", F.when(F.col("__playable"), outcome))
               .withColumn("__payout", games.floored_payout(F.col("bet_amount"), F.col("__o.is_win"),
                                                            F.col("__o.multiplier")))
               .drop("__o", *stage.keys()))
    granted = (F.col("kind") == "bonus") & (F.col("static_status") == "ok")
    delta = (F.when(granted, F.lit(bonus))
             .when(F.col("__playable"), F.col("__payout") - F.col("bet_amount"))
             .otherwise(F.lit(0)))
    scanned = ordered_scan(settled.withColumn("__granted", granted).withColumn("__delta", delta),
                           "user_id", "seq", sums={"__before": F.col("__delta")}, inclusive=False)
    return scanned.withColumn("__before", F.col("__before") + F.coalesce("start_balance", F.lit(opening)))


def replay_wallets_fast(events: DataFrame, nonce_mode: str = "add", opening: int = OPENING_BALANCE,
                        bonus: int = DAILY_BONUS) -> DataFrame:
    """The exact wallet fold, sequential only where it has to be.

    :func:`_speculate` settles every player in parallel assuming funds never
    run out.  Up to a player's first playable bet that the balance cannot
    cover, that is the exact history.  From that bet on, the player's events
    go through the ordered fold, started from the exact state there (balance,
    last nonce).  Players who never run short need no fold.
    The speculative table feeds three branches, so it is written once with a
    reliable checkpoint under ``spark.checkpoint.dir`` (which also cuts its
    lineage) instead of being recomputed per branch.

    ``start_balance`` and ``start_nonce``, if ``events`` has them, are where a
    player's wallet stood before; null means a new player.
    """
    checkpoint_root(events.sparkSession)
    own = [c for c in events.columns if c not in START]
    events = events.select(*own, *[F.col(c) if c in events.columns else F.lit(None).cast("bigint").alias(c) for c in START])
    spec = _speculate(events, nonce_mode, opening, bonus).checkpoint(eager=True)
    short = F.col("__playable") & (F.col("__before") < F.col("bet_amount"))
    breaks = (spec.filter(short).groupBy("user_id")
              .agg(F.min_by(F.struct(F.col("seq").alias("seq"), F.col("__before").alias("balance"),
                                     F.col("__prior_bets").alias("nonce")),
                            F.col("seq")).alias("__break")))
    x = spec.join(breaks, "user_id", "left")
    head = x.filter(F.col("__break").isNull() | (F.col("seq") < F.col("__break.seq")))
    tail = x.filter(F.col("__break").isNotNull() & (F.col("seq") >= F.col("__break.seq")))

    after = F.when(F.col("known"), F.col("__before") + F.col("__delta"))
    bet_status = (F.when(F.col("static_status").isin(*_BEFORE_FUNDS), F.col("static_status"))
                  .when(F.coalesce(F.col("__before") < F.col("bet_amount"), F.lit(False)),
                        F.lit("insufficient_balance"))
                  .when(F.col("static_status") != "ok", F.col("static_status"))
                  .when(~F.coalesce(F.col("seed_status").isin("own", "shared"), F.lit(False)), F.lit("no_seed"))
                  .when(~F.col("__playable"), F.lit("error"))
                  .otherwise(F.lit("settled")))
    status = (F.when(F.col("kind") == "bonus",
                     F.when(F.col("__granted"), F.lit("granted")).otherwise(F.col("static_status")))
              .otherwise(bet_status))
    settled = status == "settled"
    exact = head.select("seq", "user_id", "kind", status.alias("status"),
                        F.when(settled, F.col("__nonce")).cast("bigint").alias("nonce"),
                        F.when(settled, F.col("__payout")).cast("bigint").alias("payout"),
                        after.cast("bigint").alias("balance_after"))
    started = (tail.withColumn("start_balance", F.col("__break.balance"))
               .withColumn("start_nonce", F.col("__break.nonce"))
               .select(*own, *START))
    return exact.unionByName(fold_wallets(started, nonce_mode, opening, bonus))


def replay_wallets(requests: DataFrame, claims: DataFrame, players: DataFrame, catalog: DataFrame,
                   seed_events: DataFrame, nonce_mode: str = "add", levels: int | None = None) -> DataFrame:
    """Status, nonce, payout and balance after each bet and bonus claim."""
    return replay_wallets_fast(wallet_events(requests, claims, players, catalog, seed_events, levels), nonce_mode)
