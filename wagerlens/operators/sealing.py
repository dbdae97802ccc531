"""Sealing the round log: one publishable hash per day that commits to every round of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlens.functions.ordered import ordered_scan
from wagerlens.sources.sinks import write_table
from wagerlens.sources.tables import distinct_rounds

SEALED = ("id", "user_id", "game_id", "bet_amount", "result", "payout", "is_win", "server_seed", "client_seed", "nonce",
          "created_at")
# Stands for the day of rounds without a time while days are join keys.
NO_DAY = -(1 << 31)
# Levels of the hash tree that one task folds at once: 4,096 hashes at most.
LEVELS_AT_ONCE = 12


def leaf_hash() -> Column:
    """The hash of one round: of the hashes of its values, null ones left empty."""
    def text(name: str) -> Column:
        return (F.unix_micros(name) if name == "created_at" else F.col(name)).cast("string")

    return F.sha2(F.array_join(F.array(*[F.coalesce(F.sha2(text(c), 256), F.lit("")) for c in SEALED]), ","), 256)


def _paired(hashes: Column) -> Column:
    """The next level up: the hash of each pair of neighbours; a last one without a partner moves up."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(hashes) - 1) / 2).cast("int")), lambda i: F.when(
        2 * i + 1 < F.size(hashes), F.sha2(F.concat(F.get(hashes, 2 * i), F.get(hashes, 2 * i + 1)), 256)
    ).otherwise(F.get(hashes, 2 * i)))


def seal_round_log(rounds: DataFrame, folder: str, before: DataFrame | None = None,
                   levels: int = LEVELS_AT_ONCE) -> DataFrame:
    """Seal each UTC day's rounds under the root of a hash tree; returns ``date, rounds, root``.

    Written to ``folder``: ``leaves`` (each round's id, day, position and hash),
    ``hashes_<n>`` (the tree above them: day, level, position and hash),
    ``roots``, and with the roots kept ``before`` also ``changed``, the days
    whose root differs from the one kept or is gone.  :func:`proof` reads a
    round's way to the root from these tables.

    A round's position is its rank by id within the day, counted in buckets, so
    a day may hold most of the log.  The tree is then folded ``levels`` levels a
    shuffle, by aligned blocks: a third shuffle is only needed beyond 16 million
    rounds a day.
    """
    spark = rounds.sparkSession
    day = F.coalesce(F.unix_date(F.to_date("created_at")), F.lit(NO_DAY))
    sealed = distinct_rounds(rounds.select("id", day.alias("day"), leaf_hash().alias("hash")))
    ranked = ordered_scan(sealed, "day", "id", sums={"rank": F.lit(1)})
    write_table(ranked.select("id", "day", (F.col("rank") - 1).alias("position"), "hash"), f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")
    counts = leaves.groupBy("day").agg(F.count(F.lit(1)).alias("rounds"))
    most = counts.agg(F.max("rounds")).first()[0] or 0

    top, done = leaves.select("day", "position", "hash"), 0
    while most > 1 << done:
        blocks = top.groupBy("day", F.shiftright("position", levels).alias("block")).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("position", "hash"))), lambda x: x["hash"]).alias("hashes"))
        tree = F.aggregate(F.sequence(F.lit(1), F.lit(levels)), F.array("hashes"),
                           lambda below, _: F.concat(below, F.array(_paired(F.element_at(below, -1)))))
        nodes = (blocks.select("day", "block", F.posexplode(tree).alias("up", "hashes")).filter("up > 0")
                 .select("day", "block", "up", F.posexplode("hashes").alias("at", "hash"))
                 .select("day", (F.col("up") + done).alias("level"),
                         (F.expr(f"shiftleft(block, {levels} - up)") + F.col("at")).alias("position"), "hash"))
        path = f"{folder}/hashes_{done // levels}"
        write_table(nodes, path)
        done += levels
        top = spark.read.parquet(path).filter(F.col("level") == done).select("day", "position", "hash")

    date = F.when(F.col("day") != NO_DAY, F.date_from_unix_date("day"))
    write_table(top.join(counts, "day").select(date.alias("date"), "rounds", F.col("hash").alias("root")), f"{folder}/roots")
    roots = spark.read.parquet(f"{folder}/roots")
    if before is not None:
        write_table(changed_days(before, roots), f"{folder}/changed")
    return roots


def changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days sealed ``before`` whose root is now another or gone."""
    old, new = before.select("date", F.col("root").alias("kept_root")), after.select(F.col("date").alias("__date"), "root")
    return (old.join(new, old["date"].eqNullSafe(new["__date"]), "left")
            .filter(~F.col("kept_root").eqNullSafe(F.col("root"))).select("date", "kept_root", "root"))


def proof(folder: str, leaf: DataFrame) -> DataFrame:
    """The hashes that lead from one round to its day's root: ``level, on_left, hash``, lowest level first.

    ``leaf`` is the round's row of the ``leaves`` that :func:`seal_round_log`
    wrote to ``folder``.  Joining the round's hash with each in turn, on its
    left where ``on_left``, and hashing the result gives the root.
    """
    spark, found = leaf.sparkSession, leaf.first()
    leaves = spark.read.parquet(f"{folder}/leaves").select("day", F.lit(0).alias("level"), "position", "hash")
    size = leaves.filter(F.col("day") == found["day"]).count()
    steps = max(size - 1, 0).bit_length()
    nodes = leaves if steps < 2 else leaves.unionByName(spark.read.parquet(f"{folder}/hashes_*"))
    partner = F.expr(f"shiftright({found['position']}L, level) ^ 1L")
    return (nodes.filter((F.col("day") == found["day"]) & (F.col("level") < steps) & (F.col("position") == partner))
            .select("level", (F.col("position") % 2 == 0).alias("on_left"), "hash").orderBy("level"))
