"""Day seals against plain hashing, their laws, and proofs of single rounds."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from wagerlens.operators.sealing import SEALED, proof, seal_round_log
from wagerlens.session import ensure_utc
from wagerlens.sources.tables import read_table


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_value(value):
    if isinstance(value, bool):
        return str(value).lower()
    return str(value)


def plain_roots(rows):
    """Per date: the number of rounds and the root, by folding lists."""
    days = defaultdict(dict)
    for r in rows:
        values = [r[c] for c in SEALED[:-1]] + [r["micros"]]
        days[r["day"]][r["id"]] = digest(",".join("" if v is None else digest(plain_value(v)) for v in values))
    found = {}
    for day, leaves in days.items():
        level = [leaves[i] for i in sorted(leaves)]
        while len(level) > 1:
            level = [digest("".join(level[i:i + 2])) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
        found[day] = (len(leaves), level[0])
    return found


def sealed(df):
    return {r.date: (r.rounds, r.root) for r in df.collect()}


def test_roots_equal_plain_hashing(spark, small, odd, tmp_path):
    ensure_utc(spark)
    for name, folder, levels in (("small", small, 3), ("odd", odd, 12)):
        rounds = read_table(spark, folder, "game_rounds")
        rows = rounds.withColumns({"micros": F.unix_micros("created_at"), "day": F.to_date("created_at")}).collect()
        assert sealed(seal_round_log(rounds, str(tmp_path / name), levels=levels)) == plain_roots(rows)


def test_changes_show_and_repeats_do_not(spark, small, tmp_path):
    ensure_utc(spark)
    rounds = read_table(spark, small, "game_rounds").filter("id < 400")
    kept = seal_round_log(rounds, str(tmp_path / "first"))
    again = rounds.union(rounds).orderBy(F.rand(3))
    assert sealed(seal_round_log(again, str(tmp_path / "second"), before=kept)) == sealed(kept)
    assert spark.read.parquet(str(tmp_path / "second/changed")).count() == 0
    one = rounds.filter("created_at is not null").agg(F.min("id").alias("id"), F.min_by(F.to_date("created_at"), "id").alias("d")).first()
    seal_round_log(rounds.withColumn("payout", F.when(F.col("id") == one.id, F.col("payout") + 1).otherwise(F.col("payout"))),
                   str(tmp_path / "third"), before=kept)
    assert [r.date for r in spark.read.parquet(str(tmp_path / "third/changed")).collect()] == [one.d]


def test_a_round_proves_itself(spark, tmp_path):
    ensure_utc(spark)
    # Made-up rounds: eleven on one day, one on the next.
    rounds = spark.range(12).select(
        "id", *[F.lit(None).cast(t).alias(c) for c, t in zip(SEALED[1:-1], (
            "bigint", "string", "bigint", "string", "bigint", "boolean", "string", "string", "bigint"))],
        F.timestamp_seconds(F.when(F.col("id") < 11, F.col("id")).otherwise(F.lit(90_000))).alias("created_at"))
    folder = str(tmp_path / "sealed")
    roots = {r.rounds: r.root for r in seal_round_log(rounds, folder, levels=2).collect()}
    leaves = spark.read.parquet(f"{folder}/leaves")
    for number in (0, 5, 10, 11):
        leaf = leaves.filter(F.col("id") == number)
        value = leaf.first().hash
        for step in proof(folder, leaf).collect():
            value = digest(step.hash + value if step.on_left else value + step.hash)
        assert value == roots[1 if number == 11 else 11]


def test_an_empty_log_has_no_seals(spark, small, tmp_path):
    assert seal_round_log(read_table(spark, small, "game_rounds").limit(0), str(tmp_path / "none")).count() == 0
