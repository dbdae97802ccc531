"""Mix sources to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times whose mean is
its source's repetition rate: the copies the target mix asks of the source,
divided by its documents.  The count inverts the Poisson distribution at a
uniform number hashed from the document and a seed, so any executor that
recomputes a document gets the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlens.llm.staging import written

# A larger mean is split into equal Poisson parts, which add up to the same
# distribution and keep exp(-mean) far from underflow.
LARGEST_MEAN = 64.0


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) hashed from ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(2**53))


def poisson_steps(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... as an array that ends where it reaches 1 in double precision."""
    start = F.struct(F.exp(-mean).alias("term"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("steps"))
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")

    def step(acc: Column, k: Column) -> Column:
        term = acc.term * mean / k
        return F.struct(term.alias("term"), (acc.sum + term).alias("sum"),
                        F.concat(acc.steps, F.array(acc.sum + term)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step).getField("steps")


def source_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, exponent: float = 0.7,
                 size: float = 1.0) -> DataFrame:
    """``source, documents, rate``: mean copies of each document of a source.

    ``weights`` are the sources' shares of the result (relative; sources left
    out get none).  Without them a source weighs its number of documents to
    the power ``exponent``, which lifts small sources.  The result has about
    ``size`` times as many documents as the input.
    """
    counts = written(docs.groupBy("source").agg(F.count(F.lit(1)).alias("documents")), "source-counts")
    if weights is None:
        weighted = counts.withColumn("weight", F.pow(F.col("documents").cast("double"), F.lit(exponent)))
    else:
        table = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()],
                                                  "__of string, weight double")
        weighted = counts.join(table, F.col("source").eqNullSafe(F.col("__of"))).drop("__of")
    documents = counts.agg(F.sum("documents")).first()[0] or 0
    all_weights = weighted.agg(F.sum("weight")).first()[0] or 1.0
    rate = F.col("weight") * F.lit(size * documents / all_weights) / F.col("documents")
    return weighted.select("source", "documents", rate.alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, exponent: float = 0.7,
                size: float = 1.0, seed: int = 17) -> DataFrame:
    """``docs (doc_id, text, source, ...)`` repeated to the target mix, in random order.

    Every copy keeps all columns and gets ``copy`` (from 1; replaced if
    present).  A null source is a source of its own.  Rows that repeat a
    doc_id get the same number of copies; a null doc_id draws by its text.
    An empty input gives an empty result.
    """
    docs = docs.drop("copy")
    rates = source_rates(docs, weights, exponent, size).filter("rate > 0")
    parts = F.ceil(F.col("rate") / LARGEST_MEAN).cast("int")
    rates = written(rates.select(F.col("source").alias("__source"), parts.alias("__parts"),
                                 poisson_steps(F.col("rate") / parts).alias("__steps")), "source-rates")
    who = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("text"))
    drawn = F.aggregate(F.sequence(F.lit(1), F.col("__parts")), F.lit(0), lambda acc, part: acc + F.size(
        F.filter("__steps", lambda s: s <= uniform(F.col("__who"), F.lit(seed), part))))
    copies = (docs.withColumn("__who", who)
              .join(rates, F.col("source").eqNullSafe(F.col("__source")))
              .withColumn("__copies", drawn).filter("__copies > 0")
              .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
              .withColumn("__order", F.xxhash64("__who", F.lit(seed), F.lit("order"), "copy")))
    return (copies.select(*docs.columns, "copy", "__order").repartition("__order")
            .sortWithinPartitions("__order").drop("__order"))
