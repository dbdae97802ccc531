"""Quality filter by importance resampling.

Two generative models of hashed words and word pairs are counted: one over
texts that people marked as good, one over all raw text.  A text's importance
grows with the mean log ratio of the two over its words and pairs; labelled
texts that the models have not seen tell where good text ends and how fast the
odds of a good text rise beyond that point.  Texts are drawn without replacement
in proportion to these odds by Gumbel top-k: noise from a hash of the document
is added to each log weight and the k highest are kept.  The noise so decides
between borderline texts and hardly ever against a clear one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wagerlens.llm.staging import written
from wagerlens.llm.textbytes import mix, slices, span_hashes, text_bytes, words
from wagerlens.session import ship_library

FEATURES = 1 << 16
# Labelled texts that are looked at, at most.
LABELLED = 20_000
# Short texts say little: so many neutral words and pairs are added to each.
NEUTRAL = 20


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Cells of all words and neighbouring pairs, and the numbers of their texts."""
    data, offsets = text_bytes(texts)
    starts, lengths, who = words(data, offsets)
    word = span_hashes(data, starts, lengths)
    same = who[1:] == who[:-1]
    pair = mix(word[:-1] ^ (word[1:] * np.uint64(3)))[same]
    return (np.concatenate([word, pair]) % np.uint64(FEATURES)).astype(np.int64), np.concatenate([who, who[1:][same]])


def log_ratios(docs: DataFrame) -> np.ndarray:
    """Per feature cell: log probability in texts marked ``good`` minus that in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, good = np.zeros(FEATURES, np.int64), np.zeros(FEATURES, np.int64)
        for batch in batches:
            for part in slices(batch):
                cell, who = features(part.column("text"))
                marked = part.column("good").to_numpy(zero_copy_only=False).astype(bool)
                raw += np.bincount(cell, minlength=FEATURES)
                good += np.bincount(cell[marked[who]], minlength=FEATURES)
        yield pa.record_batch([pa.array(np.arange(FEATURES)), pa.array(raw), pa.array(good)], names=["cell", "raw", "good"])

    sums = docs.mapInArrow(count, "cell long, raw long, good long").groupBy("cell").agg(F.sum("raw"), F.sum("good"))
    totals = np.ones((2, FEATURES))
    for cell, raw, good in sums.collect():
        totals[:, cell] += raw, good
    raw, good = np.log(totals / totals.sum(1, keepdims=True))
    return good - raw


def mean_ratios(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Add ``log_weight``, the mean log ratio, to ``docs (text, ...)``; a text without words gets minus infinity."""
    table = docs.sparkSession.sparkContext.broadcast(ratios)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                cell, who = features(part.column("text"))
                n = np.bincount(who, minlength=len(part))
                total = np.bincount(who, table.value[cell], len(part))
                weight = np.where(n > 0, total / (n + NEUTRAL), -np.inf)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(weight)], [*part.schema.names, "log_weight"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("log_weight", DoubleType())]))


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight that separates good from bad texts with the least mean error rate of the two."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights)
    weights, good = weights[order], good[order]
    lost, kept = np.cumsum(good) / good.sum(), 1 - np.cumsum(~good) / (~good).sum()
    at = int(np.argmin(lost + kept))
    return float((weights[at] + weights[min(at + 1, len(weights) - 1)]) / 2)


def steepness(beyond: np.ndarray, good: np.ndarray) -> float:
    """How fast the log odds of a good text rise with its distance ``beyond`` the cut.

    The most likely slope of a logistic curve through the cut, both kinds of
    text weighing the same.  One more text of each kind, on the wrong side at the
    mean distance, keeps it finite where the kinds do not overlap.
    """
    if good.all() or not good.any():
        return 1.0
    typical = np.abs(beyond).mean() or 1.0
    inside = np.concatenate([np.where(good, beyond, -beyond), [-typical, -typical]])
    share = np.concatenate([np.where(good, 1 / good.sum(), 1 / (~good).sum()), [1 / good.sum(), 1 / (~good).sum()]])
    low, high = 1e-6 / typical, 1e6 / typical
    for _ in range(60):
        middle = np.sqrt(low * high)
        rising = (share * inside / (1 + np.exp(np.minimum(middle * inside, 700)))).sum() > 0
        low, high = (middle, high) if rising else (low, middle)
    return float(low)


def gumbel(key: Column, seed: int) -> Column:
    """Standard Gumbel noise hashed from ``key``."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, k: int, cells: int = 4096) -> float:
    """The ``k``-th largest ``value``, by counting ever finer ranges of values."""
    low, high = values.agg(F.min("value"), F.max("value")).first()
    while low < high:
        width = (high - low) / cells
        cell = F.least(F.floor((F.col("value") - low) / width), F.lit(cells - 1))
        counts = (values.filter(F.col("value").between(low, high)).groupBy(cell.alias("cell"))
                  .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
                  .orderBy(F.col("cell").desc()).collect())
        for row in counts:
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
    return high


def select_quality(docs: DataFrame, labels: DataFrame, seed: int = 11) -> DataFrame:
    """Add ``log_weight`` and ``selected`` to ``docs (doc_id, text, ...)``.

    ``labels (doc_id, quality)`` marks some texts as good (1) or bad (0); at
    most ``LABELLED`` of them, taken by hash, are used, half for the model of
    good text and half to learn what its log ratios mean.  ``log_weight`` is the
    log odds that a text is good.  k is the number of texts with even odds or
    better, and the k texts with the highest noisy weights are selected; ties at
    the last place are all selected.  Rows that repeat a doc_id share its noise.
    Null, empty and blank texts are never selected.  Without labels of both kinds
    every other text is.
    """
    ship_library(docs.sparkSession)
    docs = docs.drop("log_weight", "selected")
    half = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2))
    marked = written(labels.filter("quality is not null and doc_id is not null")
                     .groupBy("doc_id").agg(F.max("quality").alias("quality"))
                     .orderBy(F.xxhash64("doc_id")).limit(LABELLED)
                     .select("doc_id", "quality", half.alias("half")), "labels")
    texts = docs.select("doc_id", "text").join(marked, "doc_id", "left")
    good = F.coalesce((F.col("quality") == 1) & (F.col("half") == 0), F.lit(False))
    ratios = log_ratios(texts.select("text", good.alias("good")))
    means = written(mean_ratios(docs.select("doc_id", "text"), ratios)
                    .filter(F.col("log_weight") > float("-inf")).select("doc_id", "log_weight"), "mean-ratios")
    judged = means.join(marked.filter("half = 1"), "doc_id").select("log_weight", "quality").collect()
    mean, is_good = np.array([r[0] for r in judged]), np.array([r[1] == 1 for r in judged], bool)
    cut = best_cut(mean, is_good)
    start = cut if np.isfinite(cut) else 0.0
    odds = (F.col("log_weight") - start) * steepness(mean - start, is_good)
    noisy = F.col("log_weight") + gumbel(F.col("doc_id"), seed)
    k = means.filter(F.col("log_weight") > cut).count()
    last = kth_largest(means.withColumn("log_weight", odds).select(noisy.alias("value")), k) if k else float("inf")
    return mean_ratios(docs, ratios).withColumn("log_weight", odds).withColumn("selected", noisy >= last)
