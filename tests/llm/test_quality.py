"""Quality selection against a plain version, and how its noise decides."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from wagerlens.llm import quality

GOOD, BAD = [f"calm{i}" for i in range(40)], [f"loud{i}" for i in range(40)]


def mixed_texts(n, seed=5):
    """Made-up texts whose share of good words runs evenly from none to all."""
    draw = np.random.default_rng(seed)
    return [" ".join(draw.choice(GOOD if draw.random() < i / n else BAD) for _ in range(60)) for i in range(n)]


def test_weights_follow_a_plain_count_of_words_and_pairs(spark):
    texts = mixed_texts(120)
    labels = [(i, int(i >= 60)) for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weighed = quality.select_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    half = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(2)).alias("half")
    rows = {r.doc_id: r for r in weighed.select("*", half).collect()}

    grams = [t.split() + list(zip(t.split(), t.split()[1:])) for t in texts]
    raw = Counter(g for own in grams for g in own)
    good = Counter(g for i, own in enumerate(grams) if i >= 60 and rows[i].half == 0 for g in own)
    size = [sum(c.values()) + quality.FEATURES for c in (good, raw)]
    mean = np.array([sum(np.log((good[g] + 1) / size[0]) - np.log((raw[g] + 1) / size[1]) for g in own)
                     / (len(own) + quality.NEUTRAL) for own in grams])
    weight = np.array([rows[i].log_weight for i in range(120)])
    slope, start = np.polyfit(mean, weight, 1)
    # Two features seldom share a cell, so the fit is close but not exact.
    assert slope > 0 and np.corrcoef(mean, weight)[0, 1] > 0.999


def test_noise_decides_borderline_texts_only(spark):
    texts = mixed_texts(600)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").cache()
    labels = spark.createDataFrame([(i, int(i >= 300)) for i in range(600)], "doc_id long, quality int")
    runs = []
    for seed in (1, 2, 3):
        rows = quality.select_quality(docs, labels, seed).orderBy("doc_id").collect()
        weight, chosen = (np.array([r[c] for r in rows]) for c in ("log_weight", "selected"))
        plain = weight >= np.sort(weight)[-chosen.sum()]
        assert 0 < (plain != chosen).sum() < 120
        assert chosen[500:].mean() > 0.97 and chosen[:100].mean() < 0.1
        runs.append(chosen)
    assert (runs[0] != runs[1]).any() and (runs[1] != runs[2]).any()


def test_draws_are_in_proportion_to_the_weights(spark):
    # 4,000 made-up texts each of weights 1, 2 and 4; few are drawn, so shares hardly change on the way.
    weights = spark.range(12_000).select("id", F.log(F.pow(F.lit(2.0), F.col("id") % 3)).alias("log_weight"))
    drawn = np.zeros(3)
    for seed in range(4):
        noisy = weights.withColumn("value", F.col("log_weight") + quality.gumbel(F.col("id"), seed)).cache()
        last = quality.kth_largest(noisy, 600)
        top = noisy.filter(F.col("value") >= last)
        assert top.count() == 600
        for row in top.groupBy((F.col("id") % 3).alias("kind")).count().collect():
            drawn[row["kind"]] += row["count"]
    assert np.allclose(drawn / drawn.sum(), np.array([1, 2, 4]) / 7, atol=0.04)


def test_steepness_is_the_most_likely_slope():
    draw = np.random.default_rng(1)
    beyond = draw.normal(0, 1, 20_000)
    good = draw.random(20_000) < 1 / (1 + np.exp(-3 * beyond))
    assert abs(quality.steepness(beyond, good) - 3) < 0.2
    assert quality.steepness(np.array([-1.0, 1.0]), np.array([False, True])) < 10
    assert quality.steepness(np.array([1.0]), np.array([True])) == 1.0
