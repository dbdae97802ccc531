"""Whitening against a direct eigendecomposition, on made-up vectors with odd ones among them."""

import numpy as np
import pytest

from wagerlens.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<double>, n string"
draw = np.random.default_rng(5)
GOOD = (draw.standard_normal((300, 24)) * np.geomspace(3, 0.1, 24)).tolist()
ODD = [None, [], [None] * 24, [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0], [0.0] * 24]


def test_components_match_a_direct_solution(spark):
    vectors = GOOD + GOOD[:40] + ODD
    found = {r.vec_id: r for r in whiten(spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], VECTORS)).collect()}
    assert sorted(found) == [*range(340), 346]
    x = np.floor(256 * np.array(GOOD + [ODD[-1]])).astype(np.int64)
    n, sums = len(x), x.sum(0)
    covariance = (x - sums / n).T @ (x - sums / n) / n
    values, axes = (part[..., ::-1] for part in np.linalg.eigh(covariance))
    expected = (x - sums / n) @ axes[:, :4] / np.sqrt(values[:4])
    got = np.array([found[i].whitened for i in [*range(300), 346]])
    assert np.abs(got * np.sign((got * expected).sum(0)) - expected).max() < 1e-9
    assert [found[i].deviation for i in range(300)] == ((n * x - sums) ** 2).sum(1)[:300].tolist()
    assert found[0].explained == pytest.approx(values[:4] / np.trace(covariance))
    assert found[0].n == n and found[0].identity_error < 1e-9 and found[300].whitened == found[0].whitened


def test_vectors_without_variance_and_empty_tables(spark):
    same = whiten(spark.createDataFrame([(i, [1.0, 2.0], "x") for i in range(3)], VECTORS)).collect()
    assert [(r.n, r.deviation, r.whitened) for r in same] == [(1, 0, [])] * 3
    line = whiten(spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0], "x") for i in range(5)], VECTORS)).collect()
    assert {len(r.whitened) for r in line} == {1} and line[0].explained == pytest.approx([1.0])
    assert whiten(spark.createDataFrame([], VECTORS)).count() == 0


def test_deviations_beyond_a_long_are_null(spark):
    huge = whiten(spark.createDataFrame([(0, [1e30, 0.0], "x"), (1, [0.0, 1.0], "x")], VECTORS)).collect()
    assert [r.deviation for r in huge] == [None, None]
