"""Vectors of several widths in one table, made up for the test."""

from wagerlens.llm.near_vectors import near_vectors


def test_each_width_is_compared_within_itself(spark):
    rows = [(0, [1.0, 2.0, 3.0], 0), (1, [1.0, 2.0], 0), (2, [1.0, 2.01], 0), (3, [1.0, 2.0, 3.01], 0), (4, [5.0], 0)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == {
        0: (1, 0), 1: (1, 1), 2: (1, 1), 3: (1, 0), 4: (0, 4)}
