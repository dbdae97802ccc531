"""Groups in which all members are alike keep their exact results in bounded memory, on made-up rows."""

import tracemalloc

import numpy as np

from wagerlens.llm import near_vectors


def alike(n, width=16):
    draw = np.random.default_rng(3)
    return draw.normal(size=width) + draw.normal(size=(n, width)) * 0.01


def test_full_cells_are_dealt_out_by_askers_and_inhabitants(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_SHARE", 40)
    sizes = []
    written = near_vectors.written

    def watched(df, name):
        out = written(df, name)
        if name == "full-cells":
            sizes.extend(out.select("__asking", "__hosting").collect())
        return out

    monkeypatch.setattr(near_vectors, "written", watched)
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(alike(150))]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {(r.n_links, r.component_id) for r in found.collect()} == {(149, 0)}
    assert max(asking for asking, _ in sizes) > 1


def test_pairs_of_a_cell_are_not_kept():
    n = 3000
    x = alike(n)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    every = np.ones(n, bool)
    tracemalloc.start()
    links, root = near_vectors.cell_links(x, unit, np.arange(n), np.ones(n, np.int64), every, every, 0, 0.98, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Nine million pairs would take 144 MB as positions alone.
    assert peak < 120e6 and (links > 0).all() and len(set(root)) == 1
