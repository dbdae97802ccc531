"""Near-duplicate embeddings by lattice hashing.

Unit vectors are projected at random to eight dimensions and rounded to the
nearest point of the E8 lattice, the densest packing there.  A vector lives in
one cell per table and is compared with the inhabitants of that cell and of the
neighbouring cells nearest to it.  Every pair that meets is verified by its
cosine, inside the task that holds the cell: pairs are counted and joined to
groups there and never written out.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from collections.abc import Iterator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlens.llm.components import components, smallest_linked
from wagerlens.llm.staging import written
from wagerlens.llm.textbytes import mix
from wagerlens.session import ship_library

# At cosine 0.98, one table finds 99.9 % of the pairs with these values.
TABLES, CELL, PROBES = 3, 0.2, 10
# Inhabitants and askers of a cell that one task compares; fuller cells are dealt to several tasks.
CELL_SHARE = 20_000
# Vectors compared at a time, so that even a block in which all are alike has few pairs.
BLOCK = 512
ENTRIES_PER_TASK = 50_000


def neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8."""
    out = []
    for i, j in combinations(range(8), 2):
        for s, t in product((1, -1), repeat=2):
            v = np.zeros(8)
            v[i], v[j] = s, t
            out.append(v)
    out += [np.array(v) for v in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in v) % 2 == 0]
    return np.array(out)


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest point of E8 to each row: the better of the even-sum integers and their half shift."""
    def even(x: np.ndarray) -> np.ndarray:
        point = np.rint(x)
        odd = np.flatnonzero(point.sum(1) % 2)
        off = x[odd] - point[odd]
        worst = np.abs(off).argmax(1)
        point[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
        return point

    whole, half = even(x), even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1)
    return np.where(closer[:, None], whole, half)


def cell_codes(points: np.ndarray, table: int) -> np.ndarray:
    code = np.full(points.shape[:-1], table + 1, np.uint64)
    for axis in range(8):
        code = mix(code ^ (np.rint(points[..., axis] * 2).astype(np.int64).astype(np.uint64)))
    return code.view(np.int64)


def lattice_cells(vectors: np.ndarray, seed: int, tables: int = TABLES, cell: float = CELL,
                  probes: int = PROBES) -> np.ndarray:
    """For each vector and table, the codes of its own cell (first) and of the nearest ``probes`` others."""
    unit = vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    around, out = neighbours(), np.empty((len(unit), tables, probes + 1), np.int64)
    for t in range(tables):
        draw = np.random.default_rng([seed, t])
        width = max(unit.shape[1], 8)
        axes = np.linalg.qr(draw.normal(size=(width, 8)))[0][:unit.shape[1]] * np.sqrt(width / 64) / cell
        # Plain loops: a row's sums must not depend on the rows beside it.
        x = np.einsum("ij,jk->ik", unit, axes) + draw.random(8)
        home = nearest_point(x)
        near = np.argsort(-np.einsum("ij,kj->ik", x - home, around), axis=1, kind="stable")[:, :probes]
        out[:, t, 0] = cell_codes(home, t)
        out[:, t, 1:] = cell_codes(home[:, None] + around[near], t)
    return out


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def first_meeting(cells: np.ndarray, table: int, asker: np.ndarray, host: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether the pair's meeting in ``table`` is its first, in order of table
    and then with the smaller id asking first."""
    def meets(a: np.ndarray, b: np.ndarray, t: int) -> np.ndarray:
        return (cells[a, t] == cells[b, t, :1]).any(1)

    low, high = np.where(ids[asker] < ids[host], (asker, host), (host, asker))
    before = (asker == high) & meets(low, high, table)
    for t in range(table):
        before |= meets(low, high, t) | meets(high, low, t)
    return ~before


def cell_links(raw: np.ndarray, unit: np.ndarray, ids: np.ndarray, weight: np.ndarray, asks: np.ndarray,
               home: np.ndarray, table: int, threshold: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """For the vectors of one share of a cell: the weight of their links that are
    first met here, and a vector that each is connected to by those.

    Pairs are counted block by block and not kept."""
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    cells, known = np.empty((len(ids), TABLES, PROBES + 1), np.int64), np.zeros(len(ids), bool)
    askers, hosts = np.flatnonzero(asks), np.flatnonzero(home)
    for i, j in product(range(0, len(askers), BLOCK), range(0, len(hosts), BLOCK)):
        asking, hosting = askers[i: i + BLOCK], hosts[j: j + BLOCK]
        a, b = np.nonzero(unit[asking] @ unit[hosting].T >= threshold)
        a, b = asking[a], hosting[b]
        a, b = a[a != b], b[a != b]
        if not len(a):
            continue
        new = np.zeros(len(ids), bool)
        new[a] = new[b] = True
        new &= ~known
        if new.any():
            cells[new], known[new] = lattice_cells(raw[new], seed), True
        first = first_meeting(cells, table, a, b, ids)
        a, b = a[first], b[first]
        np.add.at(links, a, weight[b])
        np.add.at(links, b, weight[a])
        apart = root[a] != root[b]
        if apart.any():
            root = smallest_linked(len(ids), root[a[apart]], root[b[apart]])[root]
    return links, root


def near_vectors(vectors: DataFrame, threshold: float = 0.98, seed: int = 5) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors (vec_id, embedding, label)``.

    Two vectors link when their labels are equal and not null and their cosine
    in double precision is at least ``threshold``.  ``n_links`` counts a
    vector's links, ``component_id`` is the smallest vec_id reachable over
    links, and the vector of that id is kept.  Vectors of each width
    are compared among themselves.  Vectors that are null, empty, zero or hold
    null or non-finite components link with nothing.  vec_id must be unique.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    wide = F.transform("embedding", lambda v: v.cast("double"))
    fine = (F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
            & F.exists("embedding", lambda v: v != 0) & F.col("label").isNotNull())
    able = vectors.filter(F.col("embedding").isNotNull() & fine).select("vec_id", "label", wide.alias("v"))
    # Equal vectors are compared once, with their number as weight.
    groups = written(able.groupBy("label", "v").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("weight")),
                     "distinct-vectors")
    members = able.join(groups, ["label", "v"]).select("vec_id", "id", "weight")

    def hash_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                block = batch.slice(start, BLOCK)
                widths = pc.list_value_length(block.column("v"))
                for width in widths.unique():
                    part = block.filter(pc.equal(widths, width))
                    cells = lattice_cells(matrix(part.column("v")), seed)
                    row, table, probe = (x.ravel() for x in np.indices(cells.shape))
                    once = part.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays(
                        [*once.columns, pa.array(table), pa.array(probe == 0), pa.array(cells.ravel())],
                        [*part.schema.names, "table", "home", "cell"])

    schema = "label int, v array<double>, id long, weight long, table long, home boolean, cell long"
    entries = groups.select(F.col("label").cast("int").alias("label"), "v", "id", "weight").mapInArrow(hash_cells, schema)
    full = written(entries.groupBy("label", "cell").agg(F.count(F.lit(1)).alias("__ask"), F.count_if("home").alias("__host"))
                   .filter((F.col("__ask") > CELL_SHARE) & (F.col("__host") > 0))
                   .select("label", "cell", F.ceil(F.col("__ask") / CELL_SHARE).alias("__asking"),
                           F.ceil(F.col("__host") / CELL_SHARE).alias("__hosting")), "full-cells")
    asking, hosting = (F.coalesce(c, F.lit(1).cast("long")) for c in ("__asking", "__hosting"))
    # A full cell is a grid of shares: those that ask are dealt to its rows, its inhabitants to its columns too.
    row, column = F.pmod(F.xxhash64("id", F.lit(1)), asking), F.pmod(F.xxhash64("id"), hosting)
    along = F.sequence(row * hosting, row * hosting + hosting - 1)
    down = F.sequence(column, column + (asking - 1) * hosting, hosting)
    dealt = (entries.join(full, ["label", "cell"], "left")
             .withColumn("share", F.explode(F.when(F.col("home"), F.array_union(along, down)).otherwise(along)))
             .withColumn("asks", F.floor(F.col("share") / hosting) == row)
             .withColumn("home", F.col("home") & (F.col("share") % hosting == column)))
    buckets = max(1, groups.count() * TABLES * (PROBES + 1) // ENTRIES_PER_TASK)
    dealt = dealt.select("id", "weight", "v", F.size("v").alias("width"), "label", "table", "cell", "share", "asks", "home",
                         F.pmod(F.xxhash64("label", "cell", "share"), F.lit(buckets)).alias("bucket"))

    def compare(table: pa.Table) -> pa.Table:
        ids, weight, asks, home = (table.column(c).to_numpy() for c in ("id", "weight", "asks", "home"))
        keys = np.stack([table.column(c).to_numpy() for c in ("share", "cell", "label")])
        order = np.lexsort(keys)
        cuts = np.flatnonzero(np.concatenate([[True], (np.diff(keys[:, order]) != 0).any(0)]))
        raw, tables = matrix(table.column("v")), table.column("table").to_numpy()
        v = raw / np.sqrt(np.einsum("ij,ij->i", raw, raw))[:, None]
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for rows in np.split(order, cuts[1:]):
            if len(rows) > 1 and home[rows].any():
                links[rows], first = cell_links(raw[rows], v[rows], ids[rows], weight[rows], asks[rows], home[rows],
                                                tables[rows[0]], threshold, seed)
                root[rows] = rows[first]
        some = np.flatnonzero(links)
        nodes, at = np.unique(ids, return_inverse=True)
        total = np.zeros(len(nodes), np.int64)
        np.add.at(total, at, links)
        low = smallest_linked(len(nodes), at[some], at[root[some]])
        linked = total > 0
        nodes, links, low = nodes[linked], total[linked], nodes[low[linked]]
        return pa.table([pa.array(nodes), pa.array(links), pa.array(low)], names=["id", "links", "root"])

    linked = written(dealt.groupBy("width", "bucket").applyInArrow(compare, "id long, links long, root long"), "vector-links")
    counts = linked.groupBy("id").agg(F.sum("links").alias("links"))
    roots = components(linked.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = members.join(counts, "id", "left").join(roots, "id", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
    return (vectors.select("vec_id").join(known, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
