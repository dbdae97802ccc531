"""Exact top-k inner products over norm-sorted vectors.

Vectors are rotated onto the principal axes of the data, so that the first few
coordinates carry most of each inner product.  A query meets the vectors from
the longest to the shortest, in blocks.  By the Cauchy-Schwarz inequality the
product can't exceed the lengths' product, nor the partial product over the
leading axes plus the product of the residual lengths; what can't reach the
query's current k-th best score is skipped.  Survivors are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagerlens.llm.staging import written
from wagerlens.session import ship_library

# Queries and vectors that one task compares, vectors per step, and leading axes of the partial product.
QUERY_BLOCK, VECTOR_BLOCK, STEP, LEADING = 512, 4096, 512, 16
FOUND = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, v``: floor(scale * x) of every component, for vectors without
    null or non-finite components (others, and empty ones, are left out)."""
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale).cast("long"))
    fine = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & fine).select(
        "vec_id", x.alias("v"))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Rotation onto the singular directions of all vectors, strongest first.

    Tasks send sums of outer products, whose size depends on ``width`` alone."""
    def gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = matrix(batch.column("v"))
            total += x.T @ x
        yield pa.record_batch([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["cell", "value"])

    cells = vectors.select("v").mapInArrow(gram, "cell long, value double").groupBy("cell").agg(F.sum("value"))
    total = np.zeros(width * width)
    for cell, value in cells.collect():
        total[cell] = value
    _, axes = np.linalg.eigh(total.reshape(width, width))
    return axes[:, ::-1].copy()


def search_block(queries: np.ndarray, ids: np.ndarray, floor: np.ndarray, vectors: np.ndarray, vec_ids: np.ndarray,
                 axes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, vec_id and score of all vectors that may be among the ``k``
    best of a query; ``floor`` is a score that its k-th best reaches for sure."""
    order = np.argsort(-np.einsum("ij,ij->i", vectors, vectors), kind="stable")
    vectors, vec_ids = vectors[order], vec_ids[order]
    lead = min(LEADING, vectors.shape[1])
    q, x = queries @ axes, vectors @ axes
    q_rest, x_rest = (np.sqrt(np.einsum("ij,ij->i", m[:, lead:], m[:, lead:])) for m in (q, x))
    q_norm, x_norm = (np.sqrt(np.einsum("ij,ij->i", m, m)) for m in (queries, vectors))
    slack = 1e-9 * (1 + q_norm * (x_norm[0] if len(x_norm) else 0))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for start in range(0, len(vectors), STEP):
        end = start + STEP
        live = np.flatnonzero(q_norm * x_norm[start] + slack >= floor)
        if not live.size:
            break
        bound = q[live, :lead] @ x[start:end, :lead].T + np.outer(q_rest[live], x_rest[start:end])
        row, col = np.nonzero(bound + slack[live, None] >= floor[live, None])
        row = live[row]
        score = np.einsum("ij,ij->i", queries[row], vectors[start + col])
        keep = (score >= floor[row]) & (ids[row] != vec_ids[start + col])
        row, col, score = row[keep], col[keep], score[keep]
        found.append((row, vec_ids[start + col], score))
        # The k-th best of this step raises the floor of queries that have as many.
        order = np.lexsort((-score, row))
        row, score = row[order], score[order]
        first = np.searchsorted(row, np.arange(len(queries)))
        many = np.flatnonzero(np.bincount(row, minlength=len(queries)) >= k)
        floor[many] = np.maximum(floor[many], score[first[many] + k - 1])
    row, vec, score = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int),) * 3
    order = np.lexsort((vec, -score, row))
    row, vec, score = row[order], vec[order], score[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], vec[rank < k], score[rank < k]


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query with their rank, ties to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` highest inner products.

    Both inputs have ``vec_id`` and ``embedding`` of one width; components
    become floor(scale * x) and scores are exact integers (while below 2**53).
    A query never finds rows of its own vec_id, and a repeated
    query counts once.  Vectors that are null, empty
    or hold null or non-finite components take no part, as query or candidate.
    The longest vectors answer all queries first; their k-th scores then let
    most blocks of shorter vectors be skipped.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    all_vectors = written(whole_vectors(vectors, scale), "whole-vectors")
    asked = written(whole_vectors(queries, scale).dropDuplicates(["vec_id"]), "whole-queries")
    first = all_vectors.select(F.size("v")).first()
    if first is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = first[0]
    axes = principal_axes(all_vectors, width)
    squares = F.aggregate("v", F.lit(0).cast("long"), lambda acc, x: acc + x * x)
    query_blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = asked.withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)))
    longest = all_vectors.orderBy(squares.desc(), "vec_id").limit(VECTOR_BLOCK)
    blocks = max(1, -(-all_vectors.count() // VECTOR_BLOCK))

    def search(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        empty = pa.table([pa.array([], pa.int64())] * 3, names=["query_id", "vec_id", "score"])
        if not len(left) or not len(right):
            return empty
        ids, found = left.column("vec_id").to_numpy(), right.column("vec_id").to_numpy()
        floor = left.column("floor").to_numpy().astype(np.float64)
        row, vec, score = search_block(matrix(left.column("v").combine_chunks()), ids, floor,
                                       matrix(right.column("v").combine_chunks()), found, axes, k)
        return pa.table([pa.array(ids[row].astype(np.int64)), pa.array(vec.astype(np.int64)),
                         pa.array(score.astype(np.int64))], names=["query_id", "vec_id", "score"])

    def against(asked: DataFrame, candidates: DataFrame, blocks: int) -> DataFrame:
        """Every query block meets every block of candidates once."""
        every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
        every_query = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long")))
        left = asked.select("vec_id", "v", "floor", "query_block", every_block.alias("block"))
        right = candidates.select("vec_id", "v", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"),
                                  every_query.alias("query_block"))
        return (left.groupBy("query_block", "block").cogroup(right.groupBy("query_block", "block"))
                .applyInArrow(search, FOUND))

    start = written(best(against(asked.withColumn("floor", F.lit(float("-inf"))), longest, 1), k), "longest-first")
    floors = start.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"),
                                                     F.col("score").cast("double").alias("__floor"))
    asked = (asked.join(floors.groupBy("vec_id").agg(F.min("__floor").alias("__floor")), "vec_id", "left")
             .withColumn("floor", F.coalesce("__floor", F.lit(float("-inf")))))
    return best(against(asked, all_vectors, blocks), k).select("query_id", "rank", "vec_id", "score")
