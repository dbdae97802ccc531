"""Corpus-wide totals of many small keys, by packed request and reply.

Texts are dealt into parts.  A part sends each of its distinct keys once, with
its own values, to the bucket that owns the key's hash range; the bucket merges
the values of all parts and answers each part in the order it asked.  Keys
travel as packed arrays, a few bytes each, and a key that is everywhere costs
one entry per part, so there are no hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_PART = 2048
# Names that the exchange uses, and what columns of the caller's with these names are called meanwhile.
LENT = {"part": "__own_part", "tie": "__own_tie"}
REQUEST = "part long, kind long, bucket long, low binary, high binary, data binary"
REPLY = "part long, kind long, bucket long, data binary, types long, sums array<long>"
REPLY_SCHEMA = pa.schema([("part", pa.int64()), ("kind", pa.int64()), ("bucket", pa.int64()), ("data", pa.binary()),
                          ("types", pa.int64()), ("sums", pa.list_(pa.int64()))])


def in_parts(docs: DataFrame, rows_per_part: int = ROWS_PER_PART) -> tuple[DataFrame, int]:
    """``docs (doc_id, text, ...)`` with ``part`` and ``tie``, which orders rows of one doc_id; and the number of parts."""
    parts = max(1, -(-docs.count() // rows_per_part))
    return docs.withColumns({"tie": F.xxhash64("text"), "part": F.pmod(F.xxhash64("doc_id"), F.lit(parts))}), parts


def in_order(table: pa.Table) -> pa.Table:
    """A part's rows in the same order every time."""
    return table.sort_by([("doc_id", "ascending"), ("tie", "ascending")])


def bucket_cuts(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's run begins among sorted ``keys``: buckets own equal ranges of the hash space."""
    owner = ((keys >> np.uint64(40)) * np.uint64(buckets)) >> np.uint64(24)
    return np.searchsorted(owner, np.arange(buckets + 1))


def request(part: int, kind: int, keys: np.ndarray, values: np.ndarray, buckets: int) -> Iterator[dict]:
    """Rows that ask for the totals of sorted distinct ``keys``; ``values`` has a row per column.

    48 bits of a key are sent beside its bucket, so two of n keys in a bucket
    are confused with a chance of n / 2**48."""
    cuts = bucket_cuts(keys, buckets)
    low, high = (keys >> np.uint64(8)).astype(np.uint32), (keys >> np.uint64(40)).astype(np.uint16)
    for b in np.flatnonzero(np.diff(cuts)):
        own = slice(cuts[b], cuts[b + 1])
        yield {"part": part, "kind": kind, "bucket": int(b), "low": low[own].tobytes(), "high": high[own].tobytes(),
               "data": np.ascontiguousarray(values[:, own]).tobytes()}


def merged(requests: DataFrame, dtype: type, merge: tuple[str, ...]) -> DataFrame:
    """Replies to ``requests`` whose values are ``dtype``; ``merge`` names ``sum`` or ``min`` for each column.

    Each bucket also answers part -1 with its number of distinct keys with a
    positive first value and the sums of its columns."""
    width = len(merge)

    def run(table: pa.Table) -> pa.Table:
        kind, bucket = table.column("kind")[0].as_py(), table.column("bucket")[0].as_py()
        low = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table.column("low")])
        high = np.concatenate([np.frombuffer(x.as_py(), np.uint16) for x in table.column("high")])
        data = [np.frombuffer(x.as_py(), dtype).reshape(width, -1) for x in table.column("data")]
        sizes, values = [d.shape[1] for d in data], np.concatenate(data, axis=1)
        order = np.argsort(low.astype(np.uint64) | (high.astype(np.uint64) << np.uint64(32)), kind="stable")
        new = np.ones(len(order), bool)
        new[1:] = (low[order][1:] != low[order][:-1]) | (high[order][1:] != high[order][:-1])
        starts, at = np.flatnonzero(new), np.empty(len(order), np.int64)
        at[order] = np.cumsum(new) - 1
        totals = np.stack([(np.add if how == "sum" else np.minimum).reduceat(column[order], starts)
                           for how, column in zip(merge, values)]).astype(dtype)
        ends = np.cumsum(sizes)
        back = [np.ascontiguousarray(totals[:, at[e - n: e]]).tobytes() for e, n in zip(ends, sizes)]
        rows = len(back) + 1
        return pa.table([pa.array([*table.column("part").to_pylist(), -1]), pa.array([kind] * rows),
                         pa.array([bucket] * rows), pa.array([*back, b""], pa.binary()),
                         pa.array([0] * (rows - 1) + [int((totals[0] > 0).sum())]),
                         pa.array([[]] * (rows - 1) + [totals.sum(1, dtype=np.int64).tolist()], pa.list_(pa.int64()))],
                        schema=REPLY_SCHEMA)

    return requests.groupBy("kind", "bucket").applyInArrow(run, REPLY)


def replies(table: pa.Table, kind: int, dtype: type, width: int) -> np.ndarray:
    """One part's answers of a kind, in the order of the keys it asked for."""
    rows = [(b.as_py(), d.as_py()) for k, b, d in zip(*(table.column(c) for c in ("kind", "bucket", "data")))
            if k.as_py() == kind]
    data = [np.frombuffer(d, dtype).reshape(width, -1) for _, d in sorted(rows, key=lambda r: r[0])]
    return np.concatenate(data, axis=1) if data else np.zeros((width, 0), dtype)


def asked(docs: DataFrame, ask: Callable[[int, pa.Table], Iterator[dict]]) -> DataFrame:
    """Requests of every part: ``ask`` gets a part's number and its rows."""
    schema = pa.schema([(n, pa.binary() if t == "binary" else pa.int64())
                        for n, t in (c.split() for c in REQUEST.split(", "))])

    def run(table: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(list(ask(table.column("part")[0].as_py(), in_order(table))), schema=schema)

    return docs.groupBy("part").applyInArrow(run, REQUEST)
