"""Byte-level BPE by recursive SQL.

Each task splits its texts by the tokenizer's pattern and encodes every
distinct piece once.  DuckDB holds a piece as one row per token; a recursive
query joins neighbouring tokens with the merge table and contracts the
piece's leftmost pair of least rank until no pair is left.  Decoding joins ids
with the vocabulary and puts the bytes together in order.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from wagerlens.llm.textbytes import slices
from wagerlens.session import ship_library

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A piece costs the recursion its length squared; longer ones take a heap.
LONGEST_IN_SQL = 64
# Pieces whose ids a worker keeps from one batch to the next.
REMEMBERED = 1_500_000
SLICE_TEXT = 2 << 20
DECODED_ROWS = 256

ENCODE_SQL = f"""
WITH RECURSIVE state(piece, pos, id, done) AS (
  SELECT piece, pos, id, false FROM start
  UNION ALL
  (WITH pairs AS (
    SELECT piece, pos, id, lead(id) OVER w AS following, lag(pos) OVER w AS before FROM state WHERE NOT done
    WINDOW w AS (PARTITION BY piece ORDER BY pos)
  ), least AS (
    SELECT piece, min(m.id::BIGINT * {LONGEST_IN_SQL} + pos) AS best
    FROM pairs JOIN merges m ON m.first = pairs.id AND m.second = following GROUP BY piece
  )
  SELECT piece, pos, CASE WHEN pos = best % {LONGEST_IN_SQL} THEN (best // {LONGEST_IN_SQL})::INT ELSE id END, best IS NULL
  FROM pairs LEFT JOIN least USING (piece)
  WHERE best IS NULL OR before IS DISTINCT FROM best % {LONGEST_IN_SQL})
)
SELECT piece, list(id ORDER BY pos) AS ids FROM state WHERE done GROUP BY piece ORDER BY piece
"""
# The connection's one thread takes the sorted rows in their order.
DECODE_SQL = """
SELECT text, string_agg(bytes, '') AS bytes
FROM (SELECT text, bytes FROM tokens JOIN vocabulary USING (id) ORDER BY pos)
GROUP BY text ORDER BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """Encoder and decoder of one vocabulary, with its tables in an in-process DuckDB."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.forget()
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        pairs = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t))
                 if t[:i] in ranks and t[i:] in ranks]
        first, second, merged = (pa.array(x, pa.int32()) for x in zip(*pairs)) if pairs else [pa.array([], pa.int32())] * 3
        self.table("merges_in", first=first, second=second, id=merged)
        # One character for each byte, so that DuckDB can join parts of a UTF-8 character.
        self.table("vocabulary_in", id=pa.array(ranks.values(), pa.int32()),
                   bytes=pa.array([t.decode("latin-1") for t in ranks]))
        self.db.execute("CREATE TABLE merges AS SELECT * FROM merges_in")
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM vocabulary_in")

    def forget(self) -> None:
        """Drop the ids kept from earlier batches."""
        self.known: dict[str, int] = {}
        self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def table(self, name: str, **columns: pa.Array) -> None:
        self.db.register(name, pa.table(columns))

    def merge_long(self, piece: bytes) -> list[int]:
        """The same contraction with a heap of pairs, for a piece of any length."""
        ids, ranks = [piece[i:i + 1] for i in range(len(piece))], self.ranks
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(r, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (r := ranks.get(ids[i] + ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = left + right, None, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (r := ranks.get(ids[a] + ids[b])) is not None:
                    heapq.heappush(heap, (r, a, ids[a], ids[b]))
        return [ranks[t] for t in ids if t is not None]

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, list[int]]:
        """Ids of each distinct piece."""
        out, short = {}, []
        for piece in pieces:
            data = piece.encode()
            if len(data) > LONGEST_IN_SQL:
                out[piece] = self.merge_long(data)
            else:
                short.append((piece, data))
        if short:
            lengths = np.array([len(b) for _, b in short])
            data = np.frombuffer(b"".join(b for _, b in short), np.uint8)
            begin = np.repeat(np.cumsum(lengths) - lengths, lengths)
            self.table("start", piece=pa.array(np.repeat(np.arange(len(short), dtype=np.int32), lengths)),
                       pos=pa.array((np.arange(len(data)) - begin).astype(np.int32)), id=pa.array(self.single[data]))
            found = self.db.sql(ENCODE_SQL).to_arrow_table()
            out.update(zip((p for p, _ in short), found.column("ids").to_pylist()))
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the number of ids of each text."""
        split = [self.split(t) for t in texts]
        new = {p for pieces in split for p in pieces}.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.forget()
            new = {p for pieces in split for p in pieces}
        found = self.encode_pieces(new)
        self.known.update(zip(found, range(len(self.known), len(self.known) + len(found))))
        self.lengths = np.concatenate([self.lengths, np.fromiter(map(len, found.values()), np.int64, len(found))])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found.values()), np.int32)])
        counts = np.fromiter(map(len, split), np.int64, len(split))
        rows = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, counts.sum())
        begin, lengths = (np.cumsum(self.lengths) - self.lengths)[rows], self.lengths[rows]
        ends = np.cumsum(lengths)
        at = np.arange(lengths.sum()) + np.repeat(begin - (ends - lengths), lengths)
        totals = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
        return self.ids[at], np.diff(totals)

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """The bytes that each text's ids stand for (``encode``'s two arrays)."""
        out = [b""] * len(lengths)
        if len(ids):
            self.table("tokens", text=pa.array(np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)),
                       pos=pa.array(np.arange(len(ids), dtype=np.int32)), id=pa.array(ids))
            found = self.db.sql(DECODE_SQL).to_arrow_table()
            for i, data in zip(found.column("text").to_pylist(), found.column("bytes").to_pylist()):
                out[i] = data.encode("latin-1")
        return out


# The codec of a worker process, with the broadcast it was built from.
CODECS: dict[int, Codec] = {}


def codec(ranks: Broadcast, pattern: str) -> Codec:
    key = hash((ranks._jbroadcast.id() if ranks._jbroadcast else ranks._path, pattern))
    if key not in CODECS:
        CODECS.clear()
        CODECS[key] = Codec(ranks.value, pattern)
    return CODECS[key]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN, decoded: bool = False) -> DataFrame:
    """Add ``ids`` (array of int) of the whole ``text`` of each row, as the
    ranks and the split pattern define them, without special tokens.

    ``decoded`` also turns the ids back into bytes in the same pass.  A null
    text counts as empty and gives no ids.  Other columns are kept; those
    named like a result are replaced.
    """
    made = ["ids", "decoded"] if decoded else ["ids"]
    docs = docs.drop(*made)
    spark = docs.sparkSession
    ship_library(spark)
    table = spark.sparkContext.broadcast(ranks)
    schema = StructType([*docs.schema.fields, StructField("ids", ArrayType(IntegerType()))])
    if decoded:
        schema = schema.add("decoded", BinaryType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(table, pattern)
        for batch in batches:
            for part in slices(batch, most=SLICE_TEXT):
                ids, lengths = own.encode([t or "" for t in part.column("text").to_pylist()])
                offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
                new = [pa.ListArray.from_arrays(offsets, pa.array(ids))]
                if decoded:
                    new.append(pa.array(own.decode(ids, lengths), pa.binary()))
                yield pa.RecordBatch.from_arrays([*part.columns, *new], [*part.schema.names, *made])

    return docs.mapInArrow(run, schema)


def decode_ids(df: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """Add ``decoded`` (binary): the bytes that ``ids`` stands for (null: empty)."""
    df = df.drop("decoded")
    ship_library(df.sparkSession)
    table = df.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(table, pattern)
        for batch in batches:
            for start in range(0, len(batch), DECODED_ROWS):
                part = batch.slice(start, DECODED_ROWS)
                rows = part.column("ids")
                lengths = pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False).astype(np.int64)
                texts = own.decode(rows.flatten().to_numpy(zero_copy_only=False).astype(np.int32), lengths)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 [*part.schema.names, "decoded"])

    return df.mapInArrow(run, StructType([*df.schema.fields, StructField("decoded", BinaryType())]))
