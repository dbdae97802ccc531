"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut the same bytes, so their tokens are compared by byte
ranges: two tokens are linked where their ranges overlap, and places where both
end a token cut a text into groups.  How many texts hold a pair of token ids
linked is counted over the whole corpus by external runs.  Each task packs its
texts into parts; a part sends one sorted, compressed run of its distinct pairs
to each of ``BUCKETS`` owners of first ids.  An owner merges its runs, k at a
time from a heap, into one list ordered by first id, which yields each first
id's highest count, and answers every run in its own order.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from wagerlens.llm.staging import written
from wagerlens.llm.textbytes import slices, text_bytes
from wagerlens.session import ship_library

BUCKETS = 256
SLICE_TEXT = 1 << 20
# A part is closed at this many pairs of text and linked ids, or texts.
PAIRS_PER_PART, TEXTS_PER_PART = 2_000_000, 20_000
RUNS_AT_ONCE = 64
# A byte-level tokenizer never joins text across a space that a word follows.
WORD_BREAK = re.compile(r" (?=\S)")
# Words, and ids of words, that a worker keeps from one batch to the next.
WORDS_KEPT, IDS_KEPT = 500_000, 10_000_000
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
CORPUS = ["n_best", "count_sum"]
REPLY = "__part long, __bucket long, __totals binary"


def byte_characters() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte: printable
    bytes stand for themselves, the others follow from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """The bytes of every token, one after the other, with their offsets."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.begin = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of ``ids``, one after the other."""
        lengths = self.lengths[ids]
        shift = self.begin[ids] - (np.cumsum(lengths) - lengths)
        return self.data[np.repeat(shift, lengths) + np.arange(lengths.sum())]


class Tokenizers:
    """A byte-level tokenizer (A) and a piece tokenizer with byte fallback (B), loaded from their files' bytes."""

    def __init__(self, first: bytes, second: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(first.decode())
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=second)
        names = {i: t for t, i in self.a.get_vocab().items()}
        byte = byte_characters()
        self.first = Vocabulary([bytes(byte[c] for c in names[i]) if i in names and all(c in byte for c in names[i])
                                 else names.get(i, "").encode() for i in range(max(names) + 1)])
        self.second = Vocabulary([bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                                  for i in range(self.b.get_piece_size()) for piece in [self.b.id_to_piece(i)]])
        self.by_word = self.a.normalizer is None and type(self.a.pre_tokenizer).__name__ == "ByteLevel"
        self.forget()
        # Decimal ids, each with room for the sign that follows it.
        self.decimals = Vocabulary([b"%d," % i for i in range(max(len(self.first.lengths), len(self.second.lengths)))])

    def forget(self) -> None:
        """Drop the words kept from earlier batches."""
        self.known: dict[str, int] = {}
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode_first(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text by the byte-level tokenizer, which sees each distinct word once."""
        if not self.by_word:
            return [np.array(e.ids, np.int64) for e in self.a.encode_batch(texts, add_special_tokens=False)]
        split = [WORD_BREAK.split(t) for t in texts]
        if len(self.known) > WORDS_KEPT or len(self.ids) > IDS_KEPT:
            self.forget()
        new = list(set(chain.from_iterable(split)).difference(self.known))
        # A text that begins with a word leaves an empty piece before it.
        found = [e.ids for e in self.a.encode_batch([w if not w or w[0] == " " else f" {w}" for w in new], add_special_tokens=False)]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, found), np.int64, len(found))])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int64)])
        count = np.fromiter(map(len, split), np.int64, len(split))
        rows = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, count.sum())
        sizes = self.sizes[rows]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat((np.cumsum(self.sizes) - self.sizes)[rows] - (ends - sizes), sizes) + np.arange(sizes.sum())]
        return np.split(ids, ends[np.cumsum(count) - 1][:-1]) if texts else []

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        return (self.encode_first([" " + t for t in texts]),
                [np.array(ids, np.int64) for ids in self.b.encode(texts, num_threads=1)])

    def align(self, texts: list[str | None], digest: bool) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Per text the four ``COUNTS`` and its groups; and the text, pair and occurrences of every distinct link.

        A pair is one number: first id times the size of the second vocabulary, plus second id."""
        given = [i for i, t in enumerate(texts) if t]
        a, b = self.encode([texts[i] for i in given])
        counts, groups = np.zeros((len(COUNTS), len(texts)), np.int64), [""] * len(texts)
        whole = [i for i, (x, y) in enumerate(zip(a, b)) if self.same(" " + texts[given[i]], x, y)]
        if not whole:
            return counts, groups, *np.zeros((3, 0), np.int64)
        rows = np.array([given[i] for i in whole])
        a, b = [a[i] for i in whole], [b[i] for i in whole]
        n_a, n_b = (np.array([len(x) for x in side]) for side in (a, b))
        a, b = np.concatenate(a), np.concatenate(b)
        end_a, end_b = np.cumsum(self.first.lengths[a]), np.cumsum(self.second.lengths[b])
        # Between two neighbouring ends lies one overlap of one token of each side.
        ends = np.sort(np.concatenate([end_a, end_b]), kind="stable")
        ends = ends[np.append(True, ends[1:] != ends[:-1])]
        at_a, at_b = np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)
        cuts = ends[(end_a[at_a] == ends) & (end_b[at_b] == ends)]
        last = end_a[np.cumsum(n_a) - 1]
        who = np.searchsorted(last, ends)
        counts[:, rows] = n_a, n_b, np.bincount(np.searchsorted(last, cuts), minlength=len(rows)), np.bincount(who)
        for row, text in zip(rows, self.written_groups(a, b, end_a, end_b, cuts, n_a + n_b)):
            groups[row] = hashlib.sha256(text).hexdigest() if digest else text.decode()
        size = len(self.first.lengths) * len(self.second.lengths)
        links, occurs = np.unique(who * size + a[at_a] * len(self.second.lengths) + b[at_b], return_counts=True)
        return counts, groups, rows[links // size], links % size, occurs

    def same(self, text: str, a: np.ndarray, b: np.ndarray) -> bool:
        """Whether both sides' tokens are exactly the bytes of ``text``."""
        data = np.frombuffer(text.encode(), np.uint8)
        return all(np.array_equal(v.joined(ids), data) for v, ids in ((self.first, a), (self.second, b)))

    def written_groups(self, a: np.ndarray, b: np.ndarray, end_a: np.ndarray, end_b: np.ndarray, cuts: np.ndarray,
                       n_tokens: np.ndarray) -> Iterator[memoryview]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        upto_a, upto_b = np.searchsorted(end_a, cuts) + 1, np.searchsorted(end_b, cuts) + 1
        ids, sign = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
        ids[np.arange(len(a)) + np.append(0, upto_b)[np.searchsorted(cuts, end_a)]] = a
        ids[np.arange(len(b)) + upto_a[np.searchsorted(cuts, end_b)]] = b
        sign[upto_a + np.append(0, upto_b[:-1]) - 1] = ord("|")
        sign[upto_a + upto_b - 1] = ord(";")
        data, ends = self.decimals.joined(ids), np.cumsum(self.decimals.lengths[ids])
        data[ends - 1] = sign
        ends = ends[np.cumsum(n_tokens) - 1]
        data = data.tobytes()
        for begin, end in zip(np.append(0, ends[:-1]), ends):
            yield data[begin:end - 1]


# The tokenizers of a worker process, with the broadcast they were built from.
LOADED: dict[int, Tokenizers] = {}


def tokenizers(files: Broadcast) -> Tokenizers:
    key = hash(files._jbroadcast.id() if files._jbroadcast else files._path)
    if key not in LOADED:
        LOADED.clear()
        LOADED[key] = Tokenizers(*files.value)
    return LOADED[key]


def packed(*columns: np.ndarray) -> bytes:
    """Whole numbers below 2**32, one column after the other, compressed."""
    return zstandard.compress(np.concatenate(columns).astype(np.uint32).tobytes(), 1)


def unpacked(data: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint32).reshape(columns, -1).astype(np.int64)


def merged(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One run of distinct keys with their summed counts, from sorted runs: a
    heap hands out the shortest ones, ``RUNS_AT_ONCE`` at a time."""
    heap = [(len(keys), i, keys, counts) for i, (keys, counts) in enumerate(runs)]
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        taken = [heapq.heappop(heap) for _ in range(min(RUNS_AT_ONCE, len(heap)))]
        keys, counts = (np.concatenate([run[i] for run in taken]) for i in (2, 3))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        heapq.heappush(heap, (len(first), made, keys[first], np.add.reduceat(counts[order], first)))
        made += 1
    return heap[0][2:]


class Part:
    """Texts of one task whose links travel together."""

    def __init__(self) -> None:
        self.texts, self.pairs, self.links = 0, 0, []

    def add(self, texts: int, who: np.ndarray, pair: np.ndarray, occurs: np.ndarray) -> None:
        self.links.append((who + self.texts, pair, occurs))
        self.texts, self.pairs = self.texts + texts, self.pairs + len(who)

    def rows(self, second_size: int) -> Iterator[tuple[int, bytes, bytes | None]]:
        """Bucket (-1: the links themselves) and packed content."""
        who, pair, occurs = (np.concatenate(c) for c in zip(*self.links))
        distinct, at, count = np.unique(pair, return_inverse=True, return_counts=True)
        first = distinct // second_size
        owner = first % BUCKETS
        order = np.argsort(owner, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        yield -1, packed(who, place[at], occurs)
        cuts = np.searchsorted(owner[order], np.arange(BUCKETS + 1))
        for b in np.flatnonzero(np.diff(cuts)):
            own = order[cuts[b]:cuts[b + 1]]
            yield int(b), packed(first[own], distinct[own] % second_size, count[own])


def align_tokens(docs: DataFrame, first: bytes, second: bytes, digest: bool = False) -> DataFrame:
    """Links between the tokens of two tokenizers over ``docs (text, ...)``.

    ``first`` is the content of a byte-level tokenizer's JSON file, which gets a
    space before each text; ``second`` that of a sentencepiece model, which adds
    that space itself.  Special tokens' strings count as plain text.  Every row
    comes back once, without ``text``, with ``n_a, n_b`` (tokens), ``n_groups``,
    ``n_links``, ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``; their SHA-256 with
    ``digest``), ``n_best`` (links whose pair is in as many texts as any of its
    first id) and ``count_sum`` (over links, how many texts hold the pair).
    Texts that are null, empty or not reproduced exactly by both tokenizers have
    no tokens: zeros and an empty string.  Repeated rows count as texts of their
    own.  Other columns are kept; those named like a result are replaced.
    """
    spark = docs.sparkSession
    ship_library(spark)
    files = spark.sparkContext.broadcast((first, second))
    kept = docs.drop(*COUNTS, *CORPUS, "groups")
    own = [f for f in kept.schema.fields if f.name != "text"]
    made = [*(StructField(c, LongType()) for c in COUNTS), StructField("groups", StringType())]
    inner = [*(StructField(c, LongType()) for c in ("__part", "__at", "__bucket")), StructField("__packed", BinaryType())]
    staged = StructType([StructField(f.name, f.dataType) for f in own] + made + inner)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, part, number, task = tokenizers(files), Part(), 0, TaskContext.get().partitionId()

        def close() -> Iterator[pa.RecordBatch]:
            rows = list(part.rows(len(both.second.lengths))) if part.links else []
            for start in range(0, len(rows), 64):
                some = rows[start:start + 64]
                new = {"__part": pa.array([task << 32 | number] * len(some)), "__bucket": pa.array([r[0] for r in some]),
                       "__packed": pa.array([r[1] for r in some], pa.binary())}
                yield pa.RecordBatch.from_arrays([new.get(n, pa.nulls(len(some), t)) for n, t in types], [n for n, _ in types])

        types = []
        for batch in batches:
            if not types:
                types = [(f.name, batch.schema.field(f.name).type) for f in own]
                types += [*((c, pa.int64()) for c in COUNTS), ("groups", pa.string()),
                          *((f.name, pa.binary() if f.name == "__packed" else pa.int64()) for f in inner)]
            for piece in slices(batch, most=SLICE_TEXT):
                counts, groups, *links = both.align(piece.column("text").to_pylist(), digest)
                n = len(piece)
                yield pa.RecordBatch.from_arrays(
                    [*(piece.column(f.name) for f in own), *(pa.array(c) for c in counts), pa.array(groups, pa.string()),
                     pa.array([task << 32 | number] * n), pa.array(np.arange(n) + part.texts), pa.nulls(n, pa.int64()),
                     pa.nulls(n, pa.binary())], [n for n, _ in types])
                part.add(n, *links)
                if part.pairs >= PAIRS_PER_PART or part.texts >= TEXTS_PER_PART:
                    yield from close()
                    part, number = Part(), number + 1
        yield from close()

    def answer(key: tuple, table: pa.Table) -> pa.Table:
        """The count and the highest count of each pair that a part asked for."""
        runs = []
        for data in table.column("__packed"):
            a, b, count = unpacked(data.as_py(), 3)
            runs.append((a << 32 | b, count))
        pairs, totals = merged(runs)
        begin = np.flatnonzero(np.append(True, np.diff(pairs >> 32) != 0))
        best = np.repeat(np.maximum.reduceat(totals, begin), np.diff(np.append(begin, len(pairs))))
        back = [packed(totals[at], totals[at] == best[at]) for keys, _ in runs for at in [np.searchsorted(pairs, keys)]]
        return pa.table([table.column("__part"), pa.array([key[0].as_py()] * len(back)), pa.array(back, pa.binary())],
                        names=["__part", "__bucket", "__totals"])

    result = StructType([*staged.fields[:len(own) + len(made)], *(StructField(c, LongType()) for c in CORPUS)])

    def add_up(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        """Fold the counts of a part's pairs into its texts."""
        is_text = [at is not None for at in table.column("__at").to_pylist()]
        texts, sums = table.filter(pa.array(is_text)), np.zeros((2, sum(is_text)), np.int64)
        if len(answers):
            who, at, occurs = unpacked(table.filter(pa.array([not x for x in is_text])).column("__packed")[0].as_py(), 3)
            replies = sorted(zip(answers.column("__bucket").to_pylist(), answers.column("__totals").to_pylist()))
            totals, best = np.concatenate([unpacked(data, 2) for _, data in replies], axis=1)
            np.add.at(sums[0], who, occurs * best[at])
            np.add.at(sums[1], who, occurs * totals[at])
        at = texts.column("__at").to_numpy()
        for name, column in zip(CORPUS, sums):
            texts = texts.append_column(name, pa.array(column[at]))
        return texts.select([f.name for f in result])

    table = written(kept.mapInArrow(run, staged), "aligned-texts")
    asked = table.filter("__bucket >= 0").select("__part", "__bucket", "__packed")
    answers = asked.groupBy("__bucket").applyInArrow(answer, REPLY)
    texts = table.filter(F.coalesce("__bucket", F.lit(-1)) < 0).drop("__bucket")
    return texts.groupBy("__part").cogroup(answers.groupBy("__part")).applyInArrow(add_up, result)
