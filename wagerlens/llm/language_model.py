"""Bigram language model with deleted interpolation.

The probability of a word mixes its maximum-likelihood estimates after the word
before it, on its own, and as one of equally likely words.  The mixture weights
depend on how often the context was seen, in buckets of doubling frequency.
They are learned by expectation-maximisation on a part of the training texts
whose own counts are deleted first, so that the model is judged on words it
has not counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from wagerlens.llm.staging import written
from wagerlens.llm.tally import LENT, ROWS_PER_PART, asked, in_order, merged, replies, request
from wagerlens.llm.textbytes import LOWER, mix, span_hashes, text_bytes, words
from wagerlens.session import ship_library

END = np.uint64(0x5BD1E9955BD1E995)
WORD, PAIR = 0, 1
BUCKETS = 48
# Held-out words are summed up in cells of 1/8 of a doubling of their estimates.
CELLS_PER_DOUBLING = 8
ROUNDS = 60


def deal_apart(docs: DataFrame) -> tuple[DataFrame, int, int]:
    """``docs`` with their ``part`` and ``tie``; the number of parts, and the first that holds deleted texts only.

    Rows are dealt by id and text, so texts without an id spread out."""
    deleted = F.col("__role") == 2
    rows, apart = docs.agg(F.count(F.lit(1)), F.count_if(deleted)).first()
    first, second = (max(1, -(-n // ROWS_PER_PART)) for n in (rows - apart, apart))
    place = F.xxhash64("doc_id", "text")
    part = F.when(deleted, F.pmod(place, F.lit(second)) + first).otherwise(F.pmod(place, F.lit(first)))
    return docs.withColumns({"tie": F.xxhash64("text"), "part": part}), first + second, first


def token_stream(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every token and of the pair it ends, and its text's number.

    Each text's words, with A-Z lower-cased, are followed by one end token,
    which also is the context of the next text's first word."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, lengths, who = words(data, offsets)
    n = len(offsets) - 1
    tokens, owner = np.full(len(starts) + n, END), np.empty(len(starts) + n, np.int64)
    at = np.arange(len(starts)) + who
    tokens[at], owner[at] = span_hashes(data, starts, lengths), who
    owner[np.cumsum(np.bincount(who, minlength=n)) + np.arange(n)] = np.arange(n)
    before = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)
    return tokens, mix(mix(before) + tokens), owner


def learn_weights(events: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Mixture weights (pair, word, uniform) per context bucket by expectation-maximisation.

    ``events`` has rows of bucket, pair and word estimate relative to the
    uniform one, and number of words."""
    bucket, n = events[:, 0].astype(int), events[:, 3]
    parts = np.stack([events[:, 1], events[:, 2], np.ones(len(events))], axis=1)
    weights = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(rounds):
        share = weights[bucket] * parts
        share *= (n / share.sum(1))[:, None]
        # One expected word of each kind keeps empty buckets at equal weights.
        total = np.stack([np.bincount(bucket, share[:, j], BUCKETS) for j in range(3)], axis=1) + 1e-3
        weights = total / total.sum(1, keepdims=True)
    weights[0] = np.array([0, weights[0, 1], weights[0, 2]]) / weights[0, 1:].sum()
    return weights


def context_bucket(count: np.ndarray) -> np.ndarray:
    """0 for a context never seen, else 1 + the whole part of its count's logarithm to base 2."""
    return np.where(count > 0, np.floor(np.log2(np.maximum(count, 1))) + 1, 0).astype(int)


def score_texts(docs: DataFrame, learn: str, deleted: str) -> DataFrame:
    """``docs (doc_id, text, ...)`` with the log10 probability of every whole text.

    ``learn`` and ``deleted`` are SQL conditions: which texts are counted, and
    which of them are held out to learn the mixture weights.  Added columns:
    ``n_tokens, n_known`` (tokens seen in training), ``train_tokens,
    base_score`` (single words with one added to each count) and ``score``.
    A null text counts as empty and has one token, its end.  Repeated rows count
    as texts of their own.

    The held-out texts lie in parts of their own, so the pass that learns the
    weights reads no others.
    """
    ship_library(docs.sparkSession)
    made = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    role = F.when(F.expr(deleted) & F.expr(learn), 2).when(F.expr(learn), 1).otherwise(0).cast("long")
    kept = docs.drop("__role", *made).withColumn("__role", role).withColumnsRenamed(LENT)
    dealt, parts, apart = deal_apart(kept)

    def ask(part: int, table: pa.Table):
        tokens, pairs, owner = token_stream(table.column("text"))
        held = table.column("__role").to_numpy()[owner]
        for kind, keys in ((WORD, tokens), (PAIR, pairs)):
            distinct, at = np.unique(keys, return_inverse=True)
            counts = np.stack([np.bincount(at[held >= least], minlength=len(distinct)) for least in (1, 2)])
            yield from request(part, kind, distinct, counts.astype(np.int32), parts)

    slim = dealt.select("doc_id", "text", "__role", "tie", "part")
    totals = written(merged(asked(slim, ask), np.int32, ("sum", "sum")), "ngram-totals")
    known, (n_words, n_deleted) = totals.filter(f"part = -1 and kind = {WORD}").agg(
        F.sum("types"), F.array(F.sum(F.element_at("sums", 1)), F.sum(F.element_at("sums", 2)))).first() or (0, (0, 0))
    known, n_words, n_deleted = known or 0, n_words or 0, n_deleted or 0
    uniform = 1 / (known + 1)

    def counted(table: pa.Table, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts (all, deleted) of every token and of its pair, and its text's number."""
        tokens, pairs, owner = token_stream(table.column("text"))
        return *(replies(answers, kind, np.int32, 2)[:, np.unique(keys, return_inverse=True)[1]]
                 for kind, keys in ((WORD, tokens), (PAIR, pairs))), owner

    def estimates(word: np.ndarray, pair: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Context bucket, and estimates by pair and by word.  The part's last
        token is an end, as is the context of its first."""
        before = np.roll(word, 1)
        return context_bucket(before), pair / np.maximum(before, 1), word / max(total, 1)

    def held_out(key, table: pa.Table, answers: pa.Table) -> pa.Table:
        names = ["bucket", "pair", "word", "n"]
        if not len(table):
            return pa.table([pa.array([], pa.int64())] * 4, names=names)
        table = in_order(table)
        word, pair, owner = counted(table, answers)
        word, pair = (x[0] - x[1] for x in (word, pair))
        bucket, by_pair, by_word = estimates(word, pair, n_words - n_deleted)
        use = table.column("__role").to_numpy()[owner] == 2
        cells = [np.where(x > 0, np.rint(np.log2(np.maximum(x, 1e-300) / uniform) * CELLS_PER_DOUBLING), -10_000)
                 for x in (by_pair, by_word)]
        found, n = np.unique(np.stack([bucket, *cells]).astype(np.int64)[:, use], axis=1, return_counts=True)
        return pa.table([pa.array(x.astype(np.int64)) for x in (*found, n)], names=names)

    answers = totals.filter("part >= 0").select("part", "kind", "bucket", "data").groupBy("part")
    cells = (slim.filter(F.col("part") >= apart).groupBy("part")
             .cogroup(totals.filter(F.col("part") >= apart).select("part", "kind", "bucket", "data").groupBy("part"))
             .applyInArrow(held_out, "bucket long, pair long, word long, n long")
             .groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).collect())
    events = np.array([tuple(c) for c in cells], float).reshape(-1, 4)
    for column in (1, 2):
        events[:, column] = np.where(events[:, column] > -10_000, 2 ** (events[:, column] / CELLS_PER_DOUBLING), 0)
    weights = learn_weights(events)

    schema = StructType([*kept.drop("__role").schema.fields, *(StructField(c, LongType()) for c in made[:3]),
                         *(StructField(c, DoubleType()) for c in made[3:])])

    def score(key, table: pa.Table, answers: pa.Table) -> pa.Table:
        table = in_order(table)
        word, pair, owner = counted(table, answers)
        n = len(table)
        bucket, by_pair, by_word = estimates(word[0], pair[0], n_words)
        mixed = (weights[bucket] * np.stack([by_pair, by_word, np.full(len(owner), uniform)], axis=1)).sum(1)
        base = np.log10((word[0] + 1) / (n_words + known + 1))
        new = [np.bincount(owner, minlength=n), np.bincount(owner[word[0] > 0], minlength=n), np.full(n, n_words)]
        new = [x.astype(np.int64) for x in new] + [np.bincount(owner, x, n) for x in (base, np.log10(mixed))]
        for name, column in zip(made, new):
            table = table.append_column(name, pa.array(column))
        return table.select([f.name for f in schema])

    scored = dealt.groupBy("part").cogroup(answers).applyInArrow(score, schema)
    return scored.withColumnsRenamed({lent: name for name, lent in LENT.items()})
