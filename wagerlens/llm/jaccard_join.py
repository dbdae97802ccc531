"""Groups of texts whose sets of word n-grams overlap, by an exact similarity join.

The corpus-wide count of every n-gram leaves out each text that shares too few
with any other.  Of the rest, only texts of like size that share one of their
rarest n-grams can be similar enough.  Texts connected over such n-grams form
candidate families, and each text's set is sent once, to the tasks of its family.  A task keeps an index list for every
n-gram, ordered by set size.  A set's overlaps are read from the lists of its
n-grams, skipping the blocks of positions whose sets are too small or too
large.  A set much like one already answered takes over that set's overlaps and
only corrects them by the lists of the n-grams in which the two differ.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlens.llm.components import components
from wagerlens.llm.staging import written
from wagerlens.llm.tally import asked, in_order, in_parts, merged, replies, request
from wagerlens.llm.textbytes import LOWER, mix, shingles, span_hashes, text_bytes, words
from wagerlens.session import ship_library

# Sets that a task compares, and n-grams in them; larger families are dealt out as pairs of blocks.
SETS_PER_TASK, GRAMS_PER_TASK = 2000, 2_500_000
SETS = "doc_id long, n_shingles long, first long, second long, grams binary, rarest array<long>"


def text_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of every text, sorted within it, and the texts' numbers."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, lengths, who = words(data, offsets)
    grams, who = shingles(span_hashes(data, starts, lengths), who, len(offsets) - 1, width)
    order = np.lexsort((grams, who))
    grams, who = grams[order], who[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (who[1:] != who[:-1])
    return grams[new], who[new]


class Index:
    """Index lists over the sets of one task, which come in order of size."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.percent, self.sizes = percent, np.array([len(s) for s in sets])
        _, grams = np.unique(np.concatenate(sets), return_inverse=True)
        self.sets = np.split(grams, np.cumsum(self.sizes)[:-1])
        # One sorted array holds all lists: n-gram first, position of the set second.
        self.lists = np.sort(grams * len(sets) + np.repeat(np.arange(len(sets)), self.sizes))

    def overlaps(self, grams: np.ndarray, low: int, high: int) -> np.ndarray:
        """How many of ``grams`` each of the sets ``low`` to ``high`` holds."""
        n = len(self.sizes)
        start, end = (np.searchsorted(self.lists, grams * n + at) for at in (low, high))
        lengths = end - start
        at = np.arange(lengths.sum()) + np.repeat(start - (np.cumsum(lengths) - lengths), lengths)
        return np.bincount(self.lists[at] % n - low, minlength=high - low)

    def groups(self) -> np.ndarray:
        """The first set that each set is connected to by links."""
        label, n = np.arange(len(self.sizes)), self.sizes
        # Sets with the same least scrambled n-gram are likely to be much alike.
        alike = np.array([mix(s.astype(np.uint64)).min() for s in self.sets])
        order = np.argsort(alike, kind="stable")
        for family in np.split(order, np.flatnonzero(np.diff(alike[order].view(np.int64))) + 1):
            low = int(np.searchsorted(n, -(-n[family[0]] * self.percent // 100)))
            high = int(np.searchsorted(n, n[family[-1]] * 100 // self.percent, side="right"))
            leader = self.sets[family[0]]
            answer = self.overlaps(leader, low, high)
            for i in family:
                own = self.sets[i]
                more = own[~np.isin(own, leader, assume_unique=True)]
                if 2 * len(more) < len(own):
                    less = leader[~np.isin(leader, own, assume_unique=True)]
                    shared = answer + self.overlaps(more, low, high) - self.overlaps(less, low, high)
                else:
                    shared = self.overlaps(own, low, high)
                linked = low + np.flatnonzero(100 * shared >= self.percent * (n[i] + n[low:high] - shared))
                old = np.unique(label[linked])
                if len(old) > 1:
                    label[np.isin(label, old)] = old[0]
        return label


def group_texts(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs (doc_id, text)``.

    A text's set holds its distinct runs of ``width`` words (A-Z lower-cased);
    a text with fewer words has its whole sequence as one.  Two texts link when
    their intersection is at least ``percent`` hundredths of their union.
    ``component_id`` is the smallest doc_id reachable over links.  Null and
    blank texts have an empty set and link with nothing; so do rows without a
    doc_id, whose component is null.  doc_id must otherwise be unique.
    """
    ship_library(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    dealt, parts = in_parts(docs.filter("doc_id is not null"))

    def ask(part: int, table: pa.Table) -> Iterator[dict]:
        grams, count = np.unique(text_sets(table.column("text"), width)[0], return_counts=True)
        yield from request(part, 0, grams, count[None].astype(np.int32), parts)

    def collect(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        table = in_order(table)
        grams, who = text_sets(table.column("text"), width)
        count = replies(answers, 0, np.int32, 1)[0][np.unique(grams, return_inverse=True)[1]]
        n = np.bincount(who, minlength=len(table))
        least = -(-n * percent // 100)
        able = (np.bincount(who[count > 1], minlength=len(table)) >= least) & (n > 0)
        prints = [np.zeros(len(n), np.uint64), np.zeros(len(n), np.uint64)]
        for out, salt in zip(prints, (1, 2)):
            np.add.at(out, who, mix(grams + np.uint64(salt)))
        sets, rarest = [None] * len(n), [None] * len(n)
        for i in np.flatnonzero(able):
            own = slice(*np.searchsorted(who, (i, i + 1)))
            sets[i] = grams[own].tobytes()
            first = np.lexsort((grams[own], count[own]))[:n[i] - least[i] + 1]
            rarest[i] = grams[own][first][count[own][first] > 1].view(np.int64)
        return pa.table([table.column("doc_id"), pa.array(n.astype(np.int64)), *(pa.array(p.view(np.int64)) for p in prints),
                         pa.array(sets, pa.binary()), pa.array(rarest, pa.list_(pa.int64()))],
                        names=["doc_id", "n_shingles", "first", "second", "grams", "rarest"])

    totals = merged(asked(dealt, ask), np.int32, ("sum",)).filter("part >= 0")
    sets = written(dealt.groupBy("part").cogroup(totals.groupBy("part")).applyInArrow(collect, SETS), "text-sets")

    # Equal sets are compared once.
    copies = ["n_shingles", "first", "second"]
    known = sets.filter("grams is not null")
    owners = written(known.groupBy(copies).agg(F.min("doc_id").alias("id")), "distinct-sets")
    distinct = known.join(owners.select("id"), F.col("doc_id") == F.col("id"), "left_semi")
    # Sizes of linked sets lie in the same or in neighbouring steps of 1 / similarity.
    step = F.floor(F.log("n_shingles") / F.lit(-math.log(percent / 100 - 1e-9)))
    places = (distinct.select(F.col("doc_id").alias("a"), F.explode("rarest").alias("gram"), step.alias("step"))
              .withColumn("step", F.explode(F.array("step", F.col("step") + 1))))
    lowest = places.groupBy("gram", "step").agg(F.min("a").alias("b"))
    families = written(components(places.join(lowest, ["gram", "step"]).select("a", "b")), "families")
    # How many tasks' worth of sets or n-grams, whichever is more.
    load = F.greatest(F.count(F.lit(1)) / SETS_PER_TASK, F.sum("n_shingles") / GRAMS_PER_TASK)
    weighed = families.join(owners.select("id", "n_shingles"), "id")
    sizes = written(weighed.groupBy("component_id").agg(load.alias("load")), "family-sizes")
    tasks = max(1, int(sizes.agg(F.sum("load")).first()[0] or 0))
    sizes = sizes.select("component_id", F.ceil("load").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    visits = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = (families.join(sizes, "component_id").withColumn("own", own).withColumn("other", visits)
              .select("id", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component_id"), F.lit(tasks)))
                      .otherwise(F.xxhash64("component_id", F.least("own", "other"), F.greatest("own", "other")))
                      .alias("task")))

    def compare(table: pa.Table) -> pa.Table:
        found = [np.frombuffer(s.as_py(), np.uint64) for s in table.column("grams")]
        order = np.argsort([len(s) for s in found], kind="stable")
        ids = table.column("id").to_numpy()[order]
        label = Index([found[i] for i in order], percent).groups()
        return pa.table([pa.array(ids), pa.array(ids[label])], names=["a", "b"])

    links = (placed.join(distinct.select(F.col("doc_id").alias("id"), "grams"), "id")
             .groupBy("task").applyInArrow(compare, "a long, b long"))
    groups = written(components(links.filter("a <> b")), "text-groups")
    located = owners.join(groups, "id", "left").select(*copies, F.coalesce("component_id", "id").alias("component_id"))
    found = (sets.select("doc_id", *copies, F.col("grams").isNotNull().alias("__shared"))
             .join(located.withColumn("__shared", F.lit(True)), [*copies, "__shared"], "left")
             .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
    nameless = docs.filter("doc_id is null").select("text").mapInArrow(
        lambda batches: (pa.record_batch([pa.array(np.bincount(text_sets(b.column("text"), width)[1], minlength=len(b)))],
                                         names=["n_shingles"]) for b in batches), "n_shingles long")
    return found.unionByName(nameless.select(F.lit(None).cast("long").alias("doc_id"), "n_shingles",
                                             F.lit(None).cast("long").alias("component_id")))
