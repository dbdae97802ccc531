"""Extract the main text of web pages by what repeats across the pages of a host.

Menus, notices and footers are the long word strings that distinct pages of one
host share.  The text outside each page's marked article is one stream of
words; all strings of ``RUN`` words of a host's streams are sorted as suffixes,
and neighbours with that long a common prefix are repeats.  To spread a host
over tasks, strings meet at their least hash of ``GRAM`` words, an anchor that
equal strings share.  Markup then has its say: a marked article keeps text that
repeats, since copies of an article are no boilerplate, and marked furniture
goes even where it is unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wagerlens.llm.pages import ARTICLE, FURNITURE, blocks
from wagerlens.llm.repeats import sliding_least
from wagerlens.llm.staging import written
from wagerlens.llm.textbytes import mix, span_hashes, text_bytes, words
from wagerlens.session import ship_library

RUN, GRAM = 8, 4
STRETCHES_PER_TASK = 200_000
# Anchors with more stretches than this are spread over tasks, string by string.
FULL_ANCHOR = 50_000
# A page whose words repeat to this share is a copy of another page, and keeps them.
COPIED = 0.8
PAGES_AT_ONCE = 256
STRETCH = "anchor long, stream long, at int, words binary"
FOUND = "stream long, at int"


def host_of(url: Column) -> Column:
    """The lower-case part after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^.*?://([^/?#]*)", 1)), F.lit(""))


def outside(parts: list[tuple[int, str]]) -> str:
    """A page's stream: its text outside a marked article."""
    return "\n".join(text for kind, text in parts if kind != ARTICLE)


def stretches(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Runs of neighbouring strings with one anchor in ``(host, stream, text)``: anchor, place and words as 32-bit hashes."""
    data, offsets = text_bytes(batch.column("text"))
    starts, lengths, who = words(data, offsets)
    hashes = span_hashes(data, starts, lengths)
    grams = hashes
    for i in range(1, GRAM):
        grams = mix(grams * np.uint64(3) ^ np.append(hashes[i:], np.zeros(min(i, len(hashes)), np.uint64)))
    host = batch.column("host").to_numpy().view(np.uint64)
    begin = np.searchsorted(who, np.arange(len(batch) + 1))
    least = mix(sliding_least(grams, RUN - GRAM + 1) ^ host[who]) if len(who) else grams
    at = np.flatnonzero(begin[who + 1] - np.arange(len(who)) >= RUN)
    new = np.append(True, (np.diff(at) != 1) | (np.diff(least[at].view(np.int64)) != 0))[:len(at)]
    first = np.flatnonzero(new)
    sizes = np.diff(np.append(first, len(at))) + RUN - 1
    ends = np.cumsum(sizes)
    inside = np.repeat(at[first] - (ends - sizes), sizes) + np.arange(sizes.sum())
    packed = pa.BinaryArray.from_buffers(pa.binary(), len(first), [
        None, pa.py_buffer(np.append(0, ends * 4).astype(np.int32)), pa.py_buffer(hashes[inside].astype(np.uint32).tobytes())])
    own = who[at[first]]
    stream = batch.column("stream").to_numpy()
    return pa.RecordBatch.from_arrays([
        pa.array(least[at[first]].view(np.int64)), pa.array(stream[own]), pa.array((at[first] - begin[own]).astype(np.int32)),
        packed], ["anchor", "stream", "at", "words"])


def strings(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every string of RUN words in stretches: its words as a row, its stretch, and its place in the stream."""
    sizes = np.array([len(w) // 4 for w in table.column("words").to_pylist()], np.int64) - RUN + 1
    flat = np.frombuffer(b"".join(table.column("words").to_pylist()), np.uint32)
    which = np.repeat(np.arange(len(sizes)), sizes)
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows = np.lib.stride_tricks.sliding_window_view(flat, RUN)[within + (np.cumsum(sizes + RUN - 1) - sizes - RUN + 1)[which]]
    return rows, which, table.column("at").to_numpy()[which] + within


def repeated_strings(table: pa.Table) -> pa.Table:
    """Places of strings that also start in another stream."""
    rows, which, at = strings(table)
    stream = table.column("stream").to_numpy()[which]
    anchor = table.column("anchor").to_numpy()[which]
    # The suffix array: order by anchor, words and stream.
    order = np.lexsort([stream, *rows.T[::-1], anchor])
    same = (rows[order][1:] == rows[order][:-1]).all(1) & (np.diff(anchor[order]) == 0)
    begin = np.flatnonzero(np.append(True, ~same))
    last = np.append(begin[1:], len(order)) - 1
    several = np.repeat(stream[order][begin] != stream[order][last], last - begin + 1)
    hit = order[several]
    return pa.table([pa.array(stream[hit]), pa.array(at[hit].astype(np.int32))], names=["stream", "at"])


def single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of some stretches on its own."""
    for batch in batches:
        if len(batch):
            rows, which, at = strings(batch)
            yield pa.RecordBatch.from_arrays([
                pa.array(batch.column("anchor").to_numpy()[which]), pa.array(batch.column("stream").to_numpy()[which]),
                pa.array(at.astype(np.int32)), pa.array([r.tobytes() for r in rows], pa.binary())],
                ["anchor", "stream", "at", "words"])


def repeats_across(streams: DataFrame, full: int = FULL_ANCHOR) -> DataFrame:
    """``(stream, at)`` of every string of RUN words in ``streams (host, stream, text)`` that another stream of its host holds."""
    found = written(streams.mapInArrow(lambda batches: map(stretches, batches), STRETCH), "stretches")
    sizes = found.groupBy("anchor").count()
    crowded = written(sizes.filter(F.col("count") > full).select("anchor"), "full-anchors")
    tasks = max(1, -(-found.count() // STRETCHES_PER_TASK))
    sorted_out = (found.join(crowded, "anchor", "left_anti").groupBy(F.pmod("anchor", F.lit(tasks)))
                  .applyInArrow(repeated_strings, FOUND))
    single = found.join(crowded, "anchor", "left_semi").mapInArrow(single_strings, STRETCH)
    several = single.groupBy("anchor", "words").agg(F.min("stream").alias("a"), F.max("stream").alias("b")).filter("a <> b")
    return sorted_out.unionByName(single.join(several, ["anchor", "words"], "left_semi").select("stream", "at"))


def main_text(parts: list[tuple[int, str]], repeats: np.ndarray | None) -> str:
    """The page's text without ``repeats``, the places in its stream where repeated strings start."""
    kept = [text.split() for _, text in parts]
    if repeats is not None:
        length = sum(len(text) for (kind, _), text in zip(parts, kept) if kind != ARTICLE)
        gone = np.zeros(length + RUN, np.int64)
        np.add.at(gone, repeats, 1)
        np.add.at(gone, repeats + RUN, -1)
        gone, at, without = np.cumsum(gone) > 0, 0, []
        for (kind, _), text in zip(parts, kept):
            if kind == ARTICLE:
                without.append(text)
            else:
                without.append([word for word, out in zip(text, gone[at:at + len(text)].tolist()) if not out])
                at += len(text)
        count = [sum(len(text) for (kind, _), text in zip(parts, side) if kind != FURNITURE) for side in (kept, without)]
        if count[1] >= (1 - COPIED) * count[0]:
            kept = without
    return "\n".join(" ".join(text) for (kind, _), text in zip(parts, kept) if text and kind != FURNITURE)


def extract_articles(pages: DataFrame, full: int = FULL_ANCHOR) -> DataFrame:
    """``pages (url, html, ...)`` with ``text``, the page's main text, and ``n_chars``.

    Blocks are joined by line feeds in page order; within a block white space is
    one space and character references are decoded.  Furniture goes: menus,
    headers, footers, sidebars, notices, adverts, forms, scripts, comments.
    Text without marks goes where ``RUN`` words of it repeat on another page of
    the host.  Pages with equal HTML are one page, so copies do not cost each
    other their text; neither do pages that repeat almost whole.  A null or
    empty page gives an empty text, as does one of markup alone.  Other columns
    are kept; those named like a result are replaced.  ``full`` bounds how many
    stretches of text one anchor brings to a task.
    """
    spark = pages.sparkSession
    ship_library(spark)
    kept = pages.drop("text", "n_chars").withColumn("__page", F.xxhash64(host_of(F.col("url")), "html"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PAGES_AT_ONCE):
                part = batch.slice(start, PAGES_AT_ONCE)
                text = [outside(blocks(html)) for html in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("host"), part.column("page"), pa.array(text, pa.string())],
                                                 ["host", "page", "text"])

    source = kept.select(F.xxhash64(host_of(F.col("url"))).alias("host"), F.col("__page").alias("page"), "html")
    streams = written(source.mapInArrow(read, "host long, page long, text string").filter("text <> ''")
                      .dropDuplicates(["page"]), "page-streams")
    spans = repeats_across(streams.select("host", F.col("page").alias("stream"), "text"), full)
    spans = written(spans.groupBy(F.col("stream").alias("__page")).agg(F.collect_list("at").alias("__repeats")), "boilerplate")
    schema = StructType([f for f in kept.schema.fields if f.name != "__page"]
                        + [StructField("text", StringType()), StructField("n_chars", LongType())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PAGES_AT_ONCE):
                part = batch.slice(start, PAGES_AT_ONCE)
                text = [main_text(blocks(html), None if at is None else np.array(at)) for html, at in zip(
                    part.column("html").to_pylist(), part.column("__repeats").to_pylist())]
                new = {"text": pa.array(text, pa.string()), "n_chars": pa.array([len(t) for t in text], pa.int64())}
                yield pa.RecordBatch.from_arrays([new[f.name] if f.name in new else part.column(f.name) for f in schema],
                                                 [f.name for f in schema])

    return kept.join(spans, "__page", "left").mapInArrow(write, schema)
