"""WARC archives: write pages as records, read archives back in parallel.

An archive is read in splits, and a split can begin anywhere, also inside a
payload that happens to contain the text that starts a record.  Each task
therefore reports every place that looks like a record with the offset where
its successor must begin.  Starting from offset 0 of each file, the places that
this chain reaches are the true records; everything else lies in a payload.
The chain is followed by pointer jumping, which doubles its stride each round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import re
import hashlib
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagerlens.llm.staging import written
from wagerlens.session import ship_library

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
SMALLEST_REVISIT = 100
ID = "urn:page:"
PLACES = ("path string, block long, row long, local long, size long, span long, id long, record_type string, "
          "refers_to long, payload_bytes long, payload_digest string")


def plan_records(pages: DataFrame) -> DataFrame:
    """``page_id, url, html`` with ``bytes, digest, record_type, refers_to``.

    Of pages with the same payload of at least ``SMALLEST_REVISIT`` bytes the
    smallest page_id keeps it (response) and the others point to it (revisit).
    A null html is an empty payload.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    made = pages.select("page_id", "url", "html", F.length(body).cast("long").alias("bytes"),
                        F.sha2(body, 256).alias("digest"))
    shared = written(made.filter(F.col("bytes") >= SMALLEST_REVISIT).groupBy("digest")
                     .agg(F.min("page_id").alias("__first"), F.count(F.lit(1)).alias("__n"))
                     .filter("__n > 1").select("digest", "__first"), "shared-payloads")
    revisit = F.col("__first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("__first"))
    return (made.join(shared, "digest", "left")
            .withColumns({"record_type": F.when(revisit, "revisit").otherwise("response"),
                          "refers_to": F.when(revisit, F.col("__first"))}).drop("__first"))


def write_archive(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages (page_id, url, html)`` to the archives in ``folder``.

    Revisit records have no body; the length and digest of the payload they
    stand for are in their header.  Line breaks in a URL are percent-encoded.
    """
    uri = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    response = F.col("record_type") == "response"
    refers = F.when(response, "").otherwise(F.concat(F.lit(f"WARC-Refers-To: <{ID}"), F.col("refers_to"),
                                                     F.lit(">\r\n")))
    record = F.concat(
        F.lit(f"{MAGIC}WARC-Type: "), "record_type",
        F.lit(f"\r\nWARC-Record-ID: <{ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), uri, F.lit("\r\n"), refers,
        F.lit("WARC-Payload-Digest: sha256:"), "digest", F.lit("\r\nX-Payload-Length: "), F.col("bytes").cast("string"),
        F.lit("\r\nContent-Length: "), F.when(response, F.col("bytes").cast("string")).otherwise("0"), F.lit(END),
        F.when(response, F.coalesce("html", F.lit(""))).otherwise(""))
    plan_records(pages).select(record.alias("value")).write.option("lineSep", END).text(folder)


def between_magic(spark: SparkSession, folder: str) -> DataFrame:
    """The archives cut at every record magic: ``value`` (bytes), ``path, block``."""
    return (spark.read.option("lineSep", MAGIC).text(folder)
            .select(F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("path"),
                    F.col("_metadata.file_block_start").alias("block")))


HEADER = re.compile(rb"^([A-Za-z-]+): ?(.*)$")


def read_header(value: bytes) -> tuple[dict[bytes, bytes], int] | None:
    """Header fields and where the body begins, or None if this is no record."""
    end = value.find(b"\r\n\r\n")
    lines = [HEADER.match(x) for x in value[:end].split(b"\r\n")] if end >= 0 else [None]
    if not all(lines):
        return None
    fields = {m[1].lower(): m[2] for m in lines}
    return (fields, end + 4) if fields.get(b"content-length", b"").isdigit() else None


def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, int, bytes]]:
    """Path, block, row number and offset within the block, and bytes, of every piece."""
    here, row, local = None, 0, 0
    for batch in batches:
        for value, path, block in zip(*(batch.column(c) for c in ("value", "path", "block"))):
            value, key = value.as_py(), (path.as_py(), block.as_py())
            if key != here:
                here, row, local = key, 0, 0
            yield *key, row, local, value
            row, local = row + 1, local + len(value) + len(MAGIC)


def page_number(field: bytes | None) -> int | None:
    digits = (field or b"").decode("latin-1").removeprefix(f"<{ID}").removesuffix(">")
    return int(digits) if re.fullmatch(r"-?\d+", digits) else None


def find_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each piece between two magics as a possible record.

    ``local`` is the offset of its magic from that of the block's first piece,
    ``size`` what the piece takes up and ``span`` the distance to the magic
    that must follow it (null if this can't be a record).  Digests are
    taken from bodies that end within their own piece.
    """
    schema = pa.schema([(c.split()[0], pa.string() if c.split()[1] == "string" else pa.int64())
                        for c in PLACES.split(", ")])
    rows: list[tuple] = []
    for path, block, row, local, value in numbered(batches):
        head, size = read_header(value), len(value) + len(MAGIC)
        if head is None:
            rows.append((path, block, row, local, size, *[None] * 6))
        else:
            fields, begin = head
            kind, length = fields.get(b"warc-type", b"").decode("latin-1"), int(fields[b"content-length"])
            whole = begin + length <= len(value)
            digest = hashlib.sha256(value[begin: begin + length]).hexdigest() if whole else None
            if kind == "revisit":
                length = int(fields.get(b"x-payload-length", b"0"))
                digest = fields.get(b"warc-payload-digest", b"").decode("latin-1").removeprefix("sha256:")
            rows.append((path, block, row, local, size, len(MAGIC) + begin + int(fields[b"content-length"]) + 4,
                         page_number(fields.get(b"warc-record-id")), kind,
                         page_number(fields.get(b"warc-refers-to")), length, digest))
        if len(rows) >= 10_000:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
            rows = []
    if rows:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def reachable(places: DataFrame) -> DataFrame:
    """``path, at`` of the places (``path, at, next``) on the chain from each file's offset 0.

    Each round the known part of the chain is carried on by the current
    pointers, and every pointer is replaced by its pointer's pointer.
    """
    jumps = places.select("path", "at", "next").filter("next is not null")
    known = places.filter("at = 0").select("path", "at")
    count, before = known.count(), -1
    while count != before:
        reached = known.join(jumps, ["path", "at"]).select("path", F.col("next").alias("at"))
        known = written(known.union(reached).distinct(), "warc-known")
        then = jumps.select("path", F.col("at").alias("next"), F.col("next").alias("__then"))
        jumps = written(jumps.join(then, ["path", "next"]).select("path", "at", F.col("__then").alias("next")),
                        "warc-jumps")
        before, count = count, known.count()
    return known


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``: ``id, record_type, refers_to,
    payload_bytes, payload_digest`` with its file and offset."""
    ship_library(spark)
    pieces = between_magic(spark, folder)
    places = written(pieces.mapInArrow(find_places, PLACES), "warc-places")
    # The first piece of a file is what lies before its first magic.
    blocks = places.groupBy("path", "block").agg(F.sum("size").alias("__size"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = blocks.select("path", "block", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__base"))
    at = F.col("__base") + F.col("local") - len(MAGIC)
    located = (places.join(bases, ["path", "block"]).withColumn("at", at)
               .withColumn("next", F.col("at") + F.col("span")))
    located = written(located.drop("__base", "local"), "warc-located")
    true = written(located.join(reachable(located), ["path", "at"]), "warc-records")
    cut = true.filter("payload_digest is null and span is not null")
    if cut.isEmpty():
        whole = true
    else:
        whole = true.filter("payload_digest is not null").unionByName(join_pieces(pieces, located, cut))
    return whole.filter("span is not null").select(
        "id", "record_type", "refers_to", "payload_bytes", "payload_digest", "path", "at")


def join_pieces(pieces: DataFrame, located: DataFrame, cut: DataFrame) -> DataFrame:
    """Digests of records whose payload holds the record magic: their pieces are
    read again and put together.  One record at a time is in memory."""
    inner = (located.select("path", "block", "row", F.col("at").alias("__at"))
             .join(cut.select("path", F.col("at").alias("start"), F.col("next").alias("stop")), "path")
             .filter("__at >= start and __at < stop"))
    schema = "path string, block long, row long, value binary"

    def with_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, block, row, _, value in numbered(batches):
            yield pa.record_batch([[path], [block], [row], pa.array([value], pa.binary())],
                                  names=["path", "block", "row", "value"])

    parts = pieces.mapInArrow(with_rows, schema).join(inner, ["path", "block", "row"])
    texts = parts.groupBy("path", F.col("start").alias("at")).agg(
        F.array_sort(F.collect_list(F.struct("__at", "value"))).alias("__parts"))
    joined = F.aggregate("__parts", F.lit(b""), lambda acc, p: F.when(F.length(acc) == 0, p.value).otherwise(
        F.concat(acc, F.lit(MAGIC.encode()), p.value)))
    begin = F.col("span") - F.col("payload_bytes") - len(MAGIC) - 4
    return (cut.drop("payload_digest").join(texts.select("path", "at", joined.alias("__text")), ["path", "at"])
            .withColumn("payload_digest", F.sha2(F.substring("__text", begin + 1, F.col("payload_bytes")), 256))
            .select(*cut.columns))
