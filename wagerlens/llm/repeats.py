"""Remove passages that occur more than once anywhere in the corpus, byte by byte, by suffix arrays.

Equal strings of LENGTH bytes hold the same smallest hash of GRAM bytes.  A
stretch of string starts with one such anchor is a segment; only segments whose
anchor occurs again anywhere can hold a repeat, and they meet in the task that
owns the anchor.  There a suffix array is built by two-stage sorting: suffixes
smaller than their successor are sorted directly, and one scan over the buckets
of first bytes puts every other suffix in place behind its successor.
Neighbours in the array with a common prefix of LENGTH bytes are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from wagerlens.llm.tally import LENT, asked, bucket_cuts, in_order, in_parts, merged, replies, request
from wagerlens.llm.textbytes import eight_bytes, mix, span_hashes, text_bytes
from wagerlens.session import ship_library

LENGTH, GRAM = 200, 100
SPAN = LENGTH - GRAM + 1
# Strings under anchors with more places than this are compared one by one, as
# 128-bit hashes, which keeps any one anchor from filling a task.
COMMON = 5_000
# Rows of a part: segments take several times the memory of their texts.
ROWS_PER_PART = 768
# Suffixes sorted, neighbours compared and bytes hashed at a time; the hashes of a slice fit a processor's cache.
SUFFIXES, NEIGHBOURS, SLICE = 100_000, 20_000, 1 << 17
LAST = np.uint64(2**64 - 1)
ODD = np.uint64(0xD6E8FEB86659FD93)
SEGMENTS = "part long, bucket long, row binary, start binary, strings binary, anchor binary, text binary"
SPANS = "part long, row binary, start binary, end binary"


def sliding_least(values: np.ndarray, span: int) -> np.ndarray:
    """The least of each ``span`` consecutive values, by joining those of shorter spans."""
    out, size = np.append(values, np.full(span - 1, LAST)), 1
    while size < span:
        step = min(size, span - size)
        out, size = np.minimum(out[:-step], out[step:]), size + step
    return out


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the GRAM bytes from each position on, by joining hashes of shorter runs."""
    out, size = mix(eight_bytes(np.append(data, np.zeros(GRAM, np.uint8))) + np.uint64(1)), 8
    while size < GRAM:
        step = min(size, GRAM - size)
        later, out = out[step:], out[:-step] * ODD
        out += later
        out ^= out >> np.uint64(32)
        size += step
    return out[:len(data)]


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes of all anchor places; and of each segment its start, number of strings and anchor.

    Texts are taken about ``SLICE`` bytes at a time, to bound working memory."""
    cuts = np.unique(np.searchsorted(offsets, np.append(np.arange(0, offsets[-1], SLICE), offsets[-1])))
    cuts = np.unique(np.concatenate([[0], cuts, [len(offsets) - 1]]))
    found = [(places, starts + offsets[a], strings, anchor) for a, b in zip(cuts[:-1], cuts[1:])
             for places, starts, strings, anchor in [text_anchors(data[offsets[a]: offsets[b]],
                                                                  offsets[a: b + 1] - offsets[a])]]
    return tuple(np.concatenate(column) for column in zip(*found))


def text_anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``anchors`` of a few texts."""
    grams = gram_hashes(data)
    least = sliding_least(grams, SPAN)
    sizes = np.diff(offsets)
    strings = np.maximum(sizes - LENGTH + 1, 0)
    room = np.repeat(np.tile([True, False], len(sizes)), np.stack([strings, sizes - strings], axis=1).ravel())
    # A place is an anchor if a string over it has its hash as the least; ~ turns the greatest into the least.
    over = sliding_least(np.concatenate([np.full(SPAN - 1, LAST), np.where(room, ~least, LAST)]), SPAN)[:len(data)]
    new = room.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~room[:-1]
    starts = np.flatnonzero(new)
    strings = np.diff(np.append(0, np.cumsum(room))[np.append(starts, len(room))])
    # Least hashes crowd at the low end; mixed again, they spread evenly over the buckets.
    return mix(~grams[(~over == grams) & (over != LAST)]), starts, strings, mix(~least[starts])


def sort_directly(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Positions ``at`` in order of the LENGTH bytes from there on: by eight
    bytes first, then in batches that keep equal beginnings together."""
    head = eight_bytes(data)[at].byteswap()
    order = np.argsort(head, kind="stable")
    at, head = at[order], head[order]
    width = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(LENGTH, np.uint8)]), LENGTH)
    new = np.append(np.flatnonzero(head[1:] != head[:-1]) + 1, len(at))
    start = 0
    while start < len(at):
        stop = new[min(np.searchsorted(new, start + NEIGHBOURS), len(new) - 1)]
        own = at[start:stop]
        at[start:stop] = own[np.argsort(np.ascontiguousarray(width[own]).view(f"S{LENGTH}").ravel(), kind="stable")]
        start = stop
    return at


def suffix_array(data: np.ndarray, ends: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """``wanted`` positions in order of the LENGTH bytes from there on.

    ``data`` holds texts that end before the positions ``ends``; each wanted
    position has LENGTH bytes left in its text."""
    n = len(data)
    last = np.zeros(n + 1, bool)
    last[ends - 1] = True
    rise = np.zeros(n, np.int8)
    rise[:-1] = np.sign(data[1:].astype(np.int16) - data[:-1])
    rise[last[:n]] = -1
    # Within a run of equal bytes the next change decides.
    change = np.flatnonzero(rise)
    smaller = np.repeat(rise[change] > 0, np.diff(change, prepend=-1))
    # Suffixes that are induced need their successors, up to one that is sorted directly or the text's end.
    stop = np.flatnonzero(smaller | last[:n])
    until = np.repeat(stop, np.diff(stop, prepend=-1))[wanted]
    change = np.bincount(wanted, minlength=n + 1) - np.bincount(until + 1, minlength=n + 2)[:n + 1]
    needed = np.cumsum(change)[:n] > 0

    direct = sort_directly(data, np.flatnonzero(needed & smaller))
    cuts = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    order: list[np.ndarray] = []

    def induce(scanned: np.ndarray) -> None:
        """Put the larger predecessors of the scanned suffixes behind those already in their buckets."""
        before = scanned[scanned > 0] - 1
        before = before[needed[before] & ~smaller[before]]
        by_byte = before[np.argsort(data[before], kind="stable")]
        begin = np.searchsorted(data[by_byte], np.arange(257))
        for byte in np.flatnonzero(np.diff(begin)):
            induced[byte].append(by_byte[begin[byte]: begin[byte + 1]])

    induce(ends)
    for byte in range(256):
        # All that wait in a bucket are scanned at once; predecessors with the same byte wait behind them.
        while induced[byte]:
            group = np.concatenate(induced[byte])
            induced[byte] = []
            order.append(group)
            # The byte before a text's first one belongs to another text.
            induce(group[~last[group - 1] | (group == 0)])
        group = direct[cuts[byte]: cuts[byte + 1]]
        order.append(group)
        induce(group[~last[group - 1] | (group == 0)])
    order = np.concatenate(order)
    is_wanted = np.zeros(n, bool)
    is_wanted[wanted] = True
    return order[is_wanted[order]]


def repeated(data: np.ndarray, starts: np.ndarray, strings: np.ndarray) -> np.ndarray:
    """For every string start of the segments in ``data``, whether its LENGTH bytes occur at another start."""
    ends = starts + strings + LENGTH - 1
    wanted = np.repeat(starts - (np.cumsum(strings) - strings), strings) + np.arange(strings.sum())
    array = suffix_array(data, ends, wanted)
    width = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    same = np.zeros(len(array) + 1, bool)
    for at in range(1, len(array), NEIGHBOURS):
        stop = min(at + NEIGHBOURS, len(array))
        # The common prefix of neighbours is whole when no byte differs; eight are compared at a time.
        own = width[array[at - 1: stop]].view(np.uint64)
        same[at:stop] = (own[1:] == own[:-1]).all(1)
    flag = np.zeros(len(data), bool)
    flag[array] = same[:-1] | same[1:]
    return flag[wanted]


def find_repeats(strings: np.ndarray, anchor: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Whether each string of all segments, one after the other, is repeated; equal segments are sorted once."""
    sizes = strings + LENGTH - 1
    starts = np.cumsum(sizes) - sizes
    prints = span_hashes(data, starts, sizes)
    _, first, same, count = np.unique(np.stack([anchor, prints]), axis=1, return_index=True, return_inverse=True,
                                      return_counts=True)
    same = same.ravel()
    flags: list[np.ndarray] = []
    # Segments come in order of anchor; a batch never splits an anchor.
    total = np.cumsum(strings[first])
    new = np.flatnonzero(np.append(anchor[first][1:] != anchor[first][:-1], True)) + 1
    start = 0
    while start < len(first):
        limit = (total[start - 1] if start else 0) + SUFFIXES
        stop = new[max(np.searchsorted(total[new - 1], limit, side="right") - 1, np.searchsorted(new, start, side="right"))]
        own = first[start:stop]
        lengths = sizes[own]
        begin = np.cumsum(lengths) - lengths
        at = np.repeat(starts[own] - begin, lengths) + np.arange(lengths.sum())
        flags.append(repeated(data[at], begin, strings[own]) | np.repeat(count[start:stop] > 1, strings[own]))
        start = stop
    found = np.concatenate(flags)
    begin = (total - strings[first])[same]
    return found[np.repeat(begin - (np.cumsum(strings) - strings), strings) + np.arange(strings.sum())]


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values."""
    edge = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def one_of_each(data: np.ndarray, at: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Of the strings at ``at``: an index and the hash of each distinct one, and
    the sorted positions of those that occur more than once."""
    hashes = span_hashes(data, at, np.full(len(at), LENGTH))
    found, first, same, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    return (first, found), np.sort(at[count[same] > 1])


def runs_of(at: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of successive positions in one row."""
    new = np.flatnonzero((np.diff(at) != 1) | (np.diff(row) != 0))
    return np.concatenate([[0], new + 1]), np.append(new, len(at) - 1)


def remove_repeats(docs: DataFrame, common: int = COMMON, whole_characters: bool = False) -> DataFrame:
    """Cut repeated passages out of ``docs (doc_id, text, ...)``.

    Every byte of the UTF-8 text that is covered by a string of LENGTH bytes
    which also starts anywhere else, in the same text or another, is removed;
    all copies go.  Strings never cross texts and are judged on the input.
    Added columns: ``remaining`` (binary; a cut can fall inside a character),
    ``n_bytes, n_removed, n_spans`` (removed runs).  Null texts count as empty.
    ``common`` bounds how much text one anchor brings together.  With
    ``whole_characters``, what a cut leaves of a character goes too, so
    ``remaining`` is valid text.
    """
    ship_library(docs.sparkSession)
    made = ["remaining", "n_bytes", "n_removed", "n_spans"]
    kept = docs.drop(*made).withColumnsRenamed(LENT)
    dealt, parts = in_parts(kept, ROWS_PER_PART)

    def ask(part: int, table: pa.Table) -> Iterator[dict]:
        keys, count = np.unique(anchors(*text_bytes(table.column("text")))[0], return_counts=True)
        yield from request(part, 0, keys, count[None].astype(np.int32), parts)

    def segments(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        data, offsets = text_bytes(in_order(table).column("text"))
        places, starts, strings, anchor = anchors(data, offsets)
        keys = np.unique(places)
        count = replies(answers, 0, np.int32, 1)[0][np.searchsorted(keys, anchor)]
        again = count > 1
        starts, strings, anchor, count = starts[again], strings[again], anchor[again], count[again]
        split = count > common
        single = np.repeat(starts[split] - (np.cumsum(strings[split]) - strings[split]), strings[split])
        single = single + np.arange(len(single))
        whole, local = one_of_each(data, single)
        rows = []
        if len(local):
            # Strings that this part alone repeats are settled; their spans only pass through.
            row = np.searchsorted(offsets, local, side="right") - 1
            a, b = runs_of(local, row)
            rows.append((key[0].as_py(), key[0].as_py() % parts, row[a].astype(np.int32).tobytes(),
                         (local[a] - offsets[row[a]]).astype(np.int32).tobytes(), b"", b"",
                         (local[b] - offsets[row[a]] + LENGTH).astype(np.int32).tobytes()))
        single, whole = single[whole[0]], whole[1]
        for begin, number, keys in ((starts[~split], strings[~split], anchor[~split]),
                                    (single, np.zeros(len(single), np.int64), whole)):
            order = np.argsort(keys, kind="stable")
            begin, number, keys = begin[order], number[order], keys[order]
            row, cuts = np.searchsorted(offsets, begin, side="right") - 1, bucket_cuts(keys, parts)
            alone = begin[number == 0]
            second = span_hashes(data, alone + 1, np.full(len(alone), LENGTH - 1))
            for b in np.flatnonzero(np.diff(cuts)):
                own = slice(cuts[b], cuts[b + 1])
                if number[own][0]:
                    sizes = number[own] + LENGTH - 1
                    at = np.repeat(begin[own] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
                    text = data[at].tobytes()
                else:
                    text = second[own].tobytes()
                rows.append((key[0].as_py(), int(b), row[own].astype(np.int32).tobytes(),
                             (begin - offsets[row])[own].astype(np.int32).tobytes(),
                             number[own].astype(np.int32).tobytes(), keys[own].tobytes(), text))
        columns = list(zip(*rows)) or [[]] * 7
        return pa.table([pa.array(c, pa.int64() if i < 2 else pa.binary()) for i, c in enumerate(columns)],
                        names=[c.split()[0] for c in SEGMENTS.split(", ")])

    def joined(table: pa.Table, name: str, dtype: type) -> np.ndarray:
        return np.concatenate([np.frombuffer(x.as_py(), dtype) for x in table.column(name)])

    def settled(table: pa.Table) -> Iterator[tuple[int, bytes, bytes, bytes]]:
        yield from zip(*(table.column(c).to_pylist() for c in ("part", "row", "start", "text")))

    def common_strings(table: pa.Table) -> Iterator[tuple[int, bytes, bytes, bytes]]:
        """Spans of single strings whose two hashes occur again."""
        keys = np.stack([joined(table, "anchor", np.uint64), joined(table, "text", np.uint64)])
        order = np.lexsort(keys)
        same = (keys[:, order[1:]] == keys[:, order[:-1]]).all(0)
        again = np.zeros(len(order), bool)
        again[order[1:]] = same
        again[order[:-1]] |= same
        at = 0
        for part, row, start in zip(*(table.column(c) for c in ("part", "row", "start"))):
            row, start = (np.frombuffer(x.as_py(), np.int32) for x in (row, start))
            own = again[at: at + len(row)]
            yield part.as_py(), row[own].tobytes(), start[own].tobytes(), (start[own] + np.int32(LENGTH)).tobytes()
            at += len(row)

    def segment_strings(table: pa.Table) -> Iterator[tuple[int, bytes, bytes, bytes]]:
        """Spans of repeated strings in segments."""
        strings, start, row = (joined(table, c, np.int32).astype(np.int64) for c in ("strings", "start", "row"))
        flags = find_repeats(strings, joined(table, "anchor", np.uint64), joined(table, "text", np.uint8))
        ends, at = np.cumsum(strings), 0
        for part, n in zip(table.column("part").to_pylist(), [len(x.as_py()) // 4 for x in table.column("row")]):
            own = slice(at, at + n)
            first = ends[at] - strings[at]
            # A gap after each segment keeps runs of neighbours apart.
            segment = np.repeat(np.arange(n), strings[own])
            spaced = np.zeros(int(strings[own].sum()) + n, bool)
            spaced[np.arange(len(segment)) + segment] = flags[first: first + len(segment)]
            a, b = runs(spaced)
            begin = np.cumsum(strings[own] + 1) - strings[own] - 1
            which = np.searchsorted(begin, a, side="right") - 1
            shift = start[own][which] - begin[which]
            yield (part, row[own][which].astype(np.int32).tobytes(), (a + shift).astype(np.int32).tobytes(),
                   (b + shift + LENGTH - 1).astype(np.int32).tobytes())
            at += n

    def compare(table: pa.Table) -> pa.Table:
        kinds = np.array([1 if not x.as_py() else 2 if x.as_py()[:4] == bytes(4) else 3 for x in table.column("strings")])
        found = [span for kind, spans in ((1, settled), (2, common_strings), (3, segment_strings)) if (kinds == kind).any()
                 for span in spans(table.filter(pa.array(kinds == kind)))]
        return pa.table([pa.array(c, pa.binary() if i else pa.int64()) for i, c in enumerate(zip(*found))],
                        names=["part", "row", "start", "end"])

    schema = StructType([*kept.schema.fields, StructField("remaining", BinaryType()),
                         *(StructField(c, LongType()) for c in made[1:])])

    def cut(key: tuple, table: pa.Table, spans: pa.Table) -> pa.Table:
        table = in_order(table)
        data, offsets = text_bytes(table.column("text"))
        edge = np.zeros(len(data) + 1, np.int64)
        for row, start, end in zip(*(spans.column(c) for c in ("row", "start", "end"))):
            base = offsets[np.frombuffer(row.as_py(), np.int32)]
            np.add.at(edge, base + np.frombuffer(start.as_py(), np.int32), 1)
            np.add.at(edge, base + np.frombuffer(end.as_py(), np.int32), -1)
        gone = np.cumsum(edge)[:-1] > 0
        if whole_characters and gone.any():
            character = np.cumsum((data & 0xC0) != 0x80)
            broken = np.zeros(character[-1] + 1, bool)
            broken[character[gone]] = True
            gone = broken[character]
        begins = gone & np.concatenate([[True], ~gone[:-1]]) if len(gone) else gone
        begins[offsets[:-1][np.diff(offsets) > 0]] = gone[offsets[:-1][np.diff(offsets) > 0]]
        removed, started = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, begins))
        left = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(table), [
            None, pa.py_buffer((offsets - removed).astype(np.int64)), pa.py_buffer(data[~gone].tobytes())])
        new = [left.cast(pa.binary()), *(pa.array(x.astype(np.int64)) for x in (
            np.diff(offsets), np.diff(removed), np.diff(started)))]
        for name, column in zip(made, new):
            table = table.append_column(name, column)
        return table.select([f.name for f in schema])

    slim = dealt.select("doc_id", "text", "tie", "part")
    totals = merged(asked(slim, ask), np.int32, ("sum",)).filter("part >= 0")
    found = (slim.groupBy("part").cogroup(totals.groupBy("part")).applyInArrow(segments, SEGMENTS)
             .groupBy("bucket").applyInArrow(compare, SPANS))
    left = dealt.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(cut, schema)
    return left.withColumnsRenamed({lent: name for name, lent in LENT.items()})
