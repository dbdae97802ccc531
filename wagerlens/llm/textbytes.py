"""Vectorised work on the UTF-8 bytes of a whole Arrow batch of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
PADDING = 8
# Words are runs of bytes other than space and 0x09-0x0D.
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
KEEP = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], dtype=np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, one after the other, and their n + 1 offsets (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch | pa.Table, column: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch | pa.Table]:
    """Consecutive pieces of ``batch`` with at most ``most`` bytes of text each
    (a longer single text is a piece of its own), to bound working memory."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, n in enumerate(lengths):
        if held and held + n > most:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += int(n)
    if start < len(lengths):
        yield batch.slice(start)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (every output bit depends on every input bit)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """At each position, the next eight bytes as one integer (zeros past the end)."""
    padded = np.concatenate([data, np.zeros(PADDING, np.uint8)])
    return np.ndarray(shape=(len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and text number of every word; words never cross texts."""
    inside = ~IS_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    return starts, ends - starts, np.searchsorted(offsets, starts, side="right") - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``."""
    wide = eight_bytes(data)
    out = mix(lengths.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    live, at, left = np.arange(len(starts)), starts.astype(np.int64), lengths.astype(np.int64)
    while live.size:
        out[live] = mix((out[live] ^ (wide[at] & KEEP[np.minimum(left, 8)])) + np.uint64(1))
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return out


def shingles(hashes: np.ndarray, owner: np.ndarray, n_texts: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``width`` words with its text number; a text with
    fewer words gives its whole sequence as one shingle, one without words none."""
    count = np.bincount(owner, minlength=n_texts)
    begin = np.concatenate([[0], np.cumsum(count)])
    runs = np.where(count > 0, np.maximum(count - width + 1, 1), 0)
    who = np.repeat(np.arange(n_texts), runs)
    at = np.arange(len(who)) - np.repeat(np.cumsum(runs) - runs, runs) + begin[who]
    size = np.minimum(count[who], width)
    out = mix(size.astype(np.uint64))
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    for j in range(width):
        out = np.where(j < size, mix((out ^ padded[at + j]) + np.uint64(j + 1)), out)
    return out, who
