"""Word hashes of whole Arrow batches of texts, computed with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SLICE = 400_000  # bytes of text hashed at once; bounds memory
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)

#: Bytes that separate words, for the two kinds of words used here.
SPACES = bytes([*range(0x09, 0x0E), 0x20])
SIGNS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


@cache
def byte_values() -> np.ndarray:
    """A random number per byte; A-Z share those of a-z."""
    values = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
    values[0x41:0x5B] = values[0x61:0x7B]
    return values


@cache
def powers(factor: int, size: int) -> np.ndarray:
    out = np.full(size, factor, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(texts: pa.StringArray, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, counts): the 64-bit hash of each word in order, and the number of words of each text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    size = 1 << max(19, len(data).bit_length())
    kept = np.ones(256, bool)
    kept[np.frombuffer(separators, np.uint8)] = False
    inside = kept[data]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_values()[data] * powers(FACTOR, size)[: len(data)], out=sums[1:])
    fresh = inside.copy()
    fresh[1:] &= ~inside[:-1]
    ended = inside.copy()
    ended[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    fresh[edges] = inside[edges]
    ended[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(fresh), np.flatnonzero(ended) + 1
    hashes = mixed((sums[ends] - sums[starts]) * powers(INVERSE, size)[starts])
    return hashes, np.diff(np.searchsorted(starts, offsets))


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``SLICE`` bytes of text each; null texts become empty."""
    at = batch.schema.get_field_index("text")
    batch = batch.set_column(at, "text", batch.column(at).fill_null(""))
    ends = np.cumsum(pa.compute.binary_length(batch.column(at)).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def grams(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, counts) of each text's runs of ``size`` words; a shorter text, unless empty, is one run."""
    owner = np.repeat(np.arange(len(counts)), counts)
    ends = np.cumsum(counts)
    first = ends - counts
    starts = np.arange(len(hashes))
    whole = starts + size <= ends[owner]
    short = (counts > 0) & (counts < size)
    whole[first[short]] = True
    starts = starts[whole]
    total = np.zeros(len(starts), np.uint64)
    for k in range(size):
        at = starts + k
        there = at < ends[owner[starts]]
        total = total * np.uint64(FACTOR) + np.where(there, hashes[np.minimum(at, len(hashes) - 1)], np.uint64(k))
    return mixed(total), np.bincount(owner[starts], minlength=len(counts))
