"""Interleaved range asymmetric numeral coding of integer symbols with numpy.

One frequency table serves all blocks.  A block deals its symbols out to
``LANES`` coder states that advance together and write to one stream of
32-bit words, so each step is a few array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANES = 1024
BITS = 20  # frequencies sum to 2**BITS
LOW = np.uint64(1 << 31)  # states stay in [LOW, LOW << 32)
STEPS = 128  # between two checkpoints


@dataclass
class Table:
    """Frequencies that sum to 2**BITS, their starts, and the symbol of every slot."""

    freq: np.ndarray
    start: np.ndarray
    symbol: np.ndarray

    @classmethod
    def of(cls, freq: np.ndarray) -> Table:
        start = np.concatenate(([0], np.cumsum(freq)[:-1])).astype(np.uint64)
        return cls(freq.astype(np.uint64), start, np.repeat(np.arange(len(freq), dtype=np.uint32), freq.astype(np.int64)))


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a sum of 2**BITS; every symbol that occurs keeps at least 1."""
    total = int(counts.sum())
    if not total:
        counts, total = np.eye(1, len(counts), dtype=np.int64)[0], 1
    scaled = np.where(counts > 0, np.maximum(1, np.floor(counts / total * (1 << BITS))), 0).astype(np.int64)
    excess = int(scaled.sum()) - (1 << BITS)
    for s in np.argsort(-scaled, kind="stable"):
        change = max(1 - int(scaled[s]), -excess)
        scaled[s] += change
        excess += change
        if not excess:
            break
    return scaled.astype(np.uint32)


def encode(symbols: np.ndarray, table: Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, states, offsets): the stream, and per checkpoint all lane states and the place in the stream.

    Decoding can start at any checkpoint; the first one is the block's start.
    """
    steps = -(-len(symbols) // LANES)
    padded = np.full(steps * LANES, table.freq.argmax(), np.uint32)
    padded[: len(symbols)] = symbols
    rows = padded.reshape(steps, LANES)
    x = np.full(LANES, LOW, np.uint64)
    chunks: list[np.ndarray] = []
    states, ends, written = [], [], 0
    for t in range(steps - 1, -1, -1):
        f = table.freq[rows[t]]
        full = (x >> np.uint64(63 - BITS)) >= f
        chunks.append(x[full].astype(np.uint32))
        written += len(chunks[-1])
        x = np.where(full, x >> np.uint64(32), x)
        q = x // f
        x = (q << np.uint64(BITS)) + (x - q * f) + table.start[rows[t]]
        if t % STEPS == 0:
            states.append(x)
            ends.append(written)
    words = np.concatenate(chunks[::-1]) if chunks else np.empty(0, np.uint32)
    return words, np.array(states[::-1], np.uint64).reshape(-1, LANES), written - np.array(ends[::-1], np.int64)


def decode(words: np.ndarray, states: np.ndarray, offsets: np.ndarray, count: int, table: Table, checkpoint: int = 0) -> np.ndarray:
    """The block's symbols from the given checkpoint on."""
    steps = -(-count // LANES) - checkpoint * STEPS
    if steps <= 0:
        return np.empty(0, np.uint32)
    x, at = states[checkpoint].copy(), int(offsets[checkpoint])
    out = np.empty((steps, LANES), np.uint32)
    mask = np.uint64((1 << BITS) - 1)
    for t in range(steps):
        slot = x & mask
        out[t] = s = table.symbol[slot]
        x = table.freq[s] * (x >> np.uint64(BITS)) + slot - table.start[s]
        low = np.flatnonzero(x < LOW)
        x[low] = (x[low] << np.uint64(32)) | words[at : at + len(low)]
        at += len(low)
    return out.reshape(-1)[: count - checkpoint * STEPS * LANES]
