"""Hashes of words and word windows over Arrow text columns, in numpy.

The operators that compare texts all need the same thing inside a task: the
words of many texts and a 64-bit hash for every run of k words.  The functions
here compute them for a whole block of texts at once from the column's own
buffer, so the cost per word is a few numpy steps and memory is bounded by the
block size (or by the longest single text).

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Windows never cross texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
#: Longer spans are hashed with BLAKE2b: polynomial hashes modulo 2^64 have known collisions from about 2 KB.
LONG_SPAN = 1024

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240701).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power_table(which: str, n: int) -> np.ndarray:
    """Powers 0..n of the base (up) or of its inverse (down) modulo 2^64."""
    table = _powers[which]
    if len(table) <= n:
        table = np.full(max(n + 1, 2 * len(table)), _BASE if which == "up" else _INVERSE, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[which] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each span; equal contents give equal hashes wherever they lie."""
    n = len(values)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * _power_table("up", n)[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table("down", n)[starts] + (ends - starts).astype(np.uint64))


def byte_span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = span_hashes(_BYTE_VALUES[data], starts, ends)
    for i in np.flatnonzero(ends - starts > LONG_SPAN):
        digest = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


@dataclass
class Block:
    """Consecutive rows of a text column: their bytes and where each text starts."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    def per_row(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text the mask marks."""
        sums = np.zeros(len(mask) + 1, dtype=np.int64)
        np.cumsum(mask, out=sums[1:])
        return np.diff(sums[self.offsets])

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of about `block_bytes`; a null text is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        yield Block(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


@dataclass
class Words:
    """The words of a block, and for each text where its words begin in that list."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def find_words(block: Block) -> Words:
    word = ~SPACE[block.data]
    begins = np.zeros(len(word) + 1, dtype=bool)
    begins[block.offsets] = True
    before = np.concatenate(([False], word[:-1]))
    after = np.concatenate((word[1:], [False]))[: len(word)]
    starts = np.flatnonzero(word & (~before[: len(word)] | begins[:-1]))
    ends = np.flatnonzero(word & (~after | begins[1:])) + 1
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


def window_starts(words: Words, size: int, whole_if_short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end word and text of every window of `size` words.

    `whole_if_short` gives a text with fewer words, but at least one, a single
    window over all of them.
    """
    counts = words.counts
    n_windows = np.maximum(counts - size + 1, 0)
    if whole_if_short:
        n_windows = np.where(counts > 0, np.maximum(n_windows, 1), 0)
    row = np.repeat(np.arange(len(counts)), n_windows)
    first = np.arange(len(row)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows) + words.offsets[row]
    return first, np.minimum(first + size, words.offsets[row + 1]), row


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mask of the positions 0..n-1 that lie in at least one span."""
    steps = np.bincount(starts, minlength=n + 1).astype(np.int64) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0
