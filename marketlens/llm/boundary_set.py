"""A compressed, sorted set of positions that finds its k-th member quickly.

Positions are split into containers by their upper bits, 65,536 positions each.
A container keeps the lower 16 bits in the smallest of three forms: runs of
neighbouring values, an array, or a bitmap.  The number of members before each
container is stored, so that a search over these sums finds the container of
any member and a look-up inside it finds the position.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SPAN = 1 << 16


@dataclass
class Runs:
    """Runs of neighbouring values: where each starts, and how many members come before it."""

    starts: np.ndarray
    before: np.ndarray

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, ranks, side="right") - 1
        return self.starts[run] + (ranks - self.before[run])


@dataclass
class Values:
    """Every member on its own."""

    values: np.ndarray

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.values[ranks].astype(np.int64)


@dataclass
class Bitmap:
    """One bit for every position of the container."""

    bits: np.ndarray

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self.bits))[ranks]


def smallest_container(member: np.ndarray) -> Runs | Values | Bitmap:
    """The container of the marked positions that takes the fewest bytes."""
    values = np.flatnonzero(member)
    first = np.ones(len(values), dtype=bool)
    first[1:] = np.diff(values) > 1
    n_runs = int(first.sum())
    # Two bytes a value, four a run (start and members before it), and a fixed size for the bitmap.
    sizes = {Runs: 4 * n_runs, Values: 2 * len(values), Bitmap: SPAN // 8}
    form = min(sizes, key=sizes.get)
    if form is Runs:
        return Runs(values[first], np.flatnonzero(first))
    return Values(values.astype(np.uint16)) if form is Values else Bitmap(np.packbits(member))


class BoundarySet:
    """The positions that a mask marks."""

    def __init__(self, mask: np.ndarray):
        parts = [mask[i : i + SPAN] for i in range(0, len(mask), SPAN)]
        self.containers = [smallest_container(p) for p in parts]
        self.before = np.concatenate(([0], np.cumsum([np.count_nonzero(p) for p in parts], dtype=np.int64)))

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The positions of the members with these ranks; the first member has rank 0."""
        container = np.searchsorted(self.before, ranks, side="right") - 1
        found = np.empty(len(ranks), dtype=np.int64)
        for c in np.unique(container):
            here = container == c
            found[here] = c * SPAN + self.containers[c].select(ranks[here] - self.before[c])
        return found
