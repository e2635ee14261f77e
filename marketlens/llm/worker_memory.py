"""Memory of Python workers, which Spark keeps for later tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def release_memory() -> None:
    """Give freed memory back to the system, which allocators otherwise keep for the process."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim:
        trim(0)


def releasing(run: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """`run`, for `mapInArrow`, with its memory released at the end of each task.

    Idle workers wait beside those of the next stage, so what they hold would be missing there.
    """

    def task(batches: Batches) -> Batches:
        yield from run(batches)
        release_memory()

    return task
