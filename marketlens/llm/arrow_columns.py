"""Add columns that numpy or Python code computes from Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.worker_memory import releasing

Compute = Callable[[list[pa.Array]], list[pa.Array]]


def _parts(batch: pa.RecordBatch, rows: int | None) -> Iterator[pa.RecordBatch]:
    return (batch.slice(first, rows) for first in range(0, batch.num_rows, rows or batch.num_rows or 1))


def add_columns(docs: DataFrame, inputs: list[Column], start: Callable[[], Compute], added: dict[str, str],
                keep: list[str] | None = None, at_once: int | None = None) -> DataFrame:
    """All columns of `docs`, or only those in `keep`, then those in `added` (name to Spark type).

    `start` runs once per task and returns the function that turns a batch of
    the inputs into the added columns.  A column of `docs` with an added
    column's name is replaced; other columns may have any names and are passed
    on as they are.  With `at_once`, rows are computed and handed back so many at
    a time, so that a task never holds the added columns of a whole batch.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added]
    slots, n_inputs = [f"c{i}" for i in range(len(kept))], len(inputs)
    names = [*slots, *(f"a{i}" for i in range(len(added)))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in (part for whole in batches for part in _parts(whole, at_once)):
            yield pa.RecordBatch.from_arrays([*batch.columns[n_inputs:], *compute(batch.columns[:n_inputs])], names)

    read = docs.select(*[c.alias(f"i{n}") for n, c in enumerate(inputs)], *[F.col(f"`{c}`").alias(s) for c, s in zip(kept, slots)])
    types = [f.dataType.simpleString() for f in read.schema][n_inputs:] + list(added.values())
    return read.mapInArrow(releasing(run), ", ".join(f"{n} {t}" for n, t in zip(names, types))).toDF(*kept, *added)
