"""Remove byte strings that an earlier document holds already."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrow_columns import add_columns
from marketlens.llm.repeats import Scheme, joined_arrays, repeated_items, with_repeats

MIN_BYTES = 50
SEED_BYTES = 24


def _cut(inputs: list[pa.Array], size: int) -> list[pa.Array]:
    starts, counts = joined_arrays(inputs[1], "<u4"), joined_arrays(inputs[2], "u1")
    kept, spans = [], []
    for text, s, c in zip(inputs[0].cast(pa.binary()), starts, counts):
        data = text.as_py()
        if len(s):
            gone = repeated_items(s, c, size, len(data))
            edges = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0])).astype(np.int8)))
            spans.append([{"start": a, "end": b} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())])
            data = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
        else:
            spans.append([])
        kept.append(data)
    return [pa.array(kept, pa.binary()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = MIN_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id, text, `kept` (the remaining bytes) and `removed`, the maximal removed spans.

    A byte of the UTF-8 text goes if a string of `min_bytes` bytes covers it
    that also starts in a document with a smaller id.  Strings are judged on
    the input, not on what is left, so a document's own repeats stay.  `kept`
    is binary, since a cut may fall inside a character.  A null text is empty;
    a null id comes last; rows with equal id and text count as one document.
    """
    found = with_repeats(docs, Scheme("bytes", min_bytes, SEED_BYTES, within=False), id_col, text_col)
    added = {"kept": "binary", "removed": "array<struct<start:long,end:long>>"}
    return add_columns(found, [F.col(c) for c in ("text", "starts", "counts")], lambda: lambda inputs: _cut(inputs, min_bytes), added).select(
        id_col, "text", *added
    )
