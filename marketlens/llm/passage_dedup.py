"""Remove passages that occurred before, found by shared anchors.

Documents are joined on winnowed anchors: of the five-word shingles in every
window of `MIN_WORDS` words, the one with the smallest hash.  Stretches around
equal anchors are compared as a whole, and where they differ, window by window.
Repeated windows that overlap make up the longest repeats.  `repeats` does this
for all documents at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrow_columns import add_columns
from marketlens.llm.repeats import Scheme, joined_arrays, repeated_items, with_repeats
from marketlens.llm.text_windows import find_words, text_blocks

MIN_WORDS = 20
ANCHOR_WORDS = 5


def _keep_first(inputs: list[pa.Array], size: int) -> list[pa.Array]:
    texts, starts, counts = inputs[0], joined_arrays(inputs[1], "<u4"), joined_arrays(inputs[2], "u1")
    n_words, n_removed, kept = [], [], []
    for block in text_blocks(texts):
        words, data = find_words(block), block.data.tobytes()
        for i in range(block.n_rows):
            row, a, b = block.first_row + i, words.offsets[i], words.offsets[i + 1]
            stays = ~repeated_items(starts[row], counts[row], size, b - a)
            spans = zip(words.starts[a:b][stays].tolist(), words.ends[a:b][stays].tolist())
            kept.append(b" ".join([data[s:e] for s, e in spans]))
            n_words.append(b - a)
            n_removed.append(b - a - int(np.count_nonzero(stays)))
    return [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id, n_words, n_removed and `kept`, the remaining words joined by single spaces.

    A word goes if it lies in a run of `min_words` words that also starts
    earlier: in a document with a smaller id, or before in the same one.  Runs
    are judged on the input, not on what is left.  A null text has no words; a
    null id comes last; rows with equal id and text count as one document.
    """
    found = with_repeats(docs, Scheme("words", min_words, ANCHOR_WORDS, within=True), id_col, text_col)
    columns = [F.col(c) for c in ("text", "starts", "counts")]
    added = {"n_words": "long", "n_removed": "long", "kept": "string"}
    return add_columns(found, columns, lambda: lambda inputs: _keep_first(inputs, min_words), added).select(id_col, *added)
