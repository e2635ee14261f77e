"""Rearrange documents so that a model learns to fill in a missing middle.

A document is cut at two places, and its parts are written in another order with
markers before them, so that the middle comes last.  The places are drawn from
the document's id alone: every run cuts a document in the same way, on whatever
machine.

Cuts are counted in code points while texts are stored in UTF-8.  Every task
keeps the places where code points start, for about a megabyte of texts at a
time, in one `BoundarySet`, which turns a number of code points into an offset in
bytes without decoding the text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrow_columns import Compute, add_columns
from marketlens.llm.boundary_set import BoundarySet
from marketlens.llm.text_windows import text_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
ADDED = {"n": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long", "output": "string"}


def draws(id_col: str, seed: int) -> list[Column]:
    """Four numbers of 32 bits for every document, from a hash of the seed and its id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _rearrange(transformed_percent: int, suffix_first_percent: int) -> Compute:
    markers = "|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE)))
    p, s, m = (marker.encode() for marker in (PREFIX, SUFFIX, MIDDLE))

    def compute(columns: list[pa.Array]) -> list[pa.Array]:
        text, *numbers = columns
        one, two, three, four = (x.to_numpy() for x in numbers)
        marked = pc.fill_null(pc.match_substring_regex(text, markers), False).to_numpy(zero_copy_only=False)
        sizes, forms, prefixes, middles, outputs = [], [], [], [], []
        for block in text_blocks(text):
            rows = slice(block.first_row, block.first_row + block.n_rows)
            begins = np.append((block.data & 0xC0) != 0x80, True)
            n = block.per_row(begins[:-1])
            low, high = np.sort([one[rows] % (n + 1), two[rows] % (n + 1)], axis=0)
            # A text ends where the next one begins, so one set serves the whole block.
            places, first = BoundarySet(begins), np.cumsum(n) - n
            cuts = zip(block.offsets[:-1], places.select(first + low), places.select(first + high), block.offsets[1:])
            plain = (n == 0) | marked[rows] | (three[rows] % 100 >= transformed_percent)
            form = np.where(plain, PLAIN, np.where(four[rows] % 100 < suffix_first_percent, SUFFIX_FIRST, PREFIX_FIRST))
            data = memoryview(block.data)
            for f, (start, a, b, end) in zip(form, cuts):
                if f == PLAIN:
                    outputs.append(bytes(data[start:end]))
                elif f == PREFIX_FIRST:
                    outputs.append(b"".join((p, data[start:a], s, data[b:end], m, data[a:b])))
                else:
                    outputs.append(b"".join((s, data[b:end], p, data[start:a], m, data[a:b])))
            sizes.append(pa.array(n))
            forms.append(pa.array(form.tolist(), pa.string()))
            prefixes.append(pa.array(low, mask=plain))
            middles.append(pa.array(high - low, mask=plain))
        whole = [pa.chunked_array(c, t).combine_chunks() for c, t in (
            (sizes, pa.int64()), (forms, pa.string()), (prefixes, pa.int64()), (middles, pa.int64()))]
        return [*whole, pa.array(outputs, pa.binary()).view(pa.string())]

    return compute


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, transformed_percent: int = 90,
                   suffix_first_percent: int = 20, keep: list[str] | None = None) -> DataFrame:
    """All columns of `docs`, or those in `keep`, then n, form, prefix_chars, middle_chars and output.

    n counts the text's code points.  Of the documents, `transformed_percent` are
    cut, and of these `suffix_first_percent` have form "spm": suffix, prefix,
    middle.  The others have "psm": prefix, suffix, middle.  Each part follows its
    marker.  All other documents are "plain": their output is the text, and both
    counts are null.

    A null text is empty.  Empty texts, and those that already hold a marker, stay
    plain.  Rows with equal ids draw the same numbers; a null id counts as an empty
    one.  A column of `docs` that has an added one's name is replaced.
    """
    return add_columns(docs, [F.col(text_col).cast("string"), *draws(id_col, seed)],
                       lambda: _rearrange(transformed_percent, suffix_first_percent), ADDED, keep)


def restore_text(output: Column, form: Column) -> Column:
    """The text that `fill_in_middle` gave this output and form."""

    def between(start: str, stop: str) -> Column:
        return F.split_part(F.split_part(output, F.lit(start), F.lit(2)), F.lit(stop), F.lit(1))

    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    return (
        F.when(form == PREFIX_FIRST, F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == SUFFIX_FIRST, F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )
