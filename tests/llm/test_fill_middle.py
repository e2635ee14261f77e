"""Fill-in-middle against a plain version that cuts decoded strings, and its boundary set against numpy."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import fill_middle
from marketlens.llm.boundary_set import Bitmap, BoundarySet, Runs, Values


def plainly(doc_id, text):
    """(n, form, prefix, middle, output) of one document, by slicing its string."""
    text, digest = text or "", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("share, form", [(1.0, Runs), (0.01, Values), (0.5, Bitmap)])
def test_every_container_selects_its_members(share, form):
    rng = np.random.default_rng(4)
    mask = rng.random(200_000) < share
    mask[70_000:140_000] = False
    places = BoundarySet(mask)
    assert isinstance(places.containers[0], form) and len(places) == mask.sum()
    ranks = rng.permutation(len(places))
    assert (places.select(ranks) == np.flatnonzero(mask)[ranks]).all()


def test_output_equals_slicing_strings_and_restores_the_text(spark):
    # Made-up texts in several scripts, some with markers or halves of them, one longer than a block and one over many containers.
    rnd = random.Random(8)
    texts = [None, "", "a", "é", "💥", "<P>", "a<S>b", "<", "S>", "<<P", "漢字" * 40_000, "word é " * 300_000, "\n<M", " "]
    texts += ["".join(rnd.choices(["a", "é", "漢", "💥", "<", "P>", "S>", "M", " "], k=rnd.randrange(60))) for _ in range(400)]
    rows = [*enumerate(texts), (None, "no id"), (3, "same id"), (3, "same id")]
    docs = spark.createDataFrame([(i, t, 7, "old") for i, t in rows], "doc_id long, text string, n int, output string").repartition(3)
    found = fill_middle.fill_in_middle(docs)
    assert found.columns == ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output"]
    found = found.withColumn("restored", fill_middle.restore_text(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plainly(r.doc_id, r.text)
        assert r.restored == (r.text or "")
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0
