"""Spelling variants against a comparison of all pairs of words and a plain count."""

from __future__ import annotations

import collections
import random
import re
import zlib

import pytest

from marketlens.llm import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((v for v in words if one_edit(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: near[w][0] if near[w] and words[near[w][0]] >= 2 * words[w] else None for w in words}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (n, len(near[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items()}


def made_up_words(seed, alphabet, n):
    """Invented words around a few stems, so that many differ by one edit."""
    rnd = random.Random(seed)
    stems = ["".join(rnd.choices(alphabet, k=rnd.randrange(4, 11))) for _ in range(n // 12)]
    words = set(stems)
    while len(words) < n:
        w = list(rnd.choice(stems))
        for _ in range(rnd.randrange(1, 3)):
            at = rnd.randrange(len(w) + 1)
            w[at : at + rnd.randrange(2)] = rnd.choices(alphabet, k=rnd.randrange(2))
        words.add("".join(w) or "a")
    return {w: rnd.choice([1, 2, 3, 3, 4, 7, 9, 20, 50]) for w in words}


@pytest.mark.parametrize("alphabet, large", [("abc", 20_000), ("abcdefghéÿ", 20_000), ("ab", 10)])
def test_groups_equal_a_comparison_of_all_pairs(spark, alphabet, large):
    counts = made_up_words(6, alphabet, 600)
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = spelling_variants.group_variants(table, large_group=large).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == plain_groups(counts)
    assert len(found) == len({r.word for r in found}) and any(r.root not in (r.word, r.form) for r in found)


def test_words_are_counted_with_their_slips(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "PIECE", 50)
    rnd = random.Random(2)
    texts = [" ".join(rnd.choices(["River", "rIVER", "été", "ÉTÉ", "a", "don't", "x1y", "straße", "漢字", "Ünder_way"], k=rnd.randrange(80))) for _ in range(300)]
    rows = list(enumerate([None, "", "12 34", "a" * 500, *texts, texts[0]]))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in [*rows, (None, "river")]], "doc_id long, text string, n int, word string").repartition(4)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    expected = collections.Counter()
    for i, text in [*rows, ("", "river")]:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(lower)
            h = zlib.crc32(f"{i}:{word}".encode())
            expected[word if h % 97 else word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
    del expected[""]
    assert {r.word: r.n for r in spelling_variants.count_words(docs).collect()} == expected
    assert {r.word for r in spelling_variants.count_words(docs, slip_every=None).collect()} == {
        "river", "été", "ÉtÉ", "a", "don", "t", "x", "y", "straße", "Ünder", "way", "a" * 500}
    assert spelling_variants.group_variants(spelling_variants.count_words(docs.limit(0))).count() == 0
