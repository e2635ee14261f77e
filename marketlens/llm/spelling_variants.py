"""Group the spelling variants of a vocabulary: words that differ by one letter.

Counting: every task counts the words of its texts and passes on one row per
distinct word.

Comparing: a letter changed, added or dropped lies in one half of a word, so the
other half is the same in both words.  Words that agree in all but such a window
of letters form a group, and only its members are compared.  Where a group is
large, the window is halved again, until the group is small or one letter wide;
so no task has to hold a large part of the vocabulary.

Within a group the words are sorted.  Rows of the edit matrix are three cells
wide, since cells further from the diagonal stand for more than one edit.  Words
that begin alike share the rows of these letters, so a row is computed once for a
whole range of the list.  A word whose row exceeds one edit skips the range.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.text_windows import LOWER

#: Letters of one word: Latin with the accents of western European languages.
LETTERS = "A-Za-zÀ-ÿ"
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 200_000
#: Code points of a long text that are counted at a time.
PIECE = 1 << 20
#: Groups with more words than this are split.
LARGE_GROUP = 20_000
#: Letters of the words that are compared at a time; a group is always compared as a whole.
HELD_CELLS = 1 << 20
FAR = 2
COUNTS = "word string, n long"
NEAR = "word string, n_near long, form string, form_n long"


def _runs(text: str, run: re.Pattern, other: re.Pattern) -> Iterator[list[str]]:
    """The runs of letters in a text, in pieces that end between two runs."""
    start = 0
    while start < len(text):
        stop = start + PIECE
        gap = other.search(text, stop) if stop < len(text) else None
        stop = gap.start() if gap else len(text)
        yield run.findall(text, start, stop)
        start = stop


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slip_every: int | None = 97) -> DataFrame:
    """(word, n): how often each run of letters occurs in all texts, with A-Z lower-cased.

    With `slip_every`, about one in so many pairs of document and word is counted
    with a letter missing, chosen by a checksum of both.  A vocabulary thus always
    holds misspellings whose right form is known.  Null texts have no words; a null
    id counts as an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, other, lower = re.compile(f"[{LETTERS}]+"), re.compile(f"[^{LETTERS}]"), LOWER.tobytes()
        held: Counter[str] = Counter()

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(list(held), pa.string()), "n": pa.array(list(held.values()), pa.int64())})

        for batch in batches:
            ids = batch.column("id").to_pylist()
            for name, text in zip(ids, batch.column("text").cast(pa.binary())):
                text = text.as_py().translate(lower).decode("utf-8", "replace")
                if not slip_every:
                    for words in _runs(text, letters, other):
                        held.update(words)
                else:
                    start = zlib.crc32(f"{name}:".encode())
                    for words in _runs(text, letters, other):
                        for word, n in Counter(words).items():
                            h = zlib.crc32(word.encode(), start)
                            if h % slip_every == 0:
                                at = h % len(word)
                                word = word[:at] + word[at + 1 :]
                            held[word] += n
                if len(held) > HELD_WORDS:
                    yield packed()
                    held.clear()
        yield packed()

    texts = docs.filter(F.col(text_col).isNotNull()).select(
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, COUNTS).groupBy("word").agg(F.sum("n").alias("n")).filter("word != ''")


def _windows(words: DataFrame) -> DataFrame:
    """Each word in its groups: with words of its own length and one more, and with those of one less.

    A group is a length and a window of places in words of that length.  Its
    members agree in all letters before the window and after it.
    """
    size = F.length("word")
    both = words.withColumn("size", F.explode(F.array(size, size - 1)))
    return _halved(both.select("word", "n", "size", F.lit(0).alias("low"), (F.col("size") + 1).alias("high")))


def _halved(groups: DataFrame) -> DataFrame:
    """The same words in groups of half the window: the first half and the second one."""
    middle = ((F.col("low") + F.col("high")) / 2).cast("int")
    halves = F.explode(F.array(F.struct(F.col("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high"))))
    halved = groups.select("word", "n", "size", halves.alias("half")).select("word", "n", "size", "half.low", "half.high")
    # Letters after the window, which the last place of all lies behind.
    after = F.greatest(F.col("size") - F.col("high"), F.lit(0))
    return halved.withColumns({"head": F.substring("word", F.lit(1), F.col("low")), "tail": F.right("word", after)})


GROUP = ["size", "low", "high", "head", "tail"]


def _groups(words: DataFrame, large: int) -> DataFrame:
    """Words by group, with no group above `large` words unless its window is one letter wide."""
    groups, small = _windows(words), []
    while True:
        wide = groups.groupBy(GROUP).count().filter((F.col("count") > large) & (F.col("high") - F.col("low") > 1)).select(GROUP).checkpoint()
        if wide.isEmpty():
            return reduce(DataFrame.unionByName, [*small, groups])
        small.append(groups.join(wide, GROUP, "left_anti"))
        groups = _halved(groups.join(wide, GROUP, "left_semi")).checkpoint()


def near_pairs(letters: np.ndarray, sizes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all ordered pairs of words that are in one group and differ by one edit.

    `letters` has a row for every word, with one cell of padding before its letters
    and two or more after.  Words of a group are neighbours, distinct and sorted;
    `first` marks where groups begin.

    A beginning of d letters, shared by the words from `start` to `end`, has one matrix
    row for each member of the group that is still within one edit of it.  The rows
    of all groups are computed together, one letter deeper at a time.
    """
    n = len(sizes)
    shared = np.zeros(n, dtype=np.int64)
    shared[1:] = np.argmin(letters[1:, 1:] == letters[:-1, 1:], axis=1)
    edges = np.append(np.flatnonzero(first), n)
    group = np.cumsum(first) - 1
    start, end, member = edges[group], edges[group + 1], np.arange(n)
    # Cells d - 1, d and d + 1 of row d; all others stand for more than one edit.
    cells = np.array([[FAR], [0], [1]], dtype=np.int8).repeat(n, axis=1)
    left, right, d = [], [], 0
    while len(member):
        whole = np.append(np.flatnonzero(sizes == d), n)
        word, step = whole[np.searchsorted(whole, start)], sizes[member] - d
        near = np.flatnonzero((word < end) & (np.abs(step) < 2) & (word != member))
        near = near[cells[step[near] + 1, near] < FAR]
        left.append(word[near])
        right.append(member[near])

        d += 1
        begins = first | (shared < d)
        edges = np.append(np.flatnonzero(begins), n)
        starts = np.flatnonzero(begins & (sizes >= d))
        low = np.searchsorted(starts, start)
        onward = np.searchsorted(starts, end) - low
        row = np.repeat(np.arange(len(member)), onward)
        start = starts[np.arange(len(row)) + (low - np.cumsum(onward) + onward)[row]]
        end, member = edges[np.searchsorted(edges, start) + 1], member[row]
        unlike = [letters[member, d + i] != letters[start, d] for i in (-1, 0, 1)]
        a, b, c = cells[:, row]
        a = np.minimum(a + unlike[0], b + 1)
        b = np.minimum(np.minimum(b + unlike[1], a + 1), c + 1)
        c = np.minimum(c + unlike[2], b + 1)
        # A row above one edit ends here, and so does that of a word with only itself.
        stays = (np.minimum(np.minimum(a, b), c) < FAR) & ((end - start > 1) | (start != member))
        start, end, member, cells = start[stays], end[stays], member[stays], np.stack([a, b, c])[:, stays]
    return np.concatenate(left), np.concatenate(right)


def _letters(words: pa.Array, low: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The code points of each word from place `low` on, `sizes` of them, padded with -1."""
    whole = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), dtype=np.int32)
    lengths = pc.utf8_length(words).to_numpy()
    row = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    letters = np.full((len(words), sizes.max(initial=0) + 4), -1, dtype=np.int32)
    letters[row, place + 1] = whole[(np.cumsum(lengths) - lengths + low)[row] + place]
    return letters


def _compare(rows: pa.Table, first: np.ndarray) -> pa.RecordBatch:
    """Each word of some groups with its near words in the group: how many, and the most frequent one."""
    rows = rows.combine_chunks()
    size, low, high, n = (rows[c].to_numpy() for c in ("size", "low", "high", "n"))
    words = pa.concat_arrays(rows["word"].chunks) if len(rows) else pa.array([], pa.string())
    lengths = pc.utf8_length(words).to_numpy()
    inside = lengths - low - np.maximum(size - high, 0)
    letters = _letters(words, low, inside)
    one, two = near_pairs(letters, inside, first)
    # Pairs of the longer words belong to another group, and an edit just behind the window to its other half.
    place = np.argmax(letters[one, 1:] != letters[two, 1:], axis=1)
    fits = (np.minimum(lengths[one], lengths[two]) == size[one]) & (place < (high - low)[one])
    one, two = one[fits], two[fits]
    # Words are sorted, so the first of the largest counts is the smallest word.
    order = np.lexsort((two, -n[two], one))
    one, two = one[order], two[order]
    best = np.flatnonzero(np.diff(one, prepend=-1))
    columns = [words.take(pa.array(one[best])), pa.array(np.diff(np.append(best, len(one)))), words.take(pa.array(two[best])), pa.array(n[two[best]])]
    return pa.RecordBatch.from_arrays(columns, ["word", "n_near", "form", "form_n"])


def _group_starts(rows: pa.Table) -> np.ndarray:
    first = np.ones(len(rows), dtype=bool)
    if len(rows):
        first[1:] = False
        for c in GROUP:
            first[1:] |= pc.not_equal(rows[c].slice(1), rows[c].slice(0, len(rows) - 1)).to_numpy()
    return first


def near_words(words: DataFrame, large_group: int = LARGE_GROUP) -> DataFrame:
    """(word, n_near, form, form_n) for each word with near ones: how many, and the most frequent, ties to the smallest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, cells = [], 0
        for batch in batches:
            held.append(batch)
            cells += len(batch) * (pc.max(batch.column("size")).as_py() or 0) if len(batch) else 0
            if cells > HELD_CELLS:
                rows = pa.Table.from_batches(held)
                first = _group_starts(rows)
                # The last group may go on in the next batch.
                last = int(np.flatnonzero(first)[-1])
                yield _compare(rows.slice(0, last), first[:last])
                held, cells = rows.slice(last).to_batches(), 0
        if held:
            rows = pa.Table.from_batches(held)
            yield _compare(rows, _group_starts(rows))

    dealt = _groups(words, large_group).select(*GROUP, "word", "n").repartition(*GROUP).sortWithinPartitions(*GROUP, "word")
    found = dealt.mapInArrow(run, NEAR)
    top = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), top.alias("top")).select(
        "word", "n_near", F.col("top.form").alias("form"), (-F.col("top.rank")).alias("form_n"))


def _last_forms(links: DataFrame) -> DataFrame:
    """(word, root) for links (word, form): where following the forms ends.  Every round doubles the steps taken."""
    roots = links.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = further.select("word", "root")
        if further.filter("moved").isEmpty():
            return roots


def group_variants(counts: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: float = 2, large_group: int = LARGE_GROUP) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for every word of `counts` (word, n) with enough letters and occurrences.

    n_near counts the words that differ by one letter changed, added or dropped.
    form is the most frequent of them, the smallest of equally frequent ones, if it
    occurs at least `ratio` times as often as the word itself; else null.  root is
    where following the forms ends: the word itself if it has none.  `ratio` must
    be above 1, so that forms never lead back.

    `counts` has one row per word; an empty table gives an empty result.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    words = counts.filter((F.length("word") >= min_letters) & (F.col("n") >= min_count)).select("word", "n").checkpoint()
    form = F.col("form_n") >= ratio * F.col("n")
    judged = words.join(near_words(words, large_group), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(form, F.col("form")).alias("form"),
        F.when(form, F.col("form_n")).alias("form_n")).checkpoint()
    return judged.join(_last_forms(judged.filter("form IS NOT NULL")), "word", "left").select(*judged.columns, F.coalesce("root", "word").alias("root"))
