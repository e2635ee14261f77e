"""Find stretches of text that occur earlier in a corpus, without comparing documents pairwise.

A text is a sequence of items, bytes or words.  Every window of `size` items is
owned by its seed: the smallest hash among its runs of `seed` items.  Equal
windows have equal seeds, so they meet in the same shuffle partition.
Neighbouring windows mostly share a seed; such a stretch travels as one record,
with a hash of everything it covers.

1. Stretches with the same seed and content are copies: all but the first are
   repeats as a whole.
2. Where a seed occurs in different surroundings, the match must be extended
   item by item.  Only these stretches send a record for every window.
3. What was found goes back to the documents.

Each task first settles the repeats among its own documents, so however often a
passage occurs, one task passes on one record of it.  Records are packed arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.text_windows import _BYTE_VALUES, Block, Words, byte_span_hashes, find_words, span_hashes, text_blocks
from marketlens.llm.worker_memory import releasing
from marketlens.session import checkpoint_and_free

#: Documents without an id come after all others.
NO_ID = (1 << 63) - 1
MOST_WINDOWS = 255
#: Records of its own texts that a task settles at a time.
HELD_RECORDS = 500_000
LOW_BITS = np.uint64(0xFFFFFFFF)
FIELDS = {"ids": "<i8", "tags": "<u4", "runs": "<u4", "starts": "<u4", "counts": "u1", "keys": "<u4", "contents": "<u8"}
PACKED = "part int, " + ", ".join(f"{f} binary" for f in FIELDS)
FOUND = "id long, tag long, open boolean, starts binary, counts binary"


@dataclass(frozen=True)
class Scheme:
    """What counts as a repeat: windows of `size` bytes or words, found again earlier.

    With `within`, an earlier place in the same document counts too.
    """

    unit: str
    size: int
    seed: int
    within: bool


@dataclass
class Records:
    """Stretches of windows with one seed each; all arrays have one entry per stretch."""

    id: np.ndarray
    tag: np.ndarray
    start: np.ndarray
    count: np.ndarray
    key: np.ndarray
    content: np.ndarray

    def __getitem__(self, rows) -> Records:
        return Records(*(getattr(self, f)[rows] for f in self.__dataclass_fields__))

    def __len__(self) -> int:
        return len(self.id)


def join_records(parts: list[Records]) -> Records:
    empty = Records(*(np.zeros(0, dtype=t) for t in ("i8", "u4", "u4", "u1", "u8", "u8")))
    return Records(*(np.concatenate([getattr(p, f) for p in [empty, *parts]]) for f in Records.__dataclass_fields__))


def items_of(block: Block, unit: str) -> tuple[np.ndarray, np.ndarray, Words | None]:
    """A hash per item, where each text's items begin, and the words if these are the items."""
    if unit == "bytes":
        return _BYTE_VALUES[block.data], block.offsets, None
    words = find_words(block)
    return byte_span_hashes(block.data, words.starts, words.ends), words.offsets, words


def _smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """For each i, the place of the first smallest among values[i : i + width]."""
    n = len(values) - width + 1
    places, reach = np.arange(len(values)), 1
    while 2 * reach <= width:
        left, right = places[:-reach], places[reach:]
        places, reach = np.where(values[right] < values[left], right, left), 2 * reach
    left, right = places[:n], places[width - reach : width - reach + n]
    return np.where(values[right] < values[left], right, left)


def seed_records(block: Block, ids: np.ndarray, tags: np.ndarray, scheme: Scheme) -> Records:
    """The stretches of every text in the block."""
    values, offsets, _ = items_of(block, scheme.unit)
    n = len(values)
    if n < scheme.size:
        return join_records([])
    begins = np.arange(n - scheme.seed + 1)
    seeds = span_hashes(values, begins, begins + scheme.seed)
    places = _smallest_in_window(seeds, scheme.size - scheme.seed + 1)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(places)]
    inside = np.arange(len(places)) + scheme.size <= offsets[row + 1]
    changes = np.ones(len(places), dtype=bool)
    changes[1:] = (places[1:] != places[:-1]) | (row[1:] != row[:-1]) | ~inside[:-1]
    first = np.flatnonzero(changes & inside)
    last = np.flatnonzero(inside & np.append(changes[1:] | ~inside[1:], True))
    # A record counts its windows in one byte, so longer stretches become several records.
    pieces = -(-(last - first + 1) // MOST_WINDOWS)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = np.repeat(first, pieces) + nth * MOST_WINDOWS
    last = np.minimum(np.repeat(last, pieces), first + MOST_WINDOWS - 1)
    row, key = row[first], seeds[places[first]]
    content = span_hashes(values, first, last + scheme.size)
    # A phrase may stand in a hundred million different surroundings, so their hashes need all 64 bits.
    return Records(ids[row], tags[row], (first - offsets[row]).astype("u4"), (last - first + 1).astype("u1"), key, content)


def window_records(block: Block, ids: np.ndarray, tags: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]], scheme: Scheme) -> Records:
    """A record for every single window of the stretches `found` in each text."""
    values, offsets, _ = items_of(block, scheme.unit)
    sizes = [len(starts) for starts, _ in found]
    row = np.repeat(np.arange(len(found)), sizes)
    starts = np.concatenate([s for s, _ in found]).astype(np.int64)
    counts = np.concatenate([c for _, c in found]).astype(np.int64)
    row, starts = np.repeat(row, counts), np.repeat(starts, counts)
    starts += np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)
    begins = starts + offsets[row]
    hashes = span_hashes(values, begins, begins + scheme.size)
    return Records(ids[row], tags[row], starts.astype("u4"), np.ones(len(row), dtype="u1"), hashes, hashes)


def settle(records: Records, within: bool) -> tuple[Records, Records, Records]:
    """Split records into repeats, those to compare window by window, and the first of each content.

    A seed that only one document has, or one place with `within`, settles
    nothing and is in the last group alone.
    """
    records = records[np.lexsort((records.start, records.tag, records.id, records.content, records.key))]
    n = len(records)
    new_key, new_content = np.ones(n, dtype=bool), np.ones(n, dtype=bool)
    new_key[1:] = records.key[1:] != records.key[:-1]
    new_content[1:] = new_key[1:] | (records.content[1:] != records.content[:-1])
    owner = np.maximum.accumulate(np.where(new_content, np.arange(n), 0))
    first = (records.id == records.id[owner]) & (records.tag == records.tag[owner])
    if within:
        first &= records.start == records.start[owner]
    by_key = np.cumsum(new_key) - 1
    key_start = np.flatnonzero(new_key)[by_key] if n else by_key
    elsewhere = (records.id != records.id[key_start]) | (records.tag != records.tag[key_start])
    if within:
        elsewhere |= records.start != records.start[key_start]
    contents = np.bincount(by_key, weights=new_content)[by_key] if n else by_key
    shared = np.bincount(by_key, weights=elsewhere)[by_key] > 0 if n else first
    return records[~first], records[first & shared & (contents > 1)], records[first]


def _pack(records: Records, part: int) -> dict:
    """One row of packed arrays, with ids and tags once per document.

    Repeats, in negative parts, are settled and need no hashes.  The key of a
    single window is its content and is not sent twice.
    """
    new = np.ones(len(records), dtype=bool)
    new[1:] = (records.id[1:] != records.id[:-1]) | (records.tag[1:] != records.tag[:-1])
    runs = np.diff(np.append(np.flatnonzero(new), len(records)))
    contents = records.content[: 0 if part < 0 else None]
    keys = records.key[: 0 if part < 0 or np.array_equal(records.key, contents) else None] & LOW_BITS
    arrays = (records.id[new], records.tag[new], runs, records.start, records.count, keys, contents)
    packed = {f: a.astype(t).tobytes() for (f, t), a in zip(FIELDS.items(), arrays)}
    # Starts are small: with equal bytes of all numbers together, the upper ones compress to nothing.
    return {"part": part} | packed | {"starts": np.frombuffer(packed["starts"], dtype="u1").reshape(-1, 4).T.tobytes()}


def _unpack(row: dict) -> Records:
    starts = np.frombuffer(row["starts"], dtype="u1").reshape(4, -1).T.tobytes()
    a = {f: np.frombuffer(starts if f == "starts" else row[f], dtype=t) for f, t in FIELDS.items()}
    contents = a["contents"] if len(a["contents"]) else np.zeros(len(a["starts"]), dtype="u8")
    keys = a["keys"].astype("u8") if len(a["keys"]) else contents & LOW_BITS
    return Records(np.repeat(a["ids"], a["runs"]), np.repeat(a["tags"], a["runs"]), a["starts"], a["counts"], keys, contents)


def _batch(rows: list[dict], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({n: pa.array([r[n] for r in rows], t) for n, t in types.items()})


_PACKED_TYPES = {"part": pa.int32()} | {f: pa.binary() for f in FIELDS}
_FOUND_TYPES = {"id": pa.int64(), "tag": pa.int64(), "open": pa.bool_(), "starts": pa.binary(), "counts": pa.binary()}


def _deal(records: Records, parts: int, within: bool) -> Iterator[dict]:
    """Settle a task's own repeats, then pack the rest by the partition of its key.

    Repeats have nothing to meet: they are packed by document, and marked by part -1 - p.
    """
    repeats, _, firsts = settle(records, within)
    for sign, group in ((0, firsts), (1, repeats)):
        spread = group.id.astype("u8") + group.tag if sign else group.key >> np.uint64(32)
        part = (spread % np.uint64(parts)).astype(np.int64)
        order = np.lexsort((group.start, group.tag, group.id, part))
        group, part = group[order], part[order]
        edges = np.searchsorted(part, np.arange(parts + 1))
        for p in np.flatnonzero(np.diff(edges)):
            yield _pack(group[edges[p] : edges[p + 1]], -1 - int(p) if sign else int(p))


def _dealt(found: Iterator[Records], parts: int, within: bool) -> Iterator[pa.RecordBatch]:
    held, n = [], 0
    for records in found:
        held.append(records)
        n += len(records)
        if n > HELD_RECORDS:
            yield from _slices(_deal(join_records(held), parts, within), _PACKED_TYPES)
            held, n = [], 0
    yield from _slices(_deal(join_records(held), parts, within), _PACKED_TYPES)


def _report(records: Records, still_open: bool) -> Iterator[dict]:
    """One row per document: the stretches found in it."""
    records = records[np.lexsort((records.start, records.tag, records.id))]
    new = np.ones(len(records), dtype=bool)
    new[1:] = (records.id[1:] != records.id[:-1]) | (records.tag[1:] != records.tag[:-1])
    edges = np.append(np.flatnonzero(new), len(records))
    for a, b in zip(edges[:-1], edges[1:]):
        yield {"id": int(records.id[a]), "tag": int(records.tag[a]), "open": still_open,
               "starts": records.start[a:b].astype("<u4").tobytes(), "counts": records.count[a:b].astype("u1").tobytes()}


def _slices(rows: Iterator[dict], types: dict[str, pa.DataType], size: int = 5000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, types)
            held = []
    yield _batch(held, types)


def _meet(packed: DataFrame, parts: int, within: bool) -> DataFrame:
    """Bring equal keys together and report what repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, repeats = [], []
        for batch in batches:
            for row in batch.to_pylist():
                (firsts if row["part"] >= 0 else repeats).append(_unpack(row))
        again, unclear, _ = settle(join_records(firsts), within)
        yield from _slices(_report(join_records([*repeats, again]), False), _FOUND_TYPES)
        yield from _slices(_report(unclear, True), _FOUND_TYPES)

    part = F.when(F.col("part") >= 0, F.col("part")).otherwise(-1 - F.col("part"))
    return packed.repartitionById(parts, part).mapInArrow(releasing(run), FOUND)


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, tag, text): rows that agree in id and text are one document; a null text is empty."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), text.alias("text")).select(
        "id", F.xxhash64("text").bitwiseAND(0xFFFFFFFF).alias("tag"), "text"
    )


def find_repeats(texts: DataFrame, scheme: Scheme) -> DataFrame:
    """For each text of `keyed_texts` with repeats: (id, tag, starts, counts), lists of packed arrays.

    A pair of start and count says that this many windows from `start` on,
    in items, occur earlier.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = batch.column("id").to_numpy(), batch.column("tag").to_numpy().astype("u4")
            found = (
                seed_records(b, ids[b.first_row : b.first_row + b.n_rows], tags[b.first_row : b.first_row + b.n_rows], scheme)
                for b in text_blocks(batch.column("text"))
            )
            yield from _dealt(found, parts, scheme.within)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = batch.column("id").to_numpy(), batch.column("tag").to_numpy().astype("u4")
            places = list(zip(joined_arrays(batch.column("starts"), "<u4"), joined_arrays(batch.column("counts"), "u1")))
            found = []
            for b in text_blocks(batch.column("text")):
                rows = slice(b.first_row, b.first_row + b.n_rows)
                found.append(window_records(b, ids[rows], tags[rows], places[rows], scheme))
            yield from _slices(_deal(join_records(found), parts, scheme.within), _PACKED_TYPES)

    first = checkpoint_and_free(_meet(texts.mapInArrow(releasing(seeds), PACKED), parts, scheme.within))
    unclear = _by_document(first.filter("open"))
    # Windows that still differ under one key are different windows.
    second = _meet(texts.join(unclear, ["id", "tag"]).mapInArrow(releasing(windows), PACKED), parts, scheme.within)
    return _by_document(first.unionByName(second).filter("NOT open"))


def _by_document(found: DataFrame) -> DataFrame:
    # Both lists come from one, so that their entries stay in step.
    both = F.collect_list(F.struct("starts", "counts"))
    return found.groupBy("id", "tag").agg(both.alias("f")).select("id", "tag", F.col("f.starts").alias("starts"), F.col("f.counts").alias("counts"))


def with_repeats(docs: DataFrame, scheme: Scheme, id_col: str, text_col: str) -> DataFrame:
    """(id, text, starts, counts) for every row of `docs`, as `find_repeats` says; no lists where nothing repeats."""
    texts = keyed_texts(docs, id_col, text_col)
    return texts.join(find_repeats(texts, scheme), ["id", "tag"], "left").select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias(id_col), "text", "starts", "counts"
    )


def joined_arrays(column: pa.Array, kind: str) -> list[np.ndarray]:
    """The numbers of each row's list of packed arrays."""
    return [np.frombuffer(b"".join(x or []), dtype=kind) for x in column.to_pylist()]


def repeated_items(starts: np.ndarray, counts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Mask of a text's n items that the found windows cover."""
    steps = np.zeros(n + 1, dtype=np.int64)
    np.add.at(steps, starts.astype(np.int64), 1)
    np.add.at(steps, starts.astype(np.int64) + counts + (size - 1), -1)
    return np.cumsum(steps[:n]) > 0
