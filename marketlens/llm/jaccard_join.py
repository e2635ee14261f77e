"""Link documents whose word n-gram sets overlap, and group what is linked.

Two documents link when their sets' Jaccard similarity reaches a threshold.
The result is exact, by vertical partitioning:

1. Every document's distinct n-grams are dealt to partitions by n-gram.  A
   partition sees all holders of its n-grams, and so how rare each one is.  That
   gives the global order: rare n-grams first.  N-grams of one document only
   cannot overlap and go no further; few documents keep enough others to link.
2. Linked documents share one of their rarest n-grams.  Those are looked up for
   candidate pairs.
3. The global order is cut into fragments.  Overlaps of a pair are counted in each
   fragment on its own and added up.

Documents with equal sets are one node.  Large groups of near copies never
become all pairs: first each n-gram's holders are compared with one of them only.
Only what is then still apart, and could link by what is known, is compared one
by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrow_columns import add_columns
from marketlens.llm.components import connected_components
from marketlens.llm.text_windows import LOWER, Block, byte_span_hashes, find_words, mix, span_hashes, text_blocks, window_starts
from marketlens.llm.worker_memory import releasing

SHINGLE_WORDS = 5
PERCENT = 75
FRAGMENTS = 4
#: A task keeps its partition packed and unpacks this share of it at a time.  More partitions would save memory too, but
#: tasks exchange a block with every partition, so their number grows with the square.
SLICES = 3

# A place in the global order: how common the n-gram is (by powers of two), then 57 bits that identify it.
_ID_BITS = 57
_PACKED = "part int, nodes binary, sizes binary, counts binary, low binary, high binary"


def _distinct_shingles(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of a block's texts, text by text, with set size, node and first place for each text."""
    block = Block(block.first_row, LOWER[block.data], block.offsets)
    words = find_words(block)
    first, end, row = window_starts(words, SHINGLE_WORDS, whole_if_short=True)
    hashes = span_hashes(byte_span_hashes(block.data, words.starts, words.ends), first, end)
    kept = np.sort(np.unique(hashes + mix(row + 1), return_index=True)[1])
    hashes, row = hashes[kept], row[kept]
    sizes = np.bincount(row, minlength=block.n_rows)
    starts = np.cumsum(sizes) - sizes
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(mix(hashes), out=sums[1:])
    nodes = mix(sums[starts + sizes] - sums[starts] + sizes.astype(np.uint64)).astype(np.int64)
    return hashes, sizes, nodes, starts


def shingle_sets(docs: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """The columns in `keep`, n_shingles and node for every row; rows with equal sets have equal nodes."""

    def describe(inputs: list[pa.Array]) -> list[pa.Array]:
        found = [_distinct_shingles(block)[1:3] for block in text_blocks(inputs[0])]
        sizes, nodes = (np.concatenate([np.zeros(0, dtype=np.int64), *(f[i] for f in found)]) for i in (0, 1))
        return [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())]

    return add_columns(docs, [F.col(text_col).cast("string")], lambda: describe, {"n_shingles": "long", "node": "long"}, keep)


def _deal_shingles(texts: DataFrame, parts: int) -> DataFrame:
    """Packed n-grams per partition; equal sets within a batch are sent once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            rows = []
            for block in text_blocks(batch.column(0)):
                hashes, sizes, nodes, _ = _distinct_shingles(block)
                new = np.zeros(len(nodes), dtype=bool)
                new[np.unique(nodes, return_index=True)[1]] = True
                new &= (sizes > 0) & np.array([n not in seen for n in nodes.tolist()], dtype=bool)
                seen.update(nodes[new].tolist())
                owner = np.repeat(np.arange(len(nodes)), sizes)
                hashes, owner = hashes[new[owner]], owner[new[owner]]
                part = ((hashes >> np.uint64(40)) % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                hashes, owner, edges = hashes[order], owner[order], np.searchsorted(part[order], np.arange(parts + 1))
                for p in np.flatnonzero(np.diff(edges)):
                    h, o = hashes[edges[p] : edges[p + 1]], owner[edges[p] : edges[p + 1]]
                    begins = np.flatnonzero(np.diff(o, prepend=-1))
                    rows.append((int(p), nodes[o[begins]].astype("<i8"), sizes[o[begins]].astype("<u4"),
                                 np.diff(np.append(begins, len(o))).astype("<u4"), (h & np.uint64(0xFFFFFFFF)).astype("<u4"),
                                 ((h >> np.uint64(32)) & np.uint64((1 << _ID_BITS - 32) - 1)).astype("<u4")))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int32()), *(pa.array([a.tobytes() for a in c], pa.binary()) for c in columns[1:])],
                ["part", "nodes", "sizes", "counts", "low", "high"],
            )

    return texts.mapInArrow(releasing(run), _PACKED)


def _packed_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 5
    arrays = [pa.array(columns[0], pa.int32()), *(pa.array([a.tobytes() for a in c], pa.binary()) for c in columns[1:])]
    return pa.RecordBatch.from_arrays(arrays, ["part", "nodes", "sizes", "counts", "places"])


def _shared_of_slice(packed: list[dict], nth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(node, size, place) for every holder of an n-gram of the nth slice that has several."""
    nodes, sizes, shingles = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for row in packed:
        low, high = (np.frombuffer(row[half], dtype="<u4") for half in ("low", "high"))
        chosen = np.flatnonzero(low % SLICES == nth)
        owner = np.repeat(np.arange(len(row["nodes"]) // 8), np.frombuffer(row["counts"], dtype="<u4"))[chosen]
        nodes.append(np.frombuffer(row["nodes"], dtype="<i8")[owner])
        sizes.append(np.frombuffer(row["sizes"], dtype="<u4")[owner])
        shingles.append(low[chosen].astype(np.int64) | high[chosen].astype(np.int64) << 32)
    node, size, shingle = np.concatenate(nodes), np.concatenate(sizes), np.concatenate(shingles)
    del nodes, sizes, shingles
    order = np.lexsort((node, shingle))
    node, size, shingle = node[order], size[order], shingle[order]
    new = np.ones(len(node), dtype=bool)
    new[1:] = (node[1:] != node[:-1]) | (shingle[1:] != shingle[:-1])
    node, size, shingle = node[new], size[new], shingle[new]
    group = np.cumsum(np.diff(shingle, prepend=-1) != 0) - 1
    holders = np.bincount(group)[group] if len(group) else group
    kept = holders > 1
    return node[kept], size[kept], shingle[kept] | np.log2(holders[kept]).astype(np.int64) << _ID_BITS


def _rank_shingles(packed: DataFrame, parts: int) -> DataFrame:
    """Find how common each n-gram is and send the shared ones on to their nodes' partitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = [row for batch in batches for row in batch.to_pylist()]
        ranked = [_shared_of_slice(packed, i) for i in range(SLICES)]
        del packed
        node, size, place = (np.concatenate(arrays) for arrays in zip(*ranked))
        del ranked
        part = node % parts
        order = np.lexsort((node, part))
        edges = np.searchsorted(part[order], np.arange(parts + 1))
        del part
        rows = []
        for p in np.flatnonzero(np.diff(edges)):
            chosen = order[edges[p] : edges[p + 1]]
            n = node[chosen]
            begins = np.flatnonzero(np.concatenate(([True], n[1:] != n[:-1])))
            rows.append((int(p), n[begins], size[chosen[begins]].astype(np.int64), np.diff(np.append(begins, len(n))), place[chosen]))
        yield _packed_rows(rows)

    return packed.mapInArrow(releasing(run), "part int, nodes binary, sizes binary, counts binary, places binary")


def shared_shingles(texts: DataFrame) -> DataFrame:
    """(node, size, shingles) for every node that may have links.

    `shingles` are the n-grams that other nodes have too, as sorted places in
    the global order; nodes with too few of them for any link are left out.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = [row for batch in batches for row in batch.to_pylist()]
        for i in range(SLICES):
            yield from sets_of_slice(packed, i)

    def sets_of_slice(packed: list[dict], nth: int) -> Iterator[pa.RecordBatch]:
        nodes, sizes, places = ([np.zeros(0, np.int64)] for _ in range(3))
        for row in packed:
            held, size, counts = (np.frombuffer(row[c], dtype=np.int64) for c in ("nodes", "sizes", "counts"))
            chosen = held // parts % SLICES == nth
            nodes.append(np.repeat(held[chosen], counts[chosen]))
            sizes.append(np.repeat(size[chosen], counts[chosen]))
            places.append(np.frombuffer(row["places"], dtype=np.int64)[np.repeat(chosen, counts)])
        node, size, place = np.concatenate(nodes), np.concatenate(sizes), np.concatenate(places)
        del nodes, sizes, places
        order = np.lexsort((place, node))
        node, size, place = node[order], size[order], place[order]
        begins = np.flatnonzero(np.concatenate((np.ones(min(1, len(node)), bool), node[1:] != node[:-1])))
        enough = 100 * np.diff(np.append(begins, len(node))) >= PERCENT * size[begins]
        chosen = np.repeat(enough, np.diff(np.append(begins, len(node))))
        lengths, place = np.diff(np.append(begins, len(node)))[enough], place[chosen]
        node, size, ends = node[begins][enough], size[begins][enough], np.concatenate(([0], np.cumsum(lengths)))
        for i in range(0, len(node), 10_000):
            span = ends[i : i + 10_001]
            lists = pa.ListArray.from_arrays(pa.array(span - span[0], pa.int32()), pa.array(place[span[0] : span[-1]]))
            yield pa.RecordBatch.from_arrays([pa.array(node[i : i + 10_000]), pa.array(size[i : i + 10_000]), lists], ["node", "size", "shingles"])

    ranked = _rank_shingles(_deal_shingles(texts, parts).repartitionById(parts, F.col("part")), parts)
    return ranked.repartitionById(parts, F.col("part")).mapInArrow(releasing(run), "node long, size long, shingles array<long>")


def _fragments(sets: DataFrame) -> DataFrame:
    """(node, size, fragment, piece): each node's n-grams, cut where the global order is cut."""
    # A coarse histogram of the order, at most a few thousand rows whatever the input, gives even cuts.
    coarse = sets.select(F.explode("shingles").alias("s")).groupBy(F.shiftright("s", _ID_BITS - 6).alias("range")).count().orderBy("range").collect()
    total, upto, cuts = sum(r["count"] for r in coarse), 0, []
    for r in coarse:
        upto += r["count"]
        if len(cuts) < FRAGMENTS - 1 and upto * FRAGMENTS >= total * (len(cuts) + 1):
            cuts.append((r["range"] + 1) << _ID_BITS - 6)
    ends = [0, *cuts, (1 << 63) - 1]

    def cut(low: int, high: int) -> Column:
        return F.filter("shingles", lambda s: (s >= low) & (s < high))

    pieces = [cut(low, high) for low, high in zip(ends[:-1], ends[1:])]
    return sets.select("node", "size", F.posexplode(F.array(*pieces)).alias("fragment", "piece")).filter(F.size("piece") > 0)


def _overlaps(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """(a, b, size_a, size_b, common) for pairs (a, b): overlaps counted by fragment and added up."""
    left = fragments.select(F.col("node").alias("a"), "fragment", F.col("size").alias("size_a"), F.col("piece").alias("piece_a"))
    right = fragments.select(F.col("node").alias("b"), "fragment", F.col("size").alias("size_b"), F.col("piece").alias("piece_b"))
    common = F.size(F.array_intersect("piece_a", "piece_b"))
    return pairs.join(left, "a").join(right, ["b", "fragment"]).groupBy("a", "b", "size_a", "size_b").agg(F.sum(common).alias("common"))


def _links(common: Column, size_a: Column, size_b: Column) -> Column:
    return 100 * common >= PERCENT * (size_a + size_b - common)


def _relabel(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Join the groups that new links connect."""
    names = [labels.select(F.col("node").alias(c), F.col("label").alias(f"label_{c}")) for c in "ab"]
    between = links.join(names[0], "a").join(names[1], "b").select(F.col("label_a").alias("a"), F.col("label_b").alias("b"))
    merged = connected_components(between.filter("a != b")).select(F.col("node").alias("label"), F.col("label").alias("lower"))
    return labels.join(merged, "label", "left").select("node", F.coalesce("lower", "label").alias("label")).checkpoint()


def linked_nodes(texts: DataFrame) -> DataFrame:
    """(node, label) for all nodes that might have links; linked nodes get one label."""
    sets = shared_shingles(texts).checkpoint()
    fragments = _fragments(sets)
    # N-grams that no other node has come first in the order, so they use up part of the prefix that two linked
    # sets must share.
    shared = F.size("shingles")
    prefix = F.slice("shingles", F.lit(1), (shared - F.ceil(F.col("size") * PERCENT / 100) + 1).cast("int"))
    held = sets.select("node", "size", shared.alias("shared"), F.posexplode(prefix).alias("place", "shingle"))
    held = held.withColumn("ahead", F.col("shared") - F.col("place")).drop("place")

    # First every holder of an n-gram against one of them.  The text that others were copied from makes the best
    # leader; it has few n-grams of its own.
    own = F.round((F.col("size") - F.col("shared")) / F.col("size"), 2)
    leaders = held.groupBy("shingle").agg(F.min(F.struct(own.alias("own"), "node", "size")).alias("leader"), F.count(F.lit(1)).alias("holders"))
    led = held.join(leaders.filter("holders > 1"), "shingle").filter("node != leader.node")
    pairs = led.filter(_links(F.least("size", "leader.size"), F.col("size"), F.col("leader.size"))).select(
        F.col("node").alias("a"), F.col("leader.node").alias("b")
    )
    tried = _overlaps(pairs.distinct(), fragments).checkpoint()
    found = tried.filter(_links(F.col("common"), F.col("size_a"), F.col("size_b"))).select("a", "b")
    labels = _relabel(sets.select("node", F.col("node").alias("label")), found)

    # Then what is still apart: everything outside an n-gram's largest group against all its other holders.  How
    # much both share with one hub bounds what they can share with each other, which spares most comparisons.
    # Of several hubs the one that most nodes were compared with serves best.
    known = tried.groupBy("b").agg(F.count(F.lit(1)).alias("led"), F.first("size_b").alias("size_b"))
    hubs = tried.join(known.select("b", "led"), "b").select(F.col("a").alias("node"), "led", F.col("b").alias("hub"), F.col("common").alias("with_hub"))
    hubs = hubs.union(known.select("b", "led", "b", "size_b")).groupBy("node").agg(F.max(F.struct("led", "hub", "with_hub")).alias("near"))
    now = held.join(labels, "node").join(hubs, "node", "left").select(
        "shingle", "node", "size", "ahead", "label", "near.hub", "near.with_hub", (F.least("shared", "size") - F.col("near.with_hub")).alias("beside_hub")
    )
    groups = now.groupBy("shingle", "label").count().groupBy("shingle").agg(
        F.max(F.struct("count", "label"))["label"].alias("main"), F.count(F.lit(1)).alias("groups")
    )
    now = now.join(groups.filter("groups > 1"), "shingle")
    others = now.select("shingle", *[F.col(c).alias(f"o_{c}") for c in ("node", "size", "ahead", "label", "hub", "with_hub", "beside_hub")])
    most = F.least("with_hub", "o_with_hub") + F.greatest(F.least("beside_hub", "o_beside_hub"), F.lit(0))
    apart = (F.col("label") != F.col("o_label")) & ((F.col("o_label") == F.col("main")) | (F.col("node") < F.col("o_node")))
    # Two linked sets' first common n-gram has all others behind it in both, so enough must be left from there on.
    possible = _links(F.least("ahead", "o_ahead"), F.col("size"), F.col("o_size")) & (
        ~F.col("hub").eqNullSafe(F.col("o_hub")) | F.col("hub").isNull() | _links(most, F.col("size"), F.col("o_size"))
    )
    rest = now.filter("label != main").alias("n").join(others.alias("o"), (F.col("n.shingle") == F.col("o.shingle")) & apart & possible)
    pairs = rest.select(F.least("node", "o_node").alias("a"), F.greatest("node", "o_node").alias("b")).distinct()
    found = _overlaps(pairs, fragments).filter(_links(F.col("common"), F.col("size_a"), F.col("size_b")))
    return _relabel(labels, found.select("a", "b"))


def link_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None,
                         group: str | None = None) -> DataFrame:
    """All columns of `docs`, or those in `keep`, with n_shingles and component_id, for every row.

    `component_id` is the smallest id that links reach, the row's own included.
    Words are compared with A-Z in lower case.  A text with fewer words than an
    n-gram has one, all its words; a text without words, or null, links with
    nothing.  Rows with a null id take part in links.  Columns of the added
    names are replaced.

    With `group`, a column of that name tells groups apart whatever their ids:
    it is the same for linked rows only, and null for a text without words.
    """
    added = ["n_shingles", "component_id", *([group] if group else [])]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in added]
    labels = linked_nodes(docs.select(F.col(text_col).cast("string").alias("text")))
    ids = shingle_sets(docs, text_col, [id_col]).filter("n_shingles > 0").groupBy("node").agg(F.min(id_col).alias("least"))
    groups = ids.join(labels, "node", "left").select("node", "least", F.coalesce("label", "node").alias("label"))
    smallest = groups.groupBy("label").agg(F.min("least").alias("smallest"))
    found = groups.join(smallest, "label").select("node", "smallest", "label")

    # Other columns may have any names, so they travel under numbers.
    slots = [f"k{i}" for i in range(len(keep))]
    numbered = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("id"), *[F.col(f"`{c}`").alias(s) for c, s in zip(keep, slots)])
    alone = F.xxhash64(F.lit("no words"), "id")
    sized = shingle_sets(numbered, "text", ["id", *slots]).withColumn("node", F.when(F.col("n_shingles") > 0, F.col("node")).otherwise(alone))
    joined = sized.join(found, "node", "left").withColumn("component_id", F.coalesce("smallest", "id"))
    return joined.select(*slots, "n_shingles", "component_id", *(["label"] if group else [])).toDF(*keep, *added)
