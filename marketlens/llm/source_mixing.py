"""Choose how often each document enters a training mix, so that sources reach target sizes.

Entropy balancing: document rates stay as close as possible to one copy each,
measured by entropy, while every source's expected words equal its target.
The dual problem has one multiplier per source.  Rates are exponentially
tilted by it,

    rate = c / (1 + (c - 1) exp(-multiplier * tilt)),   tilt = size / (mean size + size),

where c is the most copies allowed; longer documents move a little more than
short ones.  Newton steps find the multipliers.  Each step is one Spark
aggregation over the number of documents per source and size, not over
documents.

Rates then become whole copies.  Expected copies are summed up by size and cut
at whole numbers, so each source's words miss the target by less than one long
document; of several offsets for the cuts the best is kept.  Which documents of
equal size get the extra copy depends on a hash of their id, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one source and size are numbered in so many separate groups, so none is large.
CELLS = 1024
OFFSETS = 32
MAX_STEPS = 60
TOLERANCE = 1e-7


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, max_copies: float) -> DataFrame:
    """Target words per source from (source, source_size).

    Sources in code point order, null last, get the weights in turn.  Together
    they share `share` times all words; none gets more than `max_copies` times
    its own, and what it cannot take goes to the others by weight.
    """
    # One row per source; the running sums below find where the limits stop binding.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before, everyone = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    turn = F.row_number().over(by_name) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights) + 1))
    limited = weighted.withColumn("limit", F.lit(float(max_copies)) * F.col("source_size")).withColumn(
        "ratio", F.col("limit") / F.col("weight")
    )
    left = F.lit(float(share)) * F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = limited.withColumn("level", left / open_weight)
    # The level of the first source under its limit holds for all later ones.
    level = F.min(F.when(F.col("ratio") > F.col("level"), F.struct("ratio", "source", "level"))).over(everyone)["level"]
    return levels.withColumn("level", level).select(
        "source", "source_size",
        F.when(F.col("level").isNull(), F.col("limit")).otherwise(F.least("limit", F.col("weight") * F.col("level"))).alias("target"),
    )


def _rate(max_copies: float) -> Column:
    tilted = F.lit(max_copies) / (1 + F.lit(max_copies - 1) * F.exp(-F.col("multiplier") * F.col("tilt")))
    return F.when(F.col("target") >= F.lit(max_copies) * F.col("source_size"), F.lit(max_copies)).otherwise(tilted)


def balance_rates(counts: DataFrame, targets: DataFrame, max_copies: float = 2.0) -> DataFrame:
    """Solve for the multipliers.  Returns `counts` (source_key, size, docs) with target, source_size and rate.

    Newton's method with a bracket: a step that leaves the interval known to
    hold the solution is replaced by its middle.
    """
    means = counts.groupBy("source_key").agg((F.sum(F.col("size") * F.col("docs")) / F.sum("docs")).alias("mean"))
    tilted = (
        counts.join(means, "source_key")
        .withColumn("tilt", F.col("size") / F.greatest(F.col("mean") + F.col("size"), F.lit(1.0))).drop("mean").checkpoint()
    )
    state = targets.select(
        "source_key", "target", "source_size", F.lit(0.0).alias("multiplier"), F.lit(-1e9).alias("low"), F.lit(1e9).alias("high"),
        F.lit(False).alias("solved"),
    ).checkpoint()
    words = F.col("size") * F.col("docs") * F.col("rate")
    for _ in range(MAX_STEPS):
        sums = (
            tilted.join(state, "source_key").withColumn("rate", _rate(max_copies)).groupBy("source_key")
            .agg(F.sum(words).alias("words"), F.sum(words * F.col("tilt") * (1 - F.col("rate") / max_copies)).alias("slope"))
        )
        excess = F.col("words") - F.col("target")
        low = F.when(excess < 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(excess > 0, F.col("multiplier")).otherwise(F.col("high"))
        step = F.col("multiplier") - excess / F.when(F.col("slope") > 0, F.col("slope"))
        state = state.join(sums, "source_key").select(
            "source_key", "target", "source_size",
            F.when(F.abs(excess) <= TOLERANCE * F.greatest("target", F.lit(1.0)), F.col("multiplier"))
            .when((step > low) & (step < high), step).otherwise((low + high) / 2).alias("multiplier"),
            low.alias("low"), high.alias("high"),
            (F.abs(excess) <= TOLERANCE * F.greatest("target", F.lit(1.0))).alias("solved"),
        ).checkpoint()
        if state.filter(~F.col("solved")).isEmpty():
            break
    return tilted.join(state.select("source_key", "target", "source_size", "multiplier"), "source_key").withColumn(
        "rate", _rate(max_copies)
    )


def _whole_copies(rated: DataFrame) -> DataFrame:
    """Whole copies for all documents of a source and size together, from their rates.

    Every other size belongs to the second half, which has an offset of its
    own; of all pairs of offsets the one that comes nearest the target is used.
    """
    by_size = Window.partitionBy("source_key").orderBy("size")
    halves = rated.withColumn("half", F.row_number().over(by_size) % 2)
    in_half = Window.partitionBy("source_key", "half").orderBy("size")
    summed = halves.withColumn("upto", F.sum(F.col("docs") * F.col("rate")).over(in_half)).withColumn(
        "before", F.coalesce(F.lag("upto").over(in_half), F.lit(0.0))
    )

    def cut(offset: Column) -> Column:
        return F.floor(F.col("upto") + offset) - F.floor(F.col("before") + offset)

    offsets = [(i + 0.5) / OFFSETS for i in range(OFFSETS)]
    words = F.array(*[F.sum(F.col("size") * cut(F.lit(o))).cast("double") for o in offsets])
    by_half = summed.groupBy("source_key", "half").agg(words.alias("words"), F.first("target").alias("target"))
    both = by_half.groupBy("source_key").agg(
        F.first("target").alias("target"),
        *[F.coalesce(F.max(F.when(F.col("half") == h, F.col("words"))), F.array(F.lit(0.0))).alias(f"words_{h}") for h in (0, 1)],
    )
    pairs = F.flatten(F.transform("words_0", lambda x, i: F.transform("words_1", lambda y, j: F.struct(
        F.abs(x + y - F.col("target")).alias("missed"), i.alias("i"), j.alias("j")))))
    best = both.select("source_key", F.array_min(pairs).alias("best"))
    number = F.when(F.col("half") == 0, F.col("best.i")).otherwise(F.col("best.j"))
    return summed.join(best, "source_key").withColumn("copies_of_size", cut((number + 0.5) / OFFSETS))


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, max_copies: int = 2, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Add size, source_size, target, copies and taken (words taken, copies counted) to every row of `docs`.

    Sizes are words.  `weights` go to the sources as `source_targets` says; no
    document is taken more than `max_copies` times.  A null text has size 0 and
    is never taken; a null source is a source of its own; an empty table stays
    empty.  Columns of the added names are replaced, all others are kept.
    """
    added = ["size", "source_size", "target", "copies", "taken"]
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in added])
    names = kept.columns
    sized = kept.toDF(*[f"c{i}" for i in range(len(names))])
    of = {name: F.col(f"c{i}") for i, name in enumerate(names)}
    source = of[source_col].cast("string")
    sized = sized.select(
        "*", F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("source_key"), word_count(of[text_col].cast("string")).alias("size"),
        F.pmod(F.xxhash64(of[id_col]), F.lit(CELLS)).alias("cell"), F.xxhash64(of[id_col], F.lit(1)).alias("turn"),
    )
    cells = sized.groupBy("source_key", "size", "cell").agg(F.count(F.lit(1)).alias("docs")).checkpoint()
    counts = cells.groupBy("source_key", "size").agg(F.sum("docs").alias("docs"))
    sizes = counts.groupBy("source_key").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size")).withColumn(
        "source", F.when(F.col("source_key") != "", F.col("source_key"))
    )
    targets = source_targets(sizes, weights, share, max_copies).withColumn("source_key", F.coalesce("source", F.lit("")))
    whole = _whole_copies(balance_rates(counts, targets, float(max_copies)))

    earlier = Window.partitionBy("source_key", "size").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    plan = cells.withColumn("earlier", F.coalesce(F.sum("docs").over(earlier), F.lit(0))).drop("docs").join(
        whole.select("source_key", "size", "docs", "copies_of_size", "target", "source_size"), ["source_key", "size"]
    )
    in_cell = Window.partitionBy("source_key", "size", "cell").orderBy("turn", of[id_col])
    place = F.col("earlier") + F.row_number().over(in_cell)
    return (
        sized.join(plan, ["source_key", "size", "cell"])
        .withColumn("place", place)
        .withColumn("copies", F.expr("if(size = 0, 0, place * copies_of_size div docs - (place - 1) * copies_of_size div docs)").cast("int"))
        .select(*[c.alias(n) for n, c in of.items()], "size", F.col("source_size").cast("long").alias("source_size"), "target",
                "copies", (F.col("copies") * F.col("size")).cast("long").alias("taken"))
    )
