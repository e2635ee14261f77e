"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint is a sorted array of the `FINGERPRINT_SIZE` smallest 64-bit
hashes of the distinct shingles.  Fingerprints of parts merge into that of the
whole, and two of them estimate how much their documents resemble or contain
each other.  All functions build column expressions from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FINGERPRINT_SIZE = 128
SHINGLE_WORDS = 5
_BLANKS = " \t\n\x0b\f\r"


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def fingerprint(text: Column, size: int = FINGERPRINT_SIZE, words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a whole text; empty for a null text or one without words.

    A text with fewer words than a shingle has one shingle, all its words.
    """
    trimmed = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(_BLANKS))

    def smallest(all_words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(all_words) - (words - 1), F.lit(1)))
        hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(all_words, i, F.lit(words))))
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)

    found = _bind(F.split(trimmed, r"[\x20\x09-\x0D]+"), smallest)
    return F.when(F.rlike(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]")), found).otherwise(F.array().cast("array<bigint>"))


def merge_fingerprints(a: Column, b: Column, size: int = FINGERPRINT_SIZE) -> Column:
    """Fingerprint of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = FINGERPRINT_SIZE) -> Column:
    """Estimated share of all distinct shingles that both documents have; 1 for two documents without any."""
    return _bind(
        merge_fingerprints(a, b, size),
        lambda both: F.when(F.size(both) == 0, F.lit(1.0)).otherwise(
            F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)
        ),
    )


def distinct_shingles(a: Column, size: int = FINGERPRINT_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below the fingerprint's size."""
    reached = (F.element_at(a, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise(F.lit(size - 1.0) / reached)


def containment(a: Column, b: Column, size: int = FINGERPRINT_SIZE) -> Column:
    """Estimated share of the first document's shingles that the second has too; 1 if the first has none."""
    shared = resemblance(a, b, size) * distinct_shingles(merge_fingerprints(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def previous_documents(docs: DataFrame) -> DataFrame:
    """For each place of (place, doc_id, n_chars): the document before it by descending id, around the end.

    Ids are sorted over all tasks; only the edges of the sorted parts, one row
    per task, are looked at together.
    """
    order = [F.col("doc_id").desc_nulls_last(), F.col("place")]
    parts = docs.dropDuplicates(["place"]).orderBy(*order).checkpoint().withColumn("part", F.spark_partition_id())
    in_part = Window.partitionBy("part").orderBy(*order)
    here = F.struct("place", "n_chars")
    linked = parts.withColumn("previous", F.lag(here).over(in_part))
    lasts = parts.withColumn("after", F.lead("place").over(in_part)).filter("after IS NULL").select("part", here.alias("last"))
    by_part = Window.orderBy("part")
    edges = lasts.select(
        "part",
        F.coalesce(F.lag("last").over(by_part), F.last("last").over(by_part.rowsBetween(0, Window.unboundedFollowing))).alias("edge"),
    )
    found = F.coalesce("previous", "edge")
    return linked.join(edges, "part").select("place", found["place"].alias("previous"), found["n_chars"].alias("previous_chars"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document of (doc_id, text) and an edited version of it, and compare them.

    The edit replaces the last half of the text by the beginning of the next
    document's, by descending id; after the last comes the first.  The result
    has one row per input row: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, and the resemblance to the edited text (near_edited)
    and to the next document (near_next).  A null text is empty.  Rows that
    agree in id and text take one place in the order; a null id comes last.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    placed = docs.select("doc_id", text.alias("text")).withColumn("place", F.xxhash64("doc_id", "text"))
    previous = previous_documents(placed.select("place", "doc_id", F.length("text").alias("n_chars")))

    # The same columns in the same partitions as below, so that texts are shuffled once for both.
    upto = Window.partitionBy("place").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0)
    once = placed.withColumn("copies", F.count("place").over(upto)).filter("copies = 1")
    lent = once.join(previous, "place").select(
        F.col("previous").alias("place"),
        F.substring("text", F.lit(1), (F.col("previous_chars") / 2).cast("int")).alias("lent"),
        fingerprint(F.col("text")).alias("next_fingerprint"),
    )
    n_chars = F.length("text")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - (n_chars / 2).cast("int")), F.col("lent"))
    compared = placed.join(lent, "place").select(
        "doc_id", n_chars.cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"), "next_fingerprint",
        F.transform(F.array(F.col("text"), edited), lambda t: fingerprint(t)).alias("prints"),
    )
    return compared.select(
        "doc_id", "n_chars", "edited_sha256", F.col("prints")[0].alias("fingerprint"), F.col("prints")[1].alias("edited_fingerprint"),
        resemblance(F.col("prints")[0], F.col("prints")[1]).alias("near_edited"),
        resemblance(F.col("prints")[0], F.col("next_fingerprint")).alias("near_next"),
    )
