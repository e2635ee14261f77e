"""Jobs over the text tables: each applies one operator to a whole table.

Every function takes the session and the folder of the tables.  Results have
one row per document or page and hold counts and digests of what the operator
made, so that runs can be compared without storing texts again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    byte_bpe,
    fill_middle,
    fingerprints,
    jaccard_join,
    passage_dedup,
    personal_data,
    quality_ledger,
    quality_model,
    source_mixing,
    spelling_variants,
    substring_dedup,
    url_filter,
    web_archive,
)
from marketlens.session import work_folder

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
SOURCE_WEIGHTS = [5, 2, 1]
RANK_FILE = "byte_bpe_50k.tiktoken"
QUALITY_POLICY = "2024-07"
CAPTURED_AT = "2024-07-01T00:00:00Z"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_ranks(folder: str | None = None) -> dict[bytes, int]:
    """Ranks of the byte-level vocabulary in `folder`, by default the one that TOKENIZER_DIR names."""
    return byte_bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its url."""
    model = url_filter.train_url_classifier(url_filter.labelled_urls(spark))
    return url_filter.judge_urls(read_table(spark, root, "pages").select("page_id", "url"), model, URL_RULES).drop("url")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes that brings every source to its target."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    mixed = source_mixing.mix_sources(docs, SOURCE_WEIGHTS)
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies", "taken")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and an edited version, with the likeness of both and of the next document."""
    compared = fingerprints.compare_with_edits(read_table(spark, root, "documents"))
    return compared.withColumns({
        c: F.array_join(F.col(c).cast("array<string>"), " ") for c in ("fingerprint", "edited_fingerprint")
    })


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return jaccard_join.link_near_duplicates(read_table(spark, root, "documents"), keep=["doc_id"])


def repeated_byte_strings(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document without the byte strings that an earlier document holds."""
    cut = substring_dedup.remove_repeated_bytes(read_table(spark, root, "documents"))
    n_bytes = F.octet_length("text").cast("long")
    return cut.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document without the passages that occurred before."""
    cut = passage_dedup.remove_repeated_passages(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document to token ids and decode them again."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return byte_bpe.encode_documents(docs, tokenizer_ranks(), decoded="decoded", keep=["doc_id"]).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts of the sure spans by kind, and all spans."""
    model = personal_data.train_candidate_model(spark)
    found = personal_data.find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"), model).drop("text")
    sure = F.filter("spans", lambda s: s["sure"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(sure, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k in personal_data.KINDS], F.sha2(listed(sure), 256).alias("base_sha256"), listed("spans").alias("spans"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with classifiers co-trained on the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    model = quality_model.train_quality_model(docs, read_table(spark, root, "labels"))
    return quality_model.score_quality(docs, model).drop("text", "lang", "source")


def quality_rule_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Measurements and failed rules of every document, and the verdicts of the base policy and the current one."""
    ledger = quality_ledger.record_failures(quality_ledger.measure_texts(read_table(spark, root, "documents")))
    base_failed = quality_ledger.fails_policy("base")
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
        (~base_failed & ~quality_ledger.fails_policy(QUALITY_POLICY)).alias("kept"), "failures",
    )


def fill_middle_digests(spark: SparkSession, root: str) -> DataFrame:
    """Rearrange every document for filling in its middle, and rebuild its text from the result."""
    made = fill_middle.fill_in_middle(read_table(spark, root, "documents").select("doc_id", "text"), keep=["doc_id"])
    restored = fill_middle.restore_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def spelling_variant_groups(spark: SparkSession, root: str) -> DataFrame:
    """The words of all documents, each with the more frequent spelling it is probably a variant of."""
    counts = spelling_variants.count_words(read_table(spark, root, "documents"))
    return spelling_variants.group_variants(counts).select("word", "n", "n_near", "form", "form_n", "root")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives in a new folder, and read their records back."""
    folder = work_folder(spark, f"archives-{uuid.uuid4().hex}")
    packages = web_archive.write_packages(read_table(spark, root, "pages"), folder, CAPTURED_AT)
    return web_archive.read_packages(packages, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
