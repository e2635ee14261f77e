"""From raw documents to token ids: the stages of a training-data pipeline.

Each stage takes (spark, docs, root), where root is the folder of the tables,
and returns a DataFrame.  `run` writes every stage's result to the session's
shared folder and gives it to the next one, so a lost executor never costs more
than the current stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import byte_bpe, jaccard_join, personal_data, quality_model, queries, source_mixing
from marketlens.llm.repeats import NO_ID
from marketlens.session import work_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the co-trained classifier rejects."""
    model = quality_model.train_quality_model(docs, queries.read_table(spark, root, "labels"))
    return quality_model.score_quality(docs, model).filter("good_quality").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of linked ones: that with the smallest id, then the smallest hash of its text.

    Documents without an id come last.  Rows with equal id and text are one
    document.  Documents without words link with nothing.
    """
    keyed = docs.withColumns({"key": F.coalesce("doc_id", F.lit(NO_ID)), "text_hash": F.xxhash64("text")})
    groups = jaccard_join.link_near_duplicates(keyed, keep=["key", "text_hash"], group="group")
    row = F.struct("key", "text_hash")
    # The minimum is taken within each task first, so a large group costs one row per task.
    first = groups.groupBy("group", F.when(F.col("group").isNull(), row).alias("alone")).agg(F.min(row).alias("first"))
    return keyed.dropDuplicates(["key", "text_hash"]).join(first.select("first.*"), ["key", "text_hash"], "left_semi").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind."""
    redacted = personal_data.find_personal_data(docs, personal_data.train_candidate_model(spark), redacted=True)
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that every source reaches its target."""
    mixed = source_mixing.mix_sources(docs, queries.SOURCE_WEIGHTS)
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers."""
    # Workers still hold what earlier stages left, so this one keeps smaller tables.
    coded = byte_bpe.encode_documents(docs, queries.tokenizer_ranks(), keep=["doc_id", "lang", "source"], max_transitions=50_000)
    return coded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table; returns the last one's result."""
    folder = work_folder(spark, f"corpus-{uuid.uuid4().hex}")
    docs = queries.read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
