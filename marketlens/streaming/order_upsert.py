"""Merging arriving order header versions into a curated orders table.

Each micro-batch is reduced to its newest version per order (the same
keep-latest step as `current_orders`), then compared with the newest
`updated_at` already accepted for those orders.  Only strictly newer
versions are accepted; late, stale or repeated rows change nothing.
Accepted versions form the table's change log, versioned by micro-batch:

    <changelog>/batch_id=N   versions accepted from batch N

Batch N reads only versions below N and overwrites only its own folder, so
a batch replayed after a restart from the checkpoint yields the same rows:
nothing is lost or applied twice, whatever the batch split.  The curated
table is the last accepted version of each order; `curated_orders` reads
it and `compact` materialises it.  Everything runs as Spark joins and
aggregations, with no per-order Python.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators.curation import current_orders
from marketlens.sources.schemas import ORDER_HEADERS
from marketlens.streaming.order_stream import stream_path

_COLUMNS = [f.name for f in ORDER_HEADERS.schema.fields]
_LOG_SCHEMA = T.StructType(ORDER_HEADERS.schema.fields + [T.StructField("batch_id", T.IntegerType(), True)])


def header_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ORDER_HEADERS.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(path))


def _read_log(spark: SparkSession, changelog_dir: str) -> DataFrame:
    return spark.read.schema(_LOG_SCHEMA).parquet(changelog_dir)


def _merge_batch(changelog_dir: str, batch: DataFrame, batch_id: int) -> None:
    spark = batch.sparkSession
    newest = current_orders(batch.select(*_COLUMNS))
    stored = (
        _read_log(spark, changelog_dir)
        .filter(F.col("batch_id") < batch_id)
        .join(newest.select("order_id"), "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.max("updated_at").alias("_stored_at"))
    )
    accepted = newest.join(stored, "order_id", "left").filter(
        F.col("_stored_at").isNull() | (F.col("updated_at") > F.col("_stored_at"))
    )
    accepted.select(*_COLUMNS).write.mode("overwrite").parquet(os.path.join(changelog_dir, f"batch_id={batch_id}"))


def start_order_upsert(headers: DataFrame, changelog_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start merging the streaming DataFrame `headers`; accepted versions go to `changelog_dir`."""
    spark = headers.sparkSession
    # An empty version -1 makes the log readable before the first batch; rewriting it is harmless.
    spark.createDataFrame([], ORDER_HEADERS.schema).write.mode("overwrite").parquet(
        os.path.join(changelog_dir, "batch_id=-1")
    )
    writer = headers.writeStream.foreachBatch(lambda df, bid: _merge_batch(changelog_dir, df, bid)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def curated_orders(spark: SparkSession, changelog_dir: str) -> DataFrame:
    """The curated orders table: the last accepted version of each order."""
    return current_orders(_read_log(spark, changelog_dir).select(*_COLUMNS))


def compact(spark: SparkSession, changelog_dir: str, table_dir: str) -> DataFrame:
    """Materialise the curated table into `table_dir` (replacing it) and return it."""
    curated_orders(spark, changelog_dir).write.mode("overwrite").parquet(table_dir)
    return spark.read.schema(ORDER_HEADERS.schema).parquet(table_dir)


def run_order_upsert(spark: SparkSession, source: str, changelog_dir: str, checkpoint_dir: str,
                     files_per_batch: int | None = None, table_dir: str | None = None) -> DataFrame:
    """Merge every header version available under `source`, then return the curated table.

    With `table_dir`, the curated table is also materialised there (replacing it).
    """
    q = start_order_upsert(header_stream(spark, source, files_per_batch), changelog_dir, checkpoint_dir)
    q.awaitTermination()
    if table_dir:
        return compact(spark, changelog_dir, table_dir)
    return curated_orders(spark, changelog_dir)
