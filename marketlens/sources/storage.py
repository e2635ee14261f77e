"""Files that tasks read and write themselves, in any storage that Spark and Arrow's file systems both know.

That is mounted folders, HDFS, S3 and Google Cloud Storage.
"""

from __future__ import annotations

import datetime as dt

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession


def storage_path(spark: SparkSession, path: str) -> str:
    """`path` with its scheme; one without a scheme belongs to the session's default file system."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    full = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toString()
    # Hadoop writes one slash after the scheme of a local path.
    return "file://" + full.removeprefix("file:") if full.startswith("file:/") and not full.startswith("file://") else full


def open_storage(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a `storage_path`, and the path inside it."""
    return pafs.FileSystem.from_uri(path)


def publish(df: DataFrame, folder: str, partition_by: list[str]) -> None:
    """Store `df` as the newest version of the table in `folder`.

    Readers go on with the last version until the new one is complete: a version
    counts from the moment that Spark marks its write as successful.  Older
    versions stay for those who still read them; let the storage expire them.
    """
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    df.write.partitionBy(*partition_by).parquet(f"{folder}/{version}")


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete version of the table in `folder`."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    if not found:
        raise FileNotFoundError(f"no version of the table in {folder} is complete")
    return spark.read.parquet(max(status.getPath().getParent().toString() for status in found))
