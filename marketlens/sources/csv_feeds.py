"""Headed CSV feeds for the dimension tables.

Dimension feeds arrive as UTF-8 CSV files with a header row, sometimes with a
byte-order mark, LF line ends and no final newline.  A field holding a
comma, quote or line break is double-quoted with quotes doubled; NULL is an
empty field and an empty string is "".  The shoppers feed names its first
column 'Customer ID' and has no address column.

`read_feed` binds columns by position to the table's declared types and
fails on a malformed row; columns the feed lacks are added as NULL.
`write_feed` writes a table in the same format, one file per partition.
"""

from __future__ import annotations

import os
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources.schemas import SPECS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Stand-in for a quoted empty field while parsing (a private-use character).
_EMPTY = "\ue000"

# Feed layout per table: header names in file order, where they differ from the table.
FEED_HEADERS: dict[str, list[str]] = {
    "shoppers": ["Customer ID", "first_name", "last_name", "state"],
}


def feed_columns(name: str) -> list[str]:
    """Table columns carried by the feed of `name`, in file order."""
    cols = [f.name for f in SPECS[name].schema.fields]
    if name in FEED_HEADERS:
        return cols[: len(FEED_HEADERS[name])]
    return cols


def read_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Load the headed CSV feed at `path` into table `name`'s schema.

    The file's header is skipped, not trusted: columns bind by position.
    A BOM on the first header is harmless for the same reason.
    """
    spec = SPECS[name]
    cols = feed_columns(name)
    types = {f.name: f.dataType for f in spec.schema.fields}
    file_schema = T.StructType([T.StructField(c, types[c], True) for c in cols])
    df = (
        spark.read.schema(file_schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", _EMPTY)
        .option("enforceSchema", True)
        .csv(path)
    )
    # A quoted empty field arrives as the sentinel; it is the empty string, not NULL.
    for c in cols:
        if isinstance(types[c], T.StringType):
            df = df.withColumn(c, F.when(F.col(c) == _EMPTY, F.lit("")).otherwise(F.col(c)))
    for f in spec.schema.fields:
        if f.name not in cols:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    return df.select(*[f.name for f in spec.schema.fields])


def _field(value: F.Column) -> F.Column:
    """One CSV field: NULL → empty; text quoted when it holds a comma, quote, line break or is empty."""
    text = value.cast("string")
    needs_quotes = text.rlike('[,"\\n\\r]') | (text == "")
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(text)


def feed_lines(df: DataFrame, name: str) -> DataFrame:
    """The data lines of `name`'s feed, one string per row (no header)."""
    cols = feed_columns(name)
    return df.select(F.concat_ws(",", *[_field(F.col(c)) for c in cols]).alias("value"))


def _partition_writer(path: str, header: str):
    """A mapInPandas function writing each partition's lines to one file under `path`.

    The file name comes from the partition id, so a retried task rewrites the
    same file.  pyarrow's file systems cover local, HDFS and object stores.
    """

    def write(batches):
        import pyarrow.fs as pafs

        fs, root = pafs.FileSystem.from_uri(path if "://" in path else "file://" + os.path.abspath(path))
        out = None
        name = None
        rows = 0
        for pdf in batches:
            if pdf.empty:
                continue
            if out is None:
                name = f"{root}/part-{int(pdf['_part'].iloc[0]):05d}.csv"
                out = fs.open_output_stream(name)
                out.write(("\ufeff" + header).encode("utf-8"))
            for line in pdf["value"].tolist():
                out.write(("\n" + line).encode("utf-8"))
            rows += len(pdf)
        if out is not None:
            out.close()
            yield pd.DataFrame({"file": [name], "rows": [rows]})

    return write


def write_feed(df: DataFrame, path: str, name: str) -> list:
    """Write `df` as `name`'s feed into folder `path`; returns (file, rows) per file written.

    Each partition becomes one file with a BOM, the header, LF line ends and
    no final newline, so the writing stays distributed.
    """
    import pyarrow.fs as pafs

    fs, root = pafs.FileSystem.from_uri(path if "://" in path else "file://" + os.path.abspath(path))
    fs.create_dir(root, recursive=True)
    header = ",".join(FEED_HEADERS.get(name, feed_columns(name)))
    lines = feed_lines(df, name).withColumn("_part", F.spark_partition_id())
    # One small row per partition comes back: the file written and its row count.
    return lines.mapInPandas(_partition_writer(path, header), "file string, rows long").collect()
