"""Column profiles of raw tables: gaps, keys, ranges and dominant values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.schemas import MODEL_TABLES
from marketlens.sources.tables import Marketplace


def profile_table(table: DataFrame, name: str) -> DataFrame:
    """One row per column of `table`, exact over all rows; an empty table has zero counts and no range.

    Equal values meet as text, which tells all different numbers, dates and times
    apart.  They are counted within each task first, so a value that fills most of
    a column costs one row per task.
    """
    cells = table.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in table.columns])))
    counted = cells.groupBy("column_name", "value").count()
    known = F.col("value").isNotNull()
    counts = counted.groupBy("column_name").agg(
        F.sum("count").alias("row_count"), F.sum(F.when(~known, F.col("count"))).alias("null_count"),
        F.count("value").alias("distinct_count"), F.max(F.when(known, F.col("count"))).alias("top_count"),
    )
    # Smallest and largest compare by value, so they are found before values become text.
    ends = table.agg(*[F.min(c).alias(f"min_{i}") for i, c in enumerate(table.columns)], *[F.max(c).alias(f"max_{i}") for i, c in enumerate(table.columns)])
    ranges = ends.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"min_{i}").cast("string").alias("min_value"), F.col(f"max_{i}").cast("string").alias("max_value"))
        for i, c in enumerate(table.columns)
    ])))
    # `counts` has one row per column.
    number = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "null_count", "distinct_count", "top_count")]
    return ranges.join(F.broadcast(counts), "column_name", "left").select(F.lit(name).alias("table_name"), "column_name", *number, "min_value", "max_value")


def profile_tables(m: Marketplace) -> DataFrame:
    """Profiles of all columns of the nine raw tables, repeated rows included."""
    return reduce(DataFrame.unionByName, [profile_table(m.raw(spec.name), spec.name) for spec in MODEL_TABLES])


PROFILE_TABLES_SQL = " UNION ALL ".join(
    f"""
SELECT '{spec.name}', '{column}', count(*), count(*) - count({column}), count(DISTINCT {column}),
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM {spec.name} WHERE {column} IS NOT NULL GROUP BY {column}) AS c), 0),
       CAST(min({column}) AS VARCHAR), CAST(max({column}) AS VARCHAR)
FROM {spec.name}"""
    for spec in MODEL_TABLES
    for column in spec.schema.names
)
