"""Rank over a whole table without a single-partition window.

`Window.orderBy(...)` with no partition moves every row into one task.  The
reports that rank all customers or products use `global_rank` instead:

1. Write the ranked rows once, so that the work behind them is done once.
2. Aggregate the ranked column to its distinct values with their row counts
   (partial aggregation, so a value held by a third of all rows costs nothing)
   and deal them to partitions by value range.
3. Rank inside each range with a window partitioned by range, then add the
   rows (rank) or values (dense rank) of all better ranges.  The per-range
   totals are one row per partition, so that table is small by construction.
4. Join the rank back to the rows on the value (null-safe).

The result equals `rank()` / `dense_rank()` over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import write_once


def global_rank(
    df: DataFrame,
    value: str,
    out: str = "rank",
    dense: bool = False,
    descending: bool = True,
    nulls_first: bool = True,
) -> DataFrame:
    """Add column `out`, the rank of `value` over all rows of `df`.

    `dense` selects dense_rank semantics; otherwise ties leave gaps.  NULL
    values share one rank, first or last as `nulls_first` says.
    """
    df = write_once(df)
    direction = "desc" if descending else "asc"
    order = getattr(F.col(value), f"{direction}_nulls_{'first' if nulls_first else 'last'}")()
    # Written with its range: the partition number is only fixed once it is stored.
    values = write_once(
        df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows")).repartitionByRange(order)
        .withColumn("_range", F.spark_partition_id())
    )

    in_range = Window.partitionBy("_range").orderBy(order)
    before = in_range.rowsBetween(Window.unboundedPreceding, -1)
    place = F.row_number().over(in_range) if dense else F.coalesce(F.sum("_rows").over(before), F.lit(0)) + 1
    sizes = values.groupBy("_range").agg((F.count(F.lit(1)) if dense else F.sum("_rows")).alias("_size"))
    better = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(better), F.lit(0)).alias("_offset"))
    # One row per value range: a bounded, tiny table.
    ranked_values = values.withColumn("_place", place).join(F.broadcast(offsets), "_range").select(
        F.col(value).alias("__ranked_value"), (F.col("_place") + F.col("_offset")).cast("long").alias(out)
    )
    return df.join(ranked_values, df[value].eqNullSafe(ranked_values["__ranked_value"]), "inner").drop("__ranked_value")
