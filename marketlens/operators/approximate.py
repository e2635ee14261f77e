"""Approximate reports: sketches where exact answers cost a full shuffle.

* distinct customers per month — HyperLogLog++ (`approx_count_distinct`),
  whose per-partition registers are merged instead of shuffling customer ids;
* order value quantiles — Greenwald-Khanna summaries (`percentile_approx`);
* heavy-hitter products — a frequent-items summary (`DataFrame.stat.freqItems`)
  picks at most 1/support candidates, then only those are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import attach_totals
from marketlens.sources.tables import Marketplace


def approx_distinct_customers_per_month(m: Marketplace, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per calendar month (HLL++, relative error `rsd`)."""
    return (
        m.orders.filter(F.col("customer_id").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"))
    )


def approx_order_value_quantiles(m: Marketplace, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per order year.

    An order's value is the sum of its non-NULL line values; orders without
    one are left out.  Rank error is at most 1/`accuracy` of the year's orders.
    """
    values = (
        m.lines.filter(F.col("total_sale").isNotNull())
        .groupBy("order_id").agg(F.sum("total_sale").alias("_value"))
    )
    per_year = m.orders.select("order_id", F.year("order_date").alias("year")).join(values, "order_id")
    q = F.percentile_approx(F.col("_value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return per_year.groupBy("year").agg(q.alias("_q")).select(
        "year", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_top_products(m: Marketplace, share: float = 0.01, candidate_share: float = 0.009) -> DataFrame:
    """Products holding at least `share` of all order lines with a product, with their line counts.

    Candidates come from a frequent-items summary at `candidate_share`, which
    contains every product above that share; at most 1/`candidate_share`
    candidates exist, so the candidate list is broadcast.  Candidates are then
    counted exactly, so each estimate has no error.
    """
    lines = m.lines.filter(F.col("product_id").isNotNull()).select("product_id")
    candidates = lines.stat.freqItems(["product_id"], candidate_share).select(
        F.explode("product_id_freqItems").alias("product_id")
    )
    total = lines.agg(F.count(F.lit(1)).alias("_all"))
    counted = (
        lines.join(F.broadcast(candidates), "product_id", "left_semi")  # bounded by 1/candidate_share
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("lines_estimate"))
    )
    return (
        attach_totals(counted, total)
        .filter(F.col("lines_estimate") >= F.lit(share) * F.col("_all"))
        .select("product_id", "lines_estimate")
    )
