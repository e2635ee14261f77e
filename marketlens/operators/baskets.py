"""Basket reports: order totals, basket sizes and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import attach_totals, money, ratio_double
from marketlens.functions.partitions import shuffles_for
from marketlens.operators.curation import REPORT_VIEWS_SQL
from marketlens.session import write_once
from marketlens.sources.tables import Marketplace

# An order's products are paired in blocks of about this many, so that no task gets a very large order whole.
BLOCK_PRODUCTS = 1000


def order_value_totals(m: Marketplace) -> DataFrame:
    """One row per current order: its lines, units and exact value (NULL when no line has a value)."""
    per_order = m.lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units"), F.sum("total_sale").alias("_value")
    )
    return m.orders.select("order_id", "order_date", "customer_id", "order_status").join(per_order, "order_id", "left").select(
        "order_id", "order_date", "customer_id", "order_status",
        F.coalesce(F.col("_lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.col("_units"), F.lit(0)).cast("long").alias("units"),
        money(F.col("_value")).alias("order_value"),
    )


ORDER_VALUE_TOTALS_SQL = REPORT_VIEWS_SQL + """
, po AS (SELECT order_id, count(*) AS n, sum(quantity) AS u, sum(total_sale) AS v FROM cur_lines GROUP BY order_id)
SELECT o.order_id, o.order_date, o.customer_id, o.order_status, coalesce(po.n, 0) AS lines,
       CAST(coalesce(po.u, 0) AS BIGINT) AS units, CAST(po.v AS DECIMAL(38,2)) AS order_value
FROM cur_orders o LEFT JOIN po ON o.order_id = po.order_id
"""


def basket_size_distribution(m: Marketplace) -> DataFrame:
    """How many orders have one, two, three or more lines, and their share of orders with lines."""
    sizes = (
        m.lines.select("order_id").join(m.orders.select("order_id"), "order_id", "left_semi")
        .groupBy("order_id").agg(F.count(F.lit(1)).cast("int").alias("lines_per_order"))
    )
    dist = sizes.groupBy("lines_per_order").agg(F.count(F.lit(1)).alias("orders"))
    total = sizes.agg(F.count(F.lit(1)).alias("_all"))
    return attach_totals(dist, total).select(
        "lines_per_order", "orders", ratio_double(F.col("orders"), F.col("_all")).alias("share")
    )


BASKET_SIZE_DISTRIBUTION_SQL = REPORT_VIEWS_SQL + """
, s AS (SELECT l.order_id, CAST(count(*) AS INTEGER) AS lines_per_order
        FROM cur_lines l JOIN cur_orders o ON l.order_id = o.order_id GROUP BY l.order_id)
SELECT lines_per_order, count(*) AS orders, count(*) / CAST((SELECT count(*) FROM s) AS DOUBLE) AS share
FROM s GROUP BY lines_per_order
"""


def product_pairs_bought_together(m: Marketplace, min_orders: int = 5) -> DataFrame:
    """Pairs of products found together in at least `min_orders` orders, with their lift.

    Products in fewer orders cannot be part of such a pair and go first.  The
    others meet within each order, and pairs are counted before they are
    shuffled.  A very large order is dealt to tasks by blocks of its products.
    Tasks are as many as the lines need, so that their memory does not grow with them.
    """
    with shuffles_for(m.spark, m.lines):
        held = write_once(
            m.lines.filter(F.col("product_id").isNotNull()).select("order_id", "product_id").repartition("order_id", "product_id").distinct()
            .join(m.orders.select("order_id"), "order_id", "left_semi")
        )
        common = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_orders)
        kept = held.join(common, "product_id")
        blocks = kept.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK_PRODUCTS).cast("int").alias("_blocks"))
        kept = write_once(kept.join(blocks, "order_id"))
        first = kept.select(
            "order_id", F.pmod(F.xxhash64("product_id"), F.col("_blocks")).cast("int").alias("_block"),
            F.col("product_id").alias("product_a"), F.col("_n").alias("_na"),
        )
        second = kept.select(
            "order_id", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block"),
            F.col("product_id").alias("product_b"), F.col("_n").alias("_nb"),
        )
        pairs = write_once(
            first.join(second, ["order_id", "_block"]).filter(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b")
            .agg(F.count(F.lit(1)).alias("orders_together"), F.max("_na").alias("_na"), F.max("_nb").alias("_nb"))
            .filter(F.col("orders_together") >= min_orders)
        )
        total = write_once(held.select("order_id").distinct().agg(F.count(F.lit(1)).alias("_orders")))
    expected = F.col("_na").cast("double") * F.col("_nb").cast("double")
    return attach_totals(pairs, total).select(
        "product_a", "product_b", "orders_together",
        (F.col("orders_together").cast("double") * F.col("_orders") / expected).alias("lift"),
    )


PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL = REPORT_VIEWS_SQL + """
, op AS (SELECT DISTINCT l.order_id, l.product_id FROM cur_lines l JOIN cur_orders o ON l.order_id = o.order_id
         WHERE l.product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM op),
per AS (SELECT product_id, count(*) AS c FROM op GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
          FROM op a JOIN op b ON a.order_id = b.order_id AND a.product_id < b.product_id
          GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT p.product_a, p.product_b, p.orders_together,
       CAST(p.orders_together AS DOUBLE) * n.n / (CAST(pa.c AS DOUBLE) * pb.c) AS lift
FROM pairs p JOIN per pa ON pa.product_id = p.product_a JOIN per pb ON pb.product_id = p.product_b CROSS JOIN n
"""
