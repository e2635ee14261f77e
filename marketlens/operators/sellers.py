"""Seller reports: top sellers' status mix, inactivity and a scorecard.

Revenue per seller is computed from per-order line totals, so the shuffle to
the seller key carries one row per order.  The top-seller set is at most `n`
rows, which is what makes broadcasting it safe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import (
    attach_totals,
    count_if,
    loosely,
    money,
    percent_rounded,
    ratio_double,
    round_money,
    sql_percent,
    to_date,
)
from marketlens.operators.curation import REPORT_VIEWS_SQL
from marketlens.sources.schemas import STATUS_CANCELLED, STATUS_COMPLETED, STATUS_IN_PROGRESS, STATUS_RETURNED
from marketlens.sources.tables import Marketplace

_EXCLUDED_STATUSES = (STATUS_IN_PROGRESS, STATUS_RETURNED)


def _seller_revenue(m: Marketplace) -> DataFrame:
    """Revenue per known seller over orders with lines, all statuses."""
    return (
        m.ordered_lines.groupBy("seller_id")
        .agg(F.sum("total_sale").alias("_revenue"))
        .join(m.merchants.select("seller_id", "seller_name"), "seller_id")
    )


def top_sellers(m: Marketplace, n: int = 5, rounded: bool = True) -> DataFrame:
    """The `n` sellers with the highest revenue (NULL first, ties by smaller seller_id)."""
    key = round_money(F.col("_revenue")) if rounded else F.col("_revenue")
    return (
        _seller_revenue(m)
        .withColumn("_key", key)
        .orderBy(F.col("_key").desc_nulls_first(), F.col("seller_id").asc())
        .limit(n)
        .select("seller_id", "seller_name")
    )


def _remaining_orders(m: Marketplace, sellers: DataFrame) -> DataFrame:
    """Orders of `sellers` whose status is not NULL and not exactly in progress or returned."""
    kept = F.col("order_status").isNotNull() & ~F.col("order_status").isin(*_EXCLUDED_STATUSES)
    return m.orders.filter(kept).join(F.broadcast(sellers), "seller_id")  # at most n sellers


def top_seller_status_mix(m: Marketplace, n: int = 5) -> DataFrame:
    """For the `n` highest-revenue sellers (rounded revenue), their orders per remaining status and its share."""
    counts = (
        _remaining_orders(m, top_sellers(m, n, rounded=True))
        .groupBy("seller_id", "seller_name", "order_status")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    w = Window.partitionBy("seller_id")
    return counts.select(
        "seller_id",
        "seller_name",
        "order_status",
        "order_count",
        percent_rounded(F.col("order_count"), F.sum("order_count").over(w)).alias("percentage_contribution"),
    )


_TOP_SELLERS_SQL = """
, per_seller AS (
  SELECT o.seller_id, s.seller_name, sum(l.total_sale) AS rev
  FROM cur_orders o JOIN merchants s ON o.seller_id = s.seller_id JOIN cur_lines l ON l.order_id = o.order_id
  GROUP BY o.seller_id, s.seller_name)
"""

TOP_SELLER_STATUS_MIX_SQL = REPORT_VIEWS_SQL + _TOP_SELLERS_SQL + f"""
, top AS (SELECT seller_id, seller_name FROM per_seller
          ORDER BY round(rev, 2) DESC NULLS FIRST, seller_id LIMIT 5),
st AS (
  SELECT t.seller_id, t.seller_name, o.order_status, count(*) AS order_count
  FROM top t JOIN cur_orders o ON o.seller_id = t.seller_id
  WHERE o.order_status NOT IN ('Inprogress', 'Returned')
  GROUP BY 1, 2, 3),
tot AS (SELECT *, sum(order_count) OVER (PARTITION BY seller_id) AS all_n FROM st)
SELECT seller_id, seller_name, order_status, order_count,
       {sql_percent('order_count', 'all_n')} AS percentage_contribution
FROM tot
"""


def top_seller_success_rate(m: Marketplace, n: int = 5) -> DataFrame:
    """For the `n` highest-revenue sellers (unrounded), completed and cancelled orders and the share completed."""
    per = (
        _remaining_orders(m, top_sellers(m, n, rounded=False))
        .groupBy("seller_id", "seller_name")
        .agg(
            count_if(F.col("order_status") == STATUS_COMPLETED).alias("completed_orders"),
            count_if(F.col("order_status") == STATUS_CANCELLED).alias("cancelled_orders"),
            F.count(F.lit(1)).alias("total_orders"),
        )
    )
    return per.withColumn(
        "successful_orders_percentage", ratio_double(F.col("completed_orders"), F.col("total_orders"), 100.0)
    )


TOP_SELLER_SUCCESS_RATE_SQL = REPORT_VIEWS_SQL + _TOP_SELLERS_SQL + """
, top AS (SELECT seller_id, seller_name FROM per_seller ORDER BY rev DESC NULLS FIRST, seller_id LIMIT 5)
SELECT t.seller_id, t.seller_name,
       count(CASE WHEN o.order_status = 'Completed' THEN 1 END) AS completed_orders,
       count(CASE WHEN o.order_status = 'Cancelled' THEN 1 END) AS cancelled_orders,
       count(*) AS total_orders,
       100.0 * count(CASE WHEN o.order_status = 'Completed' THEN 1 END) / count(*) AS successful_orders_percentage
FROM top t JOIN cur_orders o ON o.seller_id = t.seller_id
WHERE o.order_status NOT IN ('Inprogress', 'Returned')
GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
def inactive_sellers(m: Marketplace, as_of: dt.date | str | None = "2024-07-01", months: int = 14) -> DataFrame:
    """Merchants with no order on or after `as_of` minus `months`, including those who never sold.

    NOT IN semantics: a recent order with a NULL seller empties the result.
    The recent-seller set is de-duplicated before the anti join.
    """
    cutoff = F.add_months(F.lit(to_date(as_of)), -int(months))
    recent = m.orders.filter(F.col("order_date") >= cutoff).select("seller_id")
    flag = recent.agg(F.max(F.col("seller_id").isNull().cast("int")).alias("_has_null"))
    recent_ids = recent.filter(F.col("seller_id").isNotNull()).distinct()
    return (
        attach_totals(m.merchants.select("seller_id", "seller_name", "origin").join(recent_ids, "seller_id", "left_anti"), flag)
        .filter(F.coalesce(F.col("_has_null"), F.lit(0)) == 0)
        .drop("_has_null")
    )


def _inactive_sql(cutoff: str) -> str:
    return REPORT_VIEWS_SQL + f"""
, inactive AS (
  SELECT seller_id, seller_name, origin FROM merchants
  WHERE seller_id NOT IN (SELECT seller_id FROM cur_orders WHERE order_date >= DATE '{cutoff}'))
"""


INACTIVE_SELLERS_SQL = _inactive_sql("2023-05-01") + "SELECT * FROM inactive"


def inactive_seller_history(m: Marketplace, as_of: dt.date | str | None = "2024-07-01", months: int = 14) -> DataFrame:
    """Every past order line of sellers inactive since `as_of` minus `months`."""
    inactive = inactive_sellers(m, as_of, months)
    return m.ordered_lines.join(inactive, "seller_id").select(
        "order_id", "seller_id", "order_date", "customer_id", "order_status", "seller_name", "origin",
        "order_item_id", "product_id", "quantity", "price_per_unit", "total_sale",
    )


INACTIVE_SELLER_HISTORY_SQL = _inactive_sql("2023-05-01") + """
SELECT o.order_id, o.seller_id, o.order_date, o.customer_id, o.order_status, i.seller_name, i.origin,
       l.order_item_id, l.product_id, l.quantity, l.price_per_unit, l.total_sale
FROM cur_orders o JOIN inactive i ON o.seller_id = i.seller_id JOIN cur_lines l ON l.order_id = o.order_id
"""


def inactive_seller_summary(m: Marketplace, as_of: dt.date | str | None = "2024-07-01", months: int = 6) -> DataFrame:
    """For sellers inactive since `as_of` minus `months`: latest order date and largest line value."""
    inactive = inactive_sellers(m, as_of, months).select("seller_id")
    return (
        m.ordered_lines.join(inactive, "seller_id")
        .groupBy("seller_id")
        .agg(F.max("order_date").alias("last_sale_date"), F.max("total_sale").alias("last_sale_amount"))
    )


INACTIVE_SELLER_SUMMARY_SQL = _inactive_sql("2024-01-01") + """
SELECT o.seller_id, max(o.order_date) AS last_sale_date, max(l.total_sale) AS last_sale_amount
FROM cur_orders o JOIN inactive i ON o.seller_id = i.seller_id JOIN cur_lines l ON l.order_id = o.order_id
GROUP BY o.seller_id
"""


# ---------------------------------------------------------------------------
def seller_scorecard(m: Marketplace) -> DataFrame:
    """Per seller with at least one order: orders, lines, revenue, cancellations, returns and days to ship."""
    orders = m.orders.select("order_id", "seller_id", "order_date", "order_status")
    per_order = m.lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"), F.sum("total_sale").alias("_value"))
    per_seller = (
        orders.join(per_order, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("lines"),
            money(F.sum("_value")).alias("revenue"),
            count_if(loosely("order_status", STATUS_CANCELLED)).alias("cancelled_orders"),
            count_if(loosely("order_status", STATUS_RETURNED)).alias("returned_orders"),
        )
    )
    shipping = (
        m.shipments.filter(F.col("shipping_date").isNotNull())
        .select("order_id", "shipping_date")
        .join(orders.select("order_id", "seller_id", "order_date"), "order_id")
        .groupBy("seller_id")
        .agg(F.avg(F.datediff("shipping_date", "order_date").cast("double")).alias("avg_ship_days"))
    )
    return (
        per_seller.join(m.merchants.select("seller_id", "seller_name"), "seller_id")
        .join(shipping, "seller_id", "left")
        .select(
            "seller_id", "seller_name", "orders", "lines", "revenue", "cancelled_orders", "returned_orders",
            ratio_double(F.col("returned_orders"), F.col("orders")).alias("return_rate"),
            "avg_ship_days",
        )
    )


SELLER_SCORECARD_SQL = REPORT_VIEWS_SQL + """
, po AS (SELECT order_id, count(*) AS n, sum(total_sale) AS v FROM cur_lines GROUP BY order_id),
ps AS (
  SELECT o.seller_id, count(*) AS orders, CAST(coalesce(sum(po.n), 0) AS BIGINT) AS lines,
         CAST(sum(po.v) AS DECIMAL(38,2)) AS revenue,
         count(CASE WHEN lower(trim(o.order_status)) = 'cancelled' THEN 1 END) AS cancelled_orders,
         count(CASE WHEN lower(trim(o.order_status)) = 'returned' THEN 1 END) AS returned_orders
  FROM cur_orders o LEFT JOIN po ON o.order_id = po.order_id GROUP BY o.seller_id),
sh AS (
  SELECT o.seller_id, avg(CAST(sp.shipping_date - o.order_date AS DOUBLE)) AS avg_ship_days
  FROM shipments sp JOIN cur_orders o ON sp.order_id = o.order_id
  WHERE sp.shipping_date IS NOT NULL GROUP BY o.seller_id)
SELECT ps.seller_id, m.seller_name, orders, lines, revenue, cancelled_orders, returned_orders,
       returned_orders / CAST(orders AS DOUBLE) AS return_rate, sh.avg_ship_days
FROM ps JOIN merchants m ON ps.seller_id = m.seller_id LEFT JOIN sh ON ps.seller_id = sh.seller_id
"""


def seller_return_reasons(m: Marketplace) -> DataFrame:
    """Returned shipments per seller, provider and delivery status, with each group's share of the seller's returns.

    A return recorded on a shipment the carrier marked 'Lost' or 'In Transit'
    points at the carrier; one marked 'Delivered' points at the product or
    the seller.  Shipments count when they have a return date and belong to
    a current order; the seller is that order's.  Groups are aggregated
    before seller names are attached, and the share is a window over the few
    groups of one seller, never over its shipments.
    """
    groups = (
        m.shipments.filter(F.col("return_date").isNotNull())
        .select("order_id", "shipping_providers", "delivery_status")
        .join(m.orders.select("order_id", "seller_id"), "order_id")
        .groupBy("seller_id", "shipping_providers", "delivery_status")
        .agg(F.count(F.lit(1)).alias("returned_shipments"))
    )
    per_seller = Window.partitionBy("seller_id")
    shares = groups.withColumn(
        "seller_share", ratio_double(F.col("returned_shipments"), F.sum("returned_shipments").over(per_seller))
    )
    return shares.join(m.merchants.select("seller_id", "seller_name"), "seller_id", "left").select(
        "seller_id", "seller_name", "shipping_providers", "delivery_status", "returned_shipments", "seller_share"
    )


SELLER_RETURN_REASONS_SQL = REPORT_VIEWS_SQL + """
, g AS (
  SELECT o.seller_id, sp.shipping_providers, sp.delivery_status, count(*) AS returned_shipments
  FROM shipments sp JOIN cur_orders o ON sp.order_id = o.order_id
  WHERE sp.return_date IS NOT NULL
  GROUP BY o.seller_id, sp.shipping_providers, sp.delivery_status),
s AS (
  SELECT *, returned_shipments / CAST(sum(returned_shipments) OVER (PARTITION BY seller_id) AS DOUBLE) AS seller_share
  FROM g)
SELECT s.seller_id, m.seller_name, s.shipping_providers, s.delivery_status, s.returned_shipments, s.seller_share
FROM s LEFT JOIN merchants m ON s.seller_id = m.seller_id
"""


def seller_ship_on_time_monthly(m: Marketplace, within_days: int = 3) -> DataFrame:
    """Per seller and order month: shipments sent, those sent within `within_days` days of the order, and their share.

    Shipments count when they have a shipping date and belong to a current
    order; the month is the order's.  One aggregation over the joined
    shipments, partial per map task, so a seller with a large share of
    shipments costs one row per task before the shuffle.
    """
    days = F.datediff("shipping_date", "order_date")
    return (
        m.shipments.filter(F.col("shipping_date").isNotNull())
        .select("order_id", "shipping_date")
        .join(m.orders.select("order_id", "seller_id", "order_date"), "order_id")
        .groupBy("seller_id", F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("shipments"), count_if(days <= within_days).alias("on_time_shipments"))
        .withColumn("on_time_share", ratio_double(F.col("on_time_shipments"), F.col("shipments")))
    )


SELLER_SHIP_ON_TIME_MONTHLY_SQL = REPORT_VIEWS_SQL + """
SELECT o.seller_id, CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
       count(*) AS shipments,
       count(CASE WHEN sp.shipping_date - o.order_date <= 3 THEN 1 END) AS on_time_shipments,
       count(CASE WHEN sp.shipping_date - o.order_date <= 3 THEN 1 END) / CAST(count(*) AS DOUBLE) AS on_time_share
FROM shipments sp JOIN cur_orders o ON sp.order_id = o.order_id
WHERE sp.shipping_date IS NOT NULL
GROUP BY 1, 2, 3
"""
