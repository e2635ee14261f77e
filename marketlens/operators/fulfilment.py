"""Payments, shipping and returns reports.

Shipments and payments are joined to current orders on order_id.  Where a
report counts order lines per shipment or per product, the lines are first
reduced to one row per order (or per order and product), so the join to
shipments multiplies order rows, not line rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import (
    attach_totals,
    count_if,
    exactly,
    full_name,
    loosely,
    money,
    percent_rounded,
    ratio_double,
    sql_percent,
)
from marketlens.operators.curation import REPORT_VIEWS_SQL
from marketlens.sources.schemas import (
    PAYMENT_FAILED,
    PAYMENT_REFUNDED,
    PAYMENT_SUCCEEDED,
    STATUS_CANCELLED,
    STATUS_COMPLETED,
    STATUS_IN_PROGRESS,
    STATUS_RETURNED,
)
from marketlens.sources.tables import Marketplace

_FULL_NAME_SQL = "(coalesce(s.first_name, '') || ' ' || coalesce(s.last_name, ''))"


def returned_shipments(m: Marketplace) -> DataFrame:
    """Shipments that have a return date, unchanged."""
    return m.shipments.filter(F.col("return_date").isNotNull())


RETURNED_SHIPMENTS_SQL = "SELECT * FROM shipments WHERE return_date IS NOT NULL"


# ---------------------------------------------------------------------------
def _shipped_orders(m: Marketplace) -> DataFrame:
    """Shipments with their current order and the ordering shopper (inner joins)."""
    shoppers = m.shoppers.withColumn("full_name", full_name())
    return (
        m.shipments.select("shipping_id", "order_id", "shipping_date", "shipping_providers")
        .join(m.orders.select("order_id", "order_date", "customer_id", "seller_id", "order_status"), "order_id")
        .join(shoppers, "customer_id")
        .withColumn("_days", F.datediff("shipping_date", "order_date"))
    )


def shipping_delays(m: Marketplace, more_than_days: int = 3) -> DataFrame:
    """Shipments sent more than `more_than_days` days after their order was placed."""
    return _shipped_orders(m).filter(F.col("_days") > more_than_days).select(
        "shipping_id", "order_id", "full_name", "order_date", "shipping_date", "shipping_providers",
        F.col("_days").alias("shipped_after_days"),
    )


SHIPPING_DELAYS_SQL = REPORT_VIEWS_SQL + f"""
SELECT sp.shipping_id, o.order_id, {_FULL_NAME_SQL} AS full_name, o.order_date, sp.shipping_date,
       sp.shipping_providers, CAST(sp.shipping_date - o.order_date AS INTEGER) AS shipped_after_days
FROM cur_shoppers s JOIN cur_orders o ON s.customer_id = o.customer_id JOIN shipments sp ON sp.order_id = o.order_id
WHERE sp.shipping_date - o.order_date > 3
"""


def shipping_delay_details(m: Marketplace, more_than_days: int = 3) -> DataFrame:
    """Late shipments with the full shopper record and the order's columns."""
    return _shipped_orders(m).filter(F.col("_days") > more_than_days).select(
        "shipping_id", "customer_id", "first_name", "last_name", "state", "address",
        "order_id", "order_date", "seller_id", "order_status", "shipping_providers",
        F.col("_days").alias("days_took_to_ship"),
    )


SHIPPING_DELAY_DETAILS_SQL = REPORT_VIEWS_SQL + """
SELECT sp.shipping_id, s.customer_id, s.first_name, s.last_name, s.state, s.address,
       o.order_id, o.order_date, o.seller_id, o.order_status, sp.shipping_providers,
       CAST(sp.shipping_date - o.order_date AS INTEGER) AS days_took_to_ship
FROM cur_shoppers s JOIN cur_orders o ON s.customer_id = o.customer_id JOIN shipments sp ON sp.order_id = o.order_id
WHERE sp.shipping_date - o.order_date > 3
"""


# ---------------------------------------------------------------------------
def payment_status_share(m: Marketplace) -> DataFrame:
    """Payments per status (NULL is a group) and their share of all payments, rounded."""
    total = m.payments.agg(F.count(F.lit(1)).alias("_all"))
    return (
        attach_totals(m.payments.groupBy("payment_status").agg(F.count(F.lit(1)).alias("total_count")), total)
        .select("payment_status", "total_count",
                percent_rounded(F.col("total_count"), F.col("_all")).alias("percentage_breakdown"))
    )


PAYMENT_STATUS_SHARE_SQL = f"""
SELECT payment_status, count(*) AS total_count,
       {sql_percent('count(*)', '(SELECT count(*) FROM payments)')} AS percentage_breakdown
FROM payments GROUP BY payment_status
"""


def order_payment_status_share(m: Marketplace) -> DataFrame:
    """Payments of known orders per status, as a share of all payments (double)."""
    total = m.payments.agg(F.count(F.lit(1)).alias("_all"))
    return (
        attach_totals(
            m.payments.join(m.orders.select("order_id"), "order_id", "left_semi")
            .groupBy("payment_status").agg(F.count(F.lit(1)).alias("total_cnt")),
            total,
        )
        .select("payment_status", "total_cnt", ratio_double(F.col("total_cnt"), F.col("_all"), 100.0).alias("percentage"))
    )


ORDER_PAYMENT_STATUS_SHARE_SQL = REPORT_VIEWS_SQL + """
SELECT p.payment_status, count(*) AS total_cnt,
       100.0 * count(*) / (SELECT count(*) FROM payments) AS percentage
FROM payments p JOIN cur_orders o ON p.order_id = o.order_id
GROUP BY p.payment_status
"""


def orders_pending_shipment(m: Marketplace) -> DataFrame:
    """Paid orders still in progress, one row per payment; case is ignored, spaces are not."""
    paid = m.payments.filter(F.lower("payment_status") == PAYMENT_SUCCEEDED.lower())
    open_orders = m.orders.filter(F.lower("order_status") == STATUS_IN_PROGRESS.lower()).select(
        "order_id", "customer_id", "order_date", "order_status"
    )
    shoppers = m.shoppers.select("customer_id", full_name().alias("full_name"))
    return (
        paid.join(open_orders, "order_id")
        .join(shoppers, "customer_id")
        .select("payment_id", "order_id", "customer_id", "full_name", "payment_date", "order_date",
                "payment_status", "order_status")
    )


ORDERS_PENDING_SHIPMENT_SQL = REPORT_VIEWS_SQL + f"""
SELECT p.payment_id, o.order_id, o.customer_id, {_FULL_NAME_SQL} AS full_name, p.payment_date, o.order_date,
       p.payment_status, o.order_status
FROM payments p JOIN cur_orders o ON p.order_id = o.order_id JOIN cur_shoppers s ON s.customer_id = o.customer_id
WHERE lower(p.payment_status) = 'payment successed' AND lower(o.order_status) = 'inprogress'
"""


def payment_reconciliation(m: Marketplace) -> DataFrame:
    """Orders whose payments contradict their status.

    'unpaid': completed, returned or in progress without a successful
    payment; 'paid_cancelled': cancelled with a successful payment and no
    refund.  Statuses compare ignoring case and surrounding spaces.
    """
    per_order = m.payments.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        count_if(loosely("payment_status", PAYMENT_SUCCEEDED)).alias("paid"),
        count_if(loosely("payment_status", PAYMENT_REFUNDED)).alias("refunded"),
    )
    joined = m.orders.select("order_id", "order_status").join(per_order, "order_id", "left").fillna(0, ["paid", "refunded"])
    settled = loosely("order_status", STATUS_COMPLETED) | loosely("order_status", STATUS_RETURNED) | loosely(
        "order_status", STATUS_IN_PROGRESS
    )
    issue = (
        F.when(settled & (F.col("paid") == 0), F.lit("unpaid"))
        .when(loosely("order_status", STATUS_CANCELLED) & (F.col("paid") > 0) & (F.col("refunded") == 0),
              F.lit("paid_cancelled"))
    )
    return joined.withColumn("issue", issue).filter(F.col("issue").isNotNull()).select(
        "order_id", "order_status", F.col("paid").cast("long").alias("paid"),
        F.col("refunded").cast("long").alias("refunded"), "issue",
    )


PAYMENT_RECONCILIATION_SQL = REPORT_VIEWS_SQL + """
, pp AS (
  SELECT order_id,
         count(CASE WHEN lower(trim(payment_status)) = 'payment successed' THEN 1 END) AS paid,
         count(CASE WHEN lower(trim(payment_status)) = 'refunded' THEN 1 END) AS refunded
  FROM payments WHERE order_id IS NOT NULL GROUP BY order_id),
j AS (
  SELECT o.order_id, o.order_status, coalesce(pp.paid, 0) AS paid, coalesce(pp.refunded, 0) AS refunded,
         lower(trim(o.order_status)) AS st
  FROM cur_orders o LEFT JOIN pp ON o.order_id = pp.order_id),
k AS (
  SELECT order_id, order_status, paid, refunded,
         CASE WHEN st IN ('completed', 'returned', 'inprogress') AND paid = 0 THEN 'unpaid'
              WHEN st = 'cancelled' AND paid > 0 AND refunded = 0 THEN 'paid_cancelled' END AS issue
  FROM j)
SELECT * FROM k WHERE issue IS NOT NULL
"""


def checkout_payment_retries(m: Marketplace) -> DataFrame:
    """Per customer and month, failed payment attempts on orders paid the same day or later, and these orders.

    An attempt is followed by a success exactly if it is not later than the
    order's last one, so one date per order replaces the join of its payments.
    """
    dated = m.payments.filter(F.col("payment_date").isNotNull())
    paid = dated.filter(loosely("payment_status", PAYMENT_SUCCEEDED)).groupBy("order_id").agg(F.max("payment_date").alias("_paid_on"))
    failed = dated.filter(loosely("payment_status", PAYMENT_FAILED)).select("order_id", "payment_date").join(paid, "order_id")
    buyers = m.orders.filter(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    month = F.trunc("payment_date", "month").alias("month")
    per_order = failed.filter("payment_date <= _paid_on").groupBy("order_id", month).agg(F.count(F.lit(1)).alias("_attempts"))
    return per_order.join(buyers, "order_id").groupBy("customer_id", "month").agg(
        F.sum("_attempts").alias("failed_attempts"), F.count(F.lit(1)).alias("orders"))


CHECKOUT_PAYMENT_RETRIES_SQL = REPORT_VIEWS_SQL + """
SELECT o.customer_id, CAST(date_trunc('month', f.payment_date) AS DATE) AS month, count(*) AS failed_attempts,
       count(DISTINCT f.order_id) AS orders
FROM payments f JOIN cur_orders o ON f.order_id = o.order_id
WHERE lower(trim(f.payment_status)) = 'payment failed' AND o.customer_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM payments s WHERE s.order_id = f.order_id AND lower(trim(s.payment_status)) = 'payment successed'
              AND s.payment_date >= f.payment_date)
GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
def orders_without_payment(m: Marketplace) -> DataFrame:
    """Current orders with no payment record at all."""
    paid_orders = m.payments.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    return m.orders.join(paid_orders, "order_id", "left_anti").select(
        "order_id", "order_date", "customer_id", "seller_id", "order_status"
    )


ORDERS_WITHOUT_PAYMENT_SQL = REPORT_VIEWS_SQL + """
SELECT order_id, order_date, customer_id, seller_id, order_status FROM cur_orders o
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.order_id)
"""


# ---------------------------------------------------------------------------
def _product_lines_with_status(m: Marketplace) -> DataFrame:
    """Lines of existing orders, with a returned flag (status exactly 'Returned')."""
    return m.ordered_lines.select("order_id", "product_id", exactly("order_status", STATUS_RETURNED).alias("_returned"))


def _product_return_counts(m: Marketplace) -> DataFrame:
    return (
        _product_lines_with_status(m)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("_lines"), count_if(F.col("_returned")).alias("total_returned"))
        .join(m.products.select("product_id", "product_name"), "product_id")
    )


def most_returned_products(m: Marketplace, n: int = 10) -> DataFrame:
    """The `n` products with the most lines in returned orders, with their return percentage."""
    return (
        _product_return_counts(m)
        .select("product_id", "product_name", F.col("_lines").alias("total_orders"), "total_returned",
                percent_rounded(F.col("total_returned"), F.col("_lines")).alias("percentage_returned"))
        .orderBy(F.col("total_returned").desc(), F.col("product_id").asc())
        .limit(n)
    )


_PRODUCT_RETURNS_SQL = REPORT_VIEWS_SQL + """
, pr AS (
  SELECT l.product_id, p.product_name, count(*) AS n,
         count(CASE WHEN o.order_status = 'Returned' THEN 1 END) AS r
  FROM cur_lines l JOIN cur_orders o ON l.order_id = o.order_id JOIN products p ON l.product_id = p.product_id
  GROUP BY l.product_id, p.product_name)
"""

MOST_RETURNED_PRODUCTS_SQL = _PRODUCT_RETURNS_SQL + f"""
SELECT product_id, product_name, n AS total_orders, r AS total_returned,
       {sql_percent('r', 'n')} AS percentage_returned
FROM pr ORDER BY r DESC, product_id LIMIT 10
"""


def product_return_rates(m: Marketplace) -> DataFrame:
    """Return rate of every product sold, as a share of its order lines (not units)."""
    return _product_return_counts(m).select(
        "product_id", "product_name", F.col("_lines").alias("total_unit_sold"), "total_returned",
        ratio_double(F.col("total_returned"), F.col("_lines"), 100.0).alias("return_percentage"),
    )


PRODUCT_RETURN_RATES_SQL = _PRODUCT_RETURNS_SQL + """
SELECT product_id, product_name, n AS total_unit_sold, r AS total_returned, 100.0 * r / n AS return_percentage FROM pr
"""


def category_return_rates(m: Marketplace) -> DataFrame:
    """Share of order lines returned, per product category (NULL category is a group)."""
    per_category = (
        _product_lines_with_status(m)
        .join(m.products.select("product_id", "category_id"), "product_id")
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("lines"), count_if(F.col("_returned")).alias("returned_lines"))
    )
    return per_category.join(m.categories, "category_id", "left").select(
        "category_id", "category_name", "lines", "returned_lines",
        ratio_double(F.col("returned_lines"), F.col("lines")).alias("return_rate"),
    )


CATEGORY_RETURN_RATES_SQL = REPORT_VIEWS_SQL + """
, pc AS (
  SELECT p.category_id, count(*) AS lines, count(CASE WHEN o.order_status = 'Returned' THEN 1 END) AS returned_lines
  FROM cur_lines l JOIN cur_orders o ON l.order_id = o.order_id JOIN products p ON l.product_id = p.product_id
  GROUP BY p.category_id)
SELECT pc.category_id, k.category_name, lines, returned_lines, returned_lines / CAST(lines AS DOUBLE) AS return_rate
FROM pc LEFT JOIN categories k ON pc.category_id = k.category_id
"""


# ---------------------------------------------------------------------------
def _shipped_lines(m: Marketplace) -> DataFrame:
    """Shipments of existing orders with their orders' line count and value (orders with lines only)."""
    per_order = m.ordered_lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"), F.sum("total_sale").alias("_value"))
    return m.shipments.select("order_id", "shipping_providers", "shipping_date", "return_date").join(per_order, "order_id")


def provider_revenue(m: Marketplace) -> DataFrame:
    """Order lines handled and revenue per shipping provider; an order shipped twice counts twice."""
    return _shipped_lines(m).groupBy("shipping_providers").agg(
        F.sum("_lines").cast("long").alias("orders_handled"), money(F.sum("_value")).alias("total_revenue")
    )


PROVIDER_REVENUE_SQL = REPORT_VIEWS_SQL + """
SELECT sp.shipping_providers, count(*) AS orders_handled, CAST(sum(l.total_sale) AS DECIMAL(38,2)) AS total_revenue
FROM shipments sp JOIN cur_orders o ON sp.order_id = o.order_id JOIN cur_lines l ON l.order_id = o.order_id
GROUP BY sp.shipping_providers
"""


def provider_return_days(m: Marketplace) -> DataFrame:
    """Per provider: lines handled, revenue and line-weighted mean days from shipping to return (0 if none)."""
    days = F.datediff("return_date", "shipping_date")
    return _shipped_lines(m).groupBy("shipping_providers").agg(
        F.sum("_lines").cast("long").alias("order_handled"),
        money(F.sum("_value")).alias("total_sale"),
        F.coalesce(
            ratio_double(F.sum(days * F.col("_lines")), F.sum(F.when(days.isNotNull(), F.col("_lines")))),
            F.lit(0.0),
        ).alias("average_days"),
    )


PROVIDER_RETURN_DAYS_SQL = REPORT_VIEWS_SQL + """
SELECT sp.shipping_providers, count(*) AS order_handled, CAST(sum(l.total_sale) AS DECIMAL(38,2)) AS total_sale,
       coalesce(avg(CAST(sp.return_date - sp.shipping_date AS DOUBLE)), 0.0) AS average_days
FROM shipments sp JOIN cur_orders o ON sp.order_id = o.order_id JOIN cur_lines l ON l.order_id = o.order_id
GROUP BY sp.shipping_providers
"""


def provider_delay_stats(m: Marketplace, more_than_days: int = 3) -> DataFrame:
    """Per provider: shipments with a date, mean days to ship, and the share shipped late."""
    days = F.datediff("shipping_date", "order_date")
    return (
        m.shipments.filter(F.col("shipping_date").isNotNull())
        .select("order_id", "shipping_providers", "shipping_date")
        .join(m.orders.select("order_id", "order_date"), "order_id")
        .groupBy("shipping_providers")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.avg(days.cast("double")).alias("avg_ship_days"),
            count_if(days > more_than_days).alias("late_shipments"),
        )
        .withColumn("late_share", ratio_double(F.col("late_shipments"), F.col("shipments")))
    )


PROVIDER_DELAY_STATS_SQL = REPORT_VIEWS_SQL + """
SELECT sp.shipping_providers, count(*) AS shipments, avg(CAST(sp.shipping_date - o.order_date AS DOUBLE)) AS avg_ship_days,
       count(CASE WHEN sp.shipping_date - o.order_date > 3 THEN 1 END) AS late_shipments,
       count(CASE WHEN sp.shipping_date - o.order_date > 3 THEN 1 END) / CAST(count(*) AS DOUBLE) AS late_share
FROM shipments sp JOIN cur_orders o ON sp.order_id = o.order_id
WHERE sp.shipping_date IS NOT NULL
GROUP BY sp.shipping_providers
"""


def paid_to_shipped_days(m: Marketplace) -> DataFrame:
    """Per provider: how long shipments of paid orders wait after payment.

    An order's payment date is its earliest dated payment whose status says
    the payment succeeded (case and surrounding spaces ignored).  Every
    shipment with a shipping date of a current, paid order counts: the mean
    and largest number of days from payment to shipping, and how many were
    shipped before the payment arrived.  Payments are reduced to one row per
    order before the join, so an order paid in many parts costs one row.
    """
    paid = (
        m.payments.filter(loosely("payment_status", PAYMENT_SUCCEEDED) & F.col("payment_date").isNotNull())
        .groupBy("order_id")
        .agg(F.min("payment_date").alias("_paid"))
    )
    days = F.datediff("shipping_date", "_paid")
    return (
        m.shipments.filter(F.col("shipping_date").isNotNull())
        .select("order_id", "shipping_providers", "shipping_date")
        .join(m.orders.select("order_id"), "order_id", "left_semi")
        .join(paid, "order_id")
        .groupBy("shipping_providers")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.avg(days.cast("double")).alias("avg_days_paid_to_shipped"),
            F.max(days).alias("max_days_paid_to_shipped"),
            count_if(days < 0).alias("shipped_before_payment"),
        )
    )


PAID_TO_SHIPPED_DAYS_SQL = REPORT_VIEWS_SQL + f"""
, paid AS (
  SELECT order_id, min(payment_date) AS paid
  FROM payments
  WHERE lower(trim(payment_status)) = '{PAYMENT_SUCCEEDED.lower()}' AND payment_date IS NOT NULL
  GROUP BY order_id)
SELECT sp.shipping_providers, count(*) AS shipments,
       avg(CAST(sp.shipping_date - p.paid AS DOUBLE)) AS avg_days_paid_to_shipped,
       max(CAST(sp.shipping_date - p.paid AS INTEGER)) AS max_days_paid_to_shipped,
       count(CASE WHEN sp.shipping_date < p.paid THEN 1 END) AS shipped_before_payment
FROM shipments sp JOIN paid p ON sp.order_id = p.order_id
WHERE sp.shipping_date IS NOT NULL AND sp.order_id IN (SELECT order_id FROM cur_orders)
GROUP BY sp.shipping_providers
"""
