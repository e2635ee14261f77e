"""Customer reports: spend, lifetime value, returns, cohorts and RFM scores.

Order lines are first reduced to one row per order (lines, returned lines,
value), then to one row per customer, before shoppers' names are attached.
That keeps the big shuffles on order_id and customer_id narrow and makes a
hot guest account cost one row per map task instead of one per line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.expressions import attach_totals, full_name, money, ratio_double, round_money, to_date
from marketlens.functions.ranking import global_rank
from marketlens.operators.curation import REPORT_VIEWS_SQL
from marketlens.sources.schemas import STATUS_RETURNED
from marketlens.sources.tables import Marketplace


def _per_customer(m: Marketplace) -> DataFrame:
    """Per orders.customer_id: lines, valued lines, value and lines of returned orders."""
    returned = F.coalesce(F.col("order_status") == F.lit(STATUS_RETURNED), F.lit(False))
    return m.ordered_lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count("total_sale").alias("_valued"),
        F.sum("total_sale").alias("_value"),
        F.count_if(returned).alias("_returned"),
    )


def _mean_rounded(total: F.Column, count: F.Column) -> F.Column:
    """Exact mean of money values, rounded half away from zero to cents."""
    quotient = F.try_divide(total.cast(T.DecimalType(20, 2)), count.cast(T.DecimalType(20, 0)))
    return round_money(quotient)


def _named(df: DataFrame, m: Marketplace, how: str = "inner") -> DataFrame:
    shoppers = m.shoppers.select(
        F.col("customer_id").alias("_sid"), "first_name", "last_name", "state", "address"
    ).withColumn("full_name", full_name())
    return df.join(shoppers, df["customer_id"] == shoppers["_sid"], how)


# ---------------------------------------------------------------------------
def customer_average_spend(m: Marketplace, more_than: int = 5) -> DataFrame:
    """Mean order-line value per customer with more than `more_than` lines.

    Orders whose customer is NULL or unknown form one group with a NULL id and name.
    """
    per = _named(_per_customer(m), m, "left")
    grouped = per.groupBy(F.col("_sid").alias("customer_id"), "full_name").agg(
        F.sum("_lines").cast("long").alias("no_of_orders"),
        F.sum("_valued").alias("_valued"),
        F.sum("_value").alias("_value"),
    )
    return grouped.filter(F.col("no_of_orders") > more_than).select(
        "customer_id", "full_name", "no_of_orders", _mean_rounded(F.col("_value"), F.col("_valued")).alias("average_spending")
    )


_FULL_NAME_SQL = "(coalesce(s.first_name, '') || ' ' || coalesce(s.last_name, ''))"

CUSTOMER_AVERAGE_SPEND_SQL = REPORT_VIEWS_SQL + f"""
, j AS (
  SELECT s.customer_id, CASE WHEN s.customer_id IS NOT NULL THEN {_FULL_NAME_SQL} END AS full_name, l.total_sale
  FROM cur_orders o JOIN cur_lines l ON o.order_id = l.order_id
       LEFT JOIN cur_shoppers s ON o.customer_id = s.customer_id)
SELECT customer_id, full_name, count(*) AS no_of_orders,
       CASE WHEN count(total_sale) > 0 THEN CAST(CAST(
         sign(CAST(sum(total_sale) * 100 AS HUGEINT))
         * ((2 * abs(CAST(sum(total_sale) * 100 AS HUGEINT)) + count(total_sale)) // (2 * count(total_sale)))
         AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS average_spending
FROM j GROUP BY customer_id, full_name HAVING count(*) > 5
"""


def customer_order_value(m: Marketplace, more_than: int = 5) -> DataFrame:
    """Revenue per order line for customers with more than `more_than` lines; NULL-valued lines stay in the denominator."""
    per = _named(_per_customer(m), m, "inner")
    return per.filter(F.col("_lines") > more_than).select(
        "customer_id",
        "full_name",
        ratio_double(F.col("_value"), F.col("_lines")).alias("aov"),
        F.col("_lines").alias("total_orders"),
    )


CUSTOMER_ORDER_VALUE_SQL = REPORT_VIEWS_SQL + f"""
SELECT s.customer_id, {_FULL_NAME_SQL} AS full_name,
       CAST(sum(l.total_sale) AS DOUBLE) / count(*) AS aov, count(*) AS total_orders
FROM cur_shoppers s JOIN cur_orders o ON s.customer_id = o.customer_id JOIN cur_lines l ON l.order_id = o.order_id
GROUP BY s.customer_id, full_name HAVING count(*) > 5
"""


def customers_without_orders(m: Marketplace) -> DataFrame:
    """Shoppers whose customer_id appears in no order header (any version)."""
    # De-duplicated first: map-side aggregation collapses a hot guest account before the shuffle.
    ordering = m.raw("order_headers").select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return m.shoppers.join(ordering, "customer_id", "left_anti")


CUSTOMERS_WITHOUT_ORDERS_SQL = REPORT_VIEWS_SQL + """
SELECT * FROM cur_shoppers s
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.customer_id = s.customer_id)
"""


def customers_not_in_orders(m: Marketplace) -> DataFrame:
    """Shoppers not in the set of ordering customers, with NOT IN semantics.

    A single NULL customer_id among the order headers empties the result.
    Written as an anti join gated by a one-row flag rather than a broadcast
    of every ordering customer.
    """
    headers = m.raw("order_headers")
    any_null = headers.agg(F.max(F.col("customer_id").isNull().cast("int")).alias("_has_null"))
    kept = attach_totals(customers_without_orders(m), any_null)
    return kept.filter(F.coalesce(F.col("_has_null"), F.lit(0)) == 0).drop("_has_null")


CUSTOMERS_NOT_IN_ORDERS_SQL = REPORT_VIEWS_SQL + """
SELECT * FROM cur_shoppers WHERE customer_id NOT IN (SELECT customer_id FROM order_headers)
"""


def customer_lifetime_value(m: Marketplace) -> DataFrame:
    """Total revenue per customer, densely ranked across all customers (NULL sum first)."""
    per = _named(_per_customer(m), m, "inner").select("customer_id", "full_name", "_value")
    ranked = global_rank(per, "_value", out="rank", dense=True, descending=True, nulls_first=True)
    return ranked.select("customer_id", "full_name", round_money(F.col("_value")).alias("total_sale"), "rank")


CUSTOMER_LIFETIME_VALUE_SQL = REPORT_VIEWS_SQL + f"""
, per AS (
  SELECT s.customer_id, {_FULL_NAME_SQL} AS full_name, sum(l.total_sale) AS v
  FROM cur_shoppers s JOIN cur_orders o ON s.customer_id = o.customer_id JOIN cur_lines l ON l.order_id = o.order_id
  GROUP BY s.customer_id, full_name)
SELECT customer_id, full_name, CAST(round(v, 2) AS DECIMAL(38,2)) AS total_sale,
       dense_rank() OVER (ORDER BY v DESC NULLS FIRST) AS rank
FROM per
"""


def customer_return_segments(
    m: Marketplace, more_than: int = 5, label: str = "Frequently Returning", other: str = "New"
) -> DataFrame:
    """Per customer name (namesakes merge): lines, lines of returned orders and a segment label."""
    per = _named(_per_customer(m), m, "inner")
    return (
        per.groupBy("full_name")
        .agg(F.sum("_lines").cast("long").alias("total_orders"), F.sum("_returned").cast("long").alias("total_returns"))
        .withColumn("cx_category", F.when(F.col("total_returns") > more_than, label).otherwise(other))
    )


CUSTOMER_RETURN_SEGMENTS_SQL = REPORT_VIEWS_SQL + f"""
SELECT {_FULL_NAME_SQL} AS full_name, count(*) AS total_orders,
       count(CASE WHEN o.order_status = 'Returned' THEN 1 END) AS total_returns,
       CASE WHEN count(CASE WHEN o.order_status = 'Returned' THEN 1 END) > 5 THEN 'Frequently Returning' ELSE 'New' END
         AS cx_category
FROM cur_shoppers s JOIN cur_orders o ON s.customer_id = o.customer_id JOIN cur_lines l ON l.order_id = o.order_id
GROUP BY 1
"""


def top_customers_by_state(m: Marketplace, n: int = 5) -> DataFrame:
    """In each state, customer names with the most order lines, dense rank up to `n` (ties kept)."""
    per = _named(_per_customer(m), m, "inner")
    per_name = per.groupBy("state", "full_name").agg(
        F.sum("_lines").cast("long").alias("total_orders"), money(F.sum("_value")).alias("total_sale")
    )
    w = Window.partitionBy("state").orderBy(F.col("total_orders").desc())
    return (
        per_name.withColumn("rank", F.dense_rank().over(w).cast("long"))
        .filter(F.col("rank") <= n)
        .select("state", "full_name", "total_orders", "total_sale", "rank")
    )


TOP_CUSTOMERS_BY_STATE_SQL = REPORT_VIEWS_SQL + f"""
, per AS (
  SELECT s.state, {_FULL_NAME_SQL} AS full_name, count(*) AS total_orders,
         CAST(sum(l.total_sale) AS DECIMAL(38,2)) AS total_sale
  FROM cur_orders o JOIN cur_lines l ON l.order_id = o.order_id JOIN cur_shoppers s ON s.customer_id = o.customer_id
  GROUP BY 1, 2),
r AS (SELECT *, dense_rank() OVER (PARTITION BY state ORDER BY total_orders DESC) AS rank FROM per)
SELECT * FROM r WHERE rank <= 5
"""


# ---------------------------------------------------------------------------
def _customer_months(m: Marketplace) -> DataFrame:
    """One row per (customer, order month) with the customer's first order month."""
    months = (
        m.orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("_orders"))
    )
    w = Window.partitionBy("customer_id")
    return months.withColumn("cohort_month", F.min("month").over(w))


def customer_retention_cohorts(m: Marketplace) -> DataFrame:
    """Share of each monthly first-order cohort that orders again in each later month."""
    cm = _customer_months(m).withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int")
    )
    sizes = cm.filter(F.col("months_since") == 0).groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = cm.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        ratio_double(F.col("active_customers"), F.col("cohort_size")).alias("retention"),
    )


CUSTOMER_RETENTION_COHORTS_SQL = REPORT_VIEWS_SQL + """
, cm AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
         FROM cur_orders WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM cm),
d AS (SELECT cohort_month,
             CAST((year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS INTEGER) AS months_since,
             customer_id FROM c),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM d WHERE months_since = 0 GROUP BY 1)
SELECT d.cohort_month, d.months_since, sizes.cohort_size, count(*) AS active_customers,
       count(*) / CAST(sizes.cohort_size AS DOUBLE) AS retention
FROM d JOIN sizes USING (cohort_month)
GROUP BY d.cohort_month, d.months_since, sizes.cohort_size
"""


def new_customers_per_month(m: Marketplace) -> DataFrame:
    """Per month: distinct ordering customers, those ordering for the first time, and returning ones."""
    cm = _customer_months(m)
    return (
        cm.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.sum(F.when(F.col("month") == F.col("cohort_month"), 1).otherwise(0)).cast("long").alias("new_customers"),
        )
        .withColumn("returning_customers", F.col("active_customers") - F.col("new_customers"))
    )


NEW_CUSTOMERS_PER_MONTH_SQL = REPORT_VIEWS_SQL + """
, cm AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
         FROM cur_orders WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS first_month FROM cm)
SELECT month, count(*) AS active_customers, count(CASE WHEN month = first_month THEN 1 END) AS new_customers,
       count(*) - count(CASE WHEN month = first_month THEN 1 END) AS returning_customers
FROM c GROUP BY month
"""


def rfm_segments(m: Marketplace, as_of: dt.date | str | None = "2024-07-01") -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 for every ordering customer.

    A score is min(5, 1 + floor(5 b / N)) where b counts customers strictly
    worse on that measure; b comes from a distributed rank, not a sort of all
    customers in one task.
    """
    as_of = to_date(as_of)
    values = m.lines.groupBy("order_id").agg(F.sum("total_sale").alias("_value"))
    orders = m.orders.filter(F.col("customer_id").isNotNull()).select("order_id", "customer_id", "order_date")
    per = (
        orders.join(values, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count(F.lit(1)).alias("frequency"),
            money(F.coalesce(F.sum("_value"), F.lit(0))).alias("monetary"),
        )
    )
    per = global_rank(per, "recency_days", out="_br", descending=True)
    per = global_rank(per, "frequency", out="_bf", descending=False)
    per = global_rank(per, "monetary", out="_bm", descending=False)
    total = per.agg(F.count(F.lit(1)).alias("_n"))

    def score(col: str) -> F.Column:
        worse = F.col(col) - 1
        return F.least(F.lit(5), F.lit(1) + F.floor(worse * 5 / F.col("_n"))).cast("int")

    return attach_totals(per, total).select(
        "customer_id", "recency_days", "frequency", "monetary",
        score("_br").alias("r_score"), score("_bf").alias("f_score"), score("_bm").alias("m_score"),
    )


RFM_SEGMENTS_SQL = REPORT_VIEWS_SQL + """
, v AS (SELECT order_id, sum(total_sale) AS val FROM cur_lines GROUP BY order_id),
per AS (
  SELECT o.customer_id, CAST(DATE '2024-07-01' - max(o.order_date) AS INTEGER) AS recency_days,
         count(*) AS frequency, CAST(coalesce(sum(v.val), 0) AS DECIMAL(38,2)) AS monetary
  FROM cur_orders o LEFT JOIN v ON o.order_id = v.order_id
  WHERE o.customer_id IS NOT NULL GROUP BY o.customer_id),
r AS (SELECT *, rank() OVER (ORDER BY recency_days DESC) - 1 AS br, rank() OVER (ORDER BY frequency) - 1 AS bf,
             rank() OVER (ORDER BY monetary) - 1 AS bm, count(*) OVER () AS n FROM per)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(least(5, 1 + (5 * br) // n) AS INTEGER) AS r_score,
       CAST(least(5, 1 + (5 * bf) // n) AS INTEGER) AS f_score,
       CAST(least(5, 1 + (5 * bm) // n) AS INTEGER) AS m_score
FROM r
"""


def repeat_purchase_interval(m: Marketplace) -> DataFrame:
    """How often each customer comes back: orders, first and last order day, mean days between orders.

    The mean gap between consecutive orders telescopes to
    (last − first) ÷ (orders − 1), so it is one aggregation per customer
    with no per-customer sort; NULL for a single order.
    """
    per = m.orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return per.withColumn(
        "avg_days_between_orders",
        F.when(
            F.col("orders") > 1,
            F.datediff("last_order_date", "first_order_date").cast("double") / (F.col("orders") - 1).cast("double"),
        ),
    )


REPEAT_PURCHASE_INTERVAL_SQL = REPORT_VIEWS_SQL + """
SELECT customer_id, count(*) AS orders, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CASE WHEN count(*) > 1 THEN CAST(max(order_date) - min(order_date) AS DOUBLE) / (count(*) - 1) END
         AS avg_days_between_orders
FROM cur_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
