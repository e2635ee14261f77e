"""Monthly account statements of sellers, to settle payouts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import loosely, money, to_date
from marketlens.operators.curation import REPORT_VIEWS_SQL
from marketlens.sources.tables import Marketplace


def settled_orders(m: Marketplace, as_of: dt.date) -> DataFrame:
    """(seller_id, value, sold, reversed) for every order that was paid before `as_of`.

    `reversed` is the day of its first return or refund, NULL if there is none.
    An order without valued lines is worth 0; one without a seller is left out.
    """
    payments = m.payments.filter(F.col("payment_date") < F.lit(as_of)).groupBy("order_id").agg(
        F.min(F.when(loosely("payment_status", "Payment Successed"), F.col("payment_date"))).alias("sold"),
        F.min(F.when(loosely("payment_status", "Refunded"), F.col("payment_date"))).alias("refunded"),
    )
    returns = m.shipments.filter(F.col("return_date") < F.lit(as_of)).groupBy("order_id").agg(F.min("return_date").alias("returned"))
    values = m.lines.groupBy("order_id").agg(money(F.sum("total_sale")).alias("value"))
    sold = m.orders.filter("seller_id IS NOT NULL").select("order_id", "seller_id").join(payments.filter("sold IS NOT NULL"), "order_id")
    return sold.join(values, "order_id", "left").join(returns, "order_id", "left").select(
        "seller_id", F.coalesce("value", money(F.lit(0))).alias("value"), "sold", F.least("refunded", "returned").alias("reversed")
    )


def seller_statements(m: Marketplace, as_of: dt.date | str | None = "2024-07-01") -> DataFrame:
    """Sales, reversals and running balance per seller and month, from its first entry to the last day before `as_of`.

    Months without entries are included.  An order counts as a sale in the month
    of its first successful payment, and is taken back once, in full, in the month
    of its first return or refund.
    """
    as_of = to_date(as_of)
    none = money(F.lit(0))
    entries = settled_orders(m, as_of).select("seller_id", F.inline(F.array(
        F.struct(F.trunc("sold", "month").alias("month"), F.col("value").alias("sales"), none.alias("reversals")),
        F.struct(F.trunc("reversed", "month").alias("month"), none.alias("sales"), F.col("value").alias("reversals")),
    ))).filter("month IS NOT NULL")
    booked = entries.groupBy("seller_id", "month").agg(money(F.sum("sales")).alias("sales"), money(F.sum("reversals")).alias("reversals"))

    # From here on there is one row per seller and month.
    last_month = (as_of - dt.timedelta(days=1)).replace(day=1)
    months = booked.groupBy("seller_id").agg(F.min("month").alias("first")).select(
        "seller_id", F.explode(F.sequence("first", F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = months.join(booked, ["seller_id", "month"], "left").fillna(0, ["sales", "reversals"])
    so_far = Window.partitionBy("seller_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = money(F.sum(F.col("sales") - F.col("reversals")).over(so_far))
    return filled.withColumn("closing_balance", closing).select(
        "seller_id", "month", money(F.col("closing_balance") - F.col("sales") + F.col("reversals")).alias("opening_balance"),
        money(F.col("sales")).alias("sales"), money(F.col("reversals")).alias("reversals"), "closing_balance",
    )


SELLER_STATEMENTS_SQL = REPORT_VIEWS_SQL + """,
sale AS (
  SELECT order_id, min(payment_date) AS day FROM payments
  WHERE lower(trim(payment_status)) = 'payment successed' AND payment_date < DATE '2024-07-01' GROUP BY order_id),
back AS (
  SELECT order_id, min(day) AS day
  FROM (SELECT order_id, return_date AS day FROM shipments
        UNION ALL SELECT order_id, payment_date FROM payments WHERE lower(trim(payment_status)) = 'refunded') AS r
  WHERE day < DATE '2024-07-01' GROUP BY order_id),
worth AS (SELECT order_id, sum(total_sale) AS value FROM cur_lines GROUP BY order_id),
sold AS (
  SELECT o.seller_id, coalesce(w.value, 0) AS value, s.day AS sold, b.day AS reversed
  FROM cur_orders o JOIN sale s USING (order_id) LEFT JOIN worth w USING (order_id) LEFT JOIN back b USING (order_id)
  WHERE o.seller_id IS NOT NULL),
entries AS (
  SELECT seller_id, date_trunc('month', sold) AS month, value AS sales, 0 AS reversals FROM sold
  UNION ALL SELECT seller_id, date_trunc('month', reversed), 0, value FROM sold WHERE reversed IS NOT NULL),
months AS (
  SELECT seller_id, CAST(unnest(generate_series(min(month), DATE '2024-06-01', INTERVAL 1 MONTH)) AS DATE) AS month
  FROM entries GROUP BY seller_id),
booked AS (
  SELECT m.seller_id, m.month, CAST(coalesce(sum(e.sales), 0) AS DECIMAL(38,2)) AS sales,
         CAST(coalesce(sum(e.reversals), 0) AS DECIMAL(38,2)) AS reversals
  FROM months m LEFT JOIN entries e ON e.seller_id = m.seller_id AND e.month = m.month GROUP BY m.seller_id, m.month),
closed AS (SELECT *, sum(sales - reversals) OVER (PARTITION BY seller_id ORDER BY month) AS closing FROM booked)
SELECT seller_id, month, CAST(closing - sales + reversals AS DECIMAL(38,2)), sales, reversals, CAST(closing AS DECIMAL(38,2)) FROM closed
"""
