"""Removing the identity of customers who have long been gone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def inactive_customers(order_headers: DataFrame, order_requests: DataFrame, before: dt.date) -> DataFrame:
    """Ids of customers whose orders, in all versions, are from before that day, and who have no open request.

    Customers who never ordered are not among them: nothing tells how long they
    have been there.
    """
    last = order_headers.filter("customer_id IS NOT NULL").groupBy("customer_id").agg(F.max("order_date").alias("last"))
    return last.filter(F.col("last") < F.lit(before)).select("customer_id").join(order_requests.select("customer_id"), "customer_id", "left_anti")


def blank_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """All rows of `orders`, with customer_id NULL where it is in `customers` (one row per id)."""
    marked = orders.join(customers.withColumn("_gone", F.lit(True)), "customer_id", "left")
    return marked.withColumn("customer_id", F.when(F.col("_gone").isNull(), F.col("customer_id"))).select(*orders.columns)


ORDERS_WITHOUT_INACTIVE_CUSTOMERS_SQL = """
WITH gone AS (
  SELECT customer_id FROM order_headers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING max(order_date) < DATE '2022-07-01'
  EXCEPT SELECT customer_id FROM order_requests)
SELECT order_id, order_date, CASE WHEN customer_id IN (SELECT customer_id FROM gone) THEN NULL ELSE customer_id END, seller_id, order_status, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM order_headers) AS v WHERE rn = 1
"""
