"""The ways orders take through payment, shipping and return."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.curation import REPORT_VIEWS_SQL
from marketlens.sources.schemas import PAYMENT_PENDING
from marketlens.sources.tables import Marketplace


def _events(rows: DataFrame, date: str, place: int, key: str, name: Column) -> DataFrame:
    """(order_id, event, placed) for all rows with a date; `place` orders kinds of events within a day."""
    event = F.struct(F.col(date).alias("date"), F.lit(place).alias("place"), F.col(key).alias("key"), name.alias("name"))
    return rows.filter(F.col(date).isNotNull()).select("order_id", event.alias("event"), F.lit(place == 0).alias("placed"))


def order_journeys(m: Marketplace) -> DataFrame:
    """Per path of events, how many orders took it and the mean days from first to last event.

    Events are in order of date.  On one day, ordering comes first, then payments
    by id, shipping and returns.  A payment goes by its status, pending if it has
    none.  Events of unknown orders are left out.
    """
    status = F.lower(F.trim(F.coalesce("payment_status", F.lit(PAYMENT_PENDING))))
    events = reduce(DataFrame.unionByName, [
        _events(m.orders, "order_date", 0, "order_id", F.lit("ordered")),
        _events(m.payments, "payment_date", 1, "payment_id", status),
        _events(m.shipments, "shipping_date", 2, "shipping_id", F.lit("shipped")),
        _events(m.shipments, "return_date", 3, "shipping_id", F.lit("returned")),
    ])
    orders = events.groupBy("order_id").agg(F.sort_array(F.collect_list("event")).alias("events"), F.max("placed").alias("placed")).filter("placed")
    paths = orders.select(
        F.array_join("events.name", " > ").alias("path"),
        F.datediff(F.element_at("events.date", -1), F.element_at("events.date", 1)).alias("days"),
    )
    return paths.groupBy("path").agg(F.count(F.lit(1)).alias("orders"), F.avg("days").alias("mean_days"))


ORDER_JOURNEYS_SQL = REPORT_VIEWS_SQL + """,
events AS (
  SELECT order_id, order_date AS day, 0 AS place, order_id AS key, 'ordered' AS name FROM cur_orders
  UNION ALL SELECT order_id, payment_date, 1, payment_id, lower(trim(coalesce(payment_status, 'pending'))) FROM payments
  UNION ALL SELECT order_id, shipping_date, 2, shipping_id, 'shipped' FROM shipments
  UNION ALL SELECT order_id, return_date, 3, shipping_id, 'returned' FROM shipments),
paths AS (
  SELECT order_id, string_agg(name, ' > ' ORDER BY day, place, key, name) AS path, max(day) - min(day) AS days
  FROM events WHERE day IS NOT NULL AND order_id IN (SELECT order_id FROM cur_orders) GROUP BY order_id)
SELECT path, count(*), avg(days) FROM paths GROUP BY path
"""
