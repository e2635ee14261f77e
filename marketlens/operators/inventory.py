"""Stock reports: low-stock alerts, warehouse summary and days of cover."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import count_if, to_date
from marketlens.sources.tables import Marketplace

LOW_STOCK_BELOW = 10

_PRODUCT_COLUMNS = ["product_id", "product_name", "price", "cogs", "category_id"]


def _low_rows(m: Marketplace, below: int) -> DataFrame:
    return m.stock_levels.filter(F.col("stock") < below)


def low_stock_alerts(m: Marketplace, below: int = LOW_STOCK_BELOW) -> DataFrame:
    """One row per stock row under `below`, with its product's columns; unknown products are left out."""
    return _low_rows(m, below).join(m.products, "product_id").select(
        *_PRODUCT_COLUMNS, "inventory_id", "stock", "warehouse_id", "last_stock_date"
    )


LOW_STOCK_ALERTS_SQL = """
SELECT p.product_id, p.product_name, p.price, p.cogs, p.category_id, s.inventory_id, s.stock, s.warehouse_id,
       s.last_stock_date
FROM stock_levels s JOIN products p ON s.product_id = p.product_id WHERE s.stock < 10
"""


def low_stock_products(m: Marketplace, below: int = LOW_STOCK_BELOW) -> DataFrame:
    """Each product once if any of its stock rows is under `below`."""
    return m.products.select(*_PRODUCT_COLUMNS).join(_low_rows(m, below).select("product_id"), "product_id", "left_semi")


LOW_STOCK_PRODUCTS_SQL = """
SELECT * FROM products WHERE product_id IN (SELECT product_id FROM stock_levels WHERE stock < 10)
"""


def warehouse_stock_summary(m: Marketplace, below: int = LOW_STOCK_BELOW) -> DataFrame:
    """Per warehouse: distinct products, units, low rows, rows of unknown stock and the last stock date."""
    return m.stock_levels.groupBy("warehouse_id").agg(
        F.countDistinct("product_id").alias("products"),
        F.coalesce(F.sum("stock"), F.lit(0)).cast("long").alias("units"),
        count_if(F.col("stock") < below).alias("low_rows"),
        count_if(F.col("stock").isNull()).alias("null_rows"),
        F.max("last_stock_date").alias("last_stock_date"),
    )


WAREHOUSE_STOCK_SUMMARY_SQL = """
SELECT warehouse_id, count(DISTINCT product_id) AS products, CAST(coalesce(sum(stock), 0) AS BIGINT) AS units,
       count(CASE WHEN stock < 10 THEN 1 END) AS low_rows, count(CASE WHEN stock IS NULL THEN 1 END) AS null_rows,
       max(last_stock_date) AS last_stock_date
FROM stock_levels GROUP BY warehouse_id
"""


def stock_cover_days(m: Marketplace, as_of: dt.date | str | None = "2024-07-01", window_days: int = 90) -> DataFrame:
    """Days the best-stocked warehouse of each product lasts at its sales rate over the last `window_days` days."""
    as_of = to_date(as_of)
    start = as_of - dt.timedelta(days=window_days)
    recent = m.orders.filter((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(as_of))).select("order_id")
    units = (
        m.lines.select("order_id", "product_id", "quantity")
        .join(recent, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("_units"))
    )
    stocked = m.stock_levels.filter(F.col("stock").isNotNull()).groupBy("product_id").agg(F.max("stock").alias("max_stock"))
    units_col = F.coalesce(F.col("_units"), F.lit(0)).cast("long")
    return stocked.join(units, "product_id", "left").select(
        "product_id",
        "max_stock",
        units_col.alias("units_90d"),
        F.when(units_col > 0, F.col("max_stock").cast("double") / (units_col.cast("double") / F.lit(float(window_days))))
        .alias("days_of_cover"),
    )


STOCK_COVER_DAYS_SQL = """
WITH cur_orders AS (
  SELECT order_id, order_date FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM order_headers) v
  WHERE rn = 1),
u AS (
  SELECT l.product_id, sum(l.quantity) AS units FROM order_lines l JOIN cur_orders o ON l.order_id = o.order_id
  WHERE o.order_date >= DATE '2024-04-02' AND o.order_date < DATE '2024-07-01' GROUP BY l.product_id),
s AS (SELECT product_id, max(stock) AS max_stock FROM stock_levels WHERE stock IS NOT NULL GROUP BY product_id)
SELECT s.product_id, s.max_stock, CAST(coalesce(u.units, 0) AS BIGINT) AS units_90d,
       CASE WHEN coalesce(u.units, 0) > 0 THEN s.max_stock / (coalesce(u.units, 0) / 90.0) END AS days_of_cover
FROM s LEFT JOIN u ON s.product_id = u.product_id
"""
