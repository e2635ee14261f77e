"""Curation of raw marketplace tables.

Raw feeds re-deliver rows: order headers arrive in several versions and
shoppers are repeated.  These functions reduce each table to one row per key
and fill documented defaults, leaving every other value as stored.

Reduction uses `row_number() == 1` over a window partitioned by the key.
Catalyst turns that filter into a partial per-key limit before the shuffle
(WindowGroupLimit), so only candidate rows cross the network.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import line_value
from marketlens.sources.schemas import ADDRESS_PLACEHOLDER, PAYMENT_PENDING


def keep_first_per_key(df: DataFrame, key: str, order: list) -> DataFrame:
    """Keep one row per `key`: the first under `order` (a list of sort columns)."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def current_orders(order_headers: DataFrame) -> DataFrame:
    """Current state of each order: its version with the greatest updated_at.

    Copies sharing order_id and updated_at are resolved by order_date,
    customer_id, seller_id, order_status, NULLs last.  Idempotent.
    """
    order = [
        F.col("updated_at").desc_nulls_last(),
        F.col("order_date").asc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
        F.col("seller_id").asc_nulls_last(),
        F.col("order_status").asc_nulls_last(),
    ]
    cols = ["order_id", "order_date", "customer_id", "seller_id", "order_status", "updated_at"]
    return keep_first_per_key(order_headers.select(*cols), "order_id", order)


def order_history(order_headers: DataFrame) -> DataFrame:
    """Every state an order has been in, with the time from which it held and that at which the next one began.

    Versions follow each other by updated_at.  Those that share it are copies, of
    which `current_orders`' choice counts.  A version that changes nothing but
    updated_at continues its state; valid_to is NULL for the state that still holds.
    All three windows use one shuffle and one sort.
    """
    state = ["order_date", "customer_id", "seller_id", "order_status"]
    w = Window.partitionBy("order_id").orderBy(F.col("updated_at").asc_nulls_first(), *[F.col(c).asc_nulls_last() for c in state])

    def differs(columns: list[str]) -> F.Column:
        return reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.lag(c).over(w)) for c in columns])

    first = F.row_number().over(w) == 1
    versions = order_headers.select("order_id", *state, "updated_at").withColumn("_new", first | differs(["updated_at"])).filter("_new")
    changes = versions.withColumn("_new", first | differs(state)).filter("_new")
    return changes.select("order_id", F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(w).alias("valid_to"), *state)


def deduplicate_shoppers(shoppers: DataFrame) -> DataFrame:
    """One row per customer_id, the first by first_name, last_name, state, address (NULLs last)."""
    order = [F.col(c).asc_nulls_last() for c in ("first_name", "last_name", "state", "address")]
    cols = ["customer_id", "first_name", "last_name", "state", "address"]
    return keep_first_per_key(shoppers.select(*cols), "customer_id", order)


def fill_address(shoppers: DataFrame, default: str = ADDRESS_PLACEHOLDER) -> DataFrame:
    """A NULL address becomes the placeholder; everything else is kept."""
    return shoppers.withColumn("address", F.coalesce(F.col("address"), F.lit(default)))


def clean_shoppers(shoppers: DataFrame) -> DataFrame:
    """Remove repeated shoppers, then give a missing address the placeholder."""
    return fill_address(deduplicate_shoppers(shoppers))


def clean_payments(payments: DataFrame, default: str = PAYMENT_PENDING) -> DataFrame:
    """Label payments whose status is NULL; every other value is unchanged."""
    return payments.select(
        "payment_id",
        "order_id",
        "payment_date",
        F.coalesce(F.col("payment_status"), F.lit(default)).alias("payment_status"),
    )


def order_line_totals(order_lines: DataFrame) -> DataFrame:
    """Order lines with total_sale = quantity × price_per_unit, exact; no shuffle."""
    return order_lines.select(
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "price_per_unit",
        line_value().alias("total_sale"),
    )


# Reference SQL (DuckDB dialect) for the curated views, over the raw tables
# registered under their own names.  Report SQL builds on these.
CURRENT_ORDERS_SQL = """
SELECT order_id, order_date, customer_id, seller_id, order_status, updated_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC NULLS LAST, order_date ASC NULLS LAST, customer_id ASC NULLS LAST,
             seller_id ASC NULLS LAST, order_status ASC NULLS LAST) AS rn
  FROM order_headers) AS v
WHERE rn = 1
"""

ORDER_HISTORY_SQL = """
WITH versions AS (
  SELECT DISTINCT ON (order_id, updated_at) *
  FROM order_headers ORDER BY order_id, updated_at, order_date, customer_id NULLS LAST, seller_id NULLS LAST, order_status NULLS LAST),
numbered AS (
  SELECT *, struct_pack(d := order_date, c := customer_id, s := seller_id, o := order_status) AS state,
         row_number() OVER (PARTITION BY order_id ORDER BY updated_at) AS n
  FROM versions),
changes AS (
  SELECT a.* FROM numbered a LEFT JOIN numbered b ON a.order_id = b.order_id AND a.n = b.n + 1
  WHERE b.n IS NULL OR a.state IS DISTINCT FROM b.state)
SELECT order_id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS valid_to,
       order_date, customer_id, seller_id, order_status
FROM changes
"""

DEDUPLICATED_SHOPPERS_SQL = """
SELECT customer_id, first_name, last_name, state, address
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY first_name ASC NULLS LAST, last_name ASC NULLS LAST, state ASC NULLS LAST,
             address ASC NULLS LAST) AS rn
  FROM shoppers) AS v
WHERE rn = 1
"""

CLEAN_SHOPPERS_SQL = f"""
SELECT customer_id, first_name, last_name, state, coalesce(address, 'xxxx') AS address
FROM ({DEDUPLICATED_SHOPPERS_SQL}) AS s
"""

CLEAN_PAYMENTS_SQL = """
SELECT payment_id, order_id, payment_date, coalesce(payment_status, 'Pending') AS payment_status
FROM payments
"""

ORDER_LINE_TOTALS_SQL = """
SELECT order_item_id, order_id, product_id, quantity, price_per_unit,
       CAST(CAST(quantity AS DECIMAL(10,0)) * price_per_unit AS DECIMAL(18,2)) AS total_sale
FROM order_lines
"""

# Common table expressions for report SQL: cur_orders, cur_shoppers, cur_lines.
REPORT_VIEWS_SQL = f"""
WITH cur_orders AS ({CURRENT_ORDERS_SQL}),
cur_shoppers AS ({DEDUPLICATED_SHOPPERS_SQL}),
cur_lines AS ({ORDER_LINE_TOTALS_SQL})
"""
