"""Declared schemas of the marketplace tables.

Every table is read with the schema declared here, never inferred.  Besides
column types, each spec records the table's primary key, its foreign-key
links and the declared widths of its text columns, which the quality checks
use.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
LINE_MONEY = T.DecimalType(18, 2)
REPORT_MONEY = T.DecimalType(38, 2)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str
    widths: dict[str, int] = field(default_factory=dict)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


CATEGORIES = TableSpec(
    "categories",
    _struct(("category_id", T.LongType()), ("category_name", T.StringType())),
    "category_id",
    {"category_name": 20},
)

SHOPPERS = TableSpec(
    "shoppers",
    _struct(
        ("customer_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("state", T.StringType()),
        ("address", T.StringType()),
    ),
    "customer_id",
    {"first_name": 30, "last_name": 20, "state": 20, "address": 5},
)

MERCHANTS = TableSpec(
    "merchants",
    _struct(
        ("seller_id", T.LongType()),
        ("seller_name", T.StringType()),
        ("origin", T.StringType()),
    ),
    "seller_id",
    {"seller_name": 25, "origin": 20},
)

PRODUCTS = TableSpec(
    "products",
    _struct(
        ("product_id", T.LongType()),
        ("product_name", T.StringType()),
        ("price", MONEY),
        ("cogs", MONEY),
        ("category_id", T.LongType()),
    ),
    "product_id",
    {"product_name": 50},
)

ORDER_HEADERS = TableSpec(
    "order_headers",
    _struct(
        ("order_id", T.LongType()),
        ("order_date", T.DateType()),
        ("customer_id", T.LongType()),
        ("seller_id", T.LongType()),
        ("order_status", T.StringType()),
        ("updated_at", T.TimestampNTZType()),
    ),
    "order_id",
    {"order_status": 15},
)

ORDER_LINES = TableSpec(
    "order_lines",
    _struct(
        ("order_item_id", T.LongType()),
        ("order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("quantity", T.IntegerType()),
        ("price_per_unit", MONEY),
    ),
    "order_item_id",
)

PAYMENTS = TableSpec(
    "payments",
    _struct(
        ("payment_id", T.LongType()),
        ("order_id", T.LongType()),
        ("payment_date", T.DateType()),
        ("payment_status", T.StringType()),
    ),
    "payment_id",
    {"payment_status": 25},
)

SHIPMENTS = TableSpec(
    "shipments",
    _struct(
        ("shipping_id", T.LongType()),
        ("order_id", T.LongType()),
        ("shipping_date", T.DateType()),
        ("return_date", T.DateType()),
        ("shipping_providers", T.StringType()),
        ("delivery_status", T.StringType()),
    ),
    "shipping_id",
    {"shipping_providers": 15, "delivery_status": 15},
)

STOCK_LEVELS = TableSpec(
    "stock_levels",
    _struct(
        ("inventory_id", T.LongType()),
        ("product_id", T.LongType()),
        ("stock", T.IntegerType()),
        ("warehouse_id", T.IntegerType()),
        ("last_stock_date", T.DateType()),
    ),
    "inventory_id",
)

ORDER_REQUESTS = TableSpec(
    "order_requests",
    _struct(
        ("seq", T.LongType()),
        ("order_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("seller_id", T.LongType()),
        ("order_item_id", T.LongType()),
        ("product_id", T.LongType()),
        ("quantity", T.IntegerType()),
        ("requested_at", T.TimestampNTZType()),
    ),
    "seq",
)

# The nine tables of the marketplace model, parents before children.
MODEL_TABLES: tuple[TableSpec, ...] = (
    CATEGORIES,
    SHOPPERS,
    MERCHANTS,
    PRODUCTS,
    ORDER_HEADERS,
    ORDER_LINES,
    PAYMENTS,
    SHIPMENTS,
    STOCK_LEVELS,
)

SPECS: dict[str, TableSpec] = {s.name: s for s in MODEL_TABLES + (ORDER_REQUESTS,)}

# The eight one-to-many links of the model: (child table, child column, parent table).
# Each child column refers to the parent's key.
LINKS: tuple[tuple[str, str, str], ...] = (
    ("products", "category_id", "categories"),
    ("order_headers", "customer_id", "shoppers"),
    ("order_headers", "seller_id", "merchants"),
    ("order_lines", "order_id", "order_headers"),
    ("order_lines", "product_id", "products"),
    ("payments", "order_id", "order_headers"),
    ("shipments", "order_id", "order_headers"),
    ("stock_levels", "product_id", "products"),
)

# Status literals used by the reports, spelled as the source systems write them.
STATUS_COMPLETED = "Completed"
STATUS_CANCELLED = "Cancelled"
STATUS_RETURNED = "Returned"
STATUS_IN_PROGRESS = "Inprogress"
PAYMENT_SUCCEEDED = "Payment Successed"
PAYMENT_FAILED = "Payment Failed"
PAYMENT_REFUNDED = "Refunded"
PAYMENT_PENDING = "Pending"
ADDRESS_PLACEHOLDER = "xxxx"
