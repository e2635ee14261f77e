"""Reading the marketplace tables.

`read_table` reads one Parquet table with its declared schema, so a drifted
file fails loudly instead of being silently re-typed.  `Marketplace` bundles
the tables of one folder and hands out the curated views the reports build
on (current orders, de-duplicated shoppers, order lines with their value).
Everything is lazy: nothing is read until a report is executed.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.schemas import SPECS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` from folder `root` with its declared schema."""
    spec = SPECS[name]
    return spark.read.schema(spec.schema).parquet(table_path(root, name))


class Marketplace:
    """The nine model tables (plus order requests) of one folder.

    Tables may also be supplied directly as DataFrames, which is how tests
    and the streaming jobs build a bundle from in-memory rows.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.root = root
        self._frames = dict(frames)

    def raw(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name} was not supplied")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def use_curated(
        self, orders: DataFrame | None = None, lines: DataFrame | None = None, ordered_lines: DataFrame | None = None
    ) -> "Marketplace":
        """Reuse already published current orders, valued lines and their join instead of deriving them again."""
        if orders is not None:
            self.__dict__["orders"] = orders
        if lines is not None:
            self.__dict__["lines"] = lines
        if ordered_lines is not None:
            self.__dict__["ordered_lines"] = ordered_lines
        return self

    # Raw tables -----------------------------------------------------------
    @property
    def categories(self) -> DataFrame:
        return self.raw("categories")

    @property
    def merchants(self) -> DataFrame:
        return self.raw("merchants")

    @property
    def products(self) -> DataFrame:
        return self.raw("products")

    @property
    def payments(self) -> DataFrame:
        return self.raw("payments")

    @property
    def shipments(self) -> DataFrame:
        return self.raw("shipments")

    @property
    def stock_levels(self) -> DataFrame:
        return self.raw("stock_levels")

    @property
    def order_requests(self) -> DataFrame:
        return self.raw("order_requests")

    # Curated views ----------------------------------------------------------
    @cached_property
    def orders(self) -> DataFrame:
        """Current state of each order (latest version per order_id)."""
        from marketlens.operators.curation import current_orders

        return current_orders(self.raw("order_headers"))

    @cached_property
    def shoppers(self) -> DataFrame:
        """One row per customer, address not filled."""
        from marketlens.operators.curation import deduplicate_shoppers

        return deduplicate_shoppers(self.raw("shoppers"))

    @cached_property
    def lines(self) -> DataFrame:
        """Order lines with their value, `total_sale`."""
        from marketlens.operators.curation import order_line_totals

        return order_line_totals(self.raw("order_lines"))

    @cached_property
    def ordered_lines(self) -> DataFrame:
        """Order lines with their value and the columns of their current order; lines without an order are left out."""
        return self.lines.join(self.orders, "order_id")


# Column defaults applied when rows are appended without them.
COLUMN_DEFAULTS: dict[tuple[str, str], str] = {("shoppers", "address"): "xxxx"}


def create_tables(spark: SparkSession, root: str, names: list[str] | None = None, replace: bool = False) -> None:
    """Create empty tables under `root` with their declared columns.

    With `replace`, an existing table loses all its rows.  Without it, an existing
    table is an error and keeps them.
    """
    from marketlens.sources.schemas import MODEL_TABLES

    for spec in MODEL_TABLES:
        if names is None or spec.name in names:
            spark.createDataFrame([], spec.schema).write.mode("overwrite" if replace else "errorifexists").parquet(table_path(root, spec.name))


def append_rows(table: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """`table` followed by `rows`, matched by column name.

    Columns `rows` lacks take their declared default, or NULL; the result has
    the table's declared schema.
    """
    from pyspark.sql import functions as F

    spec = SPECS[name]
    filled = rows
    for f in spec.schema.fields:
        if f.name not in rows.columns:
            default = COLUMN_DEFAULTS.get((name, f.name))
            filled = filled.withColumn(f.name, F.lit(default).cast(f.dataType))
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
    return table.select(*cols).unionByName(filled.select(*cols))
