"""Batch pipelines: load and curate the tables, refresh every report, place orders.

Outputs go under a folder the caller names (on a cluster, a folder of the
shared storage named by `spark.checkpoint.dir`).  Every write replaces its
target, so a rerun over the same input yields identical tables; no step
overwrites a path that the same plan reads.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.expressions import to_date
from marketlens.functions.partitions import shuffles_for
from marketlens.operators import (
    allocation,
    constraints,
    curation,
    customers,
    erasure,
    fulfilment,
    inventory,
    mart,
    quality,
    recommendations,
    sales,
    sellers,
    ship_promises,
)
from marketlens.session import write_once
from marketlens.sources.csv_feeds import read_feed, write_feed
from marketlens.sources.schemas import MODEL_TABLES, SPECS
from marketlens.sources.storage import publish, read_published
from marketlens.sources.tables import Marketplace, create_tables, read_table, table_path

CURATIONS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "shoppers": curation.clean_shoppers,
    "order_headers": curation.current_orders,
    "payments": curation.clean_payments,
    "order_lines": curation.order_line_totals,
}

CHECKS: dict[str, Callable[[Marketplace], DataFrame]] = {
    "primary_key_violations": quality.primary_key_violations,
    "foreign_key_violations": quality.foreign_key_violations,
    "length_violations": quality.length_violations,
}

# The reports a nightly refresh publishes, each with its default parameters.
REPORTS: dict[str, Callable[[Marketplace], DataFrame]] = {
    "returned_shipments": fulfilment.returned_shipments,
    "top_products": sales.top_products,
    "category_revenue": sales.category_revenue,
    "customer_average_spend": customers.customer_average_spend,
    "customer_order_value": customers.customer_order_value,
    "monthly_sales": sales.monthly_sales,
    "customers_without_orders": customers.customers_without_orders,
    "customers_not_in_orders": customers.customers_not_in_orders,
    "weakest_category_by_state": sales.weakest_category_by_state,
    "customer_lifetime_value": customers.customer_lifetime_value,
    "low_stock_alerts": inventory.low_stock_alerts,
    "low_stock_products": inventory.low_stock_products,
    "shipping_delays": fulfilment.shipping_delays,
    "shipping_delay_details": fulfilment.shipping_delay_details,
    "payment_status_share": fulfilment.payment_status_share,
    "order_payment_status_share": fulfilment.order_payment_status_share,
    "top_seller_status_mix": sellers.top_seller_status_mix,
    "top_seller_success_rate": sellers.top_seller_success_rate,
    "product_profit": sales.product_profit,
    "product_margin_percent": sales.product_margin_percent,
    "most_returned_products": fulfilment.most_returned_products,
    "product_return_rates": fulfilment.product_return_rates,
    "orders_pending_shipment": fulfilment.orders_pending_shipment,
    "inactive_sellers": sellers.inactive_sellers,
    "inactive_seller_history": sellers.inactive_seller_history,
    "inactive_seller_summary": sellers.inactive_seller_summary,
    "customer_return_segments": customers.customer_return_segments,
    "top_customers_by_state": customers.top_customers_by_state,
    "provider_revenue": fulfilment.provider_revenue,
    "provider_return_days": fulfilment.provider_return_days,
    "revenue_change_worst": sales.revenue_change_worst,
    "revenue_decline_mildest": sales.revenue_decline_mildest,
}

# Reports that run side by side: one's last tasks leave cores free for the next.
REPORTS_AT_ONCE = 4

# Those that depend on the run date.
DATED_REPORTS = ("monthly_sales", "inactive_sellers", "inactive_seller_history", "inactive_seller_summary")


def _replace(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path`, replacing what was there, and return the written copy."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_curated_tables(spark: SparkSession, root: str, out_dir: str) -> dict[str, DataFrame]:
    """Write curated copies of the nine raw tables under `<out_dir>/curated` and return them by name.

    Curation de-duplicates shoppers (filling the address placeholder), reduces
    order headers to their current version, labels missing payment statuses and
    adds each order line's value; the other tables are published unchanged.
    """
    published = {}
    for spec in MODEL_TABLES:
        table = read_table(spark, root, spec.name)
        with shuffles_for(spark, table):
            published[spec.name] = _replace(CURATIONS.get(spec.name, lambda df: df)(table), os.path.join(out_dir, "curated", spec.name))
    return published


def load_marketplace_tables(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Read the nine raw tables, publish curated copies and the three check reports.

    No row is dropped for failing a check: the checks are written beside the
    tables under `<out_dir>/checks`.
    Returns one row per table with raw and published row counts.
    """
    m = Marketplace(spark, root)
    counts = [(name, m.raw(name).count(), table.count()) for name, table in publish_curated_tables(spark, root, out_dir).items()]
    for name, check in CHECKS.items():
        _replace(check(m), os.path.join(out_dir, "checks", name))
    return spark.createDataFrame(counts, "table_name string, raw_rows bigint, curated_rows bigint")


def load_with_constraints(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Load the nine tables as their declared widths and links would accept them.

    Accepted rows go to `<out_dir>/accepted/<table>.parquet`, which can serve as
    the root of any other job.  Rejected rows go to `<out_dir>/quarantine/<table>`
    with all their columns and their violations.  Returns one row per rejected
    row and offending column.
    """
    accepted, rejected = {}, []
    for name, curated in publish_curated_tables(spark, root, out_dir).items():
        # Stored once, so that the joins with the parents run once for both outputs.
        flagged = write_once(constraints.flag_violations(curated, name, accepted))
        fine = F.size(constraints.VIOLATIONS) == 0
        accepted[name] = _replace(flagged.filter(fine).drop(constraints.VIOLATIONS), table_path(os.path.join(out_dir, "accepted"), name))
        quarantined = _replace(flagged.filter(~fine), os.path.join(out_dir, "quarantine", name))
        rejected.append(constraints.violation_rows(quarantined, name))
    return reduce(DataFrame.unionByName, rejected)


def recreate_tables(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Fill the tables under `store` with the rows of `root`, then drop and create them empty as declared.

    Returns each table's columns, and its rows before and after.
    """
    rows = []
    for spec in MODEL_TABLES:
        before = _replace(read_table(spark, root, spec.name), table_path(store, spec.name)).count()
        create_tables(spark, store, [spec.name], replace=True)
        empty = spark.read.parquet(table_path(store, spec.name))
        rows.append((spec.name, len(empty.columns), before, empty.count()))
    return spark.createDataFrame(rows, "table_name string, column_count int, rows_before bigint, rows_after bigint")


def publish_sales_mart(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Publish the sales mart by order year, replacing the last version in one step, and return it as read back."""
    table = mart.sales_mart(Marketplace(spark, root))
    # Each task writes its own file for a year: another shuffle of the whole table would cost more than the files it saves.
    publish(table.withColumn("order_year", F.year("order_date")), os.path.join(out_dir, "sales_mart"), ["order_year"])
    return read_published(spark, os.path.join(out_dir, "sales_mart")).select(*table.columns)


def recommend_products(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write product recommendations, and beside them how many came true in the months held out; returns the former."""
    m = Marketplace(spark, root)
    first = write_once(recommendations.first_purchases(m))
    recommended = _replace(recommendations.recommend_products(m, first=first), os.path.join(out_dir, "recommendations"))
    _replace(recommendations.recommendation_hits(m, recommended, first=first), os.path.join(out_dir, "held_out_hits"))
    return recommended


def promise_ship_dates(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write ship-by dates, and beside them how many promises held on later orders; returns the former."""
    m = Marketplace(spark, root)
    _replace(ship_promises.kept_promises(m), os.path.join(out_dir, "kept_promises"))
    return _replace(ship_promises.promise_ship_dates(m), os.path.join(out_dir, "ship_promises"))


def erase_inactive_customers(spark: SparkSession, root: str, out_dir: str, before: dt.date | str = "2022-07-01") -> DataFrame:
    """Write shoppers and order headers without customers who last ordered before that day; returns the current orders.

    The tables go to `<out_dir>/<table>.parquet` and replace those of an earlier
    run.  Order headers keep all rows and versions; only the customer is blanked.
    """
    m = Marketplace(spark, root)
    gone = write_once(erasure.inactive_customers(m.raw("order_headers"), m.order_requests, to_date(before)))
    _replace(m.raw("shoppers").join(gone, "customer_id", "left_anti"), table_path(out_dir, "shoppers"))
    return curation.current_orders(_replace(erasure.blank_customers(m.raw("order_headers"), gone), table_path(out_dir, "order_headers")))


def curated_marketplace(spark: SparkSession, root: str, out_dir: str) -> Marketplace:
    """Raw tables of `root`, reusing the current orders and valued lines published under `out_dir`.

    Their join is written to `<out_dir>/ordered_lines`, so that reports do not repeat it.
    """
    curated = os.path.join(out_dir, "curated")
    m = Marketplace(spark, root).use_curated(
        orders=spark.read.parquet(os.path.join(curated, "order_headers")),
        lines=spark.read.parquet(os.path.join(curated, "order_lines")),
    )
    with shuffles_for(spark, m.orders, m.lines):
        return m.use_curated(ordered_lines=_replace(m.ordered_lines, os.path.join(out_dir, "ordered_lines")))


def nightly_refresh(spark: SparkSession, root: str, out_dir: str, as_of: dt.date | str | None = "2024-07-01") -> DataFrame:
    """Load and curate all tables, then write every report to its own folder under `<out_dir>/reports`.

    Reports over a recent period take it back from the run date `as_of`, None
    for today.

    Reports read the raw tables' semantics (NULL statuses and unfilled
    addresses stay visible) but reuse the published current orders and
    order line values.  A failing report raises and fails the run.
    Returns one row per report with the number of rows written.
    """
    load_marketplace_tables(spark, root, out_dir)
    m = curated_marketplace(spark, root, out_dir)

    def refresh(name: str) -> tuple[str, int]:
        parameters = {"as_of": as_of} if name in DATED_REPORTS else {}
        return name, _replace(REPORTS[name](m, **parameters), os.path.join(out_dir, "reports", name)).count()

    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        counts = list(pool.map(refresh, REPORTS))
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


# ---------------------------------------------------------------------------
FEED_TABLES = ("categories", "shoppers", "merchants", "products", "stock_levels")


def csv_dimension_roundtrip(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write each dimension table as a headed CSV feed, load it back and compare.

    Returns per table the source rows, loaded rows and loaded rows without an
    equal source row (as multisets); the shoppers feed has no address, so
    the source address is compared as NULL.  Every run writes to a new folder
    under `<out_dir>/feeds`, so that no earlier run's files are loaded with it.
    """
    feeds = os.path.join(out_dir, "feeds", uuid.uuid4().hex)
    rows = []
    for name in FEED_TABLES:
        source = read_table(spark, root, name)
        folder = os.path.join(feeds, name)
        write_feed(source, folder, name)
        loaded = read_feed(spark, folder, name)
        expected = source
        if name == "shoppers":
            expected = source.withColumn("address", F.lit(None).cast("string"))
        mismatched = loaded.exceptAll(expected.select(*loaded.columns)).count()
        rows.append((name, source.count(), loaded.count(), mismatched))
    return spark.createDataFrame(rows, "table_name string, source_rows bigint, loaded_rows bigint, mismatched_rows bigint")


# ---------------------------------------------------------------------------
def place_orders(spark: SparkSession, root: str, out_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Decide the order requests of `root`, then append the new orders and lines and lower the stock.

    The decisions are written once, as the outcome record `<out_dir>/decisions`,
    from which everything else is derived: the rows to append, in
    `<out_dir>/new_order_headers` and `<out_dir>/new_order_lines`, and the whole
    of `<out_dir>/stock_levels`.  Stored orders are never copied, and a rerun
    replaces what it appended before.  `updated_marketplace` reads the result.
    Returns the placed requests as new order lines.
    """
    m = Marketplace(spark, root)
    decisions = _replace(allocation.allocate_orders(m), os.path.join(out_dir, "decisions"))
    placed = allocation.placed_lines(decisions, as_of)
    for name, rows in allocation.new_rows(placed, as_of).items():
        _replace(rows.select(*SPECS[name].schema.names), os.path.join(out_dir, f"new_{name}"))
    _replace(allocation.decrement_stock(m.stock_levels, placed), os.path.join(out_dir, "stock_levels"))
    return placed


def updated_marketplace(spark: SparkSession, root: str, out_dir: str) -> Marketplace:
    """The tables of `root` after the placements that `place_orders` wrote to `out_dir`."""
    appended = {
        name: spark.read.schema(SPECS[name].schema).parquet(table_path(root, name), os.path.join(out_dir, f"new_{name}"))
        for name in ("order_headers", "order_lines")
    }
    return Marketplace(spark, root, **appended, stock_levels=spark.read.parquet(os.path.join(out_dir, "stock_levels")))
