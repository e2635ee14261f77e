"""Runnable jobs: one function per report or step, taking (spark, root).

`root` is the folder holding the raw tables as `<name>.parquet`.  Each job
builds a `Marketplace` over that folder and returns the result DataFrame
with the report's default parameters; nothing is collected.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import (
    allocation,
    approximate,
    baskets,
    curation,
    customers,
    fulfilment,
    inventory,
    journeys,
    models,
    profile,
    quality,
    restocking,
    sales,
    sellers,
    statements,
)
from marketlens.functions.expressions import to_date
from marketlens.plans import backfill, refresh
from marketlens.session import work_folder
from marketlens.sources.tables import Marketplace, read_table, table_path
from marketlens.streaming.order_stream import OrderStreamState, run_order_stream
from marketlens.streaming.order_upsert import run_order_upsert


def _m(spark: SparkSession, root: str) -> Marketplace:
    return Marketplace(spark, root)


# Curation -------------------------------------------------------------------
def current_orders(spark: SparkSession, root: str) -> DataFrame:
    return curation.current_orders(read_table(spark, root, "order_headers"))


def order_history(spark: SparkSession, root: str) -> DataFrame:
    return curation.order_history(read_table(spark, root, "order_headers"))


def clean_shoppers(spark: SparkSession, root: str) -> DataFrame:
    return curation.clean_shoppers(read_table(spark, root, "shoppers"))


def clean_payments(spark: SparkSession, root: str) -> DataFrame:
    return curation.clean_payments(read_table(spark, root, "payments"))


def order_line_totals(spark: SparkSession, root: str) -> DataFrame:
    return curation.order_line_totals(read_table(spark, root, "order_lines"))


# Checks ---------------------------------------------------------------------
def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.primary_key_violations(_m(spark, root))


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.foreign_key_violations(_m(spark, root))


def length_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.length_violations(_m(spark, root))


# Sales ----------------------------------------------------------------------
def top_products(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_products(_m(spark, root))


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sales.category_revenue(_m(spark, root))


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.monthly_sales(_m(spark, root))


def weakest_category_by_state(spark: SparkSession, root: str) -> DataFrame:
    return sales.weakest_category_by_state(_m(spark, root))


def product_profit(spark: SparkSession, root: str) -> DataFrame:
    return sales.product_profit(_m(spark, root))


def product_margin_percent(spark: SparkSession, root: str) -> DataFrame:
    return sales.product_margin_percent(_m(spark, root))


def revenue_change_worst(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_change_worst(_m(spark, root))


def revenue_decline_mildest(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_decline_mildest(_m(spark, root))


def monthly_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sales.monthly_category_revenue(_m(spark, root))


def category_profit(spark: SparkSession, root: str) -> DataFrame:
    return sales.category_profit(_m(spark, root))


def daily_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return sales.daily_sales_summary(_m(spark, root))


def state_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sales.state_revenue(_m(spark, root))


# Customers ------------------------------------------------------------------
def customer_average_spend(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_average_spend(_m(spark, root))


def customer_order_value(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_order_value(_m(spark, root))


def customers_without_orders(spark: SparkSession, root: str) -> DataFrame:
    return customers.customers_without_orders(_m(spark, root))


def customers_not_in_orders(spark: SparkSession, root: str) -> DataFrame:
    return customers.customers_not_in_orders(_m(spark, root))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_lifetime_value(_m(spark, root))


def customer_return_segments(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_return_segments(_m(spark, root))


def top_customers_by_state(spark: SparkSession, root: str) -> DataFrame:
    return customers.top_customers_by_state(_m(spark, root))


def customer_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_retention_cohorts(_m(spark, root))


def new_customers_per_month(spark: SparkSession, root: str) -> DataFrame:
    return customers.new_customers_per_month(_m(spark, root))


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    return customers.rfm_segments(_m(spark, root))


# Sellers --------------------------------------------------------------------
def top_seller_status_mix(spark: SparkSession, root: str) -> DataFrame:
    return sellers.top_seller_status_mix(_m(spark, root))


def top_seller_success_rate(spark: SparkSession, root: str) -> DataFrame:
    return sellers.top_seller_success_rate(_m(spark, root))


def inactive_sellers(spark: SparkSession, root: str) -> DataFrame:
    return sellers.inactive_sellers(_m(spark, root))


def inactive_seller_history(spark: SparkSession, root: str) -> DataFrame:
    return sellers.inactive_seller_history(_m(spark, root))


def inactive_seller_summary(spark: SparkSession, root: str) -> DataFrame:
    return sellers.inactive_seller_summary(_m(spark, root))


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return sellers.seller_scorecard(_m(spark, root))


# Payments, shipping, returns -----------------------------------------------
def returned_shipments(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment.returned_shipments(_m(spark, root))


def shipping_delays(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment.shipping_delays(_m(spark, root))


def shipping_delay_details(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment.shipping_delay_details(_m(spark, root))


def payment_status_share(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment.payment_status_share(_m(spark, root))


def order_payment_status_share(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment.order_payment_status_share(_m(spark, root))


def orders_pending_shipment(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment.orders_pending_shipment(_m(spark, root))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment.payment_reconciliation(_m(spark, root))


def checkout_payment_retries(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment.checkout_payment_retries(_m(spark, root))


def orders_without_payment(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment.orders_without_payment(_m(spark, root))


def most_returned_products(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment.most_returned_products(_m(spark, root))


def product_return_rates(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment.product_return_rates(_m(spark, root))


def category_return_rates(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment.category_return_rates(_m(spark, root))


def provider_revenue(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment.provider_revenue(_m(spark, root))


def provider_return_days(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment.provider_return_days(_m(spark, root))


def provider_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment.provider_delay_stats(_m(spark, root))


# Inventory ------------------------------------------------------------------
def low_stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    return inventory.low_stock_alerts(_m(spark, root))


def low_stock_products(spark: SparkSession, root: str) -> DataFrame:
    return inventory.low_stock_products(_m(spark, root))


def warehouse_stock_summary(spark: SparkSession, root: str) -> DataFrame:
    return inventory.warehouse_stock_summary(_m(spark, root))


def stock_cover_days(spark: SparkSession, root: str) -> DataFrame:
    return inventory.stock_cover_days(_m(spark, root))


# Baskets and approximate reports -------------------------------------------
def order_value_totals(spark: SparkSession, root: str) -> DataFrame:
    return baskets.order_value_totals(_m(spark, root))


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return baskets.basket_size_distribution(_m(spark, root))


def product_pairs_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return baskets.product_pairs_bought_together(_m(spark, root))


def approx_distinct_customers_per_month(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_distinct_customers_per_month(_m(spark, root))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_order_value_quantiles(_m(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_top_products(_m(spark, root))


# Pipelines, placement and streams --------------------------------------------
# Reports are stated as of this date by default; order placement stamps new orders with it.
AS_OF = "2024-07-01"


def _work(spark: SparkSession, root: str, job: str) -> str:
    """A folder for `job`'s outputs over `root`, inside the session's shared folder."""
    digest = hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:12]
    return work_folder(spark, f"{job}-{digest}")


def _stream_work(spark: SparkSession, root: str, job: str, tables: list[str]) -> str:
    """A folder for a stream's outputs and checkpoint, which changes whenever a file of the `tables` does.

    A checkpoint takes a file as read by its name alone, so a replaced file needs a new one.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    # Without their content, files are only listed.
    files = reader.load([table_path(root, t) for t in tables]).select("path", "length", F.col("modificationTime").cast("double"))
    digest = hashlib.sha1(repr(sorted(map(tuple, files.collect()))).encode()).hexdigest()[:12]
    return _work(spark, root, f"{job}-{digest}")


def load_marketplace_tables(spark: SparkSession, root: str) -> DataFrame:
    return refresh.load_marketplace_tables(spark, root, _work(spark, root, "load"))


def load_with_constraints(spark: SparkSession, root: str) -> DataFrame:
    return refresh.load_with_constraints(spark, root, _work(spark, root, "constraints"))


def recreate_tables(spark: SparkSession, root: str) -> DataFrame:
    return refresh.recreate_tables(spark, root, _work(spark, root, "store"))


def publish_sales_mart(spark: SparkSession, root: str) -> DataFrame:
    return refresh.publish_sales_mart(spark, root, _work(spark, root, "mart"))


def backfill_dated_reports(spark: SparkSession, root: str, first_run: str = "2023-01-01", last_run: str = AS_OF) -> DataFrame:
    dates = backfill.first_of_months(to_date(first_run), to_date(last_run))
    return backfill.backfill_dated_reports(_m(spark, root), _work(spark, root, "backfill"), dates)


def nightly_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh.nightly_refresh(spark, root, _work(spark, root, "nightly"))


def csv_dimension_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    return refresh.csv_dimension_roundtrip(spark, root, _work(spark, root, "feeds"))


def allocate_orders(spark: SparkSession, root: str) -> DataFrame:
    return allocation.allocate_orders(_m(spark, root))


def decrement_stock(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return allocation.decrement_stock(m.stock_levels, allocation.placed_lines(allocation.allocate_orders(m), AS_OF))


def unmet_demand(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return allocation.unmet_demand(allocation.decide(m, m.order_requests), m.products)


def place_orders(spark: SparkSession, root: str) -> DataFrame:
    return refresh.place_orders(spark, root, _work(spark, root, "placement"), as_of=AS_OF)


# The streams below take the whole input anew when any of its files has changed.  To go on from an earlier run
# instead, and read only files that were added, name the same `folder` each time.
def _order_stream(spark: SparkSession, root: str, folder: str | None) -> OrderStreamState:
    tables = ["order_requests", "products", "shoppers", "merchants", "order_headers", "order_lines", "stock_levels"]
    out = folder or _stream_work(spark, root, "order-stream", tables)
    return run_order_stream(
        _m(spark, root), table_path(root, "order_requests"), os.path.join(out, "out"), os.path.join(out, "checkpoint")
    )


def stream_orders(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _order_stream(spark, root, folder).read_decisions(spark).orderBy("seq")


def stream_hourly_outcomes(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _order_stream(spark, root, folder).read_hourly_outcomes(spark).orderBy("hour")


def stream_low_stock_alerts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _order_stream(spark, root, folder).read_alerts(spark).orderBy("seq")


def incremental_order_upsert(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    out = folder or _stream_work(spark, root, "order-upsert", ["order_headers"])
    return run_order_upsert(
        spark, table_path(root, "order_headers"), os.path.join(out, "changelog"), os.path.join(out, "checkpoint"),
        table_dir=os.path.join(out, "orders"),
    )


# Forecasts and models ----------------------------------------------------------
def sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.sales_forecast(_m(spark, root))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.demand_forecast(_m(spark, root))


def return_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return models.return_risk_model(_m(spark, root))


def recommend_products(spark: SparkSession, root: str) -> DataFrame:
    return refresh.recommend_products(spark, root, _work(spark, root, "recommendations"))


def churn_prediction(spark: SparkSession, root: str) -> DataFrame:
    return models.churn_prediction(_m(spark, root))


def repeat_purchase_interval(spark: SparkSession, root: str) -> DataFrame:
    return customers.repeat_purchase_interval(_m(spark, root))


def category_price_bands(spark: SparkSession, root: str) -> DataFrame:
    return sales.category_price_bands(_m(spark, root))


def seller_return_reasons(spark: SparkSession, root: str) -> DataFrame:
    return sellers.seller_return_reasons(_m(spark, root))


def paid_to_shipped_days(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment.paid_to_shipped_days(_m(spark, root))


def seller_ship_on_time_monthly(spark: SparkSession, root: str) -> DataFrame:
    return sellers.seller_ship_on_time_monthly(_m(spark, root))


# Settlement, process and stock planning ------------------------------------------
def seller_statements(spark: SparkSession, root: str) -> DataFrame:
    return statements.seller_statements(_m(spark, root), AS_OF)


def order_journeys(spark: SparkSession, root: str) -> DataFrame:
    return journeys.order_journeys(_m(spark, root))


def plan_stock_transfers(spark: SparkSession, root: str) -> DataFrame:
    return restocking.plan_stock_transfers(_m(spark, root))


def simulate_restocking(spark: SparkSession, root: str) -> DataFrame:
    return restocking.simulate_restocking(_m(spark, root))


def profile_tables(spark: SparkSession, root: str) -> DataFrame:
    return profile.profile_tables(_m(spark, root))


def promise_ship_dates(spark: SparkSession, root: str) -> DataFrame:
    return refresh.promise_ship_dates(spark, root, _work(spark, root, "promises"))


def erase_inactive_customers(spark: SparkSession, root: str) -> DataFrame:
    return refresh.erase_inactive_customers(spark, root, _work(spark, root, "erasure"))
