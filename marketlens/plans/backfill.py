"""Recompute the reports that depend on the run date, for many run dates in one pass.

Each report is computed once for all dates: what it needs of an order is reduced to
one row per day, or per seller and day, and only these rows are repeated for the
dates whose period covers them.  Results are stored with one folder per run date, and
a run replaces the folders of its own dates only.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import round_money
from marketlens.session import write_once
from marketlens.sources.tables import Marketplace

SALES_MONTHS, INACTIVE_MONTHS, SUMMARY_MONTHS = 20, 14, 6
#: The columns of a line that the history of inactive sellers shows.
LINE_COLUMNS = ["order_item_id", "product_id", "quantity", "price_per_unit", "total_sale"]


def first_of_months(first: dt.date, last: dt.date) -> list[dt.date]:
    """The first day of each month from `first` to `last`."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [day for m in months if first <= (day := dt.date(m // 12, m % 12 + 1, 1)) <= last]


def _covering(dates: list[dt.date], months: int | None = None) -> Column:
    """One row for each run date after the order's day, and at most `months` after it."""
    def covers(as_of: Column) -> Column:
        before = F.col("order_date") < as_of
        return before if months is None else before & (F.col("order_date") >= F.add_months(as_of, -months))

    return F.explode(F.filter(F.array(*map(F.lit, dates)), covers)).alias("as_of")


def monthly_sales(m: Marketplace, dates: list[dt.date], months: int = SALES_MONTHS) -> DataFrame:
    """Revenue per run date and calendar month, beside the previous month with sales."""
    per_day = m.ordered_lines.groupBy("order_date").agg(F.sum("total_sale").alias("_rev"))
    monthly = (
        per_day.select("order_date", "_rev", _covering(dates, months))
        .groupBy("as_of", F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(round_money(F.sum("_rev")).alias("current_month_sale"))
    )
    before = F.lag("current_month_sale").over(Window.partitionBy("as_of").orderBy("year", "month"))
    return monthly.select("as_of", "year", "month", "current_month_sale", before.alias("prev_month_sale"))


def inactive_sellers(m: Marketplace, dates: list[dt.date], months: int = INACTIVE_MONTHS) -> DataFrame:
    """Merchants without an order in the `months` before each run date; none if such an order has no seller."""
    recent = m.orders.select("seller_id", "order_date").distinct().select("seller_id", _covering(dates, months)).distinct()
    # At most one row per run date.
    unclear = recent.filter(F.col("seller_id").isNull()).select("as_of")
    sellers = m.merchants.select(F.explode(F.array(*map(F.lit, dates))).alias("as_of"), "seller_id", "seller_name", "origin")
    return sellers.join(recent, ["as_of", "seller_id"], "left_anti").join(F.broadcast(unclear), "as_of", "left_anti")


def inactive_seller_history(m: Marketplace, dates: list[dt.date], months: int = INACTIVE_MONTHS) -> DataFrame:
    """Every order line before each run date of the sellers inactive then."""
    inactive = inactive_sellers(m, dates, months)
    orders = m.orders.select("order_id", "seller_id", "order_date", "customer_id", "order_status")
    lines = orders.join(inactive.select("seller_id").distinct(), "seller_id", "left_semi").join(m.lines, "order_id")
    return lines.join(inactive, "seller_id").filter("order_date < as_of").select(
        "as_of", *orders.columns, "seller_name", "origin", *LINE_COLUMNS)


def inactive_seller_summary(m: Marketplace, dates: list[dt.date], months: int = SUMMARY_MONTHS) -> DataFrame:
    """Latest order date and largest line value before each run date of the sellers inactive then."""
    inactive = inactive_sellers(m, dates, months).select("as_of", "seller_id").distinct()
    per_day = m.ordered_lines.groupBy("seller_id", "order_date").agg(
        F.max("total_sale").alias("_largest"))
    return per_day.join(inactive, "seller_id").filter("order_date < as_of").groupBy("as_of", "seller_id").agg(
        F.max("order_date").alias("last_sale_date"), F.max("_largest").alias("last_sale_amount"))


REPORTS: dict[str, Callable[[Marketplace, list[dt.date]], DataFrame]] = {
    "monthly_sales": monthly_sales,
    "inactive_sellers": inactive_sellers,
    "inactive_seller_history": inactive_seller_history,
    "inactive_seller_summary": inactive_seller_summary,
}


def replace_dates(report: DataFrame, path: str, dates: list[dt.date]) -> dict[dt.date, int]:
    """Store `report` under `path` with one folder per run date, replacing those of `dates` only; returns rows per date."""
    rows = write_once(report.hint("rebalance", "as_of"))
    counts = dict.fromkeys(dates, 0) | {r["as_of"]: r["count"] for r in rows.groupBy("as_of").count().collect()}
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(path)
    for d in dates:
        if not counts[d]:
            # Writing by partition leaves dates without rows as they were.
            rows.drop("as_of").limit(0).write.mode("overwrite").parquet(os.path.join(path, f"as_of={d}"))
    return counts


def backfill_dated_reports(m: Marketplace, out_dir: str, dates: list[dt.date]) -> DataFrame:
    """Write every dated report for all run `dates` under `out_dir`; returns (as_of, report_name, row_count).

    A run date sees only the orders placed before it, in their current state.
    """
    counts = [(d, name, n) for name, report in REPORTS.items() for d, n in replace_dates(report(m, dates), os.path.join(out_dir, name), dates).items()]
    return m.spark.createDataFrame(counts, "as_of date, report_name string, row_count bigint")
