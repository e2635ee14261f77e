"""Plan shape: filters reach the scan, reports stay in the JVM, big windows are partitioned."""

from __future__ import annotations

import os

import pytest

from marketlens.operators import customers
from marketlens.plans.refresh import REPORTS, curated_marketplace, load_marketplace_tables
from marketlens.sources.tables import Marketplace


def plan_text(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def published(spark, small_root, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("published"))
    load_marketplace_tables(spark, small_root, out)
    return curated_marketplace(spark, small_root, out)


def test_reports_run_without_python(spark, small_root):
    m = Marketplace(spark, small_root)
    for name, report in REPORTS.items():
        plan = plan_text(report(m))
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert python_node not in plan, (name, python_node)


def test_customer_rank_window_is_partitioned_by_value_range(spark, small_root):
    plan = plan_text(customers.customer_lifetime_value(Marketplace(spark, small_root)))
    assert "hashpartitioning(_range" in plan


def test_reports_read_the_stored_join_of_lines_and_orders(published):
    for name in ("top_products", "monthly_sales", "top_seller_success_rate", "customer_lifetime_value", "most_returned_products", "provider_revenue"):
        files = {os.path.basename(os.path.dirname(path)) for path in REPORTS[name](published).inputFiles()}
        assert "order_lines" not in files, name
