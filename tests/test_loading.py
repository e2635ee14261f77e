"""Loading with constraints, fresh tables, order history, the sales mart, and reports for many run dates."""

from __future__ import annotations

import datetime as dt
import os

from helpers import bundle, d, money

from marketlens.operators import constraints, curation, fulfilment, quality
from marketlens.plans import backfill, jobs, refresh
from marketlens.sources.schemas import MODEL_TABLES
from marketlens.sources.tables import Marketplace, create_tables, read_table

T0 = dt.datetime(2024, 1, 1, 8)
HOUR = dt.timedelta(hours=1)


def write_tables(spark, root, **tables):
    m = bundle(spark, **tables)
    for spec in MODEL_TABLES:
        m.raw(spec.name).write.parquet(os.path.join(root, f"{spec.name}.parquet"))


def test_rejection_follows_the_links_down(spark, scratch):
    # Made-up rows: shopper 2 has a name that is too long, so order 2 and all that belongs to it go as well.
    root, out = os.path.join(scratch, "raw"), os.path.join(scratch, "out")
    write_tables(
        spark, root, categories=[(1, "Tea"), (2, "x" * 21)],
        shoppers=[(1, "Al", "Ex", None, None), (2, "é" * 31, "y" * 21, None, "abcde"), (3, "é" * 30, None, "s" * 20, None)],
        merchants=[(1, None, None)],
        products=[(1, "P", None, None, 1), (2, "Q", None, None, 2), (3, "R", None, None, None), (4, "S", None, None, 9)],
        order_headers=[(1, d("2024-01-01"), 1, 1, None, T0), (2, d("2024-01-01"), 2, 7, "Completed", T0), (3, d("2024-01-01"), None, None, "z" * 16, T0)],
        order_lines=[(1, 1, 1, 1, None), (2, 2, 1, 1, None), (3, 1, 2, 1, None), (4, 1, None, 1, None), (5, 8, 4, 1, None)],
        payments=[(1, 2, None, None), (2, None, None, None), (3, 1, None, "w" * 26)],
        shipments=[(1, 3, None, None, None, "Lost"), (2, 1, None, None, "v" * 16, "u" * 16)],
        stock_levels=[(1, 4, 1, 1, d("2024-01-01")), (2, 3, 1, 1, d("2024-01-01"))],
    )
    found = sorted(map(tuple, refresh.load_with_constraints(spark, root, out).collect()))
    assert found == sorted([
        ("categories", 2, "category_name", "width"), ("shoppers", 2, "first_name", "width"), ("shoppers", 2, "last_name", "width"),
        ("products", 2, "category_id", "link"), ("products", 4, "category_id", "link"),
        ("order_headers", 2, "customer_id", "link"), ("order_headers", 2, "seller_id", "link"), ("order_headers", 3, "order_status", "width"),
        ("order_lines", 2, "order_id", "link"), ("order_lines", 3, "product_id", "link"), ("order_lines", 5, "order_id", "link"),
        ("order_lines", 5, "product_id", "link"), ("payments", 1, "order_id", "link"), ("payments", 3, "payment_status", "width"),
        ("shipments", 1, "order_id", "link"), ("shipments", 2, "shipping_providers", "width"), ("shipments", 2, "delivery_status", "width"),
        ("stock_levels", 1, "product_id", "link"),
    ])
    kept = spark.read.parquet(os.path.join(out, "quarantine", "shoppers")).drop(constraints.VIOLATIONS).collect()
    assert [tuple(r) for r in kept] == [(2, "é" * 31, "y" * 21, None, "abcde")]


def test_accepted_tables_are_clean_and_load_again_whole(spark, small_root, odd_root, scratch):
    for name, root in (("small", small_root), ("odd", odd_root)):
        out = os.path.join(scratch, name)
        rejected = refresh.load_with_constraints(spark, root, out).count()
        assert refresh.load_with_constraints(spark, root, out).count() == rejected > 0
        accepted = os.path.join(out, "accepted")
        for spec in MODEL_TABLES:
            curated, quarantined = (spark.read.parquet(os.path.join(out, folder, spec.name)) for folder in ("curated", "quarantine"))
            both = spark.read.parquet(os.path.join(accepted, f"{spec.name}.parquet")).unionByName(quarantined.drop(constraints.VIOLATIONS))
            assert both.exceptAll(curated).isEmpty() and curated.exceptAll(both).isEmpty()
        m = Marketplace(spark, accepted)
        assert quality.foreign_key_violations(m).isEmpty() and quality.length_violations(m).isEmpty()
        assert refresh.load_with_constraints(spark, accepted, os.path.join(scratch, f"{name}-again")).isEmpty()


def test_tables_are_recreated_empty(spark, small_root, scratch):
    for _ in range(2):
        found = {r.table_name: tuple(r)[1:] for r in refresh.recreate_tables(spark, small_root, scratch).collect()}
        assert found == {s.name: (len(s.schema), read_table(spark, small_root, s.name).count(), 0) for s in MODEL_TABLES}
        for spec in MODEL_TABLES:
            assert spark.read.parquet(os.path.join(scratch, f"{spec.name}.parquet")).schema == spec.schema
    fresh = os.path.join(scratch, "new")
    create_tables(spark, fresh, ["shoppers"], replace=True)
    assert read_table(spark, fresh, "shoppers").count() == 0


def test_order_history_merges_equal_neighbours_and_splits_returning_states(spark):
    day = d("2024-01-01")

    def version(hours, status, customer=1):
        return (1, day, customer, None, status, T0 + hours * HOUR)

    rows = [version(5, "A"), version(0, "A"), version(1, "A"), version(2, "B"), version(2, "B"), version(3, None), version(4, None), version(6, "A ")]
    heads = bundle(spark, order_headers=[*rows, (2, day, None, None, None, T0)]).raw("order_headers").repartition(3)
    found = sorted((tuple(r)[:3] + (r.order_status,) for r in curation.order_history(heads).collect()))
    times = [T0 + h * HOUR for h in (0, 2, 3, 5, 6)]
    assert found == [*((1, a, b, s) for a, b, s in zip(times, [*times[1:], None], ["A", "B", None, "A", "A "])), (2, T0, None, None)]


def test_open_states_are_the_current_orders(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        still = jobs.order_history(spark, root).filter("valid_to IS NULL").select("order_id", "order_date", "customer_id", "seller_id", "order_status")
        assert sorted(map(str, still.collect())) == sorted(map(str, jobs.current_orders(spark, root).drop("updated_at").collect()))


def test_publishing_the_mart_again_replaces_it(spark, small_root, scratch):
    first = refresh.publish_sales_mart(spark, small_root, scratch).count()
    assert refresh.publish_sales_mart(spark, small_root, scratch).count() == first > 0


def test_retries_count_failed_attempts_once(spark):
    # Made-up payments of one order: two failures before both successes, one on the day of the last, one after it.
    days = [("Payment Failed", "2024-01-30"), ("PAYMENT FAILED ", "2024-02-01"), ("Payment Successed", "2024-02-02"), ("Payment Failed", "2024-02-03"),
            ("Payment Successed", "2024-02-03"), ("Payment Failed", "2024-02-04"), ("Payment Failed", None)]
    payments = [(i, 1, day and d(day), status) for i, (status, day) in enumerate(days)]
    payments += [(10, 2, d("2024-02-01"), "Payment Failed"), (11, 2, None, "Payment Successed"), (12, 3, d("2024-02-01"), "Payment Failed"),
                 (13, 3, d("2024-02-01"), "Payment Successed"), (14, 4, d("2024-02-01"), "Payment Failed"), (15, 4, d("2024-02-01"), "Payment Successed")]
    heads = [(i, d("2024-01-01"), customer, None, "Cancelled", T0) for i, customer in ((1, 5), (2, 5), (3, 5), (4, None))]
    found = fulfilment.checkout_payment_retries(bundle(spark, order_headers=heads, payments=payments)).collect()
    assert sorted(map(tuple, found)) == [(5, d("2024-01-01"), 1, 1), (5, d("2024-02-01"), 3, 2)]


def test_rerunning_one_date_replaces_that_date_only(spark, scratch):
    def run(sellers_known, dates):
        heads = [(1, d("2023-01-05"), None, 1, None, T0)]
        m = bundle(spark, merchants=[(i, None, None) for i in sellers_known], order_headers=heads, order_lines=[(1, 1, 1, 1, money(1))])
        backfill.backfill_dated_reports(m, scratch, dates)
        stored = spark.read.parquet(os.path.join(scratch, "inactive_sellers"))
        return sorted((r.as_of, r.seller_id) for r in stored.collect())

    one, two = dates = [d("2023-02-01"), d("2023-03-01")]
    assert run([1, 2], dates) == [(one, 2), (two, 2)]
    assert run([1, 3], [two]) == [(one, 2), (two, 3)]
    assert run([1], [two]) == [(one, 2)]


def test_run_dates_are_the_first_of_each_month():
    months = backfill.first_of_months(d("2023-01-01"), d("2024-07-01"))
    assert (len(months), months[0], months[-1]) == (19, d("2023-01-01"), d("2024-07-01"))
    assert backfill.first_of_months(d("2023-01-02"), d("2023-03-31")) == [d("2023-02-01"), d("2023-03-01")]
