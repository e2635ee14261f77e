"""Hand-computed cases: NULLs, ties, thresholds and fan-out on tiny tables built here.

Every name, address and amount below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import bundle, d, money
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.functions.ranking import global_rank
from marketlens.operators import baskets, customers, fulfilment, inventory, sellers
from marketlens.operators.curation import clean_shoppers, current_orders
from marketlens.session import is_local

T0 = dt.datetime(2024, 1, 1, 12, 0)


def header(oid, date="2024-01-10", cust=1, seller=1, status="Completed", at=T0):
    return (oid, d(date), cust, seller, status, at)


def line(iid, oid, pid=1, qty=1, price="10.00"):
    return (iid, oid, pid, qty, None if price is None else money(price))


PRODUCT = (1, "Lamp", money("10.00"), money("4.00"), 1)
CATEGORY = (1, "Home & Garden")


def test_average_spend_counts_lines_and_skips_null_values(spark):
    lines = [line(i, 1) for i in range(1, 7)]
    m = bundle(spark, order_headers=[header(1)], order_lines=lines, shoppers=[(1, "Ada", None, "X", None)],
               products=[PRODUCT])
    row = customers.customer_average_spend(m).collect()[0]
    assert (row.no_of_orders, row.average_spending, row.full_name) == (6, money("10.00"), "Ada ")
    m5 = bundle(spark, order_headers=[header(1)], order_lines=lines[:5], shoppers=[(1, "Ada", None, "X", None)])
    assert customers.customer_average_spend(m5).count() == 0
    with_null = lines[:5] + [line(6, 1, price=None)]
    mn = bundle(spark, order_headers=[header(1)], order_lines=with_null, shoppers=[(1, "Ada", None, "X", None)])
    assert customers.customer_average_spend(mn).collect()[0].average_spending == money("10.00")
    assert abs(customers.customer_order_value(mn).collect()[0].aov - 50 / 6) < 1e-9


def test_unknown_customers_form_one_null_group(spark):
    lines = [line(i, 1 + i % 2) for i in range(1, 13)]
    m = bundle(spark, order_headers=[header(1, cust=None), header(2, cust=99)], order_lines=lines)
    rows = customers.customer_average_spend(m).collect()
    assert [(r.customer_id, r.full_name, r.no_of_orders) for r in rows] == [(None, None, 12)]


def test_not_in_is_voided_by_a_null_customer(spark):
    shoppers = [(1, "A", "B", "X", None), (2, "C", "D", "X", None)]
    m = bundle(spark, shoppers=shoppers, order_headers=[header(1, cust=1), header(2, cust=None)])
    assert [r.customer_id for r in customers.customers_without_orders(m).collect()] == [2]
    assert customers.customers_not_in_orders(m).count() == 0
    m2 = bundle(spark, shoppers=shoppers, order_headers=[header(1, cust=1)])
    assert [r.customer_id for r in customers.customers_not_in_orders(m2).collect()] == [2]


def test_global_rank_and_dense_rank(spark):
    df = spark.createDataFrame([(1, 30), (2, 30), (3, 10), (4, None)], "k int, v int")
    dense = {r.k: r.rank for r in global_rank(df, "v", dense=True).collect()}
    gaps = {r.k: r.rank for r in global_rank(df, "v", dense=False).collect()}
    assert dense == {4: 1, 1: 2, 2: 2, 3: 3}
    assert gaps == {4: 1, 1: 2, 2: 2, 3: 4}
    last = {r.k: r.rank for r in global_rank(df, "v", dense=True, nulls_first=False).collect()}
    assert last == {1: 1, 2: 1, 3: 2, 4: 3}


@pytest.fixture
def small_partitions_stay_apart(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_global_rank_matches_window_rank_over_many_ranges(spark, small_partitions_stay_apart):
    df = spark.range(500).select(F.col("id").alias("k"), ((F.col("id") * 7919) % 61).alias("v"))
    df = df.withColumn("v", F.when(F.col("k") % 50 == 0, None).otherwise(F.col("v")))
    ours = global_rank(df, "v", out="r", dense=False).select("k", "r")
    ours_dense = global_rank(df, "v", out="r", dense=True).select("k", "r")
    w = Window.orderBy(F.col("v").desc_nulls_first())
    ref = df.select("k", F.rank().over(w).alias("r"))
    ref_dense = df.select("k", F.dense_rank().over(w).alias("r"))
    assert sorted(ours.collect()) == sorted(ref.collect())
    assert sorted(ours_dense.collect()) == sorted(ref_dense.collect())


def test_product_pairs_count_orders_and_lift(spark):
    # Products 1 and 2 meet in five orders, 1 and 3 in four; order 7 repeats product 1.
    baskets_by_order = {1: [1, 2, 3], 2: [1, 2, 3], 3: [1, 2, 3], 4: [1, 2, 3], 5: [2, 1, 1], 6: [2], 7: [1, 1], 8: [None]}
    rows = [(o, p) for o, held in baskets_by_order.items() for p in held]
    m = bundle(spark, order_headers=[header(o) for o in baskets_by_order],
               order_lines=[line(i, o, p) for i, (o, p) in enumerate(rows, 1)] + [line(99, 99, 1), line(100, 99, 2)])
    # Seven orders hold a product; six of them product 1, six product 2.
    assert [tuple(r) for r in baskets.product_pairs_bought_together(m).collect()] == [(1, 2, 5, 5 * 7 / 36)]


@pytest.mark.parametrize("block", [1000, 7])
def test_large_repeated_baskets_give_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(baskets, "BLOCK_PRODUCTS", block)
    lines = [line(100 * o + p, o, p) for o in range(1, 6) for p in range(1, 41)]
    m = bundle(spark, order_headers=[header(o) for o in range(1, 6)], order_lines=lines)
    rows = baskets.product_pairs_bought_together(m).collect()
    assert {(r.product_a, r.product_b) for r in rows} == {(a, b) for b in range(1, 41) for a in range(1, b)}
    assert len(rows) == 780 and {(r.orders_together, r.lift) for r in rows} == {(5, 1.0)}


def test_only_one_process_masters_are_local():
    assert is_local("local") and is_local("local[8]")
    assert not any(map(is_local, ("local-cluster[2,1,1024]", "yarn", "spark://host:7077")))


def test_low_stock_rows_and_products(spark):
    stock = [(1, 1, 3, 1, d("2024-01-01")), (2, 1, 9, 2, d("2024-01-01")), (3, 1, 10, 3, d("2024-01-01"))]
    m = bundle(spark, products=[PRODUCT], stock_levels=stock)
    assert inventory.low_stock_alerts(m).count() == 2
    assert inventory.low_stock_products(m).count() == 1


def test_shipping_delay_is_strictly_more_than_three_days(spark):
    ships = [(1, 1, d("2024-01-13"), None, "P", "Delivered"), (2, 1, d("2024-01-14"), None, "P", "Delivered")]
    m = bundle(spark, order_headers=[header(1, "2024-01-10")], shipments=ships, shoppers=[(1, "A", "B", "X", None)])
    assert [r.shipping_id for r in fulfilment.shipping_delays(m).collect()] == [2]


def test_payment_shares_count_unjoined_payments_in_the_total(spark):
    pays = [(1, 1, None, "Pending"), (2, None, None, "Pending")]
    m = bundle(spark, payments=pays, order_headers=[header(1)])
    assert fulfilment.payment_status_share(m).collect()[0].percentage_breakdown == money("100.00")
    assert fulfilment.order_payment_status_share(m).collect()[0].percentage == 50.0


def test_top_seller_success_rate_leaves_out_in_progress_returned_and_null(spark):
    statuses = ["Completed", "Completed", "Completed", "Cancelled", "Returned", None]
    heads = [header(i, seller=1, status=s) for i, s in enumerate(statuses, start=1)]
    lines = [line(i, i) for i in range(1, 7)]
    m = bundle(spark, order_headers=heads, order_lines=lines, merchants=[(1, "S", "X")])
    r = sellers.top_seller_success_rate(m).collect()[0]
    assert (r.completed_orders, r.cancelled_orders, r.total_orders, r.successful_orders_percentage) == (3, 1, 4, 75.0)
    mix = {x.order_status: x.percentage_contribution for x in sellers.top_seller_status_mix(m).collect()}
    assert mix == {"Completed": money("75.00"), "Cancelled": money("25.00")}


def test_pending_shipment_ignores_case_but_not_spaces(spark):
    heads = [header(1, status="INPROGRESS"), header(2, status="Inprogress ")]
    pays = [(1, 1, None, "payment successed"), (2, 2, None, "Payment Successed")]
    m = bundle(spark, order_headers=heads, payments=pays, shoppers=[(1, "A", "B", "X", None)])
    assert [r.order_id for r in fulfilment.orders_pending_shipment(m).collect()] == [1]


def test_seller_with_order_on_cutoff_is_active(spark):
    heads = [header(1, "2023-05-01", seller=1), header(2, "2023-04-30", seller=2)]
    m = bundle(spark, order_headers=heads, merchants=[(1, "A", "X"), (2, "B", "X"), (3, "C", "X")])
    assert sorted(r.seller_id for r in sellers.inactive_sellers(m).collect()) == [2, 3]
    m_null = bundle(spark, order_headers=heads + [header(3, "2024-01-01", seller=None)], merchants=[(1, "A", "X")])
    assert sellers.inactive_sellers(m_null).count() == 0


def test_namesakes_merge_in_return_segments(spark):
    shoppers = [(1, "Sam", "Lee", "X", None), (2, "Sam", "Lee", "Y", None)]
    heads = [header(1, cust=1, status="Returned"), header(2, cust=2, status="Returned")]
    lines = [line(i, 1 + (i > 3)) for i in range(1, 7)]
    m = bundle(spark, shoppers=shoppers, order_headers=heads, order_lines=lines)
    rows = customers.customer_return_segments(m).collect()
    assert [(r.full_name, r.total_returns, r.cx_category) for r in rows] == [("Sam Lee", 6, "Frequently Returning")]


def test_top_customers_by_state_keeps_dense_rank_up_to_five(spark):
    counts = [9, 9, 8, 7, 6, 5, 4]
    shoppers = [(c, f"N{c}", "L", "X", None) for c in range(1, 8)]
    heads = [header(c, cust=c) for c in range(1, 8)]
    lines, iid = [], 0
    for c, n in zip(range(1, 8), counts):
        for _ in range(n):
            iid += 1
            lines.append(line(iid, c))
    m = bundle(spark, shoppers=shoppers, order_headers=heads, order_lines=lines)
    assert customers.top_customers_by_state(m).count() == 6


def test_provider_counts_an_order_shipped_twice_twice(spark):
    ships = [(1, 1, d("2024-01-11"), None, "P", "Delivered"), (2, 1, d("2024-01-12"), None, "P", "Delivered")]
    m = bundle(spark, order_headers=[header(1)], order_lines=[line(1, 1)], shipments=ships)
    r = fulfilment.provider_return_days(m).collect()[0]
    assert (r.order_handled, r.total_sale, r.average_days) == (2, money("20.00"), 0.0)


def test_current_orders_keeps_latest_version_and_is_idempotent(spark):
    heads = [header(1, status="Inprogress", at=T0), header(1, status="Completed", at=T0 + dt.timedelta(days=2)),
             header(1, status="Completed", at=T0 + dt.timedelta(days=2)), header(2, cust=None, status=None)]
    df = spark.createDataFrame(heads, "order_id bigint, order_date date, customer_id bigint, seller_id bigint, "
                                      "order_status string, updated_at timestamp_ntz")
    once = current_orders(df)
    assert sorted((r.order_id, r.order_status) for r in once.collect()) == [(1, "Completed"), (2, None)]
    assert sorted(current_orders(once).collect()) == sorted(once.collect())


def test_clean_shoppers_fills_address_only(spark):
    rows = [(1, " Ana", "B", "tx ", None), (1, " Ana", "B", "tx ", None), (2, "", None, None, "abc")]
    df = spark.createDataFrame(rows, "customer_id bigint, first_name string, last_name string, state string, address string")
    got = sorted(clean_shoppers(df).collect())
    assert [tuple(r) for r in got] == [(1, " Ana", "B", "tx ", "xxxx"), (2, "", None, None, "abc")]


# --- allocation -------------------------------------------------------------
def _requests(*qty, product=1):
    return [(i, 100 + i, None, None, 200 + i, product, q, T0) for i, q in enumerate(qty, start=1)]


def test_seller_return_reasons_split_by_status_and_share_per_seller(spark):
    heads = [
        header(1, seller=1), header(2, seller=1), header(3, seller=1), header(4, seller=2),
        # Order 5 moved from seller 1 to seller 2; only its latest version counts.
        header(5, seller=1), header(5, seller=2, at=T0 + dt.timedelta(hours=1)),
    ]
    ships = [
        (1, 1, d("2024-01-11"), d("2024-01-20"), "P", "Delivered"),
        (2, 2, d("2024-01-11"), d("2024-01-21"), "P", "Delivered"),
        (3, 3, d("2024-01-11"), d("2024-01-22"), "Q", "Lost"),
        (4, 3, d("2024-01-12"), None, "Q", "Delivered"),
        (5, 4, d("2024-01-11"), d("2024-01-25"), "P", "Returned"),
        (6, 5, d("2024-01-11"), d("2024-01-25"), None, "Returned"),
        (7, 99, d("2024-01-11"), d("2024-01-25"), "P", "Returned"),
    ]
    # The merchant row of seller 2 is stored twice: names repeat its groups as the raw table
    # does, but its shares are taken before names are attached and do not halve.
    merchants = [(1, "Seller One", None), (2, "Seller Two", None), (2, "Seller Two", None)]
    m = bundle(spark, order_headers=heads, shipments=ships, merchants=merchants)
    got = sorted((
        (r.seller_id, r.seller_name, r.shipping_providers, r.delivery_status, r.returned_shipments, round(r.seller_share, 6))
        for r in sellers.seller_return_reasons(m).collect()
    ), key=str)
    assert got == sorted([
        (1, "Seller One", "P", "Delivered", 2, round(2 / 3, 6)),
        (1, "Seller One", "Q", "Lost", 1, round(1 / 3, 6)),
        (2, "Seller Two", "P", "Returned", 1, 0.5),
        (2, "Seller Two", "P", "Returned", 1, 0.5),
        (2, "Seller Two", None, "Returned", 1, 0.5),
        (2, "Seller Two", None, "Returned", 1, 0.5),
    ], key=str)


def test_paid_to_shipped_days_uses_first_successful_payment(spark):
    heads = [header(i) for i in (1, 2, 3, 4)]
    pays = [
        (1, 1, d("2024-01-05"), "Payment Failed"),
        (2, 1, d("2024-01-12"), "Payment Successed"),
        (3, 1, d("2024-01-10"), "Payment Successed"),
        (4, 2, d("2024-01-15"), "PAYMENT SUCCESSED "),
        (5, 3, d("2024-01-10"), "Pending"),
        (6, 4, d("2024-01-10"), "Payment Successed"),
        (7, 5, d("2024-01-10"), "Payment Successed"),
        (8, 2, None, "Payment Successed"),
    ]
    ships = [
        (1, 1, d("2024-01-13"), None, "P", "Delivered"),
        (2, 2, d("2024-01-14"), None, "P", "Delivered"),
        (3, 3, d("2024-01-14"), None, "P", "Delivered"),
        (4, 4, None, None, "P", "In Transit"),
        (5, 5, d("2024-01-20"), None, "Q", "Delivered"),
    ]
    m = bundle(spark, order_headers=heads, payments=pays, shipments=ships)
    rows = fulfilment.paid_to_shipped_days(m).collect()
    assert [tuple(r) for r in rows] == [("P", 2, 1.0, 3, 1)]


def test_seller_ship_on_time_monthly_counts_three_days_as_on_time(spark):
    heads = [
        header(1, "2024-01-10", seller=1), header(2, "2024-02-01", seller=1), header(3, "2024-01-05", seller=None),
        header(4, "2024-01-10", seller=2),
        # Order 5 moved from seller 2 to seller 1; only its latest version counts.
        header(5, "2024-01-10", seller=2), header(5, "2024-01-10", seller=1, at=T0 + dt.timedelta(hours=1)),
    ]
    ships = [
        (1, 1, d("2024-01-13"), None, "P", "Delivered"),
        (2, 1, d("2024-01-14"), None, "P", "Delivered"),
        (3, 2, d("2024-02-01"), None, "P", "Delivered"),
        (4, 3, d("2024-01-20"), None, "P", "Delivered"),
        (5, 4, None, None, "P", "In Transit"),
        (6, 9, d("2024-01-11"), None, "P", "Delivered"),
        (7, 5, d("2024-01-11"), None, "P", "Delivered"),
    ]
    m = bundle(spark, order_headers=heads, shipments=ships)
    got = sorted(
        ((r.seller_id, r.year, r.month, r.shipments, r.on_time_shipments, round(r.on_time_share, 6))
         for r in sellers.seller_ship_on_time_monthly(m).collect()),
        key=str,
    )
    assert got == sorted([
        (1, 2024, 1, 3, 2, round(2 / 3, 6)),
        (1, 2024, 2, 1, 1, 1.0),
        (None, 2024, 1, 1, 0, 0.0),
    ], key=str)
