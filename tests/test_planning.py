"""Statements, journeys, stock planning, ship-by promises, profiles and erasure on small tables made up here."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from helpers import bundle, d, money, rows_of

from marketlens.operators import journeys, profile, restocking, ship_promises, statements
from marketlens.plans import refresh
from marketlens.sources.schemas import SPECS

T0 = dt.datetime(2024, 1, 1, 12, 0)


def header(oid, date="2024-01-10", cust=1, seller=1, status="Completed", at=T0):
    return (oid, d(date), cust, seller, status, at)


def test_statement_carries_its_balance_over_months_without_entries(spark):
    m = bundle(
        spark, order_headers=[header(1), header(2), header(3, seller=None), header(4, seller=2)],
        order_lines=[(1, 1, 1, 2, money("10.00")), (2, 2, 1, 1, money("5.00")), (3, 2, 1, None, money("9.00"))],
        payments=[(1, 1, d("2024-03-02"), " payment successed "), (2, 1, d("2024-03-01"), "Payment Failed"), (3, 2, d("2024-05-09"), "Payment Successed"),
                  (4, 1, d("2024-05-20"), "Refunded"), (5, 3, d("2024-03-02"), "Payment Successed"), (6, 4, d("2024-07-01"), "Payment Successed")],
        # Returned a day before the refund, and once more: reversed once.
        shipments=[(1, 1, d("2024-03-03"), d("2024-05-19"), "x", "Returned"), (2, 1, d("2024-03-03"), d("2024-06-01"), "x", "Returned")],
    )
    rows = sorted(tuple(r)[1:] for r in statements.seller_statements(m).collect())
    assert rows == [
        (d("2024-03-01"), money(0), money(20), money(0), money(20)),
        (d("2024-04-01"), money(20), money(0), money(0), money(20)),
        (d("2024-05-01"), money(20), money(5), money(20), money(5)),
        (d("2024-06-01"), money(5), money(0), money(0), money(5)),
    ]


def test_journeys_follow_dates_then_kinds(spark):
    m = bundle(
        spark, order_headers=[header(1), header(2), header(3)],
        payments=[(2, 1, d("2024-01-10"), "Payment Successed"), (1, 1, d("2024-01-10"), "Payment Failed"), (3, 2, d("2024-01-09"), None),
                  (4, 99, d("2024-01-09"), None), (5, 3, None, "Refunded")],
        shipments=[(1, 1, d("2024-01-14"), d("2024-01-14"), "x", "Returned")],
    )
    assert {r.path: (r.orders, r.mean_days) for r in journeys.order_journeys(m).collect()} == {
        "ordered > payment failed > payment successed > shipped > returned": (1, 4.0), "pending > ordered": (1, 1.0), "ordered": (1, 0.0)}


def test_transfers_fill_missing_units_in_order(spark):
    day = d("2024-01-01")
    m = bundle(spark, stock_levels=[(1, 7, 2, 1, day), (2, 7, 30, 2, day), (3, 7, 5, 3, day), (4, 7, None, 4, day), (5, 8, 3, 1, day), (6, 9, 50, 1, day),
                                    (7, 5, 0, 1, day), (8, 5, 13, 2, day), (9, 5, 14, 3, day), (10, 5, 10, 4, day)])
    moves = sorted((r.product_id, r.from_inventory_id, r.to_inventory_id, r.units) for r in restocking.plan_stock_transfers(m).collect())
    assert moves == [(5, 8, 7, 3), (5, 9, 7, 4), (7, 2, 1, 8), (7, 2, 3, 5)]


def test_replay_loses_what_arrives_too_late(spark):
    # Ten units a day for 14 days, with stock for five of them.
    days = [header(i, f"2024-01-{i:02d}") for i in range(1, 15)]
    m = bundle(spark, order_headers=days, order_lines=[(i, i, 1, 10, None) for i in range(1, 15)] + [(99, 1, 2, -3, None)])
    rows = restocking.simulate_restocking(m, "2024-01-01", 14, cover_days=(5, 7)).collect()
    assert sorted((r.cover_days, r.target_stock, r.demand_units, r.lost_units, r.stockout_days) for r in rows) == [(5, 50, 140, 40, 4), (7, 70, 140, 0, 0)]
    # Evenings with stock left: 40, 30, 20 and 10 units, or 60 down to 10.
    assert {r.cover_days: round(r.mean_stock, 6) for r in rows} == {5: round(100 / 14, 6), 7: 15.0}


def test_more_cover_never_loses_more(spark, small_root):
    from marketlens.plans import jobs

    lost = {}
    for r in jobs.simulate_restocking(spark, small_root).collect():
        lost.setdefault(r.product_id, {})[r.cover_days] = r.lost_units
    assert lost and all(x[14] >= x[28] >= x[56] for x in lost.values())


def test_promises_come_from_the_past_only(spark):
    # Nine of ten past orders left within 3 days; the late ones took 30 and say nothing about the promise.
    past = [header(i, "2024-01-10") for i in range(10)]
    later = [header(20, "2024-05-01"), header(21, "2024-05-01", status=" inprogress"), header(22, "2024-06-30", status="Inprogress", seller=None)]
    shipped = [(i, i, d("2024-01-13" if i else "2024-01-29"), None, "x", "Shipped") for i in range(10)] + [(20, 20, d("2024-05-31"), None, "x", "Shipped")]
    m = bundle(spark, order_headers=past + later, shipments=shipped)
    rows = sorted((r.order_id, r.promised_date, r.overdue) for r in ship_promises.promise_ship_dates(m).collect())
    assert rows == [(21, d("2024-05-04"), True), (22, d("2024-07-03"), False)]
    assert tuple(ship_promises.kept_promises(m).collect()[0]) == (1, 0.0, 3.0)


def test_promises_hold_nine_times_out_of_ten(spark):
    from marketlens.sources.tables import Marketplace

    kept = ship_promises.kept_promises(Marketplace(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))).collect()[0]
    assert kept.orders >= 1000 and 0.85 <= kept.kept_share <= 0.95


def test_profile_tells_gaps_from_empty_text(spark):
    table = spark.createDataFrame([("", 9), ("", 10), (None, None), ("é", 10), ("Z", 9)], "name string, n int")
    got = {r.column_name: tuple(r)[2:] for r in profile.profile_table(table, "t").collect()}
    assert got == {"name": (5, 1, 3, 2, "", "é"), "n": (5, 1, 2, 2, "9", "10")}
    assert {tuple(r)[2:] for r in profile.profile_table(table.limit(0), "t").collect()} == {(0, 0, 0, 0, None, None)}


@pytest.mark.parametrize("repeat", [1, 2])
def test_erasure_keeps_orders_and_reruns_alike(spark, scratch, repeat):
    tables = {
        "shoppers": [(1, "A", "B", "X", None), (2, "C", "D", "X", None), (3, "E", "F", "X", None), (4, "G", "H", "X", None)],
        # Customer 1 is gone, 2 came back, 3 asks for an order, 4 never ordered, 5 is gone and in no other table.
        "order_headers": [header(1, "2022-06-30", 1), header(1, "2022-06-30", 1, status="Old", at=T0 - dt.timedelta(1)), header(2, "2020-01-01", 2),
                          header(3, "2022-07-01", 2), header(4, "2020-01-01", 3), header(5, "2020-01-01", 5), header(6, "2020-01-01", None)],
        "order_requests": [(1, 9, 3, 1, 9, 1, 1, T0)],
    }
    root, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    for name, spec in SPECS.items():
        spark.createDataFrame(tables.get(name, []), spec.schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    for _ in range(repeat):
        orders = refresh.erase_inactive_customers(spark, root, out)
    assert sorted((r.order_id, r.customer_id) for r in orders.collect()) == [(1, None), (2, 2), (3, 2), (4, 3), (5, None), (6, None)]
    stored = spark.read.parquet(os.path.join(out, "order_headers.parquet"))
    assert stored.count() == 7 and stored.filter("customer_id IN (1, 5)").count() == 0
    assert sorted(r[0] for r in rows_of(spark.read.parquet(os.path.join(out, "shoppers.parquet")))) == [2, 3, 4]
