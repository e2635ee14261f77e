"""Property tests on random small inputs (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import numpy as np
from helpers import bundle
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens.functions.ranking import global_rank
from marketlens.operators import fulfilment, sellers

T0 = dt.datetime(2024, 7, 1, 9, 0)
DAY = dt.date(2024, 6, 1)
SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

request = st.tuples(
    st.integers(0, 6),                                # order id (small range forces reuse)
    st.one_of(st.none(), st.sampled_from([1, 9])),    # customer: none, known, unknown
    st.sampled_from([1, 2, 3]),                       # product: 3 has no stock rows
    st.one_of(st.none(), st.integers(-3, 12)),        # quantity
)


def sequential(stock_rows, requests, stored_order=5):
    """Decide requests one after another, as repeated calls of the sale procedure would."""
    stocks = {}
    for pid, s in stock_rows:
        stocks.setdefault(pid, []).append(s)
    used_orders, used_items, out = set(), set(), []
    for seq, (oid, cust, pid, qty) in enumerate(requests, start=1):
        item = 1000 + seq
        bad = oid == stored_order or oid in used_orders or item in used_items or cust == 9
        used_orders.add(oid)
        used_items.add(item)
        if bad:
            out.append("invalid")
            continue
        rows = stocks.get(pid, [])
        if qty is not None and any(s is not None and s >= qty for s in rows):
            stocks[pid] = [None if s is None else s - qty for s in rows]
            out.append("placed")
        else:
            out.append("unavailable")
    return out


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=1, max_size=40))
def test_global_rank_equals_window_rank(spark, values):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.createDataFrame(list(enumerate(values)), "k int, v int")
    w = Window.orderBy(F.col("v").asc_nulls_last())
    for dense, fn in ((False, F.rank), (True, F.dense_rank)):
        ours = global_rank(df, "v", out="r", dense=dense, descending=False, nulls_first=False).select("k", "r")
        ref = df.select("k", fn().over(w).alias("r"))
        assert sorted(ours.collect()) == sorted(ref.collect())


shipment = st.tuples(
    st.integers(1, 6),                                            # order id: 6 has no header
    st.booleans(),                                                # returned?
    st.one_of(st.none(), st.sampled_from(["P", "Q"])),            # provider
    st.one_of(st.none(), st.sampled_from(["Delivered", "Lost", "Returned"])),
)


@SETTINGS
@given(
    sellers_of=st.lists(st.one_of(st.none(), st.integers(1, 3)), min_size=5, max_size=5),
    ships=st.lists(shipment, max_size=15),
)
def test_seller_return_shares_add_up(spark, sellers_of, ships):
    heads = [(oid, DAY, 1, seller, "Completed", T0) for oid, seller in enumerate(sellers_of, start=1)]
    rows = [
        (i, oid, DAY, DAY if returned else None, provider, status)
        for i, (oid, returned, provider, status) in enumerate(ships, start=1)
    ]
    m = bundle(spark, order_headers=heads, shipments=rows, merchants=[(1, "S1", None), (2, "S2", None)])
    got = sellers.seller_return_reasons(m).collect()
    seller_of = dict(enumerate(sellers_of, start=1))
    want = {}
    for oid, returned, _, _ in ships:
        if returned and oid in seller_of:
            want[seller_of[oid]] = want.get(seller_of[oid], 0) + 1
    counted, shares = {}, {}
    for r in got:
        counted[r.seller_id] = counted.get(r.seller_id, 0) + r.returned_shipments
        shares[r.seller_id] = shares.get(r.seller_id, 0.0) + r.seller_share
    assert counted == want
    assert all(abs(v - 1.0) < 1e-9 for v in shares.values())


payment = st.tuples(
    st.integers(1, 5),                                                          # order id: 5 has no header
    st.one_of(st.none(), st.integers(0, 20)),                                   # payment day
    st.one_of(st.none(), st.sampled_from(["Payment Successed", " payment successed", "Payment Failed"])),
)
shipped = st.tuples(st.integers(1, 5), st.one_of(st.none(), st.integers(0, 20)), st.sampled_from(["P", "Q"]))


@SETTINGS
@given(pays=st.lists(payment, max_size=12), ships=st.lists(shipped, max_size=12))
def test_paid_to_shipped_days_equals_loop(spark, pays, ships):
    heads = [(oid, DAY, 1, 1, "Completed", T0) for oid in range(1, 5)]
    pay_rows = [
        (i, oid, None if day is None else DAY + dt.timedelta(days=day), status)
        for i, (oid, day, status) in enumerate(pays, start=1)
    ]
    ship_rows = [
        (i, oid, None if day is None else DAY + dt.timedelta(days=day), None, provider, "Delivered")
        for i, (oid, day, provider) in enumerate(ships, start=1)
    ]
    m = bundle(spark, order_headers=heads, payments=pay_rows, shipments=ship_rows)
    got = {r.shipping_providers: tuple(r)[1:] for r in fulfilment.paid_to_shipped_days(m).collect()}
    paid = {}
    for oid, day, status in pays:
        if day is not None and status is not None and status.strip().lower() == "payment successed":
            paid[oid] = min(paid.get(oid, day), day)
    waits = {}
    for oid, day, provider in ships:
        if day is not None and oid in paid and oid <= 4:
            waits.setdefault(provider, []).append(day - paid[oid])
    want = {p: (len(w), sum(w) / len(w), max(w), sum(x < 0 for x in w)) for p, w in waits.items()}
    assert {p: (v[0], round(v[1], 9), v[2], v[3]) for p, v in got.items()} == {
        p: (v[0], round(v[1], 9), v[2], v[3]) for p, v in want.items()
    }



@SETTINGS
@given(
    orders=st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 2)), st.integers(0, 60)), min_size=4, max_size=4),
    ships=st.lists(st.tuples(st.integers(1, 5), st.one_of(st.none(), st.integers(0, 70))), max_size=12),
)
def test_seller_ship_on_time_monthly_equals_loop(spark, orders, ships):
    placed = {oid: (seller, DAY + dt.timedelta(days=day)) for oid, (seller, day) in enumerate(orders, start=1)}
    heads = [(oid, when, 1, seller, "Completed", T0) for oid, (seller, when) in placed.items()]
    ship_rows = [
        (i, oid, None if day is None else DAY + dt.timedelta(days=day), None, "P", "Delivered")
        for i, (oid, day) in enumerate(ships, start=1)
    ]
    m = bundle(spark, order_headers=heads, shipments=ship_rows)
    got = {(r.seller_id, r.year, r.month): (r.shipments, r.on_time_shipments)
           for r in sellers.seller_ship_on_time_monthly(m).collect()}
    want = {}
    for oid, day in ships:
        if day is None or oid not in placed:
            continue
        seller, when = placed[oid]
        key = (seller, when.year, when.month)
        n, on_time = want.get(key, (0, 0))
        want[key] = (n + 1, on_time + ((DAY + dt.timedelta(days=day) - when).days <= 3))
    assert got == want
