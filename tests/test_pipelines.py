"""Pipelines and streams: brute-force equality, restarts, read-backs and reruns."""

from __future__ import annotations

import itertools
import os
import time

import pandas as pd
import pyarrow.parquet as pq

from helpers import bundle, money
from marketlens.operators.curation import current_orders
from marketlens.plans import jobs, refresh
from marketlens.sources.csv_feeds import read_feed, write_feed
from marketlens.sources.tables import Marketplace, read_table
from marketlens.streaming.order_upsert import run_order_upsert


def brute_force_allocation(root):
    """Plain sequential loop over the requests, as one call after another would decide them."""
    def rd(table):
        return pd.read_parquet(os.path.join(root, f"{table}.parquet"))

    req = rd("order_requests").sort_values("seq")
    stored_orders = set(rd("order_headers").order_id.dropna())
    stored_items = set(rd("order_lines").order_item_id.dropna())
    known_c, known_s = set(rd("shoppers").customer_id.dropna()), set(rd("merchants").seller_id.dropna())
    stocks = {}
    for r in rd("stock_levels").itertuples():
        stocks.setdefault(r.product_id, []).append(None if pd.isna(r.stock) else int(r.stock))
    used_o, used_i, out = set(), set(), {}
    for r in req.itertuples():
        oid = None if pd.isna(r.order_id) else int(r.order_id)
        iid = None if pd.isna(r.order_item_id) else int(r.order_item_id)
        bad = (oid is None or iid is None or oid in stored_orders or iid in stored_items or oid in used_o
               or iid in used_i or (not pd.isna(r.customer_id) and r.customer_id not in known_c)
               or (not pd.isna(r.seller_id) and r.seller_id not in known_s))
        used_o.add(oid)
        used_i.add(iid)
        if bad:
            out[int(r.seq)] = "invalid"
            continue
        rows = stocks.get(r.product_id, [])
        q = None if pd.isna(r.quantity) else int(r.quantity)
        if q is not None and any(s is not None and s >= q for s in rows):
            stocks[r.product_id] = [None if s is None else s - q for s in rows]
            out[int(r.seq)] = "placed"
        else:
            out[int(r.seq)] = "unavailable"
    return out


_arrivals = itertools.count(int(time.time()) - 86_400, 2)


def _split_into_files(table, folder, parts):
    """Writes `table` as `parts` files that arrive in order.

    The file source takes files by modification time, which is kept in
    milliseconds; files written in the same millisecond would arrive in any
    order, so each file gets its own, later, time.
    """
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        t = next(_arrivals)
        os.utime(path, (t, t))


def test_upsert_equals_current_orders_for_any_split_and_restart(spark, small_root, scratch):
    table = pq.read_table(os.path.join(small_root, "order_headers.parquet"))
    src = os.path.join(scratch, "headers")
    _split_into_files(table.slice(0, table.num_rows // 3), src, 2)
    log, ck = os.path.join(scratch, "log"), os.path.join(scratch, "ck")
    run_order_upsert(spark, src, log, ck, files_per_batch=1)
    rest = os.path.join(scratch, "later")
    _split_into_files(table.slice(table.num_rows // 3), rest, 3)
    for f in sorted(os.listdir(rest)):
        os.rename(os.path.join(rest, f), os.path.join(src, "z-" + f))
    curated = run_order_upsert(spark, src, log, ck, files_per_batch=1)
    want = current_orders(read_table(spark, small_root, "order_headers"))
    assert sorted(tuple(r) for r in curated.collect()) == sorted(tuple(r) for r in want.collect())


def test_load_publishes_curated_tables_and_reruns_identically(spark, small_root, scratch):
    counts = {r.table_name: (r.raw_rows, r.curated_rows) for r in refresh.load_marketplace_tables(spark, small_root, scratch).collect()}
    assert counts["order_headers"][1] == read_table(spark, small_root, "order_headers").select("order_id").distinct().count()
    assert counts["categories"][0] == counts["categories"][1]
    first = sorted(spark.read.parquet(os.path.join(scratch, "curated", "shoppers")).collect())
    refresh.load_marketplace_tables(spark, small_root, scratch)
    assert sorted(spark.read.parquet(os.path.join(scratch, "curated", "shoppers")).collect()) == first
    for check in refresh.CHECKS:
        assert os.path.isdir(os.path.join(scratch, "checks", check))


def test_feed_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up dimension rows with the characters that break naive CSV writers.
    rows = [(1, 'Tea, "Earl" Grey', money("1.50"), None, 2), (2, "line\nbreak", None, money("0.00"), None),
            (3, "", money("9.99"), money("1.00"), 1), (4, None, None, None, None), (5, "Café 東京 ", money("5.00"), None, 3)]
    m = bundle(spark, products=rows)
    folder = os.path.join(scratch, "products")
    write_feed(m.products.repartition(2), folder, "products")
    raw = open(sorted(p for p in (os.path.join(folder, f) for f in os.listdir(folder)) if os.path.getsize(p))[0], "rb").read()
    assert raw.startswith("﻿product_id,".encode()) and not raw.endswith(b"\n")
    loaded = read_feed(spark, folder, "products")
    assert sorted(loaded.collect(), key=str) == sorted(m.products.collect(), key=str)


def test_csv_round_trip_job_has_no_mismatch(spark, small_root, scratch):
    for r in refresh.csv_dimension_roundtrip(spark, small_root, scratch).collect():
        assert (r.loaded_rows, r.mismatched_rows) == (r.source_rows, 0), r.table_name


def test_place_orders_writes_three_consistent_tables(spark, small_root, scratch):
    placed = refresh.place_orders(spark, small_root, scratch, as_of="2024-07-01")
    n = placed.count()
    assert n > 0 and placed.filter("order_date != DATE'2024-07-01' OR order_status IS NOT NULL").count() == 0
    updated = refresh.updated_marketplace(spark, small_root, scratch)
    for name in ("order_headers", "order_lines"):
        stored = read_table(spark, small_root, name)
        added = updated.raw(name).exceptAll(stored)
        assert added.count() == n and updated.raw(name).count() == stored.count() + n
        # Only the new rows are written.
        assert spark.read.parquet(os.path.join(scratch, f"new_{name}")).count() == n
    lines = updated.raw("order_lines").join(placed.select("order_item_id"), "order_item_id", "left_semi")
    assert sorted(lines.collect()) == sorted(placed.select(lines.columns).collect())
    new_stock = updated.stock_levels
    assert sorted(map(tuple, new_stock.collect()), key=str) == sorted(map(tuple, jobs.decrement_stock(spark, small_root).collect()), key=str)
    old = read_table(spark, small_root, "stock_levels")
    sold = placed.groupBy("product_id").sum("quantity").withColumnRenamed("sum(quantity)", "sold")
    check = old.join(sold, "product_id", "left").join(new_stock.withColumnRenamed("stock", "new"), "inventory_id")
    assert check.filter("coalesce(stock - coalesce(sold, 0), -999999) != coalesce(new, -999999)").count() == 0


def test_placing_again_adds_nothing_twice(spark, small_root, scratch):
    def tables():
        m = refresh.updated_marketplace(spark, small_root, scratch)
        return [sorted(map(str, m.raw(t).collect())) for t in ("order_headers", "order_lines", "stock_levels")]

    refresh.place_orders(spark, small_root, scratch, as_of="2024-07-01")
    first = tables()
    refresh.place_orders(spark, small_root, scratch, as_of="2024-07-01")
    assert tables() == first


def test_nightly_refresh_counts_match_reports(spark, small_root, scratch):
    counts = {r.report_name: r.row_count for r in refresh.nightly_refresh(spark, small_root, scratch).collect()}
    assert len(counts) == 32
    m = Marketplace(spark, small_root)
    for name in ("top_products", "payment_status_share", "customers_without_orders", "shipping_delay_details"):
        assert counts[name] == refresh.REPORTS[name](m).count(), name
        assert os.path.isdir(os.path.join(scratch, "reports", name))


def test_nightly_refresh_takes_a_run_date(spark, small_root, scratch):
    refresh.nightly_refresh(spark, small_root, scratch, as_of="2023-03-01")
    written = spark.read.parquet(os.path.join(scratch, "reports", "monthly_sales"))
    assert (written.agg({"year": "min"}).first()[0], written.filter("year = 2021").agg({"month": "min"}).first()[0]) == (2021, 7)


def test_create_tables_never_replaces_and_append_fills_defaults(spark, scratch):
    from marketlens.sources.tables import append_rows, create_tables

    create_tables(spark, scratch, ["shoppers"])
    empty = read_table(spark, scratch, "shoppers")
    assert empty.count() == 0
    try:
        create_tables(spark, scratch, ["shoppers"])
        raise AssertionError("an existing table was replaced")
    except Exception as err:  # Spark refuses to overwrite the existing folder
        assert "already exists" in str(err).lower() or "path_already_exists" in str(err).lower()
    rows = spark.createDataFrame([(7, "Ana", "Bo")], "customer_id bigint, first_name string, last_name string")
    got = append_rows(empty, rows, "shoppers").collect()
    assert [tuple(r) for r in got] == [(7, "Ana", "Bo", None, "xxxx")]


def test_csv_roundtrip_ignores_the_files_of_earlier_runs(spark, small_root, tmp_path):
    for _ in range(2):
        rows = refresh.csv_dimension_roundtrip(spark, small_root, str(tmp_path)).collect()
        assert all(r.source_rows == r.loaded_rows and r.mismatched_rows == 0 for r in rows)
    assert len(list((tmp_path / "feeds").iterdir())) == 2


def test_streams_read_a_replaced_table_whole(spark, small_root, scratch):
    names = ["order_requests", "products", "shoppers", "merchants", "order_headers", "order_lines", "stock_levels"]
    tables = {n: pq.read_table(os.path.join(small_root, f"{n}.parquet")) for n in names}
    for share in (3, 1):
        for name, table in tables.items():
            part = table.slice(0, len(table) // share) if name in ("order_requests", "order_headers") else table
            pq.write_table(part, os.path.join(scratch, f"{name}.parquet"))
        assert jobs.stream_orders(spark, scratch).count() == len(tables["order_requests"]) // share
        assert jobs.incremental_order_upsert(spark, scratch).count() == jobs.current_orders(spark, scratch).count()
