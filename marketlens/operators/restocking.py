"""Stock movements: transfers between warehouses, and what restocking levels would have cost in lost sales."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import to_date
from marketlens.operators.inventory import LOW_STOCK_BELOW
from marketlens.sources.tables import Marketplace


def plan_stock_transfers(m: Marketplace, below: int = LOW_STOCK_BELOW) -> DataFrame:
    """Units to move from stock rows above `below` to rows of the same product under it.

    A product's missing units and its spare ones are each numbered through its
    rows, by warehouse and inventory id; equal numbers meet.  Both numberings are
    walked side by side, so the work grows with the rows, not with their pairs.
    """
    lacks = F.col("stock") < below
    rows = m.stock_levels.filter(F.col("stock") != below).withColumns({"lacks": lacks, "units": F.abs(F.lit(below) - F.col("stock").cast("long"))})
    product = Window.partitionBy("product_id")
    earlier = product.orderBy("warehouse_id", "inventory_id").rowsBetween(Window.unboundedPreceding, -1)
    missing, spare = F.when(F.col("lacks"), F.col("units")), F.when(~F.col("lacks"), F.col("units"))
    numbered = rows.select(
        "product_id", "inventory_id", "warehouse_id", "lacks",
        F.coalesce(F.when(F.col("lacks"), F.sum(missing).over(earlier)).otherwise(F.sum(spare).over(earlier)), F.lit(0)).alias("start"),
        F.least(F.coalesce(F.sum(missing).over(product), F.lit(0)), F.coalesce(F.sum(spare).over(product), F.lit(0))).alias("moved"),
    )
    by_start = product.orderBy("start", "lacks")
    upto = by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    row = F.struct("inventory_id", "warehouse_id")
    stretches = numbered.select(
        "product_id", F.last(F.when(~F.col("lacks"), row), ignorenulls=True).over(upto).alias("giver"),
        F.last(F.when(F.col("lacks"), row), ignorenulls=True).over(upto).alias("taker"),
        (F.least(F.lead("start").over(by_start), "moved") - F.col("start")).alias("units"),
    )
    return stretches.filter("units > 0").select(
        "product_id", F.col("giver.inventory_id").alias("from_inventory_id"), F.col("giver.warehouse_id").alias("from_warehouse_id"),
        F.col("taker.inventory_id").alias("to_inventory_id"), F.col("taker.warehouse_id").alias("to_warehouse_id"), "units",
    )


PLAN_STOCK_TRANSFERS_SQL = """
WITH numbered AS (
  SELECT *, stock < 10 AS lacks, abs(10 - stock) AS units,
         sum(abs(10 - stock)) OVER (PARTITION BY product_id, stock < 10 ORDER BY warehouse_id, inventory_id) AS upto
  FROM stock_levels WHERE stock <> 10)
SELECT g.product_id, g.inventory_id, g.warehouse_id, t.inventory_id, t.warehouse_id,
       CAST(least(g.upto, t.upto) - greatest(g.upto - g.units, t.upto - t.units) AS BIGINT) AS moved
FROM numbered g JOIN numbered t ON g.product_id = t.product_id AND NOT g.lacks AND t.lacks
WHERE least(g.upto, t.upto) > greatest(g.upto - g.units, t.upto - t.units)
"""


def daily_demand(m: Marketplace, first_day: dt.date, days: int) -> DataFrame:
    """(product_id, demand): each product's wanted units by day, as (day, units) entries; days count from 0."""
    orders = m.orders.filter(F.col("order_date").between(F.lit(first_day), F.lit(first_day + dt.timedelta(days=days - 1))))
    wanted = m.lines.filter("quantity > 0 AND product_id IS NOT NULL").select("order_id", "product_id", "quantity")
    daily = wanted.join(orders.select("order_id", F.datediff("order_date", F.lit(first_day)).alias("day")), "order_id").groupBy("product_id", "day").agg(
        F.sum("quantity").alias("units"))
    return daily.groupBy("product_id").agg(F.collect_list(F.struct("day", "units")).alias("demand"))


def _replay(demand: np.ndarray, target: np.ndarray, lead_days: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lost units, days with losses and mean stock at day's end, for a row of daily demand and a target per product.

    What was sold in a day is ordered again at its end: that brings stock and
    units on order back to the target.
    """
    stock, lost, short, held = target.copy(), *(np.zeros(len(target), dtype=np.int64) for _ in range(3))
    sold = np.zeros_like(demand)
    for day in range(demand.shape[1]):
        if day >= lead_days:
            stock += sold[:, day - lead_days]
        sold[:, day] = np.minimum(stock, demand[:, day])
        stock -= sold[:, day]
        missed = demand[:, day] - sold[:, day]
        lost += missed
        short += missed > 0
        held += stock
    return lost, short, held / demand.shape[1]


def simulate_restocking(m: Marketplace, first_day: dt.date | str = "2023-07-01", days: int = 366, cover_days: tuple[int, ...] = (14, 28, 56),
                        lead_days: int = 7) -> DataFrame:
    """Replay each product's demand day by day, with stock for `cover_days` of its mean demand.

    One row per product with demand and level.  Stock is filled up to the target
    every evening and arrives `lead_days` later; demand that finds no stock is lost.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch.column("demand")
            row = np.repeat(np.arange(batch.num_rows), entries.value_lengths().to_numpy(zero_copy_only=False))
            day, units = (entries.flatten().field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            demand = np.zeros((batch.num_rows, days), dtype=np.int64)
            demand[row, day] = units
            total = demand.sum(axis=1)
            for cover in cover_days:
                target = -(-total * cover // days)
                lost, short, held = _replay(demand, target, lead_days)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("product_id"), pa.array(np.full(len(total), cover, dtype=np.int32)), pa.array(target), pa.array(total),
                     pa.array(lost), pa.array(short.astype(np.int32)), pa.array(held)],
                    ["product_id", "cover_days", "target_stock", "demand_units", "lost_units", "stockout_days", "mean_stock"],
                )

    schema = "product_id long, cover_days int, target_stock long, demand_units long, lost_units long, stockout_days int, mean_stock double"
    return daily_demand(m, to_date(first_day), days).mapInArrow(run, schema)
