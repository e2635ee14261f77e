"""Ship-by dates that hold nine times out of ten, learned from past orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import attach_totals, loosely, to_date
from marketlens.sources.tables import Marketplace

KEPT_SHARE = 0.9
#: Sellers with fewer past orders get the days learned from all sellers.
OWN_DAYS_FROM = 200


def orders_with_shipping(m: Marketplace) -> DataFrame:
    """Current orders with `shipped`, the day their first shipment left, NULL if none has."""
    return m.orders.join(m.shipments.groupBy("order_id").agg(F.min("shipping_date").alias("shipped")), "order_id", "left")


def promised_days(orders: DataFrame, cutoff: dt.date) -> DataFrame:
    """(seller_id, days) learned from orders placed and shipped before `cutoff`; the row without a seller is for all others.

    The days are those within which closest to nine out of ten orders were shipped.
    """
    past = orders.filter((F.col("order_date") < F.lit(cutoff)) & (F.col("shipped") < F.lit(cutoff)))
    took = F.greatest(F.datediff("shipped", "order_date"), F.lit(0))
    counts = past.groupBy("seller_id", took.alias("days")).count()
    # Each count goes to its seller and to the sum over all.
    groups = F.explode(F.array_distinct(F.array("seller_id", F.lit(None).cast("long")))).alias("seller_id")
    counts = counts.select(groups, "days", "count").groupBy("seller_id", "days").agg(F.sum("count").alias("count"))
    seller = Window.partitionBy("seller_id")
    shares = counts.withColumns({"orders": F.sum("count").over(seller), "upto": F.sum("count").over(seller.orderBy("days"))})
    off = F.abs(F.col("upto") / F.col("orders") - KEPT_SHARE)
    return shares.filter((F.col("orders") >= OWN_DAYS_FROM) | F.col("seller_id").isNull()).groupBy("seller_id").agg(F.min_by("days", F.struct(off, -F.col("days"))).alias("days"))


def with_promises(orders: DataFrame, cutoff: dt.date) -> DataFrame:
    """`orders` with promised_date; it is NULL while there is no past order to learn from."""
    days = promised_days(orders, cutoff)
    everyone = days.filter("seller_id IS NULL").agg(F.max("days").alias("any_days"))
    own = days.filter("seller_id IS NOT NULL").withColumnRenamed("days", "own_days")
    promised = attach_totals(orders.join(own, "seller_id", "left"), everyone)
    return promised.withColumn("promised_date", F.date_add("order_date", F.coalesce("own_days", "any_days"))).drop("own_days", "any_days")


def promise_ship_dates(m: Marketplace, as_of: dt.date | str | None = "2024-07-01", cutoff: dt.date | str = "2024-04-01") -> DataFrame:
    """A ship-by date for every order in progress that has not shipped, and whether it has passed by `as_of`."""
    waiting = with_promises(orders_with_shipping(m), to_date(cutoff)).filter(loosely("order_status", "Inprogress") & F.col("shipped").isNull())
    overdue = F.coalesce(F.col("promised_date") < F.lit(to_date(as_of)), F.lit(False))
    return waiting.select("order_id", "order_date", "seller_id", "promised_date", overdue.alias("overdue"))


def kept_promises(m: Marketplace, cutoff: dt.date | str = "2024-04-01") -> DataFrame:
    """One row on shipped orders placed from `cutoff` on: their number, the share shipped in time, and the mean days promised."""
    cutoff = to_date(cutoff)
    later = with_promises(orders_with_shipping(m), cutoff).filter((F.col("order_date") >= F.lit(cutoff)) & F.col("shipped").isNotNull())
    return later.agg(
        F.count(F.lit(1)).alias("orders"), F.avg((F.col("shipped") <= F.col("promised_date")).cast("int")).alias("kept_share"),
        F.avg(F.datediff("promised_date", "order_date")).alias("mean_days_promised"),
    )
