"""Test helpers: DuckDB over the raw tables, row normalisation, small bundles."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from marketlens.sources.schemas import SPECS
from marketlens.sources.tables import Marketplace

TABLES = list(SPECS)


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def sql_rows(con, sql):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def as_multiset(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def bundle(spark, **tables) -> Marketplace:
    """A Marketplace built from small row lists; tables not given are empty."""
    frames = {}
    for name, spec in SPECS.items():
        frames[name] = spark.createDataFrame(tables.get(name, []), spec.schema)
    return Marketplace(spark, None, **frames)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def money(x) -> decimal.Decimal:
    return decimal.Decimal(str(x)).quantize(decimal.Decimal("0.01"))
