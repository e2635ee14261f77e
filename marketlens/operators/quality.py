"""Key, link and width checks over the raw tables.

Parquet enforces neither primary nor foreign keys nor declared text widths,
so the loader runs these checks and writes their findings beside the curated
tables.  Each check returns the violations as rows; an empty result means the
check passed.  Keys are dealt to tasks by their number, so that a task's memory
does not grow with the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.partitions import tasks_for
from marketlens.sources.schemas import LINKS, MODEL_TABLES, SPECS
from marketlens.sources.tables import Marketplace


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_violations(m: Marketplace) -> DataFrame:
    """Per table, key values that are NULL or held by more than one row, with their row count."""
    frames = []
    for spec in MODEL_TABLES:
        keys = m.raw(spec.name).select(spec.key)
        counts = keys.repartition(tasks_for(keys), spec.key).groupBy(spec.key).agg(F.count(F.lit(1)).alias("row_count"))
        frames.append(
            counts.filter(F.col(spec.key).isNull() | (F.col("row_count") > 1)).select(
                F.lit(spec.name).alias("table_name"), F.col(spec.key).cast("long").alias("key_value"), "row_count"
            )
        )
    return _union(frames)


def foreign_key_violations(m: Marketplace) -> DataFrame:
    """Per link, non-NULL child values with no parent row, with the number of child rows holding them.

    Child rows stream past a task's share of the parent keys; only orphans are counted.
    """
    frames = []
    tasks = {name: tasks_for(m.raw(name)) for name in {t for child, _, parent in LINKS for t in (child, parent)}}
    for child, column, parent in LINKS:
        parent_key = SPECS[parent].key
        values = m.raw(child).select(column).filter(F.col(column).isNotNull())
        parents = m.raw(parent).select(F.col(parent_key).alias(column))
        if tasks[parent] == 1:
            # No more keys than a task is given.
            parents = F.broadcast(parents)
        else:
            parents = parents.repartition(max(tasks[child], tasks[parent]), column).hint("shuffle_hash")
        orphans = values.join(parents, column, "left_anti").groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
        frames.append(
            orphans.select(
                F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
                F.col(column).cast("long").alias("key_value"), "row_count",
            )
        )
    return _union(frames)


def length_violations(m: Marketplace) -> DataFrame:
    """Text values longer than their declared width, in Unicode code points."""
    frames = []
    for spec in MODEL_TABLES:
        first = spec.schema.fields[0].name
        df = m.raw(spec.name)
        for column, width in spec.widths.items():
            frames.append(
                df.filter(F.length(column) > width).select(
                    F.lit(spec.name).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(first).cast("long").alias("key_value"), F.length(column).cast("int").alias("actual_length"),
                )
            )
    return _union(frames).distinct()


def _pk_sql() -> str:
    parts = [
        f"SELECT '{s.name}' AS table_name, CAST({s.key} AS BIGINT) AS key_value, count(*) AS row_count "
        f"FROM {s.name} GROUP BY {s.key} HAVING {s.key} IS NULL OR count(*) > 1"
        for s in MODEL_TABLES
    ]
    return "\nUNION ALL\n".join(parts)


def _fk_sql() -> str:
    parts = [
        f"SELECT '{c}' AS table_name, '{col}' AS column_name, CAST({col} AS BIGINT) AS key_value, count(*) AS row_count "
        f"FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {SPECS[p].key} FROM {p} WHERE {SPECS[p].key} IS NOT NULL) "
        f"GROUP BY {col}"
        for c, col, p in LINKS
    ]
    return "\nUNION ALL\n".join(parts)


def _length_sql() -> str:
    parts = [
        f"SELECT DISTINCT '{s.name}' AS table_name, '{col}' AS column_name, "
        f"CAST({s.schema.fields[0].name} AS BIGINT) AS key_value, CAST(length({col}) AS INTEGER) AS actual_length "
        f"FROM {s.name} WHERE length({col}) > {w}"
        for s in MODEL_TABLES
        for col, w in s.widths.items()
    ]
    return "\nUNION\n".join(parts)


PRIMARY_KEY_VIOLATIONS_SQL = _pk_sql()
FOREIGN_KEY_VIOLATIONS_SQL = _fk_sql()
LENGTH_VIOLATIONS_SQL = _length_sql()
