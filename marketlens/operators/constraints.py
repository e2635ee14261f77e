"""Turn away rows that break a declared width or link, and everything that depends on them.

Tables are judged parents first.  A child row is accepted only if each of its
links is NULL or names an accepted parent, so a rejected shopper takes its orders
along, and these their lines, payments and shipments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.schemas import LINKS, SPECS

WIDTH, LINK = "width", "link"
VIOLATIONS = "violations"


def flag_violations(table: DataFrame, name: str, accepted: dict[str, DataFrame]) -> DataFrame:
    """`table` with `violations`, an array of (column_name, reason) that is empty for acceptable rows.

    `accepted` holds the accepted rows of the tables that `name` links to.  NULL text
    and NULL links break nothing.
    """

    def broken(column: str, reason: str, condition: F.Column) -> F.Column:
        return F.when(condition, F.struct(F.lit(column).alias("column_name"), F.lit(reason).alias("reason")))

    checks = [broken(c, WIDTH, F.length(c) > width) for c, width in SPECS[name].widths.items()]
    flagged = table
    for child, column, parent in LINKS:
        if child == name:
            known = f"_known_{column}"
            keys = accepted[parent].select(F.col(SPECS[parent].key).alias(column)).distinct().withColumn(known, F.lit(True))
            flagged = flagged.join(keys, column, "left")
            checks.append(broken(column, LINK, F.col(column).isNotNull() & F.col(known).isNull()))
    found = F.array_compact(F.array(*checks)) if checks else F.array().cast("array<struct<column_name: string, reason: string>>")
    return flagged.select(*table.columns, found.alias(VIOLATIONS))


def violation_rows(flagged: DataFrame, name: str) -> DataFrame:
    """(table_name, key_value, column_name, reason) for each violation in the flagged rows of table `name`."""
    key = SPECS[name].schema.fields[0].name
    return flagged.select(F.lit(name).alias("table_name"), F.col(key).cast("long").alias("key_value"), F.inline(VIOLATIONS))
