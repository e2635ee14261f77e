"""Column expressions shared by the reports.

All arithmetic on money stays in exact decimals.  Percentages that are
reported rounded are divided with a wide scale first and rounded once, half
away from zero, so that a value such as 12.345 never turns into 12.34 through
an intermediate rounding.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources.schemas import LINE_MONEY, REPORT_MONEY

# Width used for money operands of a division: 18 integer digits, 2 decimals.
_DIVISION_OPERAND = T.DecimalType(20, 2)


def line_value(quantity: Column | str = "quantity", price: Column | str = "price_per_unit") -> Column:
    """quantity × price, exact to the cent; NULL when either factor is NULL."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return (q.cast(T.DecimalType(10, 0)) * p).cast(LINE_MONEY)


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """first name, a space, last name; a NULL part reads as empty text."""
    return F.concat(F.coalesce(F.col(first), F.lit("")), F.lit(" "), F.coalesce(F.col(last), F.lit("")))


def money(col: Column) -> Column:
    """Cast an exact sum to the report money type."""
    return col.cast(REPORT_MONEY)


def round_money(col: Column) -> Column:
    """Round half away from zero to cents, as the report money type."""
    return F.round(col, 2).cast(REPORT_MONEY)


def percent_rounded(numerator: Column, denominator: Column) -> Column:
    """100 × numerator ÷ denominator, rounded once, half away from zero, to 2 decimals.

    NULL when the denominator is zero or NULL.  Operands are money or counts.
    """
    num = (numerator.cast(_DIVISION_OPERAND) * F.lit(100)).cast(T.DecimalType(22, 2))
    den = denominator.cast(_DIVISION_OPERAND)
    return F.round(F.try_divide(num, den), 2).cast(REPORT_MONEY)


def ratio_double(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """scale × numerator ÷ denominator as a double; NULL when the denominator is 0 or NULL."""
    den = denominator.cast("double")
    return F.when(den != 0, F.lit(scale) * numerator.cast("double") / den)


def to_date(value: dt.date | str | None) -> dt.date:
    if value is None:
        return dt.date.today()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def exactly(col: str, text: str) -> Column:
    """Null-safe exact text comparison (case and spaces matter)."""
    return F.coalesce(F.col(col) == F.lit(text), F.lit(False))


def loosely(col: str, text: str) -> Column:
    """Text comparison ignoring case and surrounding spaces; NULL is never equal."""
    return F.coalesce(F.lower(F.trim(F.col(col))) == F.lit(text.lower()), F.lit(False))


def count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def sql_percent(numerator: str, denominator: str) -> str:
    """DuckDB text for 100 × n ÷ d rounded half away from zero to 2 decimals.

    Worked in whole hundredths with integer division, so the rounding is exact.
    """
    n = f"CAST(round(({numerator}) * 100) AS HUGEINT)"
    d = f"CAST(round(({denominator}) * 100) AS HUGEINT)"
    return (
        f"(CASE WHEN ({denominator}) IS NULL OR ({denominator}) = 0 OR ({numerator}) IS NULL THEN NULL "
        f"ELSE CAST(CAST(sign({n}) * sign({d}) * ((2 * abs({n}) * 10000 + abs({d})) // (2 * abs({d}))) "
        f"AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END)"
    )


def attach_totals(df, totals):
    """Attach the columns of `totals`, a one-row aggregate, to every row of `df`.

    Written as a broadcast equi-join on a constant key; the broadcast side is
    a single row by construction.
    """
    from pyspark.sql import functions as F

    key = "__one"
    return df.withColumn(key, F.lit(1)).join(F.broadcast(totals.withColumn(key, F.lit(1))), key).drop(key)
