"""Scalar and aggregate column helpers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schemas import ORDER_STATUSES


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def report_period(date_col="order_created_date") -> Column:
    """Year and month of a date as ``yyyy-MM`` (``MM`` is the month; ``mm`` would be minutes)."""
    return F.date_format(col(date_col), "yyyy-MM")


def days_between(end="order_completion_date", start="order_created_date") -> Column:
    """Whole days from ``start`` to ``end``; NULL when either is NULL; may be negative."""
    return F.datediff(col(end), col(start))


def decimal_lit(value: str, precision: int, scale: int) -> Column:
    """An exact decimal literal (a Python float literal would turn decimal maths into doubles)."""
    return F.lit(Decimal(value)).cast(T.DecimalType(precision, scale))


def null_safe_equal(left_cols, right_cols) -> Column:
    """True when every pair is equal, NULL equal to NULL."""
    pairs = [col(a).eqNullSafe(col(b)) for a, b in zip(left_cols, right_cols)]
    return reduce(lambda a, b: a & b, pairs, F.lit(True))


def any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [col(c).isNull() for c in cols], F.lit(False))


def all_not_null(cols) -> Column:
    return ~any_null(cols)


def round_half_up_ratio(total, count, scale: int, precision: int) -> Column:
    """``total / count`` rounded half away from zero to ``scale`` places, in one step.

    ``total`` is a decimal column. The division is done on unscaled integers, so the result is
    never rounded twice (``avg`` on decimals first rounds to six places).
    """
    unit = 10**scale
    # Unscaled numerator at the target scale; round(|n| / d) = floor((2|n| + d) / 2d), done as an
    # exact integer division: subtracting the remainder first makes the decimal quotient whole.
    num = (col(total) * F.lit(unit)).cast("long")
    den = col(count).cast("long")
    a = F.abs(num) * 2 + den
    b = den * 2
    q = ((a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("long")
    signed = F.when(num < 0, -q).otherwise(q)
    return (signed.cast("decimal(38,0)") / F.lit(unit)).cast(T.DecimalType(precision, scale))


def status_counts(status="order_status") -> list[Column]:
    """Per-status order counters of the report: exact matches of the four statuses, and
    'not done' as any non-NULL status other than 'done'."""
    s = col(status)
    out = []
    for name in ORDER_STATUSES:
        out.append(F.count_if(s == F.lit(name)).alias("count_order_" + name.replace(" ", "_")))
    out.append(F.count_if(s != F.lit("done")).alias("count_order_not_done"))
    return out
