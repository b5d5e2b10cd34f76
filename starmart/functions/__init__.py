"""Column expressions shared by the operators. All are built from ``pyspark.sql.functions``
so they stay inside whole-stage code generation."""

from starmart.functions.columns import (
    all_not_null,
    any_null,
    days_between,
    decimal_lit,
    null_safe_equal,
    report_period,
    round_half_up_ratio,
    status_counts,
)

__all__ = [
    "all_not_null",
    "any_null",
    "days_between",
    "decimal_lit",
    "null_safe_equal",
    "report_period",
    "round_half_up_ratio",
    "status_counts",
]
