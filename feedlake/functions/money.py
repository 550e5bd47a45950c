"""Exact money sums.

Feed money columns are dollars with whole cents.  Summing them as DECIMAL(18,2)
makes totals exact and independent of the order rows are added in (a DOUBLE
sum depends on how rows are split over tasks); the result is returned as DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"


def money_sum(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(CENTS)).cast("double")


def money_sum_sql(expr: str) -> str:
    """DuckDB SQL (reference form, used by tests) of the same sum."""
    return f"CAST(sum(CAST({expr} AS DECIMAL(18,2))) AS DOUBLE)"
