"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_code(c: str | Column) -> Column:
    """Licence-style code: outer white space removed and upper-cased; inner text kept whole."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))


def normalize_code_sql(expr: str) -> str:
    """DuckDB SQL (reference form, used by tests) of ``normalize_code``."""
    return f"upper(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g'))"
