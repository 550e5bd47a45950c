"""Wall-clock timestamp parsing for feed text.

Feed timestamps are text with no zone.  The rule applied everywhere:

* the text is trimmed;
* null and the null tokens (empty, ``NA``, ``NULL``, ``NaN``) become null;
* text of the exact form ``yyyy-MM-dd HH:mm:ss`` naming a real instant becomes
  a TIMESTAMP_NTZ with the same wall-clock reading, whatever the session zone;
* any other text is *invalid*: null in lenient mode, a failed job in strict mode.

All of it is built from JVM-side expressions, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a missing value in feed files.
NULL_TOKENS = ("", "NA", "NULL", "NaN")

# The one accepted timestamp layout: yyyy-MM-dd HH:mm:ss.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

NULL, VALID, INVALID = "null", "valid", "invalid"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_token(c: str | Column) -> Column:
    """True when the text is null or, once trimmed, one of the null tokens."""
    t = F.trim(_col(c))
    return t.isNull() | t.isin(*NULL_TOKENS)


def parse_wallclock(c: str | Column) -> Column:
    """Lenient parse: valid text to TIMESTAMP_NTZ, everything else to null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def timestamp_status(c: str | Column) -> Column:
    """'null' for null tokens, 'valid' for parseable text, 'invalid' otherwise."""
    return (
        F.when(is_null_token(c), F.lit(NULL))
        .when(parse_wallclock(c).isNotNull(), F.lit(VALID))
        .otherwise(F.lit(INVALID))
    )


def is_invalid(c: str | Column) -> Column:
    return ~is_null_token(c) & parse_wallclock(c).isNull()


def parse_strict(c: str | Column, name: str = "timestamp") -> Column:
    """Strict parse: the task (and so the job) fails on the first invalid value."""
    raw = _col(c)
    return F.when(is_invalid(raw), F.raise_error(F.concat(F.lit(f"invalid {name} text: "), raw))).otherwise(
        parse_wallclock(raw)
    )


def parse(c: str | Column, strict: bool = False, name: str = "timestamp") -> Column:
    return parse_strict(c, name) if strict else parse_wallclock(c)


def wallclock_sql(expr: str) -> str:
    """DuckDB SQL (reference form, used by tests) of the lenient parse of ``expr``."""
    return (
        f"CASE WHEN regexp_matches(trim({expr}), '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$') "
        f"THEN try_strptime(trim({expr}), '%Y-%m-%d %H:%M:%S') END"
    )


def null_token_sql(expr: str) -> str:
    """DuckDB SQL: the text is null or a null token once trimmed."""
    toks = ", ".join(f"'{t}'" for t in NULL_TOKENS)
    return f"({expr} IS NULL OR trim({expr}) IN ({toks}))"
