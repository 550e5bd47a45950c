"""Cutting a table into slices of about equal row counts that can be read in parallel.

Equal steps between the lowest and the highest value, the usual way to split a read, leave most rows in
a few slices when some values are frequent.  Here the bounds are quantiles.  A value (or null) that alone
fills a slice or more is taken out and cut along the next column.  Every row matches exactly one slice's
condition, written in plain SQL for a database as well as for Spark.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

#: Quantiles per slice: a value that holds this many of them fills a slice.
FINE = 4


def slice_conditions(profile: Callable[[str, str, int], tuple[list, float]], columns: list[str], slices: int, where: str = "1 = 1") -> list[str]:
    """Conditions of about ``slices`` slices of the rows that match ``where``, by the numeric ``columns`` in turn.

    ``profile(column, where, n)`` returns ``n`` values at equal steps through the column's sorted non-null
    values, and the share of nulls.  Rows alike in all columns stay together.
    """
    column, *rest = columns
    marks, nulls = profile(column, where, slices * FINE)
    null_slices = round(slices * nulls)
    wanted = max(1, slices - null_slices)
    per_slice = len(marks) / wanted
    counts = Counter(marks)
    heavy = {v: round(n / per_slice) for v, n in counts.items() if n >= per_slice and rest} if len(marks) > 1 else {}
    others = [v for v in marks if v not in heavy]
    bounds = sorted({others[round(i * per_slice)] for i in range(1, wanted) if round(i * per_slice) < len(others)})

    outside = f" AND {column} NOT IN ({', '.join(map(str, heavy))})" if heavy else ""
    edges = [None, *bounds, None]
    ranges = [" AND ".join(f"{column} {sign} {b}" for sign, b in ((">=", lo), ("<", hi)) if b is not None) or f"{column} IS NOT NULL" for lo, hi in zip(edges, edges[1:])]
    out = [f"{where} AND {r}{outside}" for r in ranges]
    if null_slices > 1 and rest:
        out += slice_conditions(profile, rest, null_slices, f"{where} AND {column} IS NULL")
    else:
        out.append(f"{where} AND {column} IS NULL")
    for value, n in heavy.items():
        out += slice_conditions(profile, rest, n, f"{where} AND {column} = {value}")
    return out


def tile_query(table: str, column: str, where: str, n: int) -> str:
    """SQL for a database: the highest value of each of ``n`` equal tiles, with the rows and non-null values in all."""
    return (
        f"SELECT MAX(v) AS mark, (SELECT COUNT(*) FROM {table} WHERE {where}) AS rows_in_all, (SELECT COUNT({column}) FROM {table} WHERE {where}) AS filled "
        f"FROM (SELECT {column} AS v, NTILE({n}) OVER (ORDER BY {column}) AS tile FROM {table} WHERE {where} AND {column} IS NOT NULL) tiles GROUP BY tile ORDER BY tile"
    )
