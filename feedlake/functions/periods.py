"""Periods (calendar months) and the names derived from them.

A period is the month a feed file covers, written ``yyyy-MM``.  It always comes
from the file name, never from the rows.  Month ranges are half-open:
``[start, end)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PERIOD_PATTERN = r"^\d{4}-(0[1-9]|1[0-2])$"


def check_period(p: str) -> str:
    import re

    if not re.match(PERIOD_PATTERN, p):
        raise ValueError(f"period must be yyyy-MM, got {p!r}")
    return p


def month_range(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per period in ``[start, end)``, column ``period``.

    Built with ``sequence`` on the executors, so a long range costs no driver work.
    """
    check_period(start)
    check_period(end)
    return spark.range(1).select(
        F.explode(
            F.sequence(
                F.to_date(F.lit(start + "-01")),
                F.date_sub(F.to_date(F.lit(end + "-01")), 1),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("month_start")
    ).select(F.date_format("month_start", "yyyy-MM").alias("period")).where(F.col("period") < F.lit(end))


def month_of(ts: Column) -> Column:
    """``yyyy-MM`` of a TIMESTAMP_NTZ or DATE, without any zone conversion."""
    return F.date_format(F.to_date(ts), "yyyy-MM")


def hour_of(ts: str) -> Column:
    """Start of the hour of a TIMESTAMP_NTZ column, without any zone conversion."""
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(ts))


def next_period(period: Column) -> Column:
    return F.date_format(F.add_months(F.to_date(F.concat(period, F.lit("-01"))), 1), "yyyy-MM")


def monthly_table_name(prefix: str, period: Column) -> Column:
    """``<prefix>_yyyy_MM`` for a period column, e.g. ``yellow_taxi_2021_01``."""
    return F.concat(F.lit(prefix + "_"), F.regexp_replace(period, "-", "_"))


def parquet_name(csv_name: str) -> str:
    """Replace a trailing ``.csv`` with ``.parquet``; the suffix only, never inside the name."""
    if not csv_name.endswith(".csv"):
        raise ValueError(f"not a .csv name: {csv_name!r}")
    return csv_name[: -len(".csv")] + ".parquet"
