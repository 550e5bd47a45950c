"""Conform raw feed rows to the feed's one schema.

Raw rows carry the header's columns with timestamps as text.  Conforming binds
columns by name, adds the feed's missing columns as nulls, casts each column to
its declared type and parses the timestamp columns (lenient or strict).  It is a
single projection: no shuffle, and it fuses with the scan and the write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.feeds import Feed
from feedlake.functions import timestamps as ts


def conformed_column(df: DataFrame, feed: Feed, name: str, strict: bool = False, parse_times: bool | None = None) -> Column:
    parse_times = feed.parse_times if parse_times is None else parse_times
    if name not in df.columns:
        target = feed.type_of(name) if parse_times else feed.raw_type_of(name)
        return F.lit(None).cast(target).alias(name)
    if name in feed.time_columns:
        if not parse_times:
            return F.col(name).cast("string").alias(name)
        return ts.parse(F.col(name), strict=strict, name=name).alias(name)
    return F.col(name).cast(feed.type_of(name)).alias(name)


def conform(df: DataFrame, feed: Feed, strict: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project ``df`` onto the feed's columns in table order, keeping the ``keep`` columns first."""
    return df.select(*[F.col(k) for k in keep], *[conformed_column(df, feed, c, strict) for c in feed.column_names])


def pickup_date(feed: Feed) -> Column:
    """Day of the feed's pickup column (already parsed)."""
    return F.to_date(F.col(feed.pickup))


def conform_columns(df: DataFrame, feed: Feed, columns: list[str], strict: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Like ``conform`` but onto the given columns only (a file's own header), in that order."""
    return df.select(*[F.col(k) for k in keep], *[conformed_column(df, feed, c, strict) for c in columns])


def invalid_time_counts(feed: Feed) -> list[Column]:
    """Aggregates counting invalid text in each timestamp column, for ``DataFrame.observe``."""
    return [F.count_if(ts.is_invalid(F.col(c))).alias(f"invalid_{c}") for c in feed.time_columns]
