"""Loads of feed files into relational tables.

A load reads the delivery's CSV in splits with one declared schema, binds
columns by header name, parses the two timestamp columns (invalid text becomes
null and is counted, never dropped) and replaces the target table in one
write.  There is no index column and no row is deduplicated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedlake.feeds import Feed
from feedlake.functions import timestamps as ts
from feedlake.functions.periods import month_range, monthly_table_name, next_period
from feedlake.operators.conform import conform_columns, invalid_time_counts
from feedlake.sources.csv import header_columns, read_deliveries, with_headers
from feedlake.sources.landing import current_deliveries


@dataclass
class LoadResult:
    table: str
    rows: int
    invalid: dict


def delivery(listing: DataFrame, feed: Feed, period: str) -> DataFrame:
    """The current delivery of one feed month (an empty frame when it was never delivered)."""
    return current_deliveries(listing, [feed.name]).where(F.col("period") == period)


def header_rows(spark: SparkSession, files: DataFrame, landing_root: str, feed: Feed) -> tuple[DataFrame, list[str]]:
    """Rows of the files bound by name, and the column list of the first header in period order."""
    files = with_headers(spark, files, landing_root)
    first = files.orderBy("period").select("header").first()
    if first is None:
        raise ValueError("no delivered file to load")
    cols = header_columns(first["header"])
    return read_deliveries(spark, files, landing_root, feed), cols


def ingest_csv_to_table(spark: SparkSession, listing: DataFrame, landing_root: str, feed: Feed, period: str, target, table: str) -> LoadResult:
    """Replace ``table`` with the current delivery of ``feed`` for ``period``; report invalid timestamps."""
    files = delivery(listing, feed, period).select("file_id", "file_name", "header", "period")
    raw, cols = header_rows(spark, files, landing_root, feed)
    obs = Observation("load")
    rows = conform_columns(raw.observe(obs, F.count(F.lit(1)).alias("rows"), *invalid_time_counts(feed)), feed, cols)
    target.replace(rows, table)
    m = obs.get
    return LoadResult(table, int(m["rows"]), {k: int(v) for k, v in m.items() if k.startswith("invalid_")})


def create_empty_table(spark: SparkSession, listing: DataFrame, landing_root: str, feed: Feed, period: str, target, table: str) -> DataFrame:
    """Drop and recreate ``table`` empty, with the delivery's header columns and their declared types."""
    header = with_headers(spark, delivery(listing, feed, period), landing_root).select("header").first()
    if header is None:
        raise ValueError(f"{feed.name} {period} was not delivered")
    cols = header_columns(header["header"])
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(c, feed.type_of(c), True) for c in cols])
    target.create_empty(schema, table)
    return target.read(table)


def append_files(spark: SparkSession, listing: DataFrame, landing_root: str, feed: Feed, file_ids: list[int], target, table: str) -> DataFrame:
    """Append the listed deliveries to ``table`` in order, keeping every row; a file listed twice lands twice."""
    files = listing.select("file_id", "file_name", "header")
    for fid in file_ids:
        one = files.where(F.col("file_id") == fid)
        raw = read_deliveries(spark, one, landing_root, feed)
        target.append(conform_columns(raw, feed, [c for c in raw.columns if c != "file_id" and c != "file_name"]), table)
    return target.read(table)


def ingest_monthly_tables(
    spark: SparkSession,
    listing: DataFrame,
    landing_root: str,
    feed: Feed,
    target,
    start: str,
    end: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Replace one table per month ``<prefix>_yyyy_MM`` for each delivered month of ``[start, end)``.

    ``end`` defaults to the month after the last delivered month.  Months
    without a delivery are reported with null table and counts; nothing is
    written for them.  Returns (period, table_name, rows, null_pickups) read
    back from the tables.
    """
    prefix = prefix or f"{feed.name}_taxi"
    cur = current_deliveries(listing, [feed.name])
    if end is None:
        last = cur.agg(F.max("period").alias("p")).select(next_period(F.col("p")).alias("e")).first()["e"]
        end = last or start
    months = [r["period"] for r in month_range(spark, start, end).collect()]
    files = cur.where((F.col("period") >= start) & (F.col("period") < end)).select("file_id", "file_name", "header", "period")
    files = with_headers(spark, files, landing_root)
    delivered = {r["period"]: r["header"] for r in files.select("period", "header").collect()}
    reports = []
    for p in months:
        if p not in delivered:
            continue
        name = f"{prefix}_{p.replace('-', '_')}"
        one = files.where(F.col("period") == p)
        raw = read_deliveries(spark, one, landing_root, feed)
        target.replace(conform_columns(raw, feed, header_columns(delivered[p])), name)
        reports.append(
            target.read(name).agg(
                F.lit(p).alias("period"), F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col(feed.pickup).isNull()).alias("null_pickups"),
            )
        )
    wanted = month_range(spark, start, end)
    if not reports:
        return wanted.select("period", F.lit(None).cast("string").alias("table_name"), F.lit(None).cast("bigint").alias("rows"), F.lit(None).cast("bigint").alias("null_pickups"))
    from functools import reduce

    loaded = reduce(DataFrame.unionByName, reports)
    return wanted.join(loaded, "period", "left").select("period", "table_name", "rows", "null_pickups")


def rows_per_zone(df: DataFrame, zone_column: str = "pu_location_id") -> DataFrame:
    """Rows per pickup zone, repeats counted (a read check: the sum equals the table's rows)."""
    return df.groupBy(zone_column).agg(F.count(F.lit(1)).alias("rows"))
