"""End-to-end slice: feed CSV months to the lake, to a day-partitioned table, to rows per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.feeds import Feed
from feedlake.plans.lake import feed_path, ingest_feed_to_lake
from feedlake.plans.warehouse import ensure_database, rebuild_partitioned, rows_per_day


def daily_trip_counts(
    spark: SparkSession,
    listing: DataFrame,
    landing_root: str,
    work_root: str,
    feed: Feed,
    database: str,
) -> DataFrame:
    """Load every current month of ``feed`` to the lake, rebuild its day-partitioned
    table, and count rows per pickup day from that table (null day included)."""
    ensure_database(spark, database, f"{work_root}/warehouse")
    lake_root = f"{work_root}/lake"
    lake = ingest_feed_to_lake(spark, listing, landing_root, lake_root, feed)
    name = f"{database}.{feed.name}_tripdata_partitioned_table"
    rebuild_partitioned(spark, lake.drop("period", "file_id"), name, feed.pickup, f"{work_root}/warehouse")
    return rows_per_day(spark, name).select(F.col("pickup_date"), F.col("rows"))
