"""Reading the landed tables of a data folder.

A data folder holds one Parquet table per name: the landing listing
(``landing_files``), the raw trip records of each feed (``<feed>_trips``,
one row per CSV line with its ``file_id``), the zone lookup (``taxi_zones``)
and the relational target's catalog listing (``db_tables``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.feeds import Feed
from feedlake.operators.conform import conform
from feedlake.sources.landing import CURRENT, SUPERSEDED
from feedlake.sources.records import tag_records


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A Parquet table that nobody may have written yet; then it has no rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def raw_records(spark: SparkSession, tables_dir: str, feed: Feed, statuses=(CURRENT,)) -> DataFrame:
    """Raw lines of the feed's deliveries with the given statuses, tagged with file_name, feed and period."""
    return tag_records(
        read_table(spark, tables_dir, f"{feed.name}_trips"), read_table(spark, tables_dir, "landing_files"), feed, statuses
    )


def all_feed_records(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    return raw_records(spark, tables_dir, feed, (CURRENT, SUPERSEDED))


def feed_trips(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    """The feed as the warehouse keeps it: every line of each current delivery, conformed."""
    return conform(raw_records(spark, tables_dir, feed), feed, keep=("file_id", "file_name", "feed", "period"))


def common_trips(trips: DataFrame, feed: Feed) -> DataFrame:
    """Feed-independent projection: feed, period, pickup, dropoff, zones and the money columns."""
    def opt(c: str, t: str) -> F.Column:
        return F.col(c) if c in trips.columns else F.lit(None).cast(t)

    return trips.select(
        F.lit(feed.name).alias("feed"),
        "period",
        F.col(feed.pickup).alias("pickup"),
        F.col(feed.dropoff).alias("dropoff"),
        opt("pu_location_id", "bigint").alias("pu_location_id"),
        opt("do_location_id", "bigint").alias("do_location_id"),
        opt("trip_distance", "double").alias("trip_distance"),
        opt("payment_type", "bigint").alias("payment_type"),
        opt("fare_amount", "double").alias("fare_amount"),
        opt("tip_amount", "double").alias("tip_amount"),
        opt("tolls_amount", "double").alias("tolls_amount"),
        opt("total_amount", "double").alias("total_amount"),
    )


def trips_of(spark: SparkSession, tables_dir: str, feeds: list[Feed]) -> DataFrame:
    """Common projection of several feeds' warehouse rows, unioned."""
    out = None
    for f in feeds:
        df = common_trips(feed_trips(spark, tables_dir, f), f)
        out = df if out is None else out.unionByName(df)
    return out
