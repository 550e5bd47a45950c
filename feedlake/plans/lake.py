"""Publishing feed months to the Parquet lake.

The lake keeps one directory tree per feed, partitioned by ``period``
(``<lake_root>/<feed>/period=yyyy-MM/``).  A publish overwrites exactly the
periods it writes (dynamic partition overwrite), so reloading one month never
touches another, and a rerun replaces rather than appends.

The write needs no shuffle and no sort: every scan task writes the rows it read
into the period directory of its file, so a large month is written by many tasks
in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.feeds import Feed
from feedlake.operators.conform import conform
from feedlake.session import open_files
from feedlake.sources.csv import read_deliveries
from feedlake.sources.landing import current_deliveries


def feed_path(lake_root: str, feed: Feed) -> str:
    return f"{lake_root.rstrip('/')}/{feed.name}"


def select_months(deliveries: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    if start is not None:
        deliveries = deliveries.where(F.col("period") >= start)
    if end is not None:
        deliveries = deliveries.where(F.col("period") < end)
    return deliveries


def load_current(
    spark: SparkSession,
    listing: DataFrame,
    landing_root: str,
    feed: Feed,
    start: str | None = None,
    end: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Conformed rows of each current delivery of ``feed`` in ``[start, end)``, with file_id and period."""
    files = select_months(current_deliveries(listing, [feed.name]), start, end).select(
        "file_id", "file_name", "header", "period"
    )
    raw = read_deliveries(spark, files, landing_root, feed)
    return conform(raw, feed, strict=strict, keep=("file_id", "period"))


def publish(rows: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> None:
    """Write rows (which carry ``period``) replacing only the periods present in them."""
    with open_files(rows.sparkSession):
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", max_records_per_file)
            .partitionBy("period")
            .parquet(path)
        )


def clear_replaced(spark: SparkSession, files: DataFrame, lake_root: str, feed: Feed) -> None:
    """Empty the months whose delivery in ``files`` (file_id, period) has no rows.

    A dynamic overwrite leaves such a month's former rows in place.  They carry another
    file id, so the month's own folder is overwritten with an empty file.
    """
    now = read_lake(spark, lake_root, feed).select("period", F.col("file_id").alias("_held")).distinct()
    replaced = files.select("file_id", "period").join(now, "period").groupBy("period").agg(F.max(F.col("_held") == F.col("file_id")).alias("same"))
    empty = spark.createDataFrame([], _lake_schema(feed)).drop("period").coalesce(1)
    for r in replaced.where("not same").collect():
        empty.write.mode("overwrite").parquet(f"{feed_path(lake_root, feed)}/period={r['period']}")


def publish_files(spark: SparkSession, files: DataFrame, landing_root: str, lake_root: str, feed: Feed) -> None:
    """Load the listed deliveries, each replacing its month whole, also when it has no rows."""
    files = files.select("file_id", "file_name", "header", "period")
    publish(conform(read_deliveries(spark, files, landing_root, feed), feed, keep=("file_id", "period")), feed_path(lake_root, feed))
    clear_replaced(spark, files, lake_root, feed)


def _lake_schema(feed: Feed) -> T.StructType:
    return T.StructType([T.StructField("file_id", T.LongType()), *feed.schema().fields, T.StructField("period", T.StringType())])


def read_lake(spark: SparkSession, lake_root: str, feed: Feed) -> DataFrame:
    """The feed's lake as a DataFrame with ``period`` (partition pruning on period applies)."""
    return spark.read.schema(_lake_schema(feed)).option("basePath", feed_path(lake_root, feed)).parquet(feed_path(lake_root, feed))


def ingest_feed_to_lake(
    spark: SparkSession,
    listing: DataFrame,
    landing_root: str,
    lake_root: str,
    feed: Feed,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Publish every current month of ``feed`` in ``[start, end)``; return the rows written."""
    publish_files(spark, select_months(current_deliveries(listing, [feed.name]), start, end), landing_root, lake_root, feed)
    return read_lake(spark, lake_root, feed)


def lake_summary(lake: DataFrame, feed: Feed) -> DataFrame:
    """Per period: rows, null pickups and the pickup range found in the lake."""
    p = F.col(feed.pickup)
    return lake.groupBy("period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(p.isNull()).alias("null_pickups"),
        F.min(p).alias("min_pickup"),
        F.max(p).alias("max_pickup"),
    ).select(F.lit(feed.name).alias("feed"), "*")
