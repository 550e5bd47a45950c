"""The monthly run: fetch the feeds' files from their sources and publish them to the lake."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.feeds import Feed
from feedlake.functions.periods import month_range
from feedlake.plans.lake import ingest_feed_to_lake, publish_files, read_lake
from feedlake.session import scratch_path
from feedlake.sources.fetch import fetch_sources, require_fetched
from feedlake.sources.landing import current_deliveries, feed_deliveries


def _fetched(files: DataFrame, landing_root: str, **options) -> DataFrame:
    """The fetch report, stored so that nothing is fetched twice."""
    spark, path = files.sparkSession, scratch_path(files.sparkSession, "fetched")
    report = fetch_sources(files, landing_root, **options)
    report.write.parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def fetch_and_ingest(spark: SparkSession, listing: DataFrame, landing_root: str, lake_root: str, feed: Feed) -> DataFrame:
    """Fetch every current month of a feed and publish them all, or none if any file didn't arrive whole."""
    require_fetched(_fetched(current_deliveries(listing, [feed.name]), landing_root))
    return ingest_feed_to_lake(spark, listing, landing_root, lake_root, feed)


def monthly_feed_run(
    spark: SparkSession, listing: DataFrame, landing_root: str, lake_root: str, feeds: Iterable[Feed], start: str, end: str,
    retries: int = 1, open_source: Callable | None = None,
) -> DataFrame:
    """Fetch all deliveries of ``[start, end)`` and publish what arrived whole; report how every month ended.

    Deliveries replace their month in order of arrival, so only the last whole one of each month is loaded.
    A month whose last delivery broke off keeps what it has and is ``failed``; one without any is ``missing``.
    ``attempts`` counts all fetches of a month, ``file_id`` and ``rows`` tell what the lake holds now.
    """
    feeds = list(feeds)
    files = feed_deliveries(listing, [f.name for f in feeds]).where((F.col("period") >= start) & (F.col("period") < end))
    report = _fetched(files, landing_root, retries=retries, open_source=open_source)
    month = Window.partitionBy("feed", "period")
    ended = files.join(report.select("file_id", F.col("status").alias("fetch"), "attempts"), "file_id")
    newest = month.orderBy(F.desc("arrived_at"), F.desc("file_id"))
    ended = ended.withColumn("recency", F.row_number().over(newest)).withColumn("whole", F.row_number().over(month.orderBy(F.col("fetch") != "fetched", F.desc("arrived_at"), F.desc("file_id"))))
    held = []
    for f in feeds:
        publish_files(spark, ended.where((F.col("feed") == f.name) & (F.col("fetch") == "fetched") & (F.col("whole") == 1)), landing_root, lake_root, f)
        held.append(read_lake(spark, lake_root, f).groupBy("period", "file_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("feed", F.lit(f.name)))
    months = month_range(spark, start, end).crossJoin(spark.createDataFrame([(f.name,) for f in feeds], "feed string"))
    runs = ended.groupBy("feed", "period").agg(
        F.sum("attempts").alias("attempts"),
        F.max_by("fetch", -F.col("recency")).alias("fetch"),
        F.max(F.when((F.col("whole") == 1) & (F.col("fetch") == "fetched"), F.col("file_id"))).alias("published"),
    )
    lake = reduce(DataFrame.unionByName, held)
    status = F.when(F.col("fetch").isNull(), "missing").when(F.col("fetch") == "fetched", "loaded").otherwise("failed")
    return months.join(runs, ["feed", "period"], "left").join(lake, ["feed", "period"], "left").select(
        "feed", "period", status.alias("status"), F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.coalesce("file_id", "published").alias("file_id"), F.coalesce("rows", F.when(F.col("published").isNotNull(), 0)).cast("long").alias("rows"),
    )
