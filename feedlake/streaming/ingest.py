"""Streaming loads: new deliveries into the lake, per-day counts and an arrival log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.feeds import FEEDS
from feedlake.operators.conform import conform
from feedlake.plans.lake import feed_path, publish_files
from feedlake.sources.csv import read_deliveries
from feedlake.streaming.arrivals import arrivals, batch_files, latest_per_month, run_until_caught_up


def _month_rows(spark: SparkSession, files: DataFrame, landing_root: str, feed) -> DataFrame:
    one = files.where(F.col("feed") == feed.name).select("file_id", "file_name", "header", "period")
    return conform(read_deliveries(spark, one, landing_root, feed), feed, keep=("file_id", "period"))


def incremental_ingest(spark: SparkSession, listing: DataFrame, landing_root: str, lake_root: str, checkpoint: str) -> None:
    """Load every newly arrived feed month into the lake, replacing the month whole.

    Files arrive in delivery order; within one micro-batch the latest delivery
    of a month wins.  Non-feed names are ignored.  A run with nothing new does
    nothing.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        months = latest_per_month(batch_files(batch, listing))
        for name in [r["feed"] for r in months.select("feed").distinct().collect()]:
            publish_files(spark, months.where(F.col("feed") == name), landing_root, lake_root, FEEDS[name])

    run_until_caught_up(arrivals(spark, landing_root), handle, checkpoint)


def loaded_months(spark: SparkSession, lake_root: str, feeds=("yellow", "green", "fhv")) -> DataFrame:
    """Per feed and period in the lake: the delivery loaded and its rows."""
    parts = []
    for name in feeds:
        df = spark.read.option("basePath", feed_path(lake_root, FEEDS[name])).parquet(feed_path(lake_root, FEEDS[name]))
        parts.append(df.groupBy(F.lit(name).alias("feed"), F.col("period").cast("string").alias("period"), "file_id").agg(F.count(F.lit(1)).alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def streaming_daily_counts(spark: SparkSession, listing: DataFrame, landing_root: str, state_root: str, checkpoint: str) -> None:
    """Maintain per-day trip counts as files arrive.

    Each month's contribution (rows per pickup day) is kept in its own
    partition ``feed=/period=``; a redelivered month overwrites its partition,
    which retracts the earlier delivery's counts.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        months = latest_per_month(batch_files(batch, listing))
        for name in [r["feed"] for r in months.select("feed").distinct().collect()]:
            feed = FEEDS[name]
            rows = _month_rows(spark, months, landing_root, feed)
            contrib = rows.groupBy(F.lit(name).alias("feed"), "period", F.to_date(feed.pickup).alias("pickup_date")).agg(
                F.count(F.lit(1)).alias("trips")
            )
            # Without this entry a delivery that has no rows would leave its month's former counts in place.
            own = months.where(F.col("feed") == name).select("feed", "period", F.lit(None).cast("date").alias("pickup_date"), F.lit(0).cast("long").alias("trips"))
            contrib.unionByName(own).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("feed", "period").parquet(state_root)

    run_until_caught_up(arrivals(spark, landing_root), handle, checkpoint)


def daily_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """Current trips per feed and pickup day: the sum of every month's latest contribution."""
    return spark.read.parquet(state_root).groupBy(F.col("feed").cast("string").alias("feed"), "pickup_date").agg(
        F.sum("trips").cast("bigint").alias("trips")
    ).where("trips > 0")


def streaming_arrival_log(spark: SparkSession, listing: DataFrame, landing_root: str, log_root: str, checkpoint: str) -> None:
    """Log every arrived file once: loaded (feed files, with their line count) or skipped.

    Each micro-batch writes its entries into partition ``batch=<id>``,
    replaced if the batch is replayed, so each file is logged exactly once.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        files = batch_files(batch, listing)
        feed_files = files.where(F.col("feed").isNotNull())
        counts = None
        for name in [r["feed"] for r in feed_files.select("feed").distinct().collect()]:
            one = feed_files.where(F.col("feed") == name).select("file_id", "file_name", "header")
            c = read_deliveries(spark, one, landing_root, FEEDS[name], text_only=True).groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
            counts = c if counts is None else counts.unionByName(c)
        log = files.select(
            "file_id", "file_name", "arrived_at",
            F.when(F.col("feed").isNotNull(), F.lit("loaded")).otherwise(F.lit("skipped")).alias("action"),
        )
        if counts is not None:
            log = log.join(counts, "file_id", "left")
        else:
            log = log.withColumn("rows", F.lit(None).cast("bigint"))
        log = log.withColumn("rows", F.when(F.col("action") == "loaded", F.coalesce("rows", F.lit(0))).cast("bigint"))
        log.withColumn("batch", F.lit(epoch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(log_root)

    run_until_caught_up(arrivals(spark, landing_root), handle, checkpoint)


def arrival_log(spark: SparkSession, log_root: str) -> DataFrame:
    return spark.read.parquet(log_root).select("file_id", "file_name", "arrived_at", "action", "rows")
