"""Backfills and corrections of published lake months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.feeds import Feed
from feedlake.functions.periods import month_range
from feedlake.plans.lake import publish_files, read_lake, select_months
from feedlake.sources.landing import current_deliveries, feed_deliveries


def backfill(spark: SparkSession, listing: DataFrame, landing_root: str, lake_root: str, feed: Feed, start: str, end: str) -> DataFrame:
    """Republish every delivered month of ``[start, end)`` in one job and report loaded and missing months.

    Months without a delivery are reported ``missing`` and nothing is written
    for them; months outside the range are untouched (dynamic overwrite).
    """
    current = current_deliveries(listing, [feed.name])
    publish_files(spark, select_months(current, start, end), landing_root, lake_root, feed)
    files = current.select("period", "file_id")
    lake = read_lake(spark, lake_root, feed).where((F.col("period") >= start) & (F.col("period") < end))
    counts = lake.groupBy(F.col("period").cast("string").alias("period")).agg(F.count(F.lit(1)).alias("rows"))
    return (
        month_range(spark, start, end)
        .join(files, "period", "left")
        .join(counts, "period", "left")
        .select(
            F.lit(feed.name).alias("feed"),
            "period",
            F.when(F.col("file_id").isNotNull(), F.lit("loaded")).otherwise(F.lit("missing")).alias("status"),
            "file_id",
            F.when(F.col("file_id").isNotNull(), F.coalesce("rows", F.lit(0))).cast("bigint").alias("rows"),
        )
    )


def _deliveries_by_arrival(listing: DataFrame, feed: Feed) -> DataFrame:
    order = Window.partitionBy("feed", "period").orderBy("arrived_at", "file_id")
    return feed_deliveries(listing, [feed.name]).withColumn("arrival", F.row_number().over(order))


def _period_counts(spark: SparkSession, lake_root: str, feed: Feed, periods: DataFrame) -> DataFrame:
    lake = read_lake(spark, lake_root, feed).withColumn("period", F.col("period").cast("string"))
    return lake.join(periods, "period", "left_semi").groupBy("period").agg(F.count(F.lit(1)).alias("rows"))


def corrected_month_reload(spark: SparkSession, listing: DataFrame, landing_root: str, lake_root: str, feed: Feed) -> DataFrame:
    """Publish each month's earliest delivery, then apply later deliveries in arrival order.

    Later deliveries are applied in waves (second deliveries of all months,
    then third ones, ...): months are independent, so each wave is one job
    and each month still sees its deliveries in arrival order.  Each applied
    delivery replaces its month whole.  Returns, per corrected month, the
    earliest and current file and the month's rows before and after.
    """
    ranked = _deliveries_by_arrival(listing, feed)
    publish_files(spark, ranked.where(F.col("arrival") == 1), landing_root, lake_root, feed)
    summary = ranked.groupBy("period").agg(
        F.min_by("file_id", "arrival").alias("old_file_id"),
        F.max_by("file_id", "arrival").alias("new_file_id"),
        F.max("arrival").alias("deliveries"),
    ).where(F.col("deliveries") > 1)
    corrected = summary.select("period")
    # Counts per corrected month (one short row each) are taken now, before the lake changes.
    before_rows = {r["period"]: r["rows"] for r in _period_counts(spark, lake_root, feed, corrected).collect()}
    waves = ranked.agg(F.max("arrival")).first()[0] or 1
    for k in range(2, waves + 1):
        publish_files(spark, ranked.where(F.col("arrival") == k), landing_root, lake_root, feed)
    after = _period_counts(spark, lake_root, feed, corrected).withColumnRenamed("rows", "rows_after")
    before_df = spark.createDataFrame(list(before_rows.items()), "period string, rows_before bigint")
    return (
        summary.join(before_df, "period", "left")
        .join(after, "period", "left")
        .select(
            F.lit(feed.name).alias("feed"), "period", "old_file_id", "new_file_id",
            F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
            F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after"),
        )
    )
