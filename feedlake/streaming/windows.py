"""Hourly zone counts over arriving files with an event-time watermark.

Files are taken one per micro-batch, in arrival order.  Before each batch the
watermark is the latest accepted pickup of earlier batches minus the allowed
lateness; rows below it are late: they are not counted but tallied in a side
output.  Batch ``n`` writes its added counts, its late tally and the new
watermark into partitions ``batch=n`` (replaced on replay), so the result is
exactly-once across restarts.  The final counts are the sum over batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.feeds import Feed
from feedlake.functions import timestamps as ts
from feedlake.functions.periods import hour_of
from feedlake.sources.csv import read_deliveries
from feedlake.sources.tables import read_if_present
from feedlake.streaming.arrivals import arrivals, batch_files, run_until_caught_up


def _write(df: DataFrame, path: str, epoch: int) -> None:
    df.withColumn("batch", F.lit(epoch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def _watermark_before(spark: SparkSession, state_root: str, epoch: int):
    prev = read_if_present(spark, f"{state_root}/marks", "max_pickup timestamp_ntz, batch int").where(F.col("batch") < epoch)
    return prev.agg(F.max("max_pickup")).first()[0]


def hourly_zone_windows(
    spark: SparkSession,
    listing: DataFrame,
    landing_root: str,
    state_root: str,
    checkpoint: str,
    feed: Feed,
    lateness_days: int = 3,
    start: str = "2019-01-01 00:00:00",
    end: str = "2022-01-01 00:00:00",
) -> None:
    def handle(batch: DataFrame, epoch: int) -> None:
        files = batch_files(batch, listing).where(F.col("feed") == feed.name)
        if files.limit(1).count() == 0:
            return
        rows = read_deliveries(spark, files.select("file_id", "file_name", "header"), landing_root, feed)
        p = ts.parse_wallclock(feed.pickup)
        rows = rows.select("file_id", p.alias("pickup"), F.col("pu_location_id").cast("bigint").alias("pu_location_id")).where(
            F.col("pickup").isNotNull()
            & (F.col("pickup") >= F.lit(start).cast("timestamp_ntz"))
            & (F.col("pickup") < F.lit(end).cast("timestamp_ntz"))
        )
        mark = _watermark_before(spark, state_root, epoch)
        if mark is not None:
            bound = F.lit(mark).cast("timestamp_ntz") - F.expr(f"INTERVAL {lateness_days} DAYS")
            late = F.col("pickup") < bound
        else:
            late = F.lit(False)
        rows = rows.withColumn("late", late)
        accepted = rows.where(~F.col("late"))
        counts = accepted.groupBy(hour_of("pickup").alias("window_start"), "pu_location_id").agg(F.count(F.lit(1)).alias("trips"))
        _write(counts, f"{state_root}/counts", epoch)
        _write(rows.where(F.col("late")).groupBy("file_id").agg(F.count(F.lit(1)).alias("late_rows")), f"{state_root}/late", epoch)
        new_max = accepted.agg(F.max("pickup").alias("max_pickup"))
        prior = F.lit(mark).cast("timestamp_ntz") if mark is not None else F.lit(None).cast("timestamp_ntz")
        _write(new_max.select(F.greatest(F.col("max_pickup"), prior).alias("max_pickup")), f"{state_root}/marks", epoch)

    run_until_caught_up(arrivals(spark, landing_root, files_per_batch=1), handle, checkpoint)


def window_counts(spark: SparkSession, state_root: str) -> DataFrame:
    return spark.read.parquet(f"{state_root}/counts").groupBy(
        F.col("window_start").cast("timestamp_ntz").alias("window_start"), "pu_location_id"
    ).agg(F.sum("trips").cast("bigint").alias("trips"))


def late_rows(spark: SparkSession, state_root: str) -> DataFrame:
    """The side output: rows dropped as late, per file."""
    return spark.read.parquet(f"{state_root}/late").groupBy("file_id").agg(F.sum("late_rows").cast("bigint").alias("late_rows"))
