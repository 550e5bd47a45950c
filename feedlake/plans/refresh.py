"""Keeping a day-partitioned trip table up to date, month by month, without rebuilding it.

The table is a folder with one ``pickup_date=...`` partition per day.  Its rows keep the ``file_id`` of
the delivery they came from.  Beside it, ``<folder>_deliveries`` logs which delivery of each month the
table holds.  A refresh compares that log with the landing listing and touches only months whose
current delivery is another one: it rewrites the days on which the old or the new delivery has rows.
Rows that other months have on those days stay, and the files of all other days are left alone.

The log is written last.  A refresh that was cut off is therefore done again as a whole by the next one.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.feeds import Feed
from feedlake.operators.conform import conform, pickup_date
from feedlake.session import scratch_path
from feedlake.sources.csv import read_deliveries
from feedlake.sources.landing import current_deliveries
from feedlake.sources.tables import read_if_present

DAY = "pickup_date"
REPORT = f"feed string, {DAY} date, rows_before bigint, rows_after bigint"


def day_table(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """The table's rows with ``file_id`` and ``pickup_date``; no rows before the first refresh."""
    fields = [T.StructField("file_id", T.LongType()), *feed.schema().fields, T.StructField(DAY, T.DateType())]
    return read_if_present(spark, path, T.StructType(fields))


def held_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """``period`` and the ``held`` file id of every month in the table."""
    log = read_if_present(spark, f"{path}_deliveries", "period string, file_id bigint, applied bigint")
    return log.groupBy("period").agg(F.max_by("file_id", "applied").alias("held"))


def _on_days(days: list) -> Column:
    """A filter on the partition column, so that only the partitions of these days are read."""
    known = F.col(DAY).isin([d for d in days if d is not None])
    return known | F.col(DAY).isNull() if None in days else known


def refresh_days(spark: SparkSession, listing: DataFrame, landing_root: str, path: str, feed: Feed) -> DataFrame:
    """Bring the day table at ``path`` up to the current deliveries of ``feed``, the first time from nothing.

    Returns one row per rewritten day with all its rows before and after, whichever month they belong to.
    Only the list of changed months and of their days comes to the Spark driver.
    """
    files = current_deliveries(listing, [feed.name]).select("file_id", "file_name", "header", "period")
    changed = files.join(held_deliveries(spark, path), "period", "left").where(~F.col("held").eqNullSafe(F.col("file_id"))).collect()
    if not changed:
        return spark.createDataFrame([], REPORT)
    deliveries = spark.createDataFrame([(r["file_id"], r["file_name"], r["header"], r["period"]) for r in changed], "file_id long, file_name string, header string, period string")
    # The new delivery is among the replaced ones too: a refresh that broke off may have left some of its days.
    replaced = F.col("file_id").isin([i for r in changed for i in (r["held"], r["file_id"]) if i is not None])

    work = scratch_path(spark, "refresh")
    rows = conform(read_deliveries(spark, deliveries, landing_root, feed), feed, keep=("file_id",)).withColumn(DAY, pickup_date(feed))
    rows.write.parquet(f"{work}/new")
    new = spark.read.schema(rows.schema).parquet(f"{work}/new")
    table = day_table(spark, path, feed)
    days = [r[DAY] for r in table.where(replaced).select(DAY).union(new.select(DAY)).distinct().collect()]

    touched = table.where(_on_days(days))
    touched.where(~replaced).unionByName(new).hint("rebalance", DAY).write.partitionBy(DAY).parquet(f"{work}/days")
    after = spark.read.schema(table.schema).parquet(f"{work}/days")
    counts = touched.select(DAY, F.lit(1).alias("b"), F.lit(0).alias("a")).unionAll(after.select(DAY, F.lit(0), F.lit(1)))
    counts.groupBy(DAY).agg(F.sum("b").alias("rows_before"), F.sum("a").alias("rows_after")).write.parquet(f"{work}/report")
    report = spark.read.schema(f"{DAY} date, rows_before bigint, rows_after bigint").parquet(f"{work}/report")

    after.hint("rebalance", DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(path)
    for r in report.where("rows_after = 0").collect():
        # A day without rows is in no write, so its partition is replaced by an empty file.
        value = r[DAY].isoformat() if r[DAY] else "__HIVE_DEFAULT_PARTITION__"
        spark.createDataFrame([], after.drop(DAY).schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/{DAY}={value}")
    log = deliveries.select("period", "file_id", F.lit(time.time_ns()).alias("applied"))
    log.coalesce(1).write.mode("append").parquet(f"{path}_deliveries")
    return report.select(F.lit(feed.name).alias("feed"), DAY, "rows_before", "rows_after")
