"""Forecasting each feed's trips per hour for a coming month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.feeds import FHV, GREEN, YELLOW
from feedlake.functions.timestamps import wallclock_sql
from feedlake.sources.landing import FEED_FILES_SQL
from feedlake.sources.tables import trips_of


def _hours(spark: SparkSession, feeds: list[str], start: str, end: str) -> DataFrame:
    """Every hour of [start, end) per feed, as ``day`` and ``hour``; built from dates, so no time zone can shift it."""
    days = F.explode(F.sequence(F.to_date(F.lit(start)), F.date_sub(F.to_date(F.lit(end)), 1)))
    hours = spark.range(1).select(F.explode(F.array(*map(F.lit, feeds))).alias("feed"), F.sequence(F.lit(0), F.lit(23)).alias("h"))
    return hours.select("feed", "h", days.alias("day")).select("feed", "day", F.explode("h").alias("hour"))


def hourly_forecast(trips: DataFrame, feeds: list[str], month: str, history_months: int = 11, recent_days: int = 56, weight: float = 60.0) -> DataFrame:
    """Actual and forecast trips (``feed``, ``pickup``) per feed and hour of ``month`` (yyyy-MM).

    The forecast starts from the mean trips of each hour of the day over the past months.  Two factors
    change it: how busy the same weekday and hour was against that, and how busy the last weeks were.
    Both are drawn towards 1 as if ``weight`` more trips had come just as expected, so that thin feeds
    don't follow chance.  Nothing from the month itself is used.

    ``baseline`` is the mean over all past hours.  Trips are counted per hour first; all that follows
    works on a few thousand hours per feed.
    """
    spark = trips.sparkSession
    first, start, end = spark.range(1).select(
        *(F.add_months(F.to_date(F.lit(f"{month}-01")), n).cast("string") for n in (-history_months, 0, 1))
    ).first()
    day = F.to_date("pickup")
    counts = trips.where((day >= first) & (day < end)).groupBy("feed", day.alias("day"), F.hour("pickup").alias("hour")).agg(F.count(F.lit(1)).alias("trips"))
    hours = _hours(spark, feeds, first, end).join(counts, ["feed", "day", "hour"], "left").withColumn("trips", F.coalesce("trips", F.lit(0)))
    hours = hours.withColumn("weekday", F.weekday("day"))
    past = hours.where(F.col("day") < start)

    usual = past.groupBy("feed", "hour").agg(F.avg("trips").alias("usual"))
    weekly = past.groupBy("feed", "weekday", "hour").agg(F.sum("trips").alias("seen"), F.count(F.lit(1)).alias("times"))
    recent = past.where(F.col("day") >= F.date_sub(F.lit(start).cast("date"), recent_days)).join(usual, ["feed", "hour"]).groupBy("feed")
    recent = recent.agg(((F.sum("trips") + weight) / (F.sum("usual") + weight)).alias("level"))
    baseline = past.groupBy("feed").agg(F.avg("trips").alias("baseline"))

    coming = hours.where(F.col("day") >= start).join(usual, ["feed", "hour"]).join(weekly, ["feed", "weekday", "hour"]).join(recent, "feed").join(baseline, "feed")
    shape = (F.col("seen") + weight) / (F.col("usual") * F.col("times") + weight)
    return coming.select(
        "feed", (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("hour"))).alias("pickup_hour"),
        "trips", "baseline", (F.col("usual") * shape * F.col("level")).alias("forecast"),
    )


def hourly_demand_forecast_job(spark: SparkSession, tables_dir: str, month: str = "2021-12") -> DataFrame:
    feeds = [YELLOW, GREEN, FHV]
    return hourly_forecast(trips_of(spark, tables_dir, feeds), [f.name for f in feeds], month)


# Actual trips per hour of December 2021 and the mean of the eleven months before it.
HOURLY_TRIPS_AND_BASELINE_SQL = "WITH " + FEED_FILES_SQL + ",\np AS (" + "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS feed, {wallclock_sql('t.' + f.pickup)} AS pickup FROM {f.name}_trips t JOIN current_files c ON t.file_id = c.file_id AND c.feed = '{f.name}'"
    for f in (YELLOW, GREEN, FHV)
) + """),
h AS (SELECT feed, g AS pickup_hour FROM generate_series(TIMESTAMP '2021-12-01', TIMESTAMP '2021-12-31 23:00:00', INTERVAL 1 HOUR) s(g), (VALUES ('yellow'), ('green'), ('fhv')) f(feed))
SELECT h.feed, h.pickup_hour, (SELECT count(*) FROM p WHERE p.feed = h.feed AND date_trunc('hour', p.pickup) = h.pickup_hour) AS trips,
       (SELECT count(*) FROM p WHERE p.feed = h.feed AND p.pickup >= '2021-01-01' AND p.pickup < '2021-12-01') / (334 * 24.0) AS baseline
FROM h
"""
