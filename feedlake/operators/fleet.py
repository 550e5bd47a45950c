"""How many trips are under way at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.feeds import FHV, GREEN, YELLOW
from feedlake.functions.timestamps import wallclock_sql
from feedlake.sources.landing import FEED_FILES_SQL
from feedlake.sources.tables import trips_of


def peak_in_progress(trips: DataFrame) -> DataFrame:
    """The busiest moment of each day on which trips (``feed``, ``pickup``, ``dropoff``) begin.

    A trip counts from its pickup up to, but not at, its dropoff; trips that end before they begin or lack
    a time count nowhere.  Starts and ends are first added up per second.  What a day takes over from
    earlier ones comes from the totals of days, and only a single day's seconds are then added up in a row,
    so a window never holds more than 86,401 of them, however many trips a feed has.
    """
    ends = F.explode(F.array(
        F.struct(F.col("pickup").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("begun")),
        F.struct(F.col("dropoff").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("begun")),
    ))
    seconds = trips.where(F.col("dropoff") > F.col("pickup")).select("feed", ends.alias("e")).groupBy("feed", "e.at").agg(
        F.sum("e.change").alias("change"), F.sum("e.begun").alias("begun")
    ).withColumn("trip_date", F.to_date("at"))
    days = seconds.groupBy("feed", "trip_date").agg(F.sum("change").alias("net"), F.sum("begun").alias("begun"))
    earlier = Window.partitionBy("feed").orderBy("trip_date").rowsBetween(Window.unboundedPreceding, -1)
    # The trips taken over count as a change at midnight.
    midnight = days.withColumn("over", F.coalesce(F.sum("net").over(earlier), F.lit(0))).where("begun > 0").select(
        "feed", "trip_date", F.col("trip_date").cast("timestamp_ntz").alias("at"), F.col("over").alias("change"), F.lit(True).alias("wanted")
    )
    changes = seconds.select("feed", "trip_date", "at", "change", F.lit(False).alias("wanted")).unionByName(midnight)
    so_far = Window.partitionBy("feed", "trip_date").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = changes.withColumn("n", F.sum("change").over(so_far))
    return running.groupBy("feed", "trip_date").agg(
        F.max("n").alias("peak_trips"), F.min_by("at", F.struct(-F.col("n"), F.col("at"))).alias("peak_at"), F.max("wanted").alias("wanted")
    ).where("wanted").drop("wanted")


def peak_trips_in_progress_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_in_progress(trips_of(spark, tables_dir, [YELLOW, GREEN, FHV]))


# The busiest moment of each day, from one running total over each feed's whole history.
PEAK_TRIPS_IN_PROGRESS_SQL = "WITH " + FEED_FILES_SQL + ",\ntrips AS (" + "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS feed, {wallclock_sql('t.' + f.pickup)} AS pickup, {wallclock_sql('t.' + f.dropoff)} AS dropoff "
    f"FROM {f.name}_trips t JOIN current_files c ON t.file_id = c.file_id AND c.feed = '{f.name}'"
    for f in (YELLOW, GREEN, FHV)
) + """),
real AS (SELECT * FROM trips WHERE dropoff > pickup),
dates AS (SELECT DISTINCT feed, CAST(pickup AS DATE) AS trip_date FROM real),
changes AS (SELECT feed, pickup AS moment, 1 AS change FROM real UNION ALL SELECT feed, dropoff, -1 FROM real
            UNION ALL SELECT feed, CAST(trip_date AS TIMESTAMP), 0 FROM dates),
running AS (SELECT DISTINCT feed, moment, sum(change) OVER (PARTITION BY feed ORDER BY moment RANGE UNBOUNDED PRECEDING) AS n FROM changes)
SELECT d.feed, d.trip_date, CAST(max(n) AS BIGINT) AS peak_trips, arg_max(moment, (n, -epoch(moment))) AS peak_at
FROM dates d JOIN running r ON r.feed = d.feed AND CAST(r.moment AS DATE) = d.trip_date GROUP BY 1, 2
"""
