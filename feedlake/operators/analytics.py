"""Warehouse reports over trips.

Every report takes the common trip projection (``feed``, ``period``,
``pickup``, ``dropoff``, zones, distance, payment and money columns) of the
current deliveries, so the same code serves any feed mix.  Each is one or two
aggregations: Spark combines partial aggregates on the map side before the
shuffle, so a hot key (a zone holding a tenth of all trips) shuffles one
partial row per task, not its rows.  Joins to the zone lookup happen after
aggregation, on a few thousand rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.feeds import FHV, GREEN, YELLOW
from feedlake.functions.money import money_sum, money_sum_sql
from feedlake.functions.periods import month_of
from feedlake.functions.text import normalize_code, normalize_code_sql
from feedlake.functions.timestamps import wallclock_sql
from feedlake.sources.landing import FEED_FILES_SQL
from feedlake.sources.tables import feed_trips, read_table, trips_of
from feedlake.sources.tables_sql import trips_cte

TAXI = [YELLOW, GREEN]
ALL = [YELLOW, GREEN, FHV]


def _count() -> F.Column:
    return F.count(F.lit(1))


# ---------------------------------------------------------------- trips per zone and month

def trips_per_zone_month(trips: DataFrame) -> DataFrame:
    """Trips and revenue per feed, pickup month and pickup zone; null pickups left out."""
    return (
        trips.where(F.col("pickup").isNotNull())
        .groupBy("feed", month_of(F.col("pickup")).alias("pickup_month"), "pu_location_id")
        .agg(_count().alias("trips"), money_sum("total_amount").alias("revenue"))
    )


def trips_per_zone_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips_per_zone_month(trips_of(spark, tables_dir, TAXI))


TRIPS_PER_ZONE_MONTH_SQL = "WITH " + trips_cte(TAXI) + f"""
SELECT feed, strftime(pickup, '%Y-%m') AS pickup_month, pu_location_id, count(*) AS trips,
       {money_sum_sql('total_amount')} AS revenue
FROM trips WHERE pickup IS NOT NULL GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- borough per day

def borough_daily_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per feed, pickup day and pickup borough (null when the zone is not in the lookup)."""
    per_zone = (
        trips.where(F.col("pickup").isNotNull())
        .groupBy("feed", F.to_date("pickup").alias("pickup_date"), "pu_location_id")
        .agg(_count().alias("trips"))
    )
    lookup = zones.select(F.col("location_id").alias("pu_location_id"), "borough")
    return (
        per_zone.join(lookup, "pu_location_id", "left")
        .groupBy("feed", "pickup_date", "borough")
        .agg(F.sum("trips").cast("bigint").alias("trips"))
    )


def borough_daily_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return borough_daily_trips(trips_of(spark, tables_dir, TAXI), read_table(spark, tables_dir, "taxi_zones"))


BOROUGH_DAILY_TRIPS_SQL = "WITH " + trips_cte(TAXI) + """
SELECT t.feed, CAST(t.pickup AS DATE) AS pickup_date, z.borough, count(*) AS trips
FROM trips t LEFT JOIN taxi_zones z ON t.pu_location_id = z.location_id
WHERE t.pickup IS NOT NULL GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- revenue per file month

def monthly_revenue_summary(trips: DataFrame) -> DataFrame:
    """Trips, money sums and refund rows per feed and file month (late rows count in their file's month)."""
    return trips.groupBy("feed", "period").agg(
        _count().alias("trips"),
        money_sum("fare_amount").alias("fare"),
        money_sum("tip_amount").alias("tips"),
        money_sum("tolls_amount").alias("tolls"),
        money_sum("total_amount").alias("total"),
        F.count_if(F.col("total_amount") < 0).alias("refunds"),
    )


def monthly_revenue_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_revenue_summary(trips_of(spark, tables_dir, TAXI))


MONTHLY_REVENUE_SUMMARY_SQL = "WITH " + trips_cte(TAXI) + f"""
SELECT feed, period, count(*) AS trips, {money_sum_sql('fare_amount')} AS fare, {money_sum_sql('tip_amount')} AS tips,
       {money_sum_sql('tolls_amount')} AS tolls, {money_sum_sql('total_amount')} AS total,
       count(*) FILTER (WHERE total_amount < 0) AS refunds
FROM trips GROUP BY 1, 2
"""


# ---------------------------------------------------------------- durations per day

def trip_duration_stats(trips: DataFrame) -> DataFrame:
    """Per feed and pickup day: trips with both times, negative durations, mean and max of the others (minutes)."""
    secs = F.timestamp_diff("SECOND", F.col("pickup"), F.col("dropoff"))
    ok = secs >= 0
    return (
        trips.where(F.col("pickup").isNotNull())
        .withColumn("secs", secs)
        .groupBy("feed", F.to_date("pickup").alias("pickup_date"))
        .agg(
            F.count("secs").alias("trips"),
            F.count_if(F.col("secs") < 0).alias("negative"),
            F.sum(F.when(F.col("secs") >= 0, F.col("secs"))).alias("ok_secs"),
            F.count(F.when(F.col("secs") >= 0, F.lit(1))).alias("ok_rows"),
            F.max(F.when(F.col("secs") >= 0, F.col("secs"))).alias("max_secs"),
        )
        .select(
            "feed",
            "pickup_date",
            "trips",
            "negative",
            (F.col("ok_secs").cast("double") / (F.col("ok_rows") * F.lit(60.0))).alias("mean_minutes"),
            (F.col("max_secs").cast("double") / F.lit(60.0)).alias("max_minutes"),
        )
    )


def trip_duration_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_duration_stats(trips_of(spark, tables_dir, ALL))


TRIP_DURATION_STATS_SQL = "WITH " + trips_cte(ALL) + """,
d AS (SELECT feed, CAST(pickup AS DATE) AS pickup_date, date_diff('second', pickup, dropoff) AS secs FROM trips WHERE pickup IS NOT NULL)
SELECT feed, pickup_date, count(secs) AS trips, count(*) FILTER (WHERE secs < 0) AS negative,
       CAST(sum(secs) FILTER (WHERE secs >= 0) AS DOUBLE) / (count(*) FILTER (WHERE secs >= 0) * 60.0) AS mean_minutes,
       CAST(max(secs) FILTER (WHERE secs >= 0) AS DOUBLE) / 60.0 AS max_minutes
FROM d GROUP BY 1, 2
"""


# ---------------------------------------------------------------- weekday x hour

def hourly_demand_profile(trips: DataFrame) -> DataFrame:
    """Trips per feed, weekday (1 = Monday .. 7 = Sunday) and hour of the wall-clock pickup."""
    return (
        trips.where(F.col("pickup").isNotNull())
        .groupBy(
            "feed",
            (F.weekday(F.col("pickup")) + 1).cast("int").alias("weekday"),
            F.hour(F.col("pickup")).cast("int").alias("hour"),
        )
        .agg(_count().alias("trips"))
    )


def hourly_demand_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_demand_profile(trips_of(spark, tables_dir, ALL))


HOURLY_DEMAND_PROFILE_SQL = "WITH " + trips_cte(ALL) + """
SELECT feed, CAST(isodow(pickup) AS INTEGER) AS weekday, CAST(hour(pickup) AS INTEGER) AS hour, count(*) AS trips
FROM trips WHERE pickup IS NOT NULL GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- payment mix

def payment_type_mix(trips: DataFrame) -> DataFrame:
    """Trips and share per feed, pickup month and payment type (null its own group)."""
    counts = (
        trips.where(F.col("pickup").isNotNull())
        .groupBy("feed", month_of(F.col("pickup")).alias("pickup_month"), "payment_type")
        .agg(_count().alias("trips"))
    )
    month = Window.partitionBy("feed", "pickup_month")
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(month))


def payment_type_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_type_mix(trips_of(spark, tables_dir, TAXI))


PAYMENT_TYPE_MIX_SQL = "WITH " + trips_cte(TAXI) + """,
c AS (SELECT feed, strftime(pickup, '%Y-%m') AS pickup_month, payment_type, count(*) AS trips
      FROM trips WHERE pickup IS NOT NULL GROUP BY 1, 2, 3)
SELECT feed, pickup_month, payment_type, trips,
       CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY feed, pickup_month) AS share
FROM c
"""


# ---------------------------------------------------------------- busiest zone pairs

def top_zone_pairs(trips: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest (pickup zone, dropoff zone) pairs per feed, all rows counted.

    Pairs are aggregated first (at most zones x zones per feed), then ranked;
    the limit is the report's purpose, applied after every row was counted.
    """
    pairs = trips.groupBy("feed", "pu_location_id", "do_location_id").agg(_count().alias("trips"))
    order = Window.partitionBy("feed").orderBy(F.col("trips").desc(), "pu_location_id", "do_location_id")
    return (
        pairs.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("feed", "rank", "pu_location_id", "do_location_id", "trips")
    )


def top_zone_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_zone_pairs(trips_of(spark, tables_dir, TAXI))


TOP_ZONE_PAIRS_SQL = "WITH " + trips_cte(TAXI) + """,
p AS (SELECT feed, pu_location_id, do_location_id, count(*) AS trips FROM trips GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY feed ORDER BY trips DESC, pu_location_id, do_location_id) AS INTEGER) AS rank FROM p)
SELECT feed, rank, pu_location_id, do_location_id, trips FROM r WHERE rank <= 10
"""


# ---------------------------------------------------------------- for-hire bases

def fhv_base_monthly_trips(fhv: DataFrame) -> DataFrame:
    """Trips and shared rides per normalised dispatching base and pickup month (null month kept)."""
    return fhv.groupBy(
        normalize_code("dispatching_base_num").alias("base"), month_of(F.col(FHV.pickup)).alias("pickup_month")
    ).agg(_count().alias("trips"), F.count_if(F.col("sr_flag") == 1).alias("shared"))


def fhv_base_monthly_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fhv_base_monthly_trips(feed_trips(spark, tables_dir, FHV))


FHV_BASE_MONTHLY_TRIPS_SQL = "WITH " + FEED_FILES_SQL + f""",
f AS (SELECT t.*, {wallclock_sql('t.pickup_datetime')} AS pickup
      FROM fhv_trips t JOIN current_files c ON t.file_id = c.file_id AND c.feed = 'fhv')
SELECT {normalize_code_sql('dispatching_base_num')} AS base, strftime(pickup, '%Y-%m') AS pickup_month,
       count(*) AS trips, count(*) FILTER (WHERE sr_flag = 1) AS shared
FROM f GROUP BY 1, 2
"""


# ---------------------------------------------------------------- feeds side by side

def cross_feed_daily_trips(trips: DataFrame) -> DataFrame:
    """Per pickup day: trips of each feed (0 when none) and their total."""
    per_feed = (
        trips.where(F.col("pickup").isNotNull())
        .groupBy(F.to_date("pickup").alias("pickup_date"), "feed")
        .agg(_count().alias("trips"))
    )

    def of(name: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("feed") == name, F.col("trips"))), F.lit(0)).cast("bigint").alias(name)

    return per_feed.groupBy("pickup_date").agg(of("yellow"), of("green"), of("fhv")).withColumn(
        "total", F.col("yellow") + F.col("green") + F.col("fhv")
    )


def cross_feed_daily_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cross_feed_daily_trips(trips_of(spark, tables_dir, ALL))


CROSS_FEED_DAILY_TRIPS_SQL = "WITH " + trips_cte(ALL) + """
SELECT CAST(pickup AS DATE) AS pickup_date,
       count(*) FILTER (WHERE feed = 'yellow') AS yellow, count(*) FILTER (WHERE feed = 'green') AS green,
       count(*) FILTER (WHERE feed = 'fhv') AS fhv, count(*) AS total
FROM trips WHERE pickup IS NOT NULL GROUP BY 1
"""


# ---------------------------------------------------------------- tips by zone

def tip_rate_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Tip as a share of fare for card-paid trips with a positive fare and a known tip, per pickup zone."""
    per_zone = (
        trips.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull())
        .groupBy("pu_location_id")
        .agg(_count().alias("trips"), money_sum("tip_amount").alias("tips"), money_sum("fare_amount").alias("fares"))
    )
    lookup = zones.select(F.col("location_id").alias("pu_location_id"), "borough", "zone")
    return per_zone.join(lookup, "pu_location_id", "left").select(
        "pu_location_id", "borough", "zone", "trips", (F.col("tips") / F.col("fares")).alias("tip_rate")
    )


def tip_rate_by_zone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tip_rate_by_zone(trips_of(spark, tables_dir, TAXI), read_table(spark, tables_dir, "taxi_zones"))


TIP_RATE_BY_ZONE_SQL = "WITH " + trips_cte(TAXI) + f""",
p AS (SELECT pu_location_id, count(*) AS trips, {money_sum_sql('tip_amount')} AS tips, {money_sum_sql('fare_amount')} AS fares
      FROM trips WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL GROUP BY 1)
SELECT p.pu_location_id, z.borough, z.zone, p.trips, p.tips / p.fares AS tip_rate
FROM p LEFT JOIN taxi_zones z ON p.pu_location_id = z.location_id
"""


# ---------------------------------------------------------------- for-hire completeness

def location_fill_rate(fhv: DataFrame) -> DataFrame:
    """Per file month of the for-hire feed: trips and rows with known zones and affiliated base."""
    pu = F.col("pu_location_id").isNotNull()
    do = F.col("do_location_id").isNotNull()
    return fhv.groupBy("period").agg(
        _count().alias("trips"),
        F.count_if(pu).alias("pu_known"),
        F.count_if(do).alias("do_known"),
        F.count_if(pu & do).alias("both_known"),
        F.count_if(F.col("affiliated_base_number").isNotNull()).alias("affiliated_known"),
    )


def location_fill_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return location_fill_rate(feed_trips(spark, tables_dir, FHV))


LOCATION_FILL_RATE_SQL = "WITH " + FEED_FILES_SQL + """
SELECT c.period, count(*) AS trips, count(t.pu_location_id) AS pu_known, count(t.do_location_id) AS do_known,
       count(*) FILTER (WHERE t.pu_location_id IS NOT NULL AND t.do_location_id IS NOT NULL) AS both_known,
       count(t.affiliated_base_number) AS affiliated_known
FROM fhv_trips t JOIN current_files c ON t.file_id = c.file_id AND c.feed = 'fhv' GROUP BY 1
"""
