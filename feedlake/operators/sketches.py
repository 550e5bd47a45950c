"""Estimates for quick looks at a large warehouse: distinct counts, quantiles, heavy hitters, samples.

* Distinct bases per day use mergeable HLL sketches (``hll_sketch_agg``):
  each task builds a sketch per day and only sketches are shuffled.  While a
  day has few distinct values the sketch keeps them as an exact list, so small
  counts come out exact.
* Distance quantiles use ``percentile_approx`` with accuracy 10,000 (rank
  error about 0.01 %), returning values that occur in the data.
* Heavy-hitter zones are counted exactly: zone ids are bounded, so a grouped
  count (combined map-side) costs less than a sketch and has no error.
* The sampled estimate keeps each row with probability ``f`` (Spark's
  seeded Bernoulli sampler) and scales the sampled counts by ``1 / f``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.feeds import FHV, GREEN, YELLOW
from feedlake.functions.periods import month_of
from feedlake.functions.text import normalize_code
from feedlake.sources.tables import feed_trips, trips_of
from feedlake.sources.tables_sql import trips_cte


def distinct_per_day(df: DataFrame, time_column: str, value: F.Column, lg_k: int = 12) -> DataFrame:
    """Estimated distinct values per day of ``time_column`` (rows with a null time left out)."""
    return (
        df.where(F.col(time_column).isNotNull())
        .groupBy(F.to_date(time_column).alias("pickup_date"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("bigint").alias("bases"))
    )


def approx_distinct_bases_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_per_day(feed_trips(spark, tables_dir, FHV), FHV.pickup, normalize_code("dispatching_base_num"))


def distance_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact trip counts and approximate p50, p90, p99 of trip distance per feed and pickup month."""
    q = F.percentile_approx("trip_distance", [0.5, 0.9, 0.99], accuracy)
    return (
        trips.where(F.col("pickup").isNotNull() & F.col("trip_distance").isNotNull())
        .groupBy("feed", month_of(F.col("pickup")).alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
        .select("feed", "pickup_month", "trips", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_distance_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distance_quantiles(trips_of(spark, tables_dir, [YELLOW, GREEN]))


def zone_heavy_hitters(trips: DataFrame, s: float = 0.05) -> DataFrame:
    """Pickup zones holding at least share ``s`` of a feed's trips in a pickup month."""
    counts = (
        trips.where(F.col("pickup").isNotNull())
        .groupBy("feed", month_of(F.col("pickup")).alias("pickup_month"), "pu_location_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    month = Window.partitionBy("feed", "pickup_month")
    return (
        counts.withColumn("share", F.col("n") / F.sum("n").over(month))
        .where(F.col("share") >= s)
        .select("feed", "pickup_month", "pu_location_id", "share")
    )


def approx_zone_heavy_hitters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_heavy_hitters(trips_of(spark, tables_dir, [YELLOW, GREEN]))


APPROX_ZONE_HEAVY_HITTERS_SQL = "WITH " + trips_cte([YELLOW, GREEN]) + """,
c AS (SELECT feed, strftime(pickup, '%Y-%m') AS pickup_month, pu_location_id, count(*) AS n FROM trips WHERE pickup IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT *, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY feed, pickup_month) AS share FROM c)
SELECT feed, pickup_month, pu_location_id, share FROM s WHERE share >= 0.05
"""


#: What tells one trip from another in a sample; few columns, so that a quick look reads few.
SAMPLE_KEY = ["file_id", YELLOW.pickup, YELLOW.dropoff, "pu_location_id", "do_location_id", "total_amount"]


def sampled_zone_counts(trips: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Rows kept per pickup zone in a seeded Bernoulli sample, and the scaled estimate of all rows.

    A hash of seed and trip decides, so the same trips are kept however the table's files are split.
    Repeats of a trip are kept or left together.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    steps = 1 << 40
    drawn = F.pmod(F.xxhash64(F.lit(seed), *SAMPLE_KEY), F.lit(steps)) < int(fraction * steps)
    return trips.where(drawn).groupBy("pu_location_id").agg(F.count(F.lit(1)).alias("sampled")).withColumn("estimate", F.col("sampled") / F.lit(fraction))


def sampled_zone_estimate_job(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return sampled_zone_counts(feed_trips(spark, tables_dir, YELLOW), fraction, seed)
