"""Trip duration model: gradient-boosted trees on pickup-time features, zones and distance.

Training and scoring run as Spark ML jobs over the warehouse rows; the fitted
model is a handful of trees.  The report compares the hold-out mean absolute
error with the error of always predicting the training median.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.feeds import YELLOW
from feedlake.sources.tables import feed_trips

FEATURES = ["hour", "weekday", "pu_location_id", "do_location_id", "trip_distance"]


def usable_trips(trips: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """Rows with both times, a duration in (0, 180] minutes and a distance in (0, 100]."""
    minutes = F.timestamp_diff("SECOND", F.col(pickup), F.col(dropoff)) / F.lit(60.0)
    return (
        trips.where(F.col(pickup).isNotNull() & F.col(dropoff).isNotNull())
        .select(
            F.col(pickup).alias("pickup"),
            minutes.alias("minutes"),
            F.hour(pickup).cast("double").alias("hour"),
            F.weekday(pickup).cast("double").alias("weekday"),
            F.col("pu_location_id").cast("double").alias("pu_location_id"),
            F.col("do_location_id").cast("double").alias("do_location_id"),
            F.col("trip_distance").cast("double").alias("trip_distance"),
        )
        .where((F.col("minutes") > 0) & (F.col("minutes") <= 180) & (F.col("trip_distance") > 0) & (F.col("trip_distance") <= 100))
        .na.drop(subset=FEATURES)
    )


def spread(rows: DataFrame, count: int, most: int = 500_000) -> DataFrame:
    """``rows`` in partitions of about ``most`` rows, if those they come in are larger; ``count`` is their number.

    Training keeps every row in memory and reads a partition whole in each of its passes.
    """
    return rows.repartition(-(-count // most)) if count > most * rows.rdd.getNumPartitions() else rows


def duration_model_report(usable: DataFrame, train_end: str = "2021-01-01 00:00:00", test_end: str = "2022-01-01 00:00:00", seed: int = 7) -> DataFrame:
    """Fit on pickups before ``train_end`` and report MAE on ``[train_end, test_end)`` against the median baseline."""
    t0, t1 = F.lit(train_end).cast("timestamp_ntz"), F.lit(test_end).cast("timestamp_ntz")
    train = usable.where((F.col("pickup") >= F.lit("2019-01-01 00:00:00").cast("timestamp_ntz")) & (F.col("pickup") < t0))
    test = usable.where((F.col("pickup") >= t0) & (F.col("pickup") < t1))
    train_rows = train.count()
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="minutes", lossType="absolute", maxIter=20, maxDepth=4, stepSize=0.1, maxBins=64, seed=seed),
    ]).fit(spread(train, train_rows))
    median = train.agg(F.percentile("minutes", 0.5).alias("m")).first()["m"]
    scored = model.transform(test)
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col("prediction") - F.col("minutes"))).alias("mae"),
        F.avg(F.abs(F.lit(median) - F.col("minutes"))).alias("baseline_mae"),
    ).select(F.lit(train_rows).cast("bigint").alias("train_rows"), F.col("test_rows").cast("bigint"), "mae", "baseline_mae")


def trip_duration_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = feed_trips(spark, tables_dir, YELLOW)
    return duration_model_report(usable_trips(trips, YELLOW.pickup, YELLOW.dropoff))
