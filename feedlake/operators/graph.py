"""Zone ranking by the stationary share of a random walk over trips (PageRank).

Edges are the trip counts between pickup and dropoff zones, aggregated from
every trip (map-side combined, so a busy zone pair shuffles one partial count
per task).  The walk is iterated as DataFrame joins on the node and edge
tables, which are bounded by the number of zones; each step brings back to
the driver only two numbers (the mass sitting on sink zones and the L1
change).  Lineage is cut with ``checkpoint()`` into the shared checkpoint
folder every few steps, so a lost executor recomputes at most those steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.feeds import GREEN, YELLOW
from feedlake.session import shared_dir
from feedlake.sources.tables import trips_of


def trip_edges(trips: DataFrame) -> DataFrame:
    return trips.groupBy(F.col("pu_location_id").alias("src"), F.col("do_location_id").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 1000, checkpoint_every: int = 10) -> DataFrame:
    """Stationary ranks (summing to 1) of the weighted graph ``edges`` (src, dst, w).

    r(b) = (1 - d)/N + d * (sum_a r(a) w(a,b)/out(a) + sum over sinks r(s)/N),
    from the uniform vector until the L1 change drops below ``tol``.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    parts = max(1, spark.sparkContext.defaultParallelism)
    nodes = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct().repartition(parts, "id")
    out = edges.groupBy(F.col("src").alias("id")).agg(F.sum("w").alias("out"))
    norm = edges.join(out.withColumnRenamed("id", "src"), "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
    norm = norm.repartition(parts, "src").checkpoint()
    is_sink = nodes.join(out, "id", "left").select("id", F.col("out").isNull().alias("sink")).repartition(parts, "id").checkpoint()
    n = is_sink.count()
    rank = is_sink.select("id", "sink", F.lit(1.0 / n).alias("r")).checkpoint()
    sink_mass = rank.where("sink").agg(F.sum("r")).first()[0] or 0.0
    for i in range(1, max_iter + 1):
        contrib = rank.select(F.col("id").alias("src"), "r").join(norm, "src").groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("r") * F.col("p")).alias("c"))
        new = (
            rank.select("id", "sink", F.col("r").alias("old"))
            .join(contrib, "id", "left")
            .select("id", "sink", "old", (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(sink_mass / n))).alias("r"))
        )
        if i % checkpoint_every == 0:
            new = new.checkpoint()
        stats = new.agg(F.sum(F.abs(F.col("r") - F.col("old"))).alias("delta"), F.sum(F.when(F.col("sink"), F.col("r"))).alias("sink")).first()
        rank = new.select("id", "sink", "r")
        sink_mass = stats["sink"] or 0.0
        if stats["delta"] < tol:
            break
    return rank.select(F.col("id").alias("location_id"), F.col("r").alias("rank_value"))


def zone_flow_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pagerank(trip_edges(trips_of(spark, tables_dir, [YELLOW, GREEN])))
