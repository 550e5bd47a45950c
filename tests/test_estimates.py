import numpy as np
from pyspark.sql import functions as F

from feedlake.feeds import FHV, GREEN, YELLOW
from feedlake.functions.text import normalize_code
from feedlake.operators import graph, sketches
from feedlake.sources.tables import feed_trips, trips_of


def test_quantiles_are_within_one_percent_rank(spark, odd_dir):
    trips = trips_of(spark, odd_dir, [YELLOW, GREEN])
    est = {(r.feed, r.pickup_month): r for r in sketches.distance_quantiles(trips).collect()}
    exact = (trips.where("pickup is not null and trip_distance is not null")
             .select("feed", F.date_format(F.to_date("pickup"), "yyyy-MM").alias("m"), "trip_distance").toPandas())
    for (feed, month), g in exact.groupby(["feed", "m"]):
        values = np.sort(g["trip_distance"].to_numpy())
        r = est[(feed, month)]
        assert r.trips == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = np.searchsorted(values, v, "left") / len(values)
            hi = np.searchsorted(values, v, "right") / len(values)
            assert lo - 0.01 - 1 / len(values) <= q <= hi + 0.01, (feed, month, q, v)


def test_distinct_bases_within_five_percent_and_exact_when_small(spark, odd_dir):
    fhv = feed_trips(spark, odd_dir, FHV)
    est = {r.pickup_date: r.bases for r in sketches.distinct_per_day(fhv, FHV.pickup, normalize_code("dispatching_base_num")).collect()}
    exact = {r.d: r.n for r in fhv.where(F.col(FHV.pickup).isNotNull()).groupBy(F.to_date(FHV.pickup).alias("d"))
             .agg(F.count_distinct(normalize_code("dispatching_base_num")).alias("n")).collect()}
    assert est.keys() == exact.keys()
    for d, n in exact.items():
        assert est[d] == n if n <= 100 else abs(est[d] - n) <= 0.05 * n


def test_sample_is_seeded_and_scaled(spark, tiny_dir):
    a = sorted(sketches.sampled_zone_estimate_job(spark, tiny_dir, 0.5, 7).collect())
    b = sorted(sketches.sampled_zone_estimate_job(spark, tiny_dir, 0.5, 7).collect())
    assert a == b and all(r.estimate == r.sampled * 2 for r in a)


def test_pagerank_matches_power_iteration(spark):
    # a made-up graph with a self-loop, a sink (4) and a node reached only as a destination (5)
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 1.0), (3, 3, 2.0), (3, 4, 1.0), (1, 5, 1.0)]
    df = spark.createDataFrame(edges, "src long, dst long, w double")
    got = {r.location_id: r.rank_value for r in graph.pagerank(df, checkpoint_every=5).collect()}
    ids = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    n, idx = len(ids), {v: i for i, v in enumerate(ids)}
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[a], idx[b]] += w
    out = m.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(1000):
        sink = r[out == 0].sum()
        new = 0.15 / n + 0.85 * ((r[out > 0] / out[out > 0]) @ m[out > 0] + sink / n)
        if np.abs(new - r).sum() < 1e-12:
            r = new
            break
        r = new
    assert abs(sum(got.values()) - 1) < 1e-9
    for v in ids:
        assert abs(got[v] - r[idx[v]]) < 1e-9


def test_sample_does_not_depend_on_how_rows_are_laid_out(spark, tiny_dir):
    trips = feed_trips(spark, tiny_dir, YELLOW)
    a, b = (sorted(sketches.sampled_zone_counts(t, 0.3).collect()) for t in (trips, trips.repartition(7, "total_amount")))
    assert a == b and 0.25 < sum(r.sampled for r in a) / trips.count() < 0.35
