import datetime as dt

from feedlake.sources.landing import classify, feed_file_pattern

T = dt.datetime


def _listing(spark, rows):
    return spark.createDataFrame(rows, "file_id long, file_name string, arrived_at timestamp_ntz")


def test_latest_arrival_is_current_and_ties_go_to_the_larger_id(spark):
    rows = [
        (1, "yellow_tripdata_2021-01.csv", T(2021, 2, 2)),
        (2, "yellow_tripdata_2021-01.csv", T(2021, 2, 20)),
        (3, "green_tripdata_2021-01.csv", T(2021, 2, 2)),
        (4, "green_tripdata_2021-01.csv", T(2021, 2, 2)),
    ]
    got = {r.file_id: r.status for r in classify(_listing(spark, rows)).collect()}
    assert got == {1: "superseded", 2: "current", 3: "superseded", 4: "current"}


def test_look_alike_names_are_skipped(spark):
    names = ["yellow_tripdata_2021-03.csv.tmp", "fhv_tripdata_2020-08.CSV.bak", "green_tripdata_2019-04.parquet",
             "README.txt", "Yellow_tripdata_2021-01.csv", "yellow_tripdata_2021-13.csv", "yellow_tripdata_2021-1.csv",
             "x_yellow_tripdata_2021-01.csv"]
    rows = [(i, n, T(2021, 1, 1)) for i, n in enumerate(names)]
    got = classify(_listing(spark, rows)).collect()
    assert all(r.status == "skipped" and r.feed is None and r.period is None for r in got)


def test_feed_and_period_come_from_the_name(spark):
    r = classify(_listing(spark, [(9, "fhv_tripdata_2019-07.csv", T(2019, 8, 2))])).first()
    assert (r.feed, r.period, r.status) == ("fhv", "2019-07", "current")


def test_pattern_is_anchored():
    import re

    p = re.compile(feed_file_pattern())
    assert p.match("green_tripdata_2020-11.csv")
    assert not p.match("green_tripdata_2020-11.csv.bak")
