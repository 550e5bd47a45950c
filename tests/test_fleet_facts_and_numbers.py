import datetime as dt
import random

import pytest

from feedlake.feeds import FHV
from feedlake.operators import fleet
from feedlake.plans import facts
from feedlake.plans.numbers import load_loose_numbers, number_account
from tests.landing_fixture import write_landing
from tests.support import assert_same


def test_peaks_equal_a_count_at_every_moment(spark):
    rng = random.Random(1)
    start = dt.datetime(2021, 3, 1, 23, 59, 50)
    trips = []
    for _ in range(400):
        a = start + dt.timedelta(seconds=rng.choice([rng.randint(0, 30), rng.randint(0, 3 * 86400)]))
        trips.append((rng.choice("xy"), a, a + dt.timedelta(seconds=rng.choice([-5, 0, 1, 10, 600, 200_000]))))
    trips += [("x", None, start), ("x", start, None), ("z", dt.datetime(2021, 3, 5), dt.datetime(2021, 3, 5, 0, 0, 1))]
    got = {(r.feed, r.trip_date): (r.peak_trips, r.peak_at) for r in fleet.peak_in_progress(spark.createDataFrame(trips, "feed string, pickup timestamp_ntz, dropoff timestamp_ntz")).collect()}
    real = [t for t in trips if t[1] and t[2] and t[2] > t[1]]
    want = {}
    for feed, day in {(f, a.date()) for f, a, _ in real}:
        moments = {dt.datetime.combine(day, dt.time())} | {x for f, a, b in real for x in (a, b) if f == feed and x.date() == day}
        busy = {m: sum(f == feed and a <= m < b for f, a, b in real) for m in moments}
        want[feed, day] = max(busy.values()), min(m for m in busy if busy[m] == max(busy.values()))
    assert got == want
    assert fleet.peak_in_progress(spark.createDataFrame([], "feed string, pickup timestamp_ntz, dropoff timestamp_ntz")).count() == 0


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_peaks_and_facts_match_reference_sql(spark, folder, request):
    tables = request.getfixturevalue(folder)
    assert_same(fleet.peak_trips_in_progress_job(spark, tables), tables, fleet.PEAK_TRIPS_IN_PROGRESS_SQL)
    assert_same(facts.trip_fact_table_job(spark, tables), tables, facts.TRIP_FACT_TABLE_SQL)


def test_fact_table_is_split_by_day_and_replaced_by_a_rerun(spark, tiny_dir, tmp_path):
    rows = facts.trip_fact_table_job(spark, tiny_dir, "facts_test.trips", str(tmp_path / "facts")).count()
    again = facts.trip_fact_table_job(spark, tiny_dir, "facts_test.trips", str(tmp_path / "facts"))
    assert again.count() == rows
    plan = spark.table("facts_test.trips__by_day").where("pickup_date = date'2021-01-15'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan


def test_loose_numbers_are_read_or_accounted_for(spark, tmp_path):
    header = "dispatching_base_num,pickup_datetime,dropoff_datetime,pu_location_id,do_location_id,sr_flag"
    # Made-up fields: whole numbers, missing ones, and text that is no whole number.
    fields = [("118.0", "NA", ""), ("118", " 7.0 ", "1.0"), ("unknown", "7", "NULL"), ("118.5", "NaN", "1e0"), ("9223372036854775807", "99999999999999999999", "-1"), ("118", "7", "1.0")]
    lines = [f"B1,2021-01-01 00:00:00,junk,{','.join(f)}" for f in fields]
    write_landing(str(tmp_path / "landing"), [(1, "fhv_tripdata_2021-01.csv", header, [*lines, lines[0]])])
    files = spark.createDataFrame([(1, "fhv_tripdata_2021-01.csv", header, "2021-01")], "file_id long, file_name string, header string, period string")
    for _ in range(2):  # a second load replaces the month
        loaded = load_loose_numbers(spark, files, str(tmp_path / "landing"), FHV, str(tmp_path / "fhv"))
    assert dict(loaded.dtypes)["pu_location_id"] == "bigint" and loaded.count() == 7
    got = {r.column_name: tuple(r)[2:] for r in number_account(loaded, ["pu_location_id", "do_location_id", "sr_flag"]).collect()}
    assert got == {"pu_location_id": (7, 5, 2, 0, 2), "do_location_id": (7, 3, 1, 3, 1), "sr_flag": (7, 4, 2, 3, 0)}
