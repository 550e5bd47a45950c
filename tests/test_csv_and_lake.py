import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.feeds import YELLOW
from feedlake.plans.backfill import backfill
from feedlake.plans.lake import feed_path, ingest_feed_to_lake, load_current, publish, read_lake
from feedlake.sources.csv import csv_sample, number, read_deliveries
from feedlake.sources.landing import current_deliveries, feed_deliveries
from tests.landing_fixture import ARRIVALS, SHORT_HEADER, line, listing, standard_files, write_landing


@pytest.fixture()
def landing(spark, tmp_path):
    files = standard_files()
    write_landing(str(tmp_path / "landing"), [f for f in files if f[2]])
    (tmp_path / "landing" / "4").mkdir()
    (tmp_path / "landing" / "4" / "notes.txt").write_text("not a feed file\n")
    return str(tmp_path / "landing"), listing(spark, files, ARRIVALS)


def test_swapped_header_binds_by_name(spark, landing):
    root, lst = landing
    rows = read_deliveries(spark, feed_deliveries(lst, ["yellow"]).where("file_id = 2"), root, YELLOW).collect()
    assert sorted((r.pu_location_id, r.do_location_id) for r in rows) == [(11, 12), (13, 14)]


def test_missing_column_is_null(spark, tmp_path):
    root = str(tmp_path / "l")
    files = [(7, "yellow_tripdata_2019-01.csv", SHORT_HEADER, [line("1", "2019-01-01 00:00:00", "2019-01-01 00:01:00", 1, 2, "3.0", header=SHORT_HEADER)])]
    write_landing(root, files)
    lst = listing(spark, files, {7: dt.datetime(2019, 2, 2)})
    rows = load_current(spark, lst, root, YELLOW).collect()
    assert len(rows) == 1 and rows[0].congestion_surcharge is None and rows[0].total_amount == 3.0


def test_load_keeps_every_line_and_nulls_invalid_times(spark, landing):
    root, lst = landing
    jan = load_current(spark, lst, root, YELLOW, "2021-01", "2021-02").collect()
    assert len(jan) == 6
    assert sum(r.tpep_pickup_datetime is None for r in jan) == 2
    assert sum(r.vendor_id is None for r in jan) == 1
    assert {r.period for r in jan} == {"2021-01"}


def test_republishing_a_month_replaces_only_that_month(spark, landing, tmp_path):
    root, lst = landing
    lake = str(tmp_path / "lake")
    ingest_feed_to_lake(spark, lst, root, lake, YELLOW)
    before = {r.period: r["count"] for r in read_lake(spark, lake, YELLOW).groupBy("period").count().collect()}
    assert before == {"2021-01": 6, "2021-02": 1}
    # publish the superseded February again: only February changes, January stays
    old = feed_deliveries(lst, ["yellow"]).where("file_id = 2").select("file_id", "file_name", "header", "period")
    from feedlake.operators.conform import conform

    publish(conform(read_deliveries(spark, old, root, YELLOW), YELLOW, keep=("file_id", "period")), feed_path(lake, YELLOW))
    after = {r.period: r["count"] for r in read_lake(spark, lake, YELLOW).groupBy("period").count().collect()}
    assert after == {"2021-01": 6, "2021-02": 2}


def test_named_non_csv_file_is_refused(spark, landing):
    root, lst = landing
    with pytest.raises(ValueError):
        csv_sample(spark, f"{root}/4/notes.txt")


def test_csv_sample_reads_text_unchanged(spark, landing):
    root, _ = landing
    rows = csv_sample(spark, f"{root}/1/yellow_tripdata_2021-01.csv", 100).collect()
    assert len(rows) == 6
    assert {r.tpep_pickup_datetime for r in rows} >= {"NA", None, "2020-12-31 23:59:59"}
    assert all(isinstance(v, (str, type(None))) for r in rows for v in r)


def test_current_deliveries_pick_the_correction(spark, landing):
    _, lst = landing
    got = {(r.feed, r.period): r.file_id for r in current_deliveries(lst).collect()}
    assert got == {("yellow", "2021-01"): 1, ("yellow", "2021-02"): 3}


def test_file_without_a_listed_header_loads_all_rows(spark, landing):
    root, lst = landing
    unlisted = lst.withColumn("header", F.when(F.col("file_id") != 1, F.col("header")))
    assert load_current(spark, unlisted, root, YELLOW, "2021-01", "2021-02").count() == 6


def test_numbers_with_null_tokens_and_decimals_load(spark):
    texts = spark.createDataFrame([(t,) for t in ["NA", "1.0", " 7 ", "", None, "x", "NaN", "9007199254740993", "2.5"]], "t string")
    whole = [r[0] for r in texts.select(number(F.col("t"), T.LongType())).collect()]
    assert whole == [None, 1, 7, None, None, None, None, 9007199254740993, None]
    assert texts.select(number(F.col("t"), T.DoubleType())).collect()[8][0] == 2.5


def test_correction_without_rows_empties_its_month(spark, landing, tmp_path):
    root, lst = landing
    lake = str(tmp_path / "lake")
    ingest_feed_to_lake(spark, lst, root, lake, YELLOW)
    files = [(9, "yellow_tripdata_2021-02.csv", SHORT_HEADER, [])]
    write_landing(root, files)
    again = lst.unionByName(listing(spark, files, {9: dt.datetime(2022, 1, 1)}))
    counts = {r.period: r["count"] for r in ingest_feed_to_lake(spark, again, root, lake, YELLOW).groupBy("period").count().collect()}
    assert counts == {"2021-01": 6}


def test_backfill_of_a_month_never_delivered_reports_it_missing(spark, landing, tmp_path):
    root, lst = landing
    rows = backfill(spark, lst, root, str(tmp_path / "new"), YELLOW, "2020-11", "2020-12").collect()
    assert [(r.period, r.status, r.rows) for r in rows] == [("2020-11", "missing", None)]
