import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlake.feeds import YELLOW
from feedlake.plans import relational as rel
from feedlake.plans.lake import feed_path, ingest_feed_to_lake, load_current
from feedlake.plans.pruning import pruning_report
from feedlake.plans.warehouse import (
    ensure_database, rebuild_or_keep, rebuild_partitioned, register_external, rows_per_day, time_range_scan,
)
from feedlake.sources.relational import CatalogTarget
from tests.landing_fixture import ARRIVALS, listing, standard_files, write_landing


@pytest.fixture()
def landing(spark, tmp_path):
    files = [f for f in standard_files() if f[2]]
    write_landing(str(tmp_path / "landing"), files)
    return str(tmp_path / "landing"), listing(spark, files, ARRIVALS)


def _warehouse(spark, tmp_path, landing, db):
    root, lst = landing
    ensure_database(spark, db, str(tmp_path / "wh"))
    ingest_feed_to_lake(spark, lst, root, str(tmp_path / "lake"), YELLOW)
    ext = register_external(spark, f"{db}.yellow_ext", feed_path(str(tmp_path / "lake"), YELLOW), partitioned=True)
    name = f"{db}.yellow_part"
    rebuild_partitioned(spark, ext.select(*YELLOW.column_names), name, YELLOW.pickup, str(tmp_path / "wh"))
    return name


def test_rebuild_keeps_null_pickups_and_exact_columns(spark, tmp_path, landing):
    name = _warehouse(spark, tmp_path, landing, "wh_a")
    days = {r.pickup_date: r.rows for r in rows_per_day(spark, name).collect()}
    assert days[None] == 2 and days[dt.date(2020, 12, 31)] == 1 and sum(days.values()) == 7
    assert spark.table(name).columns == YELLOW.column_names


def test_time_range_scan_prunes_days_and_keeps_the_end_exclusive(spark, tmp_path, landing):
    name = _warehouse(spark, tmp_path, landing, "wh_b")
    df = time_range_scan(spark, name, YELLOW.pickup, "2021-01-31 00:00:00", "2021-02-01 00:00:00")
    assert [r.tpep_pickup_datetime for r in df.collect()] == [dt.datetime(2021, 1, 31, 23, 59, 59)]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan


def test_failed_rebuild_leaves_previous_table_readable(spark, tmp_path, landing):
    root, lst = landing
    name = _warehouse(spark, tmp_path, landing, "wh_c")
    bad = spark.createDataFrame([("junk",)], "t string").select(
        F.raise_error(F.lit("made-up failure for the test")).cast("timestamp_ntz").alias(YELLOW.pickup)
    )
    report = rebuild_or_keep(spark, name, bad, YELLOW.pickup, str(tmp_path / "wh")).first()
    assert report.rebuild_failed and report.version_before == report.version_after
    assert report.rows_before == report.rows_after == 7


def test_catalog_target_replace_append_and_empty(spark, tmp_path, landing):
    root, lst = landing
    target = CatalogTarget(spark, "rel_a", str(tmp_path / "rel"))
    res = rel.ingest_csv_to_table(spark, lst, root, YELLOW, "2021-01", target, "yellow_taxi_data")
    assert res.rows == 6 and res.invalid == {"invalid_tpep_pickup_datetime": 0, "invalid_tpep_dropoff_datetime": 1}
    assert target.read("yellow_taxi_data").count() == 6
    rel.ingest_csv_to_table(spark, lst, root, YELLOW, "2021-01", target, "yellow_taxi_data")
    assert target.read("yellow_taxi_data").count() == 6  # a rerun replaces
    rel.create_empty_table(spark, lst, root, YELLOW, "2021-01", target, "yellow_taxi_data")
    assert target.read("yellow_taxi_data").count() == 0
    out = rel.append_files(spark, lst, root, YELLOW, [1, 3, 1], target, "yellow_taxi_data")
    assert out.count() == 13  # 6 + 1 + 6, repeats kept
    assert "index" not in out.columns


def test_monthly_tables_report_missing_months(spark, tmp_path, landing):
    root, lst = landing
    target = CatalogTarget(spark, "rel_b", str(tmp_path / "rel"))
    got = {r.period: (r.table_name, r.rows) for r in rel.ingest_monthly_tables(spark, lst, root, YELLOW, target, "2020-12", "2021-03").collect()}
    assert got == {"2020-12": (None, None), "2021-01": ("yellow_taxi_2021_01", 6), "2021-02": ("yellow_taxi_2021_02", 1)}


def test_pruning_is_measured_on_the_read(spark, tmp_path, landing):
    name = _warehouse(spark, tmp_path, landing, "wh_d")
    # The table has the days 31 December, 5 and 31 January and 1 February, and one for null pickups.
    ranges = [("2021-01-01 00:00:00", "2021-02-01 00:00:00"), ("2021-01-31 22:00:00", "2021-02-01 02:00:00"), ("2020-01-01 00:00:00", "2020-03-01 00:00:00")]
    got = [tuple(r)[2:] for r in pruning_report(spark, name, YELLOW.pickup, ranges).collect()]
    assert got == [(31, 2, 3), (2, 2, 2), (60, 0, 0)]
