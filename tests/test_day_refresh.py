import datetime as dt
import os

import pytest

from feedlake.feeds import YELLOW
from feedlake.plans.lake import load_current
from feedlake.plans.refresh import DAY, day_table, refresh_days
from tests.landing_fixture import ARRIVALS, YELLOW_HEADER, line, listing, standard_files, write_landing
from tests.support import bag


@pytest.fixture()
def landing(spark, tmp_path):
    """January and February, and later two corrections: one of February, and one that leaves March without rows."""
    march = [line("1", "2021-03-09 08:00:00", "2021-03-09 08:05:00", 1, 2, "3.0"), line("1", "2021-02-02 23:00:00", "2021-03-09 08:05:00", 1, 2, "4.0")]
    files = [f for f in standard_files() if f[2]] + [(5, "yellow_tripdata_2021-03.csv", YELLOW_HEADER, march), (6, "yellow_tripdata_2021-03.csv", YELLOW_HEADER, [])]
    write_landing(str(tmp_path / "landing"), files)
    arrivals = {**ARRIVALS, 5: dt.datetime(2021, 4, 1), 6: dt.datetime(2021, 4, 9)}
    return str(tmp_path / "landing"), listing(spark, files, arrivals)


def day_files(path):
    return {(d, f): os.stat(os.path.join(path, d, f)).st_mtime_ns for d in os.listdir(path) if d.startswith(DAY) for f in os.listdir(os.path.join(path, d))}


def test_refresh_rewrites_only_days_of_corrected_months(spark, tmp_path, landing):
    root, files = landing
    path = str(tmp_path / "days")
    first = refresh_days(spark, files.where("file_id not in (3, 6)"), root, path, YELLOW)
    assert first.agg({"rows_before": "sum", "rows_after": "sum"}).first() == (0, 10)
    before = day_files(path)

    got = {r.pickup_date: (r.rows_before, r.rows_after) for r in refresh_days(spark, files, root, path, YELLOW).collect()}
    # The second of February had a row of each corrected month, March the ninth only one that is gone.
    assert got == {dt.date(2021, 2, 1): (1, 1), dt.date(2021, 2, 2): (2, 0), dt.date(2021, 3, 9): (1, 0)}
    after = day_files(path)
    rewritten = {f"{DAY}={d}" for d in got}
    assert {k: v for k, v in before.items() if k[0] not in rewritten} == {k: v for k, v in after.items() if k[0] not in rewritten}
    anew = load_current(spark, files, root, YELLOW).select(*YELLOW.column_names)
    assert bag(day_table(spark, path, YELLOW).select(*YELLOW.column_names).collect()) == bag(anew.collect())

    assert refresh_days(spark, files, root, path, YELLOW).count() == 0
    assert day_files(path) == after


def test_refresh_that_broke_off_is_done_again(spark, tmp_path, landing):
    root, files = landing
    path = str(tmp_path / "days")
    refresh_days(spark, files.where("file_id not in (3, 6)"), root, path, YELLOW)
    # As if the corrected February had been written without its log entry.
    extra = load_current(spark, files, root, YELLOW, "2021-02", "2021-03").drop("period").selectExpr("*", f"date(tpep_pickup_datetime) as {DAY}")
    extra.write.mode("append").partitionBy(DAY).parquet(path)
    refresh_days(spark, files, root, path, YELLOW)
    anew = load_current(spark, files, root, YELLOW).select(*YELLOW.column_names)
    assert bag(day_table(spark, path, YELLOW).select(*YELLOW.column_names).collect()) == bag(anew.collect())
