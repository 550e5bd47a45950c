import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlake.functions.periods import hour_of
from feedlake.functions import timestamps as ts


def _parse(spark, values, strict=False):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(ts.parse("s", strict=strict)).collect()]


def test_valid_text_keeps_its_wall_clock(spark):
    got = _parse(spark, ["2021-01-05 10:00:00", " 2021-01-05 10:00:00 ", "2020-02-29 23:59:59"])
    assert got == [dt.datetime(2021, 1, 5, 10), dt.datetime(2021, 1, 5, 10), dt.datetime(2020, 2, 29, 23, 59, 59)]


def test_daylight_saving_gap_is_unchanged_in_any_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert _parse(spark, ["2021-03-14 02:30:00"]) == [dt.datetime(2021, 3, 14, 2, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_null_tokens_and_invalid_text_become_null_when_lenient(spark):
    values = [None, "", "  ", "NA", "NULL", "NaN", "junk", "0000-00-00 00:00:00", "2019-13-45 25:61:00",
              "2019-02-29 10:00:00", "2021-01-05T10:00:00", "2021-1-5 10:00:00"]
    assert _parse(spark, values) == [None] * len(values)


def test_status_separates_null_tokens_from_invalid_text(spark):
    df = spark.createDataFrame([(v,) for v in [None, " NA ", "bad", "2021-01-01 00:00:00"]], "s string")
    assert [r[0] for r in df.select(ts.timestamp_status("s")).collect()] == ["null", "null", "invalid", "valid"]


def test_strict_mode_fails_on_invalid_text(spark):
    df = spark.createDataFrame([("2021-01-01 00:00:00",), ("junk",)], "s string")
    with pytest.raises(Exception, match="invalid"):
        df.select(ts.parse("s", strict=True)).collect()


def test_strict_mode_accepts_null_tokens(spark):
    assert _parse(spark, ["", "NA", "2021-01-01 00:00:00"], strict=True) == [None, None, dt.datetime(2021, 1, 1)]


def test_day_boundary_goes_to_two_days(spark):
    df = spark.createDataFrame([("2021-01-01 23:59:59",), ("2021-01-02 00:00:00",)], "s string")
    days = [r[0] for r in df.select(F.to_date(ts.parse_wallclock("s"))).collect()]
    assert days == [dt.date(2021, 1, 1), dt.date(2021, 1, 2)]


def test_hours_are_wall_clock_hours_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.sql("SELECT timestamp_ntz'2021-03-14 02:59:59' AS t UNION ALL SELECT CAST(NULL AS timestamp_ntz)")
        assert {r.h for r in df.select(hour_of("t").alias("h")).collect()} == {dt.datetime(2021, 3, 14, 2), None}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
