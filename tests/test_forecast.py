import datetime as dt
import math

import pytest

from feedlake.operators import forecast
from tests.support import assert_same, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_forecast_beats_the_mean(spark, scale):
    got = forecast.hourly_demand_forecast_job(spark, data_dir(scale)).cache()
    if scale != "sf0.1":
        assert_same(got.drop("forecast"), data_dir(scale), forecast.HOURLY_TRIPS_AND_BASELINE_SQL)
    rows = got.collect()
    for feed in ("yellow", "green", "fhv"):
        own = [r for r in rows if r.feed == feed]
        assert len(own) == 744 and all(r.forecast >= 0 for r in own)
        error = math.sqrt(sum((r.forecast - r.trips) ** 2 for r in own) / sum((r.baseline - r.trips) ** 2 for r in own))
        busy = sum(r.trips for r in own)
        assert error <= (0.6 if busy >= 10_000 else 0.95 if busy >= 1000 else 1.05)


def test_the_month_itself_moves_no_forecast_and_empty_feeds_have_every_hour(spark):
    past = [("a", dt.datetime(2021, 1, 1 + i % 28, i % 24, 59, 59)) for i in range(500)]
    month = [("a", dt.datetime(2021, 12, 5, 7))] * 300
    both = [{(r.feed, r.pickup_hour): r.forecast for r in forecast.hourly_forecast(spark.createDataFrame(t, "feed string, pickup timestamp_ntz"), ["a", "b"], "2021-12").collect()} for t in (past, past + month)]
    assert both[0] == both[1] and len(both[0]) == 2 * 744
    assert {v for (f, _), v in both[0].items() if f == "b"} == {0}
