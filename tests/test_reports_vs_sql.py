import pytest

from feedlake.operators import analytics as A
from feedlake.operators import inspect as I
from feedlake.operators import quality as Q
from feedlake.operators import sketches as S
from feedlake.sources import landing as L
from tests.support import assert_same

CASES = [
    (A.trips_per_zone_month_job, A.TRIPS_PER_ZONE_MONTH_SQL),
    (A.borough_daily_trips_job, A.BOROUGH_DAILY_TRIPS_SQL),
    (A.monthly_revenue_summary_job, A.MONTHLY_REVENUE_SUMMARY_SQL),
    (A.trip_duration_stats_job, A.TRIP_DURATION_STATS_SQL),
    (A.hourly_demand_profile_job, A.HOURLY_DEMAND_PROFILE_SQL),
    (A.payment_type_mix_job, A.PAYMENT_TYPE_MIX_SQL),
    (A.top_zone_pairs_job, A.TOP_ZONE_PAIRS_SQL),
    (A.fhv_base_monthly_trips_job, A.FHV_BASE_MONTHLY_TRIPS_SQL),
    (A.cross_feed_daily_trips_job, A.CROSS_FEED_DAILY_TRIPS_SQL),
    (A.tip_rate_by_zone_job, A.TIP_RATE_BY_ZONE_SQL),
    (A.location_fill_rate_job, A.LOCATION_FILL_RATE_SQL),
    (I.list_user_tables_job, I.LIST_USER_TABLES_SQL),
    (Q.landing_inventory_job, L.LANDING_INVENTORY_SQL),
    (Q.missing_months_job, Q.MISSING_MONTHS_SQL),
    (Q.schema_drift_job, Q.SCHEMA_DRIFT_SQL),
    (Q.duplicate_line_report_job, Q.DUPLICATE_LINE_REPORT_SQL),
    (Q.parse_timestamps_job, Q.PARSE_TIMESTAMPS_SQL),
    (Q.invalid_timestamp_quarantine_job, Q.INVALID_TIMESTAMP_QUARANTINE_SQL),
    (Q.out_of_month_rows_job, Q.OUT_OF_MONTH_ROWS_SQL),
    (Q.day_period_overlap_job, Q.DAY_PERIOD_OVERLAP_SQL),
    (S.approx_zone_heavy_hitters_job, S.APPROX_ZONE_HEAVY_HITTERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("job,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_report_matches_reference_sql_on_tiny_scale(spark, tiny_dir, job, sql):
    assert_same(job(spark, tiny_dir), tiny_dir, sql)
