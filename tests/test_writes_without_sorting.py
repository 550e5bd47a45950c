"""Partitioned writes keep several files open, so that tasks needn't sort (and spill) their rows first."""

import uuid

import pytest
from pyspark.sql import DataFrameWriter

from feedlake.plans.lake import publish
from feedlake.plans.warehouse import ensure_database, rebuild_partitioned

KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def open_during(spark, monkeypatch):
    """The number of files that tasks may keep open during each write by the given method."""
    def watch(method: str) -> list[int]:
        seen, write = [], getattr(DataFrameWriter, method)

        def record(self, *args, **options):
            seen.append(int(spark.conf.get(KEY)))
            return write(self, *args, **options)

        monkeypatch.setattr(DataFrameWriter, method, record)
        return seen

    return watch


def test_months_are_published_without_a_sort(spark, tmp_path, open_during):
    seen, before = open_during("parquet"), spark.conf.get(KEY)
    rows = [(i, f"2021-{i % 12 + 1:02}") for i in range(100)]
    publish(spark.createDataFrame(rows, "n long, period string").coalesce(1), f"{tmp_path}/lake")
    assert seen and min(seen) >= 12 and spark.conf.get(KEY) == before
    assert sorted(map(tuple, spark.read.schema("n long, period string").parquet(f"{tmp_path}/lake").collect())) == rows


def test_days_are_rebuilt_without_a_sort(spark, tmp_path, open_during):
    seen, before, name = open_during("saveAsTable"), spark.conf.get(KEY), f"rebuild_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, name, f"{tmp_path}/{name}")
    # more days than files may be open at once, and a row without a day
    source = spark.sql("SELECT id, timestamp_ntz '2021-01-01 10:00:00' + make_dt_interval(int(id)) AS t FROM range(200) UNION ALL SELECT 200, NULL")
    rebuild_partitioned(spark, source, f"{name}.trips", "t", f"{tmp_path}/{name}")
    assert seen and min(seen) > 1 and spark.conf.get(KEY) == before
    assert sorted(map(tuple, spark.table(f"{name}.trips").collect())) == sorted(map(tuple, source.collect()))
