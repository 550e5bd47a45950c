import os

import pytest
from pyspark.sql import functions as F

from feedlake.feeds import YELLOW
from feedlake.plans.feed_run import fetch_and_ingest, monthly_feed_run
from feedlake.sources.fetch import fetch_sources
from tests.landing_fixture import ARRIVALS, listing, standard_files, write_landing


@pytest.fixture()
def source(spark, tmp_path):
    """Deliveries served by file URLs, with the lengths that their source announces."""
    files = [f for f in standard_files() if f[2]]
    write_landing(str(tmp_path / "source"), files)
    urls = {i: f"{tmp_path}/source/{i}/{name}" for i, name, _, _ in files}
    lengths = spark.createDataFrame([(i, f"file://{p}", os.path.getsize(p)) for i, p in urls.items()], "file_id long, url string, length long")
    return urls, listing(spark, files, ARRIVALS).drop("url").join(lengths, "file_id")


def test_only_whole_files_arrive_and_a_rerun_copies_what_is_missing(spark, tmp_path, source):
    paths, files = source
    whole = open(paths[2], "rb").read()
    with open(paths[2], "wb") as f:
        f.write(whole[:-9])
    first = {r.file_id: r for r in fetch_sources(files, str(tmp_path / "got")).collect()}
    assert [(i, first[i].status, first[i].attempts) for i in (1, 2, 3)] == [(1, "fetched", 1), (2, "failed", 1), (3, "fetched", 1)]
    assert first[2].bytes is None and not os.listdir(tmp_path / "got" / "2")
    assert open(tmp_path / "got" / "1" / "yellow_tripdata_2021-01.csv", "rb").read() == open(paths[1], "rb").read()

    with open(paths[2], "wb") as f:
        f.write(whole)
    os.remove(tmp_path / "got" / "3" / "yellow_tripdata_2021-02.csv")
    manifest = spark.createDataFrame(list(first.values()), "file_id long, file_name string, status string, bytes long, sha256 string, attempts long")
    again = {r.file_id: r for r in fetch_sources(files, str(tmp_path / "got"), manifest).collect()}
    assert {i: r.attempts for i, r in again.items()} == {1: 0, 2: 1, 3: 1} and again[1].sha256 == first[1].sha256


def test_a_load_stops_if_a_file_did_not_arrive(spark, tmp_path, source):
    _, files = source
    lost = files.withColumn("url", F.when(F.col("file_id") == 1, "file:///no/such/file").otherwise(F.col("url")))
    with pytest.raises(RuntimeError, match="2021-01"):
        fetch_and_ingest(spark, lost, str(tmp_path / "got"), str(tmp_path / "lake"), YELLOW)
    assert not (tmp_path / "lake").exists()
    assert fetch_and_ingest(spark, files, str(tmp_path / "got"), str(tmp_path / "lake"), YELLOW).count() == 7


def test_monthly_run_keeps_the_last_whole_delivery_of_a_month(spark, tmp_path, source):
    _, files = source
    lost = files.withColumn("url", F.when(F.col("file_id") == 3, "file:///no/such/file").otherwise(F.col("url")))
    for deliveries, february in ((lost, ("failed", 3, 2, 2)), (files, ("loaded", 2, 3, 1)), (lost, ("failed", 3, 2, 2))):
        got = {r.period: tuple(r)[2:] for r in monthly_feed_run(spark, deliveries, str(tmp_path / "got"), str(tmp_path / "lake"), [YELLOW], "2020-12", "2021-03").collect()}
        assert got == {"2020-12": ("missing", 0, None, None), "2021-01": ("loaded", 1, 1, 6), "2021-02": february}
