import datetime as dt
import os
import shutil

from feedlake.streaming import ingest
from tests.landing_fixture import ARRIVALS, listing, standard_files, write_landing


def _arrive(src_root, dst_root, fid, name):
    os.makedirs(f"{dst_root}/{fid}", exist_ok=True)
    shutil.copyfile(f"{src_root}/{fid}/{name}", f"{dst_root}/{fid}/{name}")
    t = ARRIVALS[fid].timestamp()
    os.utime(f"{dst_root}/{fid}/{name}", (t, t))


def test_incremental_ingest_resumes_and_replaces_corrected_month(spark, tmp_path):
    files = standard_files()
    src = str(tmp_path / "src")
    write_landing(src, [f for f in files if f[2]])
    os.makedirs(f"{src}/4")
    open(f"{src}/4/notes.txt", "w").write("not a feed file\n")
    lst = listing(spark, files, ARRIVALS)
    stream_root, lake, ck = str(tmp_path / "landing"), str(tmp_path / "lake"), str(tmp_path / "ck")
    os.makedirs(stream_root)
    log, log_ck = str(tmp_path / "log"), str(tmp_path / "log_ck")

    def run():
        ingest.incremental_ingest(spark, lst, stream_root, lake, ck)
        ingest.streaming_arrival_log(spark, lst, stream_root, log, log_ck)

    _arrive(src, stream_root, 1, files[0][1])
    _arrive(src, stream_root, 2, files[1][1])
    run()
    run()  # nothing new: nothing changes
    got = {(r.period, r.file_id): r.rows for r in ingest.loaded_months(spark, lake, ["yellow"]).collect()}
    assert got == {("2021-01", 1): 6, ("2021-02", 2): 2}
    _arrive(src, stream_root, 4, "notes.txt")
    _arrive(src, stream_root, 3, files[2][1])
    run()
    got = {(r.period, r.file_id): r.rows for r in ingest.loaded_months(spark, lake, ["yellow"]).collect()}
    assert got == {("2021-01", 1): 6, ("2021-02", 3): 1}
    entries = {r.file_id: (r.action, r.rows) for r in ingest.arrival_log(spark, log).collect()}
    assert entries == {1: ("loaded", 6), 2: ("loaded", 2), 3: ("loaded", 1), 4: ("skipped", None)}


def test_a_correction_without_rows_takes_back_a_months_counts(spark, tmp_path):
    files = [f if f[0] != 3 else (*f[:3], []) for f in standard_files() if f[2]]
    write_landing(str(tmp_path / "src"), files)
    lst, root = listing(spark, files, ARRIVALS), str(tmp_path / "landing")
    counts = []
    for step in (files[:2], files[2:]):
        for f in step:
            _arrive(str(tmp_path / "src"), root, f[0], f[1])
        ingest.streaming_daily_counts(spark, lst, root, str(tmp_path / "state"), str(tmp_path / "ck"))
        counts.append({r.pickup_date: r.trips for r in ingest.daily_counts(spark, str(tmp_path / "state")).collect()})
    february = {dt.date(2021, 2, 1): 1, dt.date(2021, 2, 2): 1}
    assert counts[0] == {**counts[1], **february} and sum(counts[1].values()) == 6
