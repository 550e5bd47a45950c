from pyspark.sql import functions as F

from feedlake.feeds import YELLOW
from feedlake.operators.audit import load_audit, stored_rows
from feedlake.plans.lake import load_current
from feedlake.sources.landing import current_deliveries
from tests.landing_fixture import ARRIVALS, listing, standard_files, write_landing


def test_audit_shows_a_lost_file_and_a_changed_row(spark, tmp_path):
    files = [f for f in standard_files() if f[2]]
    write_landing(str(tmp_path), files)
    deliveries = listing(spark, files, ARRIVALS)
    named = current_deliveries(deliveries, [YELLOW.name]).select("file_id", "file_name", F.when(F.col("file_id") == 1, F.col("header")).alias("header"), "period")
    stored = stored_rows(spark, named, str(tmp_path), YELLOW)
    written = load_current(spark, deliveries, str(tmp_path), YELLOW)

    def audit(rows):
        return {r.file_name[-11:-4]: tuple(r)[1:] for r in load_audit(stored, rows, YELLOW).collect()}

    assert audit(written) == {"2021-01": (6, 6, 2, 0, True), "2021-02": (1, 1, 0, 0, True)}
    assert audit(written.where("period = '2021-01'"))["2021-02"] == (1, 0, 0, 0, False)
    changed = written.withColumn("total_amount", F.when(F.col("total_amount") == 9, 9.01).otherwise(F.col("total_amount")))
    assert audit(changed) == {"2021-01": (6, 6, 2, 0, False), "2021-02": (1, 1, 0, 0, True)}
    swapped = written.withColumns({"pu_location_id": F.col("do_location_id"), "do_location_id": F.col("pu_location_id")})
    assert not any(r[-1] for r in audit(swapped).values())
