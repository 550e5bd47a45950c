from feedlake.feeds import YELLOW
from feedlake.operators.audit import stored_rows
from feedlake.sources.csv import read_deliveries
from tests.landing_fixture import ARRIVALS, listing, standard_files, write_landing


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_file_lists_go_to_the_rows(spark, tmp_path):
    files = [f for f in standard_files() if f[2]]
    write_landing(str(tmp_path), files)
    # a list of unknown size, as after a fetch
    named = listing(spark, files, ARRIVALS).select("file_id", "file_name", "header").repartition(2)
    for rows in (read_deliveries(spark, named, str(tmp_path), YELLOW), stored_rows(spark, named, str(tmp_path), YELLOW)):
        assert "BroadcastHashJoin" in plan(rows) and "SortMergeJoin" not in plan(rows)
        assert rows.count() == 9
