import duckdb
import pytest

from feedlake.plans.relational import create_empty_table
from feedlake.plans.throughput import conversion_report
from feedlake.feeds import YELLOW
from feedlake.sources.relational import CatalogTarget
from feedlake.sources.slices import slice_conditions, tile_query
from tests.landing_fixture import ARRIVALS, listing, standard_files, write_landing

# Two fifths of the rows share one zone, a fifth has none.
ROWS = [(None if i % 5 == 0 else 118 if i % 5 < 3 else i % 97, i % 89 if i % 9 else None) for i in range(4000)]


def largest_share(sizes):
    return max(sizes) / sum(sizes)


def test_slices_of_a_catalog_table_are_even_and_hold_every_row_once(spark, tmp_path):
    target = CatalogTarget(spark, "slices_a", str(tmp_path))
    target.replace(spark.createDataFrame(ROWS, "a long, b long"), "t")
    df = target.read_slices("t", ["a", "b"], 16)
    sizes = df.selectExpr("spark_partition_id() as p").groupBy("p").count().toPandas()["count"]
    assert sizes.sum() == 4000 and largest_share(sizes) < 0.1
    assert sorted(map(str, df.collect())) == sorted(map(str, target.read("t").collect()))
    target.replace(spark.createDataFrame([], "a long, b long"), "t")
    assert target.read_slices("t", ["a", "b"], 16).count() == 0


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], [(None, None)] * 9, [(7, 7)] * 50, [(i, None) for i in range(-50, 50)], []])
def test_slices_for_a_database_hold_every_row_once(rows):
    con = duckdb.connect()
    con.execute("CREATE TABLE t (a BIGINT, b BIGINT)")
    if rows:
        con.executemany("INSERT INTO t VALUES (?, ?)", rows)

    def profile(column, where, n):
        tiles = con.execute(tile_query("t", column, where, n)).fetchall()
        return [t[0] for t in tiles], 1 - tiles[0][2] / tiles[0][1] if tiles else 1

    conditions = slice_conditions(profile, ["a", "b"], 16)
    sizes = [con.execute(f"SELECT count(*) FROM t WHERE {c}").fetchall()[0][0] for c in conditions]
    assert sum(sizes) == len(rows)
    either = " OR ".join(f"({c})" for c in conditions)
    assert con.execute(f"SELECT count(*) FROM t WHERE {either}").fetchall()[0][0] == len(rows)
    if len(rows) == 4000:
        assert largest_share(sizes) < 0.1


def test_both_conversions_keep_every_value(spark, tmp_path):
    lines = spark.createDataFrame([(1, 1.5, "N", "2021-01-01 10:00:00"), (1, 1.5, "N", "2021-01-01 10:00:00"), (2, None, "", None), (None, -0.25, 'a "b", c', "1998-12-01 00:00:00.5")], "k long, x double, s string, t string")
    lines.write.option("header", True).option("escape", '"').csv(str(tmp_path / "csv"))
    declared = lines.withColumn("t", lines.t.cast("timestamp_ntz")).schema
    report = conversion_report(spark, str(tmp_path / "csv"), declared, str(tmp_path / "out")).collect()
    assert [(r.schema_mode, r.rows, r.filled_values) for r in report] == [("declared", 4, 12), ("inferred", 4, 12)]
    assert all(r.seconds > 0 and r.rows_per_second == pytest.approx(4 / r.seconds) for r in report)
    assert dict(spark.read.parquet(str(tmp_path / "out" / "inferred")).dtypes)["x"] == "double"


def test_a_table_takes_its_columns_from_the_file_if_the_listing_has_no_header(spark, tmp_path):
    files = [f for f in standard_files() if f[2]]
    write_landing(str(tmp_path / "landing"), files)
    deliveries = listing(spark, [(i, n, None, x) for i, n, _, x in files], ARRIVALS)
    target = CatalogTarget(spark, "slices_b", str(tmp_path))
    assert create_empty_table(spark, deliveries, str(tmp_path / "landing"), YELLOW, "2021-01", target, "t").columns == YELLOW.column_names
