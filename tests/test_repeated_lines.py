from pyspark.sql import functions as F

from feedlake.operators.quality import duplicate_lines


def test_lines_are_counted_by_a_short_key(spark):
    # made-up lines: a repeat, one with both zeros, and values that only differ in their column
    lines = [(1, "B1", None, "x", 0.0), (1, "B1", None, "x", -0.0), (1, "B1", "x", None, 0.0), (1, None, None, None, None), (2, "B1", None, "x", 0.0)]
    records = spark.createDataFrame(lines, "file_id long, a string, b string, c string, d double").withColumn("file_name", F.concat(F.lit("f"), "file_id"))
    counted = duplicate_lines(records, ["a", "b", "c", "d"])
    assert sorted(map(tuple, counted.collect())) == [(1, "f1", 4, 3, 1), (2, "f2", 1, 1, 0)]
    shuffles = [line for line in counted._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert shuffles and not any(f" {c}#" in line for line in shuffles for c in "abcd")
