"""How fast a delivered CSV becomes Parquet."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.sources.csv import CSV_READ_OPTIONS


def convert_csv(spark: SparkSession, source: str, target: str, schema: T.StructType | None = None) -> float:
    """Write a CSV file or folder as Parquet and return the seconds it took; without ``schema`` types are inferred from all of it."""
    start = time.monotonic()
    reader = spark.read.options(**CSV_READ_OPTIONS)
    rows = (reader.schema(schema) if schema else reader.option("inferSchema", "true")).csv(source)
    rows.write.parquet(target)
    return time.monotonic() - start


def conversion_report(spark: SparkSession, source: str, schema: T.StructType, target: str) -> DataFrame:
    """Convert ``source`` twice, with the declared ``schema`` and with inferred types, and count what each copy holds.

    ``filled_values`` are the non-null values of all columns.  Only the conversions are timed.
    """
    reports = []
    for mode, declared in (("declared", schema), ("inferred", None)):
        seconds = convert_csv(spark, source, f"{target}/{mode}", declared)
        copy = spark.read.parquet(f"{target}/{mode}")
        counts = copy.agg(F.count(F.lit(1)), *(F.count(F.col(f"`{c}`")) for c in copy.columns)).first()
        reports.append((mode, counts[0], sum(counts[1:]), seconds, counts[0] / seconds))
    return spark.createDataFrame(reports, "schema_mode string, rows bigint, filled_values bigint, seconds double, rows_per_second double")
