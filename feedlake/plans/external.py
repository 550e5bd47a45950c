"""One delivered CSV file converted to Parquet and registered as an external table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.feeds import Feed
from feedlake.functions.periods import parquet_name
from feedlake.operators.conform import conform_columns
from feedlake.plans.warehouse import register_external
from feedlake.sources.csv import CSV_READ_OPTIONS, header_columns, header_schema


def csv_to_parquet(spark: SparkSession, csv_path: str, header: str, feed: Feed, dest: str) -> None:
    """Read one CSV file (header columns by name, declared types, timestamps parsed) and write it as Parquet.

    Scan, parse and write share one stage: no shuffle.  Writing to the same
    destination again replaces the object.
    """
    cols = header_columns(header)
    df = spark.read.options(**CSV_READ_OPTIONS).option("enforceSchema", "false").schema(header_schema(cols, feed)).csv(csv_path)
    conform_columns(df, feed, cols).write.mode("overwrite").parquet(dest)


def ingest_file_to_external(spark: SparkSession, csv_path: str, header: str, feed: Feed, raw_root: str, table: str) -> DataFrame:
    """Convert ``csv_path`` to ``<raw_root>/<name>.parquet`` and register ``table`` over it without copying.

    Anything not named ``*.csv`` is refused.
    """
    name = csv_path.rstrip("/").rsplit("/", 1)[-1]
    if not name.endswith(".csv"):
        raise ValueError(f"refusing non-CSV input {name!r}")
    dest = f"{raw_root.rstrip('/')}/{parquet_name(name)}"
    csv_to_parquet(spark, csv_path, header, feed, dest)
    return register_external(spark, table, dest)
