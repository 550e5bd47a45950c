"""Publishing feed months as-is: each month keeps its own header columns and inferred types.

Types are inferred per month over all of its rows, in one aggregation across
all requested months (``infer_types`` grouped by period).  Months with the same
columns and types are then written together, one job per such group, into
``<path>/period=yyyy-MM/`` with dynamic partition overwrite, so a rerun
replaces exactly its months.  Timestamp text is left untouched unless asked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.feeds import Feed
from feedlake.functions.timestamps import NULL_TOKENS
from feedlake.operators.inspect import SPARK_TYPES, STRING, TIMESTAMP, infer_types_by
from feedlake.sources.csv import header_columns, read_deliveries, with_headers


def _typed(col: str, dtype: str) -> F.Column:
    v = F.col(f"`{col}`")
    clean = F.when(~F.trim(v).isin(*NULL_TOKENS), v)
    if dtype == STRING:
        return v.alias(col)
    if dtype == TIMESTAMP:
        return F.trim(clean).try_cast("timestamp_ntz").alias(col)
    return clean.try_cast(SPARK_TYPES[dtype]).alias(col)


def month_schemas(
    spark: SparkSession, files: DataFrame, landing_root: str, feed: Feed, infer_timestamps: bool = False, one_type: bool = False
) -> dict[str, list[tuple[str, str]]]:
    """Per period, the month's header columns with their inferred types (one aggregation job).

    With ``one_type`` a column's type is inferred over all months at once, so that one table can hold them.
    """
    text = read_deliveries(spark, files, landing_root, feed, text_only=True)
    cols = [c for c in text.columns if c not in ("file_id", "file_name", "period", "feed", "status", "arrived_at", "url", "size_bytes")]
    group = F.lit("") if one_type else F.col("period")
    inferred = infer_types_by(text.withColumn("_group", group), "_group", cols, infer_timestamps=infer_timestamps).collect()
    headers = {r["period"]: header_columns(r["header"]) for r in files.select("period", "header").collect()}
    types = {(r["_group"], r["column_name"]): r["data_type"] for r in inferred}
    return {p: [(c, types.get(("" if one_type else p, c), STRING)) for c in hdr] for p, hdr in headers.items()}


def publish_as_is(
    spark: SparkSession, files: DataFrame, landing_root: str, feed: Feed, path: str, infer_timestamps: bool = False, one_type: bool = False
) -> dict[str, list[tuple[str, str]]]:
    """Write each listed month (files carry ``period``) with its own columns and inferred types."""
    files = with_headers(spark, files, landing_root)
    schemas = month_schemas(spark, files, landing_root, feed, infer_timestamps, one_type)
    groups: dict[tuple, list[str]] = {}
    for p, sch in schemas.items():
        groups.setdefault(tuple(sch), []).append(p)
    for sch, periods in groups.items():
        part = files.where(F.col("period").isin(periods))
        text = read_deliveries(spark, part, landing_root, feed, text_only=True)
        out = text.select(*[_typed(c, t) for c, t in sch], "period")
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(path)
    return schemas


def read_months(spark: SparkSession, path: str, schemas: dict[str, list[tuple[str, str]]]) -> list[tuple[list[str], DataFrame]]:
    """Read published months back, one DataFrame per group of months sharing a schema."""
    groups: dict[tuple, list[str]] = {}
    for p, sch in schemas.items():
        groups.setdefault(tuple(sch), []).append(p)
    out = []
    for sch, periods in groups.items():
        df = spark.read.option("basePath", path).parquet(*[f"{path}/period={p}" for p in sorted(periods)])
        out.append(([c for c, _ in sch], df))
    return out


def raw_feed_summary(spark: SparkSession, path: str, schemas, base_column: str = "dispatching_base_num") -> DataFrame:
    """Per published month: rows, number of columns (without period) and exact distinct base codes."""
    parts = []
    for cols, df in read_months(spark, path, schemas):
        distinct = F.count_distinct(F.col(base_column)) if base_column in cols else F.lit(0)
        parts.append(
            df.groupBy(F.col("period").cast("string").alias("period")).agg(
                F.count(F.lit(1)).alias("rows"), F.lit(len(cols)).cast("int").alias("columns"), distinct.cast("bigint").alias("distinct_bases")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def external_table_over_months(spark: SparkSession, name: str, path: str) -> DataFrame:
    """One external table over every month under ``path``; columns merge by name across months."""
    from feedlake.plans.warehouse import register_external

    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet OPTIONS (mergeSchema 'true') LOCATION '{path}'")
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def known_counts(table: DataFrame, columns: list[str]) -> DataFrame:
    """Per period: rows, and non-null values of each listed column (null where a month lacks it)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs.append((F.count(F.col(c)) if c in table.columns else F.lit(0).cast("bigint")).alias(c))
    return table.groupBy(F.col("period").cast("string").alias("period")).agg(*aggs)
