"""Inspection operators: previews, counts, row filters and type inference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions.timestamps import NULL_TOKENS, TIMESTAMP_PATTERN
from feedlake.sources.tables import read_table


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """All columns of any ``n`` rows, no ordering (the scan stops early)."""
    return df.limit(n)


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows and the number of columns."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(len(df.columns)).cast("int").alias("columns"))


def exclusion_filter(df: DataFrame, column: str, values: list) -> DataFrame:
    """Rows whose ``column`` differs from every listed value; exact comparison, nulls drop out."""
    return df.where(~F.col(column).isin(*values))


SYSTEM_SCHEMAS = ("pg_catalog", "information_schema")


def list_user_tables(catalog_listing: DataFrame) -> DataFrame:
    """User tables of a relational catalog listing: rows outside the two system schemas."""
    return exclusion_filter(catalog_listing, "schemaname", list(SYSTEM_SCHEMAS))


def list_user_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return list_user_tables(read_table(spark, tables_dir, "db_tables"))


LIST_USER_TABLES_SQL = """
SELECT * FROM db_tables WHERE schemaname != 'pg_catalog' AND schemaname != 'information_schema'
"""


# ---------------------------------------------------------------- type inference

BIGINT, DOUBLE, BOOLEAN, TIMESTAMP, STRING = "BIGINT", "DOUBLE", "BOOLEAN", "TIMESTAMP_NTZ", "STRING"


def _value_checks(v: Column, infer_timestamps: bool = True) -> dict[str, Column]:
    checks = {
        BIGINT: v.rlike(r"^[+-]?\d+$") & v.try_cast("bigint").isNotNull(),
        DOUBLE: v.try_cast("double").isNotNull() & v.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"),
        BOOLEAN: F.lower(v).isin("true", "false"),
        TIMESTAMP: v.rlike(TIMESTAMP_PATTERN) & v.try_cast("timestamp_ntz").isNotNull(),
    }
    if not infer_timestamps:
        checks[TIMESTAMP] = F.lit(False)
    return checks


def infer_types_by(text: DataFrame, group: str, columns: list[str], infer_timestamps: bool = True) -> DataFrame:
    """``infer_types`` per value of ``group``: (group, position, column_name, data_type) rows.

    One aggregation over all rows, grouped by ``group`` (e.g. each month of a
    feed), so every group's types come from one scan.
    """
    aggs = []
    for c in columns:
        v = F.trim(F.col(f"`{c}`"))
        present = v.isNotNull() & ~v.isin(*NULL_TOKENS)
        aggs.append(F.count_if(present).alias(f"{c}\u0000n"))
        for t, ok in _value_checks(v, infer_timestamps).items():
            aggs.append(F.count_if(present & ~ok).alias(f"{c}\u0000{t}"))
    counts = text.groupBy(group).agg(*aggs)
    rows = []
    for i, c in enumerate(columns):
        n = F.col(f"`{c}\u0000n`")
        bad = {t: F.col(f"`{c}\u0000{t}`") for t in (BIGINT, DOUBLE, BOOLEAN, TIMESTAMP)}
        dtype = (
            F.when(n == 0, F.lit(STRING))
            .when(bad[BIGINT] == 0, F.lit(BIGINT))
            .when(bad[DOUBLE] == 0, F.lit(DOUBLE))
            .when(bad[BOOLEAN] == 0, F.lit(BOOLEAN))
            .when(bad[TIMESTAMP] == 0, F.lit(TIMESTAMP))
            .otherwise(F.lit(STRING))
        )
        rows.append(F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), dtype.alias("data_type")))
    return counts.select(group, F.explode(F.array(*rows)).alias("r")).select(group, "r.*")


def infer_types(text: DataFrame) -> DataFrame:
    """Infer each column's type over all rows of a text-only DataFrame.

    Values are trimmed and null tokens (empty, NA, NULL, NaN) ignored.  A column
    is BIGINT if all its other values are integers, else DOUBLE if all are
    numbers, else BOOLEAN if all are true/false, else TIMESTAMP_NTZ if all are
    ``yyyy-MM-dd HH:mm:ss`` times, else STRING; a column without values is
    STRING.  All columns are checked in one aggregation (partial counts per
    task, one tiny shuffle).
    """
    cols = list(text.columns)
    return infer_types_by(text.withColumn("__all__", F.lit(0)), "__all__", cols).drop("__all__")


def render_ddl(table: str, columns: list[tuple[str, str]]) -> str:
    """``CREATE TABLE`` text for (column, type) pairs in order."""
    body = ",\n".join(f'  "{c}" {t}' for c, t in columns)
    return f'CREATE TABLE "{table}" (\n{body}\n)'


def ddl_of(inferred: DataFrame, table: str) -> str:
    """Render the inferred types (one short row per column) as a table definition."""
    cols = [(r["column_name"], r["data_type"]) for r in inferred.orderBy("position").collect()]
    return render_ddl(table, cols)


SPARK_TYPES = {BIGINT: T.LongType(), DOUBLE: T.DoubleType(), BOOLEAN: T.BooleanType(), TIMESTAMP: T.TimestampNTZType(), STRING: T.StringType()}


def schema_of(df: DataFrame) -> DataFrame:
    """(position, column_name, data_type) rows describing a DataFrame's schema in SQL type names."""
    names = {T.LongType(): BIGINT, T.DoubleType(): DOUBLE, T.BooleanType(): BOOLEAN, T.TimestampNTZType(): TIMESTAMP, T.StringType(): STRING, T.IntegerType(): "INT", T.DateType(): "DATE"}
    rows = [(i + 1, f.name, names.get(f.dataType, f.dataType.simpleString().upper())) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")
