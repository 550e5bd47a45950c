"""Loading months whose numbers are written loosely, with an account of what could not be read.

Feed files write whole numbers as decimals in some months (``118.0``), and missing ones as blanks or
words.  Every field has one of three outcomes: a number, missing (blank or a null token), or invalid
(any other text).  Missing and invalid values load as null.  Each loaded row lists its invalid columns in
``unreadable``, so the load reads its files once and the account can be drawn up from the table at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.feeds import Feed
from feedlake.functions.timestamps import is_null_token
from feedlake.operators.conform import conform
from feedlake.plans.lake import publish
from feedlake.sources.csv import number, read_deliveries


def load_loose_numbers(spark: SparkSession, files: DataFrame, landing_root: str, feed: Feed, path: str) -> DataFrame:
    """Load the listed deliveries (``file_id``, ``file_name``, ``header``, ``period``) to ``path``, replacing their months; every line stays."""
    text = read_deliveries(spark, files.select("file_id", "file_name", "header", "period"), landing_root, feed, text_only=True)
    types = {c: feed.type_of(c) for c in feed.column_names if c in text.columns}
    numbers = {c: number(F.col(c), t) for c, t in types.items() if isinstance(t, (T.LongType, T.DoubleType))}
    invalid = [F.when(~is_null_token(c) & value.isNull(), F.lit(c)) for c, value in numbers.items()]
    rows = text.withColumns({"unreadable": F.array_compact(F.array(*invalid)), **numbers})
    publish(conform(rows, feed, keep=("file_id", "period", "unreadable")), path)
    fields = [T.StructField("file_id", T.LongType()), T.StructField("unreadable", T.ArrayType(T.StringType())), *feed.schema().fields]
    return spark.read.schema(T.StructType([*fields, T.StructField("period", T.StringType())])).parquet(path)


def number_account(loaded: DataFrame, columns: list[str]) -> DataFrame:
    """Per period and column: rows = numbers + missing + invalid, and how many different numbers there are."""
    fields = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.array_contains("unreadable", c).alias("bad")) for c in columns)))
    values = loaded.select("period", fields.alias("f")).select("period", "f.*")
    return values.groupBy("period", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("value").alias("numbers"),
        F.count_distinct("value").alias("distinct_numbers"),
        F.count_if(F.col("value").isNull() & ~F.col("bad")).alias("missing"),
        F.count_if("bad").alias("invalid"),
    )
