"""Pieces the corpus operators share: staged tables and byte-level words.

Texts travel to Python as UTF-8 bytes: ``bytes.lower`` changes only A-Z and ``bytes.split``
cuts only at blank, tab, newline, vertical tab, form feed and carriage return, which is the
word rule these operators use.  A null text counts as an empty one everywhere.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import feedlake
from feedlake.session import scratch_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder.  Python workers import this package from where this process found it,
    unless it is installed on the executors."""
    root, paths = str(Path(feedlake.__file__).resolve().parent.parent), spark.sparkContext.environment
    if root not in paths.get("PYTHONPATH", "").split(os.pathsep):
        paths["PYTHONPATH"] = os.pathsep.join(filter(None, [paths.get("PYTHONPATH"), root]))
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "documents")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back: later steps neither recompute it
    nor depend on the executors that made it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, group: str, *order: str) -> DataFrame:
    """``df``, stored, with each row's ``rank`` in its group (from 0, nulls first) and the group's ``size``.

    Rows are dealt by ranges of group and order, so that a large group lies in many tasks, which are
    then counted.  ``group`` is never null.
    """
    dealt = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    dealt = stage(dealt.withColumn("_row", F.monotonically_increasing_id()), "numbered").withColumn("_task", F.shiftright("_row", 33))
    tasks = dealt.groupBy(group, "_task").agg(F.min("_row").alias("_first"), F.count("_row").alias("_rows"))
    whole = Window.partitionBy(group)
    earlier = F.sum("_rows").over(whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = tasks.select(group, "_task", (F.coalesce(earlier, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("size"))
    return dealt.join(tasks, [group, "_task"]).select(*df.columns, (F.col("_row") + F.col("_shift")).alias("rank"), "size")


def text_bytes(df: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns and the text as UTF-8 bytes; null texts are empty."""
    return df.select(*keep, F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))


def crc_bucket(col: str, buckets: int):
    """crc32 of an id written as text, modulo ``buckets``: a split that never changes."""
    return F.crc32(F.col(col).cast("string").cast("binary")) % buckets


def record_groups(batches: Iterator[pa.RecordBatch], max_bytes: int, size_of: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of the ``size_of`` column, one row at least."""
    for b in batches:
        sizes = b.column(size_of)
        start, total = 0, 0
        lengths = pa.compute.binary_length(sizes).to_pylist()
        for i, n in enumerate(lengths):
            if total and total + (n or 0) > max_bytes:
                yield b.slice(start, i - start)
                start, total = i, 0
            total += n or 0
        if start < b.num_rows:
            yield b.slice(start)


def row_key() -> Column:
    """The integer ``doc_id``; a row without one goes by its text, so that it is judged like any other."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(F.lit("text"), "text"))
