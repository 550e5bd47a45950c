"""Streaming over the landing folder: each newly arrived file is handled exactly once.

A ``binaryFile`` file stream over ``<landing_root>/*/*`` discovers new
deliveries (only path, size and modification time are selected, so file
contents are not read by the stream).  The stream's checkpoint records which
files were taken in which micro-batch, so a stopped job resumes where it left
off and a batch interrupted midway is replayed with the same files.

Each micro-batch is handed to ``foreachBatch``, where the library's batch
readers load the new files by header name.  Every handler writes
idempotently (a month replaced whole, or one output partition per batch id
overwritten), so replaying a batch never duplicates rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.sources.landing import classify, path_file_id

BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def arrivals(spark: SparkSession, landing_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of newly arrived landing files, oldest first: ``file_id``, ``path``, ``length``."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(f"{landing_root.rstrip('/')}/*/*").select(
        path_file_id(F.col("path")).alias("file_id"), "path", "length"
    )


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, name: str | None = None) -> None:
    """Process everything that has arrived, in as many micro-batches as the stream makes, then stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()


def batch_files(batch: DataFrame, listing: DataFrame) -> DataFrame:
    """The batch's files with their listing entry, feed, period and status ('skipped' for non-feed names)."""
    ids = batch.select("file_id").distinct()
    return classify(listing).join(ids, "file_id", "inner")


def latest_per_month(files: DataFrame) -> DataFrame:
    """Among feed files, the most recent delivery of each (feed, period)."""
    newest = Window.partitionBy("feed", "period").orderBy(F.col("arrived_at").desc(), F.col("file_id").desc())
    return files.where(F.col("feed").isNotNull()).withColumn("_r", F.row_number().over(newest)).where("_r = 1").drop("_r")
