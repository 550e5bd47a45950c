"""Reading feed CSV files.

Spark's CSV reader binds columns by position, and feed headers drift between
months (a column added, two columns swapped).  ``read_deliveries`` therefore
groups the delivered files by their header line, reads each group with one
declared schema in that header's order (``enforceSchema=false`` makes Spark
check every file's header against it), selects columns by name, and unions the
groups by name.  Each group is a single multi-file scan split across tasks by
``spark.sql.files.maxPartitionBytes``; there is no per-file driver loop.

Values in feed files are never quoted across lines, so ``multiLine`` stays off
and large files split freely.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.feeds import Feed
from feedlake.sources.landing import delivery_path, path_file_id

# Options every feed CSV read uses: a header line, RFC 4180 quote escaping.
CSV_READ_OPTIONS = {"header": "true", "escape": '"', "mode": "FAILFAST"}


def header_columns(header: str) -> list[str]:
    return [c.strip() for c in header.split(",")]


def header_schema(columns: list[str], feed: Feed | None, text_only: bool = False) -> T.StructType:
    fields = []
    for c in columns:
        t = T.StringType() if (text_only or feed is None) else feed.raw_type_of(c)
        fields.append(T.StructField(c, t, True))
    return T.StructType(fields)


def read_text_csv(spark: SparkSession, paths: list[str] | str, columns: list[str]) -> DataFrame:
    """Read CSV files sharing one header with every column as text (fields unchanged)."""
    return (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("enforceSchema", "false")
        .schema(header_schema(columns, None, text_only=True))
        .csv(paths)
    )


def _check_csv_names(names: list[str]) -> None:
    bad = [n for n in names if not n.endswith(".csv")]
    if bad:
        raise ValueError(f"not CSV files: {bad[:5]}")


def number(text: Column, kind: T.DataType) -> Column:
    """A number written as text: blanks and null tokens are null, ``1.0`` is a whole number, unreadable text is null."""
    plain = F.trim(text)
    value = F.nanvl(plain.try_cast("double"), F.lit(None).cast("double"))
    if isinstance(kind, T.LongType):
        value = F.coalesce(plain.try_cast("bigint"), F.when(value == F.floor(value), value.try_cast("bigint")))
    return value


def first_lines(spark: SparkSession, paths: list[str]) -> dict[int, str]:
    """The first line of each file, for deliveries that the listing gives no header for."""
    lines = spark.read.text(paths).select("value", path_file_id(F.col("_metadata.file_path")).alias("file_id"), F.col("_metadata.file_block_start").alias("at"))
    first = lines.where("at = 0").withColumn("line", F.monotonically_increasing_id()).groupBy("file_id").agg(F.min_by("value", "line").alias("header"))
    return {r["file_id"]: r["header"] for r in first.collect()}


def with_headers(spark: SparkSession, files: DataFrame, landing_root: str) -> DataFrame:
    """The listed deliveries, each with its header: where the listing has none, it is read from the file."""
    path = delivery_path(landing_root, F.col("file_id"), F.col("file_name"))
    unlisted = [r["path"] for r in files.where("header is null").select(path.alias("path")).collect()]
    if not unlisted:
        return files
    found = spark.createDataFrame(list(first_lines(spark, unlisted).items()), "file_id long, _found string")
    return files.join(found, "file_id", "left").withColumn("header", F.coalesce("header", "_found")).select(*files.columns)


def read_deliveries(
    spark: SparkSession,
    deliveries: DataFrame,
    landing_root: str,
    feed: Feed,
    text_only: bool = False,
) -> DataFrame:
    """Rows of the listed deliveries, columns bound by header name.

    ``deliveries`` holds ``file_id``, ``file_name`` and ``header`` (plus any
    listing columns such as ``period``).  The result has ``file_id`` followed
    by the union of the header columns; numeric columns take the feed's
    declared types unless ``text_only``; timestamps stay text.  Listing columns
    other than ``header`` are joined back by ``file_id``.

    Only the distinct header lines and the file paths come to the driver (one
    short row per delivered file), never trip rows.
    """
    by_header: dict[str, list[str]] = {}
    names = []
    files = deliveries.select(delivery_path(landing_root, F.col("file_id"), F.col("file_name")).alias("p"), "file_id", "file_name", "header").collect()
    unlisted = [r["p"] for r in files if r["header"] is None]
    read = first_lines(spark, unlisted) if unlisted else {}
    for r in files:
        names.append(r["file_name"])
        if header := r["header"] or read.get(r["file_id"]):
            by_header.setdefault(header, []).append(r["p"])
    _check_csv_names(names)
    parts = []
    for header, paths in sorted(by_header.items()):
        cols = header_columns(header)
        df = (
            spark.read.options(**CSV_READ_OPTIONS)
            .option("enforceSchema", "false")
            .schema(header_schema(cols, feed, text_only=True))
            .csv(sorted(paths))
        )
        types = {c: T.StringType() if text_only else feed.raw_type_of(c) for c in cols}
        values = [F.col(c) if isinstance(t, T.StringType) else number(F.col(c), t).alias(c) for c, t in types.items()]
        parts.append(df.select(path_file_id(F.col("_metadata.file_path")).alias("file_id"), *values))
    if not parts:
        empty = T.StructType([T.StructField("file_id", T.LongType())] + list(feed.raw_schema().fields))
        parts = [spark.createDataFrame([], empty)]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    extra = [c for c in deliveries.columns if c not in ("header",)]
    # The deliveries were collected above, so they are small enough to go to the rows; joined by a shuffle, all rows would travel.
    return rows.join(F.broadcast(deliveries.select(*extra)), "file_id", "inner")


def csv_sample(spark: SparkSession, path: str, n: int = 100) -> DataFrame:
    """The first ``n`` lines of one CSV file, every column as the field text.

    Only the header line is read up front (to name the columns); ``limit``
    then stops the scan after ``n`` rows instead of reading the whole file.
    """
    if not path.endswith(".csv"):
        raise ValueError(f"not a CSV file: {path!r}")
    first = spark.read.option("header", "false").csv(path).limit(1).collect()
    if not first:
        raise ValueError(f"empty CSV file: {path!r}")
    cols = [str(v) for v in first[0]]
    return read_text_csv(spark, path, cols).limit(n)
