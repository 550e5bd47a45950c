"""Load audits: what lies in storage, what a load wrote, and whether the two agree.

The stored side is read as plain lines, by the files that the landing listing names, and cut into fields
here.  It shares the rules for single values with the loads, but not their way of finding, grouping and
reading files, so that a file or a column which a load loses shows up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.feeds import Feed
from feedlake.functions import timestamps as ts
from feedlake.operators.conform import conform
from feedlake.sources.csv import CSV_READ_OPTIONS, header_columns, number, with_headers
from feedlake.sources.landing import delivery_path, path_file_id


def _count() -> F.Column:
    return F.count(F.lit(1))


def stored_rows(spark: SparkSession, files: DataFrame, landing_root: str, feed: Feed) -> DataFrame:
    """The lines of the listed files as rows of the feed: all columns by name, numbers typed, times as text.

    ``files`` has ``file_id``, ``file_name`` and ``header`` (looked up in the file where it is null) and may
    have ``period``; they come with each row.
    """
    path = delivery_path(landing_root, F.col("file_id"), F.col("file_name"))
    listed = with_headers(spark, files, landing_root).withColumn("path", path).collect()
    headers = [(r["file_id"], r["header"]) for r in listed]
    width = max((len(header_columns(h)) for _, h in headers if h), default=1)
    places = [(i, h, [names.index(c) if c in names else None for c in feed.column_names]) for i, h in headers for names in [header_columns(h or "")]]
    # One short row per file, so it goes to the lines and not the lines to it.
    columns = F.broadcast(spark.createDataFrame(places, "file_id long, _header string, _places array<int>"))

    lines = spark.read.text([r["path"] for r in listed]) if listed else spark.createDataFrame([], "value string")
    lines = lines.select("value", (path_file_id(F.col("_metadata.file_path")) if listed else F.lit(None).cast("long")).alias("file_id"))
    layout = T.StructType([T.StructField(f"f{i}", T.StringType()) for i in range(width)])
    options = {k: v for k, v in CSV_READ_OPTIONS.items() if k == "escape"}
    parsed = F.from_csv("value", layout.simpleString()[len("struct<"):-1].replace(":", " "), options)
    rows = lines.join(columns, "file_id").where((F.col("value") != F.col("_header")) & (F.trim("value") != "")).withColumn("_line", parsed)
    rows = rows.withColumn("_fields", F.array(*(F.col(f"_line.f{i}") for i in range(width))))
    # Texts are a step of their own: number() uses each several times.
    texts = rows.select("file_id", *(F.get("_fields", F.col("_places")[i]).alias(c) for i, c in enumerate(feed.column_names)))

    def column(name: str) -> Column:
        text, kind = F.col(name), feed.raw_type_of(name)
        return (text if isinstance(kind, T.StringType) else number(text, kind)).alias(name)

    return texts.select("file_id", *(column(c) for c in feed.column_names)).join(F.broadcast(files.drop("header")), "file_id")


def fingerprint(feed: Feed) -> Column:
    """An aggregate over conformed rows that changes with any value or repeat, but not with their order."""
    return F.sum(F.xxhash64(*feed.column_names).cast("decimal(38,0)"))


def load_audit(stored: DataFrame, written: DataFrame, feed: Feed) -> DataFrame:
    """Per source file: rows read, rows written, null pickups after parsing, invalid pickup text, and whether the rows are the ``same``.

    ``stored`` are the files' own rows (``stored_rows``), ``written`` the loaded rows with their file_id.
    Both sides are aggregated per file before they meet, so the join is file-sized.
    """
    p = F.col(feed.pickup)
    checked = stored.withColumn("_null", ts.parse_wallclock(p).isNull()).withColumn("_invalid", ts.is_invalid(p))
    read = conform(checked, feed, keep=("file_id", "file_name", "_null", "_invalid")).groupBy("file_id", "file_name").agg(
        _count().alias("rows_read"), F.count_if("_null").alias("null_pickups"), F.count_if("_invalid").alias("invalid_pickups"), fingerprint(feed).alias("_read")
    )
    wrote = written.groupBy("file_id").agg(_count().alias("rows_written"), fingerprint(feed).alias("_wrote"))
    return read.join(wrote, "file_id", "left").select(
        "file_name", "rows_read", F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written"), "null_pickups", "invalid_pickups",
        F.col("_read").eqNullSafe(F.col("_wrote")).alias("same"),
    )


def reconcile(source: DataFrame, target: DataFrame, feed: Feed) -> DataFrame:
    """Source versus loaded row counts per period and pickup day; a group on one side only shows 0 on the other."""
    def per_day(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.col("period").cast("string").alias("period"), F.to_date(feed.pickup).alias("pickup_date")).agg(
            _count().alias(name)
        )

    s = per_day(source, "source_rows")
    t = per_day(target, "target_rows")
    cond = (s.period == t.period) & s.pickup_date.eqNullSafe(t.pickup_date)
    return s.join(t, cond, "full_outer").select(
        F.lit(feed.name).alias("feed"),
        F.coalesce(s.period, t.period).alias("period"),
        F.coalesce(s.pickup_date, t.pickup_date).alias("pickup_date"),
        F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce("target_rows", F.lit(0)).cast("bigint").alias("target_rows"),
    )


def bag_difference(source: DataFrame, lake: DataFrame, columns: list[str], feed_name: str) -> DataFrame:
    """Rows on each side and rows without a partner on the other, counting multiplicity (nulls equal).

    One aggregation over both sides tagged +1 / -1, grouped on the full row:
    identical rows combine on the map side, and no pairwise join is made.
    """
    both = source.select(*columns, F.lit(1).alias("s"), F.lit(0).alias("l")).unionByName(
        lake.select(*columns, F.lit(0).alias("s"), F.lit(1).alias("l"))
    )
    per_row = both.groupBy(*columns).agg(F.sum("s").alias("s"), F.sum("l").alias("l"))
    return per_row.agg(
        F.sum("s").cast("bigint").alias("source_rows"),
        F.sum("l").cast("bigint").alias("lake_rows"),
        F.sum(F.greatest(F.col("s") - F.col("l"), F.lit(0))).cast("bigint").alias("missing"),
        F.sum(F.greatest(F.col("l") - F.col("s"), F.lit(0))).cast("bigint").alias("extra"),
    ).select(F.lit(feed_name).alias("feed"), "*")
