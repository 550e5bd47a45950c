"""Data-quality reports over deliveries and their rows.

These reports explain what a load keeps (repeated lines, late rows, invalid
timestamps, drifted headers) without changing it: loads have bag semantics
and never drop a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.feeds import FEEDS, FHV, GREEN, YELLOW, Feed
from feedlake.functions import timestamps as ts
from feedlake.functions.periods import check_period, month_of
from feedlake.functions.timestamps import null_token_sql, wallclock_sql
from feedlake.session import scratch_path
from feedlake.sources.landing import FEED_FILES_SQL, current_deliveries, landing_inventory
from feedlake.sources.tables import all_feed_records, raw_records, read_table

ALL = [YELLOW, GREEN, FHV]


def _count() -> F.Column:
    return F.count(F.lit(1))


def landing_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_inventory(read_table(spark, tables_dir, "landing_files"))


# ---------------------------------------------------------------- missing months

def missing_months(listing: DataFrame, feeds=("yellow", "green", "fhv"), start: str = "2019-01", end: str = "2022-01") -> DataFrame:
    """(feed, period) pairs of ``[start, end)`` with no feed file delivered.

    The wanted pairs are generated on the executors (an explode per feed and a
    month sequence), then anti-joined with the delivered months.
    """
    check_period(start)
    check_period(end)
    spark = listing.sparkSession
    wanted = (
        spark.range(1)
        .select(F.explode(F.array(*[F.lit(f) for f in feeds])).alias("feed"))
        .select(
            "feed",
            F.explode(
                F.sequence(F.to_date(F.lit(start + "-01")), F.add_months(F.to_date(F.lit(end + "-01")), -1), F.expr("INTERVAL 1 MONTH"))
            ).alias("m"),
        )
        .select("feed", F.date_format("m", "yyyy-MM").alias("period"))
        .where(F.col("period") < end)
    )
    delivered = current_deliveries(listing, feeds).select("feed", "period")
    return wanted.join(delivered, ["feed", "period"], "left_anti")


def missing_months_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_months(read_table(spark, tables_dir, "landing_files"))


MISSING_MONTHS_SQL = "WITH " + FEED_FILES_SQL + """,
wanted AS (
  SELECT f.feed, strftime(m, '%Y-%m') AS period
  FROM (VALUES ('yellow'), ('green'), ('fhv')) f(feed),
       generate_series(DATE '2019-01-01', DATE '2021-12-01', INTERVAL 1 MONTH) g(m)
)
SELECT w.feed, w.period FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM current_files c WHERE c.feed = w.feed AND c.period = w.period)
"""


# ---------------------------------------------------------------- header drift

def schema_drift(listing: DataFrame, feeds=("yellow", "green", "fhv")) -> DataFrame:
    """Header columns missing, added or moved per feed and month, against the feed's latest month; names compare exactly."""
    cur = current_deliveries(listing, feeds).where(F.col("header").isNotNull())
    cols = cur.select("feed", "period", F.posexplode(F.split("header", ",")).alias("pos", "column_name")).select(
        "feed", "period", "column_name", (F.col("pos") + 1).cast("int").alias("position")
    )
    latest = cur.groupBy("feed").agg(F.max("period").alias("ref_period"))
    ref = cols.join(latest, (cols.feed == latest.feed) & (cols.period == latest.ref_period), "left_semi").select(
        "feed", "column_name", F.col("position").alias("ref_position")
    )
    months = cur.select("feed", "period")
    missing = (
        months.join(ref, "feed")
        .join(cols, ["feed", "period", "column_name"], "left_anti")
        .select("feed", "period", "column_name", F.lit("missing").alias("status"), F.lit(None).cast("int").alias("position"))
    )
    both = cols.join(ref, ["feed", "column_name"], "left")
    added = both.where(F.col("ref_position").isNull()).select("feed", "period", "column_name", F.lit("added").alias("status"), "position")
    moved = both.where(F.col("ref_position").isNotNull() & (F.col("ref_position") != F.col("position"))).select(
        "feed", "period", "column_name", F.lit("moved").alias("status"), "position"
    )
    return missing.unionByName(added).unionByName(moved)


def schema_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema_drift(read_table(spark, tables_dir, "landing_files"))


SCHEMA_DRIFT_SQL = "WITH " + FEED_FILES_SQL + """,
cur AS (SELECT c.feed, c.period, l.header FROM current_files c JOIN landing_files l USING (file_id) WHERE l.header IS NOT NULL),
cols AS (SELECT feed, period, unnest(string_split(header, ',')) AS column_name,
                CAST(generate_subscripts(string_split(header, ','), 1) AS INTEGER) AS position FROM cur),
ref AS (SELECT c.feed, c.column_name, c.position AS ref_position FROM cols c
        WHERE c.period = (SELECT max(period) FROM cur WHERE cur.feed = c.feed))
SELECT m.feed, m.period, r.column_name, 'missing' AS status, CAST(NULL AS INTEGER) AS position
FROM (SELECT DISTINCT feed, period FROM cur) m JOIN ref r ON m.feed = r.feed
WHERE NOT EXISTS (SELECT 1 FROM cols c WHERE c.feed = m.feed AND c.period = m.period AND c.column_name = r.column_name)
UNION ALL
SELECT c.feed, c.period, c.column_name, CASE WHEN r.ref_position IS NULL THEN 'added' ELSE 'moved' END, c.position
FROM cols c LEFT JOIN ref r ON c.feed = r.feed AND c.column_name = r.column_name
WHERE r.ref_position IS NULL OR r.ref_position != c.position
"""


# ---------------------------------------------------------------- repeated lines

def duplicate_lines(records: DataFrame, line_columns: list[str]) -> DataFrame:
    """Per delivery: lines, distinct lines (nulls equal) and repeats.

    Lines are told apart by two 64-bit hashes of all their values, so that counting them takes the same
    little memory for each, however wide they are; that two of a file's lines share both by chance is out
    of the question.  They are first grouped by line (with map-side combining, so a file of repeats
    shuffles one partial count per task), then per file.
    """
    # A null leaves a hash as it is, so where the nulls are is hashed as well.
    line = [*(F.col(c) for c in line_columns), *(F.col(c).isNull() for c in line_columns)]
    hashes = [F.xxhash64(F.lit(i), *line).alias(f"_line{i}") for i in range(2)]
    per_line = records.groupBy("file_id", *hashes).agg(_count().alias("n"))
    per_file = per_line.groupBy("file_id").agg(F.sum("n").cast("bigint").alias("rows"), _count().alias("distinct_rows"))
    names = records.select("file_id", "file_name").distinct()
    return names.join(per_file, "file_id").withColumn("repeated", F.col("rows") - F.col("distinct_rows"))


def duplicate_line_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [duplicate_lines(all_feed_records(spark, tables_dir, f), f.column_names) for f in ALL]
    return reduce(DataFrame.unionByName, parts)


DUPLICATE_LINE_REPORT_SQL = "WITH " + FEED_FILES_SQL + ",\n" + ",\n".join(
    f"""d_{f.name} AS (
  SELECT file_id, sum(n) AS rows, count(*) AS distinct_rows FROM (
    SELECT t.file_id, count(*) AS n FROM {f.name}_trips t JOIN feed_files ff ON t.file_id = ff.file_id AND ff.feed = '{f.name}'
    GROUP BY t.file_id, {', '.join('t.' + c for c in f.column_names)}) GROUP BY file_id)"""
    for f in ALL
) + """
SELECT d.file_id, ff.file_name, CAST(d.rows AS BIGINT) AS rows, d.distinct_rows, CAST(d.rows - d.distinct_rows AS BIGINT) AS repeated
FROM (SELECT * FROM d_yellow UNION ALL SELECT * FROM d_green UNION ALL SELECT * FROM d_fhv) d JOIN feed_files ff USING (file_id)
"""


# ---------------------------------------------------------------- timestamps

def parse_timestamps(records: DataFrame, feed: Feed, strict: bool = False) -> DataFrame:
    """Raw and parsed pickup and dropoff per source row (strict mode fails on invalid text)."""
    return records.select(
        "file_id",
        F.col(feed.pickup).alias("raw_pickup"),
        ts.parse(feed.pickup, strict=strict, name=feed.pickup).alias("pickup"),
        F.col(feed.dropoff).alias("raw_dropoff"),
        ts.parse(feed.dropoff, strict=strict, name=feed.dropoff).alias("dropoff"),
    )


def parse_timestamps_job(spark: SparkSession, tables_dir: str, feed: str = "green", mode: str = "lenient") -> DataFrame:
    if mode not in ("lenient", "strict"):
        raise ValueError("mode is 'lenient' or 'strict'")
    f = FEEDS[feed]
    return parse_timestamps(raw_records(spark, tables_dir, f), f, strict=(mode == "strict"))


PARSE_TIMESTAMPS_SQL = "WITH " + FEED_FILES_SQL + f"""
SELECT t.file_id, t.lpep_pickup_datetime AS raw_pickup, {wallclock_sql('t.lpep_pickup_datetime')} AS pickup,
       t.lpep_dropoff_datetime AS raw_dropoff, {wallclock_sql('t.lpep_dropoff_datetime')} AS dropoff
FROM green_trips t JOIN current_files c ON t.file_id = c.file_id AND c.feed = 'green'
"""


def invalid_values(records: DataFrame, feed: Feed) -> DataFrame:
    """(file_name, column_name, raw_value, rows) for timestamp text that is neither valid nor a null token."""
    cells = records.select(
        "file_name",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in feed.time_columns])
        ).alias("cell"),
    ).select("file_name", "cell.column_name", "cell.raw_value")
    return cells.where(ts.is_invalid(F.col("raw_value"))).groupBy("file_name", "column_name", "raw_value").agg(
        _count().alias("rows")
    )


def invalid_timestamp_quarantine_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the invalid texts of all feeds to the quarantine table at ``path``, replacing it, and read it back."""
    parts = [invalid_values(raw_records(spark, tables_dir, f), f) for f in ALL]
    path, found = path or scratch_path(spark, "quarantine"), reduce(DataFrame.unionByName, parts)
    found.write.mode("overwrite").parquet(path)
    return spark.read.schema(found.schema).parquet(path)


INVALID_TIMESTAMP_QUARANTINE_SQL = "WITH " + FEED_FILES_SQL + ",\ncells AS (\n" + "\nUNION ALL\n".join(
    f"SELECT c.file_name, '{col}' AS column_name, t.{col} AS raw_value FROM {f.name}_trips t "
    f"JOIN current_files c ON t.file_id = c.file_id AND c.feed = '{f.name}'"
    for f in ALL
    for col in f.time_columns
) + f""")
SELECT file_name, column_name, raw_value, count(*) AS rows FROM cells
WHERE NOT {null_token_sql('raw_value')} AND ({wallclock_sql('raw_value')}) IS NULL
GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- periods versus days

def _pickups(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    return raw_records(spark, tables_dir, feed).select(
        F.lit(feed.name).alias("feed"), "period", ts.parse_wallclock(feed.pickup).alias("pickup")
    )


def out_of_month_rows(pickups: DataFrame) -> DataFrame:
    """Rows whose valid pickup month differs from their file's month, per feed, period and pickup month."""
    return (
        pickups.where(F.col("pickup").isNotNull())
        .withColumn("pickup_month", month_of(F.col("pickup")))
        .where(F.col("pickup_month") != F.col("period"))
        .groupBy("feed", "period", "pickup_month")
        .agg(_count().alias("rows"))
    )


def out_of_month_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return out_of_month_rows(reduce(DataFrame.unionByName, [_pickups(spark, tables_dir, f) for f in ALL]))


def _pickups_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{f.name}' AS feed, c.period, {wallclock_sql('t.' + f.pickup)} AS pickup FROM {f.name}_trips t "
        f"JOIN current_files c ON t.file_id = c.file_id AND c.feed = '{f.name}'"
        for f in ALL
    )


OUT_OF_MONTH_ROWS_SQL = "WITH " + FEED_FILES_SQL + ",\np AS (" + _pickups_sql() + """)
SELECT feed, period, strftime(pickup, '%Y-%m') AS pickup_month, count(*) AS rows
FROM p WHERE pickup IS NOT NULL AND strftime(pickup, '%Y-%m') != period GROUP BY 1, 2, 3
"""


def day_period_overlap(pickups: DataFrame) -> DataFrame:
    """Per feed and pickup day: rows from the day's own file month, rows from other months, months contributing."""
    per = (
        pickups.where(F.col("pickup").isNotNull())
        .groupBy("feed", F.to_date("pickup").alias("pickup_date"), "period")
        .agg(_count().alias("n"))
    )
    own = F.date_format("pickup_date", "yyyy-MM") == F.col("period")
    return per.groupBy("feed", "pickup_date").agg(
        F.coalesce(F.sum(F.when(own, F.col("n"))), F.lit(0)).cast("bigint").alias("own_period"),
        F.coalesce(F.sum(F.when(~own, F.col("n"))), F.lit(0)).cast("bigint").alias("other_periods"),
        F.count(F.lit(1)).cast("int").alias("periods"),
    )


def day_period_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return day_period_overlap(reduce(DataFrame.unionByName, [_pickups(spark, tables_dir, f) for f in ALL]))


DAY_PERIOD_OVERLAP_SQL = "WITH " + FEED_FILES_SQL + ",\np AS (" + _pickups_sql() + """)
SELECT feed, CAST(pickup AS DATE) AS pickup_date,
       count(*) FILTER (WHERE strftime(pickup, '%Y-%m') = period) AS own_period,
       count(*) FILTER (WHERE strftime(pickup, '%Y-%m') != period) AS other_periods,
       CAST(count(DISTINCT period) AS INTEGER) AS periods
FROM p WHERE pickup IS NOT NULL GROUP BY 1, 2
"""
