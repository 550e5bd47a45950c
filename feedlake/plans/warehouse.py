"""External tables over the lake and day-partitioned warehouse tables.

``register_external`` names a lake location as a catalog table without copying
it.  ``rebuild_partitioned`` materialises a table partitioned by the day of a
timestamp column.  A rebuild writes a new versioned table and only then points
the table's views at it, so readers keep seeing the previous version until the
new one is complete, and a failed rebuild leaves the old table untouched.

Each warehouse table ``name`` is published as two views over the current
version:

* ``name``: exactly the source columns;
* ``name__by_day``: the same plus the day column, for readers that prune days.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.feeds import Feed
from feedlake.plans.lake import feed_path, ingest_feed_to_lake
from feedlake.session import open_files

DAY_SUFFIX = "__by_day"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def register_external(spark: SparkSession, name: str, path: str, partitioned: bool = False, fmt: str = "parquet") -> DataFrame:
    """Create (or re-create) ``name`` as an external table over ``path``.

    Dropping an external table removes only the catalog entry, never the data.
    Partitioned locations (``period=...`` directories) have their partitions
    recovered, so months published after registration appear after a refresh.
    """
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.catalog.createTable(name, path=path, source=fmt)
    if partitioned:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def refresh_external(spark: SparkSession, name: str, partitioned: bool = False) -> DataFrame:
    """Make newly published objects under an external table's location visible."""
    if partitioned:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def load_warehouse(
    spark: SparkSession, listing: DataFrame, landing_root: str, lake_root: str, database: str, location: str, feeds: Iterable[Feed]
) -> dict[str, str]:
    """Publish each feed's current months to the lake, expose them as one external table and rebuild its day-partitioned table.

    Returns the partitioned table's name by feed.
    """
    ensure_database(spark, database, location)
    names = {}
    for f in feeds:
        ingest_feed_to_lake(spark, listing, landing_root, lake_root, f)
        months = register_external(spark, f"{database}.{f.name}_tripdata_external_table", feed_path(lake_root, f), partitioned=True)
        names[f.name] = f"{database}.{f.name}_tripdata_partitioned_table"
        rebuild_partitioned(spark, months.select(*f.column_names), names[f.name], f.pickup, location)
    return names


def _version_name(name: str) -> str:
    return f"{name}__v{time.strftime('%Y%m%d%H%M%S')}_{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, name: str) -> str | None:
    """The versioned table the views of ``name`` point at, if any."""
    db, _, short = name.rpartition(".")
    props = spark.sql(f"SHOW TBLPROPERTIES {_quote(name + DAY_SUFFIX)}").collect() if spark.catalog.tableExists(name + DAY_SUFFIX) else []
    for r in props:
        if r["key"] == "feedlake.version":
            return r["value"]
    return None


def swap_views(spark: SparkSession, name: str, version: str, columns: list[str], day_column: str) -> None:
    cols = ", ".join(f"`{c}`" for c in columns)
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote(name + DAY_SUFFIX)} TBLPROPERTIES ('feedlake.version' = '{version}') "
        f"AS SELECT {cols}, `{day_column}` FROM {_quote(version)}"
    )
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS SELECT {cols} FROM {_quote(version)}")


def rebuild_partitioned(
    spark: SparkSession,
    source: DataFrame,
    name: str,
    time_column: str,
    location: str,
    day_column: str = "pickup_date",
    max_records_per_file: int = 5_000_000,
) -> str:
    """Rebuild ``name`` whole from ``source``, partitioned by the day of ``time_column``.

    No row is dropped: a null timestamp gives a null day, kept in Spark's
    default partition.  The ``rebalance`` hint shuffles rows by day but lets
    adaptive execution split an oversized day over several tasks and files, so
    one busy day cannot become a single straggler task.  Returns the version
    table now served.
    """
    columns = source.columns
    version = _version_name(name)
    old = current_version(spark, name)
    with open_files(spark):
        (
            source.withColumn(day_column, F.to_date(F.col(time_column)))
            .hint("rebalance", day_column)
            .write.format("parquet")
            .option("path", f"{location.rstrip('/')}/{version.split('.')[-1]}")
            .option("maxRecordsPerFile", max_records_per_file)
            .partitionBy(day_column)
            .saveAsTable(version)
        )
    swap_views(spark, name, version, columns, day_column)
    if old and old != version:
        # External table: only the catalog entry goes; the files stay for readers still scanning them.
        spark.sql(f"DROP TABLE IF EXISTS {_quote(old)}")
    return version


def read_days(spark: SparkSession, name: str) -> DataFrame:
    """The warehouse table with its day column."""
    return spark.table(name + DAY_SUFFIX)


def time_range_scan(spark: SparkSession, name: str, time_column: str, lo: str, hi: str, day_column: str = "pickup_date") -> DataFrame:
    """Rows with ``lo <= time_column < hi``, reading only the day partitions the range touches.

    The time predicate alone cannot prune partitions, so the implied day bounds
    are added: from the day of ``lo`` to that of the last microsecond before ``hi``.  Null times never match.
    """
    t = F.col(time_column)
    lo_ts = F.lit(lo).cast("timestamp_ntz")
    hi_ts = F.lit(hi).cast("timestamp_ntz")
    days = read_days(spark, name)
    source_cols = [c for c in days.columns if c != day_column]
    return days.where(
        (F.col(day_column) >= F.to_date(lo_ts)) & (F.col(day_column) <= F.to_date(hi_ts - F.expr("INTERVAL 0.000001 SECOND"))) & (t >= lo_ts) & (t < hi_ts)
    ).select(*source_cols)


def rows_per_day(spark: SparkSession, name: str, day_column: str = "pickup_date") -> DataFrame:
    """Row count per day partition, read back from the warehouse table."""
    return read_days(spark, name).groupBy(day_column).agg(F.count(F.lit(1)).alias("rows"))


def rebuild_or_keep(spark: SparkSession, name: str, source: DataFrame, time_column: str, location: str, day_column: str = "pickup_date") -> DataFrame:
    """Try a rebuild of ``name`` from ``source``; on failure keep serving the previous version.

    Returns a one-row report: the version served before and after, whether the
    rebuild failed, the error class, and the rows and days readable before and
    after (equal when the old table was kept unchanged).
    """
    def snapshot():
        r = read_days(spark, name).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(day_column)).alias("days")).first()
        return int(r["rows"]), int(r["days"])

    before_version = current_version(spark, name)
    rows_before, days_before = snapshot()
    error = None
    try:
        rebuild_partitioned(spark, source, name, time_column, location, day_column)
    except Exception as exc:  # the rebuild's failure is the reported outcome
        error = type(exc).__name__
    after_version = current_version(spark, name)
    rows_after, days_after = snapshot()
    return spark.createDataFrame(
        [(name, before_version, after_version, error is not None, error, rows_before, rows_after, days_before, days_after)],
        "table_name string, version_before string, version_after string, rebuild_failed boolean, error string, "
        "rows_before bigint, rows_after bigint, days_before bigint, days_after bigint",
    )
