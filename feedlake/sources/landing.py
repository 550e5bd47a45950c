"""The landing listing: which delivered files are feed data, and which delivery is current.

A landing listing has one row per delivered file with at least ``file_id``,
``file_name`` and ``arrived_at`` (and, for CSV loads, the file's ``header``
line).  Feed files are named exactly ``<feed>_tripdata_<yyyy-MM>.csv``; the
feed and the period come only from that name.  When a month is delivered more
than once, the delivery with the latest ``arrived_at`` is current (ties go to
the larger ``file_id``) and the others are superseded.  Every other name,
including other suffixes or case (``.CSV``, ``.csv.tmp``, ``.parquet``), is
skipped.

Landing layout on storage: each delivery is kept at
``<landing_root>/<file_id>/<file_name>``, so a corrected month never
overwrites the delivery it corrects.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.feeds import FEEDS

CURRENT, SUPERSEDED, SKIPPED = "current", "superseded", "skipped"


def feed_file_pattern(feeds: Iterable[str] = tuple(FEEDS)) -> str:
    """Anchored pattern of feed file names; group 1 is the feed, group 2 the period."""
    alts = "|".join(sorted(feeds))
    return rf"^({alts})_tripdata_(\d{{4}}-(?:0[1-9]|1[0-2]))\.csv$"


def name_feed(name: Column, feeds: Iterable[str] = tuple(FEEDS)) -> Column:
    pat = feed_file_pattern(feeds)
    return F.when(name.rlike(pat), F.regexp_extract(name, pat, 1))


def name_period(name: Column, feeds: Iterable[str] = tuple(FEEDS)) -> Column:
    pat = feed_file_pattern(feeds)
    return F.when(name.rlike(pat), F.regexp_extract(name, pat, 2))


def classify(listing: DataFrame, feeds: Iterable[str] = tuple(FEEDS)) -> DataFrame:
    """Add ``feed``, ``period`` and ``status`` (current / superseded / skipped) to a listing.

    The ranking window is partitioned by (feed, period), so it spreads over the
    cluster; a listing has one row per file, not per trip.
    """
    feeds = tuple(feeds)
    named = listing.withColumn("feed", name_feed(F.col("file_name"), feeds)).withColumn(
        "period", name_period(F.col("file_name"), feeds)
    )
    newest_first = Window.partitionBy("feed", "period").orderBy(F.col("arrived_at").desc(), F.col("file_id").desc())
    return named.withColumn(
        "status",
        F.when(F.col("feed").isNull(), F.lit(SKIPPED))
        .when(F.row_number().over(newest_first) == 1, F.lit(CURRENT))
        .otherwise(F.lit(SUPERSEDED)),
    )


def feed_deliveries(listing: DataFrame, feeds: Iterable[str] = tuple(FEEDS)) -> DataFrame:
    """Every feed file (current or superseded) of the given feeds."""
    return classify(listing, feeds).where(F.col("status") != SKIPPED)


def current_deliveries(listing: DataFrame, feeds: Iterable[str] = tuple(FEEDS)) -> DataFrame:
    """The current delivery of each (feed, period)."""
    return classify(listing, feeds).where(F.col("status") == CURRENT)


def landing_inventory(listing: DataFrame, feeds: Iterable[str] = tuple(FEEDS)) -> DataFrame:
    """One row per listed file with its feed, period and status."""
    return classify(listing, feeds).select("file_id", "file_name", "feed", "period", "status")


def delivery_path(landing_root: str, file_id: Column, file_name: Column) -> Column:
    """Storage path of a delivery under the landing layout."""
    return F.concat(F.lit(landing_root.rstrip("/") + "/"), file_id.cast("string"), F.lit("/"), file_name)


def path_file_id(path: Column) -> Column:
    """Delivery id from a path in the landing layout (``.../<file_id>/<file_name>``)."""
    return F.substring_index(F.substring_index(path, "/", -2), "/", 1).cast("bigint")


def path_file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"/([^/]+)$", 1)


# DuckDB SQL (reference form, used by tests): the listing's feed files with feed,
# period and a rank where 1 marks the current delivery of each month.
FEED_FILES_SQL = r"""
feed_files AS (
  SELECT file_id, file_name, arrived_at, feed, period,
         row_number() OVER (PARTITION BY feed, period ORDER BY arrived_at DESC, file_id DESC) AS recency
  FROM (
    SELECT file_id, file_name, arrived_at,
           regexp_extract(file_name, '^(yellow|green|fhv)_tripdata_(\d{4}-(0[1-9]|1[0-2]))\.csv$', 1) AS feed,
           regexp_extract(file_name, '^(yellow|green|fhv)_tripdata_(\d{4}-(0[1-9]|1[0-2]))\.csv$', 2) AS period
    FROM landing_files
    WHERE regexp_matches(file_name, '^(yellow|green|fhv)_tripdata_\d{4}-(0[1-9]|1[0-2])\.csv$')
  )
),
current_files AS (SELECT * FROM feed_files WHERE recency = 1)
"""

# DuckDB SQL: one row per listed file with its feed, period and status.
LANDING_INVENTORY_SQL = "WITH " + FEED_FILES_SQL + r"""
SELECT l.file_id, l.file_name, f.feed, f.period,
       CASE WHEN f.file_id IS NULL THEN 'skipped' WHEN f.recency = 1 THEN 'current' ELSE 'superseded' END AS status
FROM landing_files l LEFT JOIN feed_files f ON l.file_id = f.file_id
"""
