"""Raw trip records already held in a table, keyed by the delivery they came from.

Some landing zones keep each delivered file's lines in a record table (one row
per CSV line, ``file_id`` pointing into the landing listing, timestamps still
as text).  These helpers select the rows of the wanted deliveries and tag them
with ``feed`` and ``period``, giving the same shape the CSV reader produces, so
the same conforming and reporting code serves both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.feeds import Feed
from feedlake.sources.landing import CURRENT, classify


def tag_records(records: DataFrame, listing: DataFrame, feed: Feed, statuses=(CURRENT,)) -> DataFrame:
    """Records of ``feed`` whose delivery has one of ``statuses``, with feed, period and file_name.

    The listing side has one row per file; Spark broadcasts it when its size is
    under the broadcast threshold and shuffles otherwise, so the record side is
    never shuffled for a small listing.
    """
    files = (
        classify(listing, [feed.name])
        .where(F.col("status").isin(*statuses))
        .select("file_id", "file_name", "feed", "period", "status")
    )
    return records.join(files, "file_id", "inner")


def current_records(records: DataFrame, listing: DataFrame, feed: Feed) -> DataFrame:
    return tag_records(records, listing, feed)
