"""feedlake: monthly trip-record feeds turned into lake and warehouse tables with Spark.

The package loads delivered CSV feed files (one file per feed and month) into
Parquet lakes, relational tables and day-partitioned warehouse tables, and
reports on what was loaded.  Everything is expressed with DataFrames, Spark SQL
and Structured Streaming; row data never passes through the Spark driver.
"""

from feedlake.feeds import FEEDS, FHV, GREEN, YELLOW, Feed

__all__ = ["FEEDS", "FHV", "GREEN", "YELLOW", "Feed"]
