"""One table of all taxi trips: common columns, zone names, split by pickup day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.feeds import GREEN, YELLOW, Feed
from feedlake.functions.timestamps import wallclock_sql
from feedlake.plans.warehouse import ensure_database, rebuild_partitioned
from feedlake.session import scratch_path
from feedlake.sources.landing import FEED_FILES_SQL
from feedlake.sources.tables import feed_trips, read_table

#: The table's columns in order.  Zone columns are looked up, the feed's two times have common names.
FACT_COLUMNS = (
    "feed", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance", "ratecode_id", "store_and_fwd_flag",
    "pu_location_id", "pickup_borough", "pickup_zone", "do_location_id", "dropoff_borough", "dropoff_zone", "payment_type", "trip_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "congestion_surcharge",
)


def _from_feed(trips: DataFrame, feed: Feed) -> DataFrame:
    """A feed's trips with the common column names; columns that it lacks are null."""
    own = {"feed": F.lit(feed.name), "pickup_datetime": F.col(feed.pickup), "dropoff_datetime": F.col(feed.dropoff)}

    def column(name: str) -> Column:
        kind = next(f.type_of(name) for f in (GREEN, YELLOW) if name in own or name in f.column_names)
        return own.get(name, F.col(name) if name in feed.column_names else F.lit(None).cast(kind)).alias(name)

    return trips.select(*(column(c) for c in FACT_COLUMNS if not c.endswith(("_borough", "_zone"))))


def trip_facts(trips: dict[Feed, DataFrame], zones: DataFrame) -> DataFrame:
    """All trips of several feeds with their zones' names; every row stays, whatever is null or unlisted.

    The lookup has one row per zone.  Spark broadcasts it as long as it is small; were it large, adaptive
    execution would split the busiest zones' join over several tasks.
    """
    rows = reduce(DataFrame.unionByName, [_from_feed(df, feed) for feed, df in trips.items()])
    for side, key in (("pickup", "pu_location_id"), ("dropoff", "do_location_id")):
        names = zones.select(F.col("location_id").alias(key), F.col("borough").alias(f"{side}_borough"), F.col("zone").alias(f"{side}_zone"))
        rows = rows.join(names, key, "left")
    return rows.select(*FACT_COLUMNS)


def publish_trip_facts(spark: SparkSession, facts: DataFrame, name: str, location: str) -> DataFrame:
    """Replace the table ``name`` by ``facts``, one partition per pickup day, and read it back."""
    rebuild_partitioned(spark, facts, name, "pickup_datetime", location)
    return spark.table(name)


def trip_fact_table_job(spark: SparkSession, tables_dir: str, name: str = "trips.facts", location: str | None = None) -> DataFrame:
    """Build the table from the landed trips of both taxi feeds; a rerun replaces it whole."""
    location = location or scratch_path(spark, "trip_facts")
    ensure_database(spark, name.split(".")[0], location)
    trips = {f: feed_trips(spark, tables_dir, f) for f in (YELLOW, GREEN)}
    return publish_trip_facts(spark, trip_facts(trips, read_table(spark, tables_dir, "taxi_zones")), name, location)


def _fact_sql(feed: Feed) -> str:
    own = {"feed": f"'{feed.name}'", "pickup_datetime": wallclock_sql(f"t.{feed.pickup}"), "dropoff_datetime": wallclock_sql(f"t.{feed.dropoff}"),
           "pickup_borough": "p.borough", "pickup_zone": "p.zone", "dropoff_borough": "d.borough", "dropoff_zone": "d.zone"}
    columns = ", ".join(f"{own.get(c) or (f't.{c}' if c in feed.column_names else 'NULL')} AS {c}" for c in FACT_COLUMNS)
    return f"""SELECT {columns} FROM {feed.name}_trips t JOIN current_files c ON t.file_id = c.file_id AND c.feed = '{feed.name}'
LEFT JOIN taxi_zones p ON p.location_id = t.pu_location_id LEFT JOIN taxi_zones d ON d.location_id = t.do_location_id"""


# Every line of the current yellow and green deliveries with zone names.
TRIP_FACT_TABLE_SQL = "WITH " + FEED_FILES_SQL + _fact_sql(YELLOW) + "\nUNION ALL\n" + _fact_sql(GREEN)
