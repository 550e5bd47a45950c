"""Feed definitions: the column layout and timestamp columns of each trip feed.

A feed is a named series of monthly CSV files ``<feed>_tripdata_<yyyy-MM>.csv``.
Each feed has one conformed schema; every delivered file is bound to it by
header name, so files that lack a column, or order columns differently, still
load into the same table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

L = T.LongType()
D = T.DoubleType()
S = T.StringType()
NTZ = T.TimestampNTZType()


@dataclass(frozen=True)
class Feed:
    """One trip feed.

    ``columns`` lists the conformed columns in table order with their types;
    timestamp columns are listed as TIMESTAMP_NTZ (wall-clock time, no zone)
    and arrive as text.  ``pickup`` is the column that orders and partitions the
    feed's rows in time; ``parse_times`` says whether loads parse the timestamp
    columns (the raw for-hire feed is published with its text untouched).
    """

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    pickup: str
    dropoff: str
    parse_times: bool = True
    zones: tuple[str, str] = ("pu_location_id", "do_location_id")
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def time_columns(self) -> list[str]:
        return [self.pickup, self.dropoff]

    def type_of(self, column: str) -> T.DataType:
        """Declared type of a column; columns the feed does not know are text."""
        for c, t in self.columns:
            if c == column:
                return t
        return S

    def raw_type_of(self, column: str) -> T.DataType:
        """Type used when reading the CSV: timestamps stay text until parsed."""
        return S if column in self.time_columns else self.type_of(column)

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    def raw_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, self.raw_type_of(c), True) for c, _ in self.columns])


# Yellow taxi trip records, columns in the order of the feed's current files.
YELLOW = Feed(
    name="yellow",
    columns=(
        ("vendor_id", L), ("tpep_pickup_datetime", NTZ), ("tpep_dropoff_datetime", NTZ),
        ("passenger_count", L), ("trip_distance", D), ("ratecode_id", L),
        ("store_and_fwd_flag", S), ("pu_location_id", L), ("do_location_id", L),
        ("payment_type", L), ("fare_amount", D), ("extra", D), ("mta_tax", D),
        ("tip_amount", D), ("tolls_amount", D), ("improvement_surcharge", D),
        ("total_amount", D), ("congestion_surcharge", D),
    ),
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
)

# Green taxi trip records.
GREEN = Feed(
    name="green",
    columns=(
        ("vendor_id", L), ("lpep_pickup_datetime", NTZ), ("lpep_dropoff_datetime", NTZ),
        ("store_and_fwd_flag", S), ("ratecode_id", L), ("pu_location_id", L),
        ("do_location_id", L), ("passenger_count", L), ("trip_distance", D),
        ("fare_amount", D), ("extra", D), ("mta_tax", D), ("tip_amount", D),
        ("tolls_amount", D), ("ehail_fee", D), ("improvement_surcharge", D),
        ("total_amount", D), ("payment_type", L), ("trip_type", L),
        ("congestion_surcharge", D),
    ),
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
)

# For-hire vehicle trip records.
FHV = Feed(
    name="fhv",
    columns=(
        ("dispatching_base_num", S), ("pickup_datetime", NTZ), ("dropoff_datetime", NTZ),
        ("pu_location_id", L), ("do_location_id", L), ("sr_flag", L),
        ("affiliated_base_number", S),
    ),
    pickup="pickup_datetime",
    dropoff="dropoff_datetime",
)

FEEDS: dict[str, Feed] = {f.name: f for f in (YELLOW, GREEN, FHV)}
TAXI_FEEDS = ("yellow", "green")


def feed(name: str) -> Feed:
    try:
        return FEEDS[name]
    except KeyError:
        raise ValueError(f"unknown feed {name!r}; known feeds: {sorted(FEEDS)}") from None
