"""DuckDB SQL (reference form, used by tests) of the warehouse rows built from the landed tables."""

from __future__ import annotations

from feedlake.feeds import Feed
from feedlake.functions.timestamps import wallclock_sql
from feedlake.sources.landing import FEED_FILES_SQL

_COMMON = ("pu_location_id", "do_location_id", "trip_distance", "payment_type", "fare_amount", "tip_amount", "tolls_amount", "total_amount")


def trips_cte(feeds: list[Feed], name: str = "trips") -> str:
    """``WITH`` body defining ``feed_files``, ``current_files`` and the common trip projection ``name``."""
    parts = []
    for f in feeds:
        cols = [f"t.{c}" if c in f.column_names else f"NULL AS {c}" for c in _COMMON]
        parts.append(
            f"SELECT '{f.name}' AS feed, c.period, c.file_name, {wallclock_sql('t.' + f.pickup)} AS pickup, "
            f"{wallclock_sql('t.' + f.dropoff)} AS dropoff, " + ", ".join(cols) +
            f" FROM {f.name}_trips t JOIN current_files c ON t.file_id = c.file_id AND c.feed = '{f.name}'"
        )
    return FEED_FILES_SQL + f",\n{name} AS (\n" + "\nUNION ALL\n".join(parts) + "\n)\n"
