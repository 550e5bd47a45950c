"""Small landing folders written by the tests: a few hand-made feed files in the landing layout."""

from __future__ import annotations

import datetime as dt
import os

YELLOW_HEADER = ("vendor_id,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,ratecode_id,"
                 "store_and_fwd_flag,pu_location_id,do_location_id,payment_type,fare_amount,extra,mta_tax,tip_amount,"
                 "tolls_amount,improvement_surcharge,total_amount,congestion_surcharge")
# Same columns with the two zone columns swapped, and a month without congestion_surcharge.
SWAPPED_HEADER = YELLOW_HEADER.replace("pu_location_id,do_location_id", "do_location_id,pu_location_id")
SHORT_HEADER = YELLOW_HEADER.replace(",congestion_surcharge", "")


def line(vendor, pickup, dropoff, pu, do, total, congestion="2.5", header=YELLOW_HEADER):
    values = {
        "vendor_id": vendor, "tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": dropoff, "passenger_count": "1",
        "trip_distance": "1.5", "ratecode_id": "1", "store_and_fwd_flag": "N", "pu_location_id": str(pu),
        "do_location_id": str(do), "payment_type": "1", "fare_amount": "10.0", "extra": "0.5", "mta_tax": "0.5",
        "tip_amount": "1.0", "tolls_amount": "0.0", "improvement_surcharge": "0.3", "total_amount": str(total),
        "congestion_surcharge": congestion,
    }
    return ",".join(values[c] for c in header.split(","))


def write_landing(root: str, files: list[tuple[int, str, str, list[str]]]) -> None:
    """files: (file_id, file_name, header, lines)."""
    for fid, name, header, lines in files:
        d = os.path.join(root, str(fid))
        os.makedirs(d, exist_ok=True)
        with open(os.path.join(d, name), "w") as fh:
            fh.write(header + "\n")
            for ln in lines:
                fh.write(ln + "\n")


def listing(spark, files: list[tuple[int, str, str, list[str]]], arrivals: dict[int, dt.datetime]):
    rows = [(fid, name, f"file:///landing/{name}", None, arrivals[fid], header) for fid, name, header, _ in files]
    return spark.createDataFrame(rows, "file_id long, file_name string, url string, size_bytes long, arrived_at timestamp_ntz, header string")


def standard_files():
    """Three yellow deliveries: January (with odd rows), February with swapped zone columns, and a
    corrected February that arrives later with fewer rows; plus a non-CSV file."""
    jan = [
        line("1", "2021-01-05 10:00:00", "2021-01-05 10:20:00", 1, 2, "12.3"),
        line("1", "2021-01-05 10:00:00", "2021-01-05 10:20:00", 1, 2, "12.3"),  # a repeated line, kept
        line("2", "", "2021-01-06 00:00:00", 3, 4, "-5.0"),  # blank pickup
        line("2", "NA", "junk", 3, 4, "7.0"),
        line("", "2020-12-31 23:59:59", "2021-01-01 00:10:00", 5, 6, "8.0"),  # a late row of December
        line("1", "2021-01-31 23:59:59", "2021-02-01 00:00:01", 7, 8, "9.0"),
    ]
    feb = [line("1", "2021-02-01 00:00:00", "2021-02-01 00:05:00", 11, 12, "5.0", header=SWAPPED_HEADER),
           line("1", "2021-02-02 00:00:00", "2021-02-02 00:05:00", 13, 14, "6.0", header=SWAPPED_HEADER)]
    feb_fix = [line("1", "2021-02-01 00:00:00", "2021-02-01 00:05:00", 11, 12, "5.0")]
    return [
        (1, "yellow_tripdata_2021-01.csv", YELLOW_HEADER, jan),
        (2, "yellow_tripdata_2021-02.csv", SWAPPED_HEADER, feb),
        (3, "yellow_tripdata_2021-02.csv", YELLOW_HEADER, feb_fix),
        (4, "notes.txt", None, []),
    ]


ARRIVALS = {1: dt.datetime(2021, 2, 2, 8), 2: dt.datetime(2021, 3, 2, 8), 3: dt.datetime(2021, 3, 20, 8), 4: dt.datetime(2021, 3, 3)}
