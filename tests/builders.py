"""Small hand-made inputs for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

RIDES_SCHEMA = (
    "trip_id bigint, start_time string, stop_time string, trip_duration int, "
    "start_station_id bigint, start_station_name string, start_station_latitude float, start_station_longitude float, "
    "stop_station_id bigint, stop_station_name string, stop_station_latitude float, stop_station_longitude float, "
    "bike_id int, user_type string, birth_year int, gender int, source_file string, received_at timestamp_ntz"
)

STATION_IDS = {"A": 1, "B": 2, "C": 3, "D": 4, "E": 5}


def ride(trip_id, bike, start, stop, begin, duration=600, received=None, **extra):
    """One delivered trip record between named stations, starting at ``begin`` (a datetime)."""
    end = begin + dt.timedelta(seconds=duration or 0)
    row = {
        "trip_id": trip_id,
        "start_time": begin.strftime("%Y/%m/%d %H:%M:%S"),
        "stop_time": end.strftime("%Y/%m/%d %H:%M:%S"),
        "trip_duration": duration,
        "start_station_id": STATION_IDS.get(start),
        "start_station_name": start,
        "start_station_latitude": 47.6,
        "start_station_longitude": -61.2,
        "stop_station_id": STATION_IDS.get(stop),
        "stop_station_name": stop,
        "stop_station_latitude": 47.61,
        "stop_station_longitude": -61.21,
        "bike_id": bike,
        "user_type": "Subscriber",
        "birth_year": 1980,
        "gender": 1,
        "source_file": "rides/" + begin.strftime("%Y_%m_%d") + ".csv",
        "received_at": received or end + dt.timedelta(minutes=5),
    }
    row.update(extra)
    return row


def rides_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    cols = [c.split()[0] for c in RIDES_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], RIDES_SCHEMA)


def twelve_trips() -> list[dict]:
    """Four bikes, twelve 600-second trips, each bike's trips in time order."""
    legs = {
        1: ["AB", "BC", "CA", "AB"],
        2: ["AB", "CD"],
        3: ["EA", "AA"],
        4: ["AB", "BA", "AB", "BA"],
    }
    rows, trip_id = [], 100
    for bike, hops in legs.items():
        t = dt.datetime(2031, 5, 1, 8, 0, 0)
        for hop in hops:
            trip_id += 1
            rows.append(ride(trip_id, bike, hop[0], hop[1], t))
            t += dt.timedelta(hours=1)
    return rows


def links_frame(spark: SparkSession, text: str, both_ways: bool = True) -> DataFrame:
    """Link rows from ``a-b:w`` items, written in both directions by default."""
    rows = []
    for item in text.split():
        pair, w = item.split(":")
        a, b = pair.split("-")
        rows.append((int(a), int(b), int(w)))
        if both_ways:
            rows.append((int(b), int(a), int(w)))
    return spark.createDataFrame(rows, "source bigint, target bigint, weight int")


SIX_NODES = "1-2:3 1-3:4 2-3:6 2-4:2 2-5:7 3-5:5 4-5:1 4-6:8 5-6:4"
