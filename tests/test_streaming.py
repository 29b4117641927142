"""Streaming curation: restart after a stop, replays and late corrections."""

from __future__ import annotations

import datetime as dt

from tests.builders import ride, rides_frame
from tripgraph.operators.curate import curated_rides


def _deliveries():
    t = dt.datetime(2031, 6, 1, 8, 0, 0)
    day = dt.timedelta(days=1)
    first = [ride(1, 10, "A", "B", t), ride(2, 11, "B", "C", t + day), ride(2, 11, "B", "C", t + day)]
    second = [ride(3, 10, "B", "A", t + 2 * day), ride(1, 10, "A", "B", t, received=t + 3 * day)]  # a re-send
    third = [
        ride(1, 10, "A", "D", t, 900, received=t + 4 * day),  # a later correction
        ride(4, 12, "C", "A", t + 5 * day, start_time="2031-06-06T08:00:00"),
    ]
    return first, second, third


def _land(spark, rows, folder):
    rides_frame(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_write_curated_partitions_by_start_date(spark, tmp_path):
    from tripgraph.operators.curate import write_curated

    first, second, third = _deliveries()
    path = str(tmp_path / "curated")
    write_curated(curated_rides(rides_frame(spark, first + second)), path)
    # A later run with only the correction rewrites just the start date it touches.
    write_curated(curated_rides(rides_frame(spark, first[:1] + third[:1])), path)
    stored = spark.read.parquet(path)
    days = {str(r.start_date) for r in stored.select("start_date").distinct().collect()}
    assert days == {"2031-06-01", "2031-06-02", "2031-06-03"}
    got = {r.trip_id: r.stop_station_name for r in stored.collect()}
    assert got == {1: "D", 2: "C", 3: "A"}
