"""Daily trip files: names, order, rejected trips and an exact round trip."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.builders import ride, rides_frame
from tripgraph.session import cut_lineage
from tripgraph.sources import daily_files
from tripgraph.sources.daily_files import read_daily_files, write_daily_files
from tripgraph.sources.trips import TRIP_FIELDS

NAMES = [name for name, _ in TRIP_FIELDS]


def test_trips_come_back_as_they_were(spark, tmp_path):
    t = dt.datetime(2031, 6, 1, 23, 50)
    odd = [' "Quoted" \\ & Co. ', "Café  \u0085 ", "", None, "﻿mark", "\x00zero"]
    rows = [ride(50 - i, i, name, "B", t + dt.timedelta(minutes=4 * i), start_station_latitude=0.1 + i / 3) for i, name in enumerate(odd)]
    rows += [
        ride(3, None, "A", "B", t, None, start_time="2031-06-02T00:00:01", birth_year=None),
        ride(4, 1, "A, north", "B", t),
        ride(5, 1, "A", "B\nC", t),
        ride(6, 1, "A", "B", t, start_time="06/01/2031"),
        ride(7, 1, "A", "B", t, stop_time=None),
        ride(8, 1, "A", "B", t, user_type="a\rb"),
    ]
    folder = str(tmp_path / "files")
    write_daily_files(rides_frame(spark, rows).repartition(4), folder)
    assert sorted(name for name in os.listdir(folder) if name[0] not in "._") == ["2031_06_01.csv", "2031_06_02.csv"]
    got = {(r["file_name"], r["line_no"]): tuple(r[name] for name in NAMES) for r in read_daily_files(spark, folder).collect()}
    kept = [row for row in rows if row["trip_id"] > 8 or row["trip_id"] == 3]
    stored = {row["trip_id"]: tuple(row[name] or None if name.endswith("_name") else row[name] for name in NAMES) for row in map(lambda r: r.asDict(), rides_frame(spark, kept).collect())}
    want = {}
    for row in sorted(kept, key=lambda row: (row["start_time"].replace("-", "/").replace("T", " "), row["trip_id"])):
        start = row["start_time"].replace("-", "/").replace("T", " ")
        file = start[:10].replace("/", "_") + ".csv"
        line = 1 + sum(name == file for name, _ in want)
        want[file, line] = (start, *stored[row["trip_id"]][1:])
    assert got == want
    reasons = {r["trip_id"]: r["reason"].split()[0] for r in spark.read.parquet(f"{folder}/_rejected").collect()}
    assert reasons == {4: "comma", 5: "comma", 6: "start", 7: "stop", 8: "comma"}


def test_published_files_are_never_replaced(spark, tmp_path):
    trips = rides_frame(spark, [ride(1, 1, "A", "B", dt.datetime(2031, 6, 1))])
    write_daily_files(trips, str(tmp_path / "files"))
    with pytest.raises(Exception, match="already exists"):
        write_daily_files(trips, str(tmp_path / "files"))


def test_trips_are_checked_once_for_both_outputs(spark, tmp_path, monkeypatch):
    t = dt.datetime(2031, 6, 1)
    stored = []

    def store(rows):
        stored.append(cut_lineage(rows))
        return stored[-1]

    monkeypatch.setattr(daily_files, "cut_lineage", store)
    trips = rides_frame(spark, [ride(1, 1, "A", "B", t), ride(2, 1, "A, north", "B", t), ride(3, None, None, None, t, start_time=None)])
    write_daily_files(trips, str(tmp_path / "files"))
    [checked] = stored
    reasons = {row["trip_id"]: row["reason"] for row in checked.collect()}
    assert reasons == {1: None, 2: "comma or line break in a text field", 3: "start time missing or unreadable"}
    rejected = spark.read.parquet(str(tmp_path / "files" / "_rejected"))
    assert rejected.columns == [*trips.columns, "reason"]
    assert sorted(row["trip_id"] for row in rejected.collect()) == [2, 3]


def test_without_trips_there_are_no_files(spark, tmp_path):
    write_daily_files(rides_frame(spark, []), str(tmp_path / "files"))
    assert [name for name in os.listdir(tmp_path / "files") if name[0] not in "._"] == []
    assert spark.read.parquet(str(tmp_path / "files" / "_rejected")).count() == 0
