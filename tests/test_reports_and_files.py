"""Text reports, jobs on folders of text files and station names, on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.builders import SIX_NODES, links_frame, ride, rides_frame, twelve_trips
from tripgraph.__main__ import main
from tripgraph.operators import models, names, reconcile, reports, sequences
from tripgraph.operators.curate import curated_rides


def _lines(df):
    rows = df.orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(1, len(rows) + 1))
    return [r.line for r in rows]


def _written(folder):
    [part] = [name for name in os.listdir(folder) if name.startswith("part-")]
    with open(os.path.join(folder, part), encoding="utf-8") as handle:
        return handle.read().splitlines()


@pytest.mark.parametrize("block", [3, 5, 10_000])
def test_runs_cross_block_borders(spark, monkeypatch, block):
    monkeypatch.setattr(sequences, "BLOCK_ROWS", block)
    trips = curated_rides(rides_frame(spark, twelve_trips()))
    got = {r.trip_id: r.next_trip_ids for r in sequences.trip_successors(trips, 2).collect()}
    fleet = [[101, 102, 103, 104], [105, 106], [107, 108], [109, 110, 111, 112]]
    assert got == {trip: bike[i + 1 : i + 3] for bike in fleet for i, trip in enumerate(bike)}


def test_relocation_report_orders_ties_by_line(spark):
    moves = [
        ("2031/05/02 08:00:00", "B", "2031/05/02 09:00:00", "C", 0),
        ("2031/05/02 08:00:00", "A's", "2031/05/02 09:00:00", "C", 1),
        ("soon", "A", None, "D", 2),
        ("2031-05-01T08:00:00", "Café", "x", "A", 3),
    ]
    frame = spark.createDataFrame(moves, [*sequences.MOVE_COLUMNS, sequences.SEQ])
    want = [
        "Row(start_time={!r}, start_station_name={!r}, stop_time={!r}, stop_station_name={!r})".format(*moves[i][:4])
        for i in (3, 1, 0, 2)
    ]
    assert _lines(reports.relocation_report(frame)) == want


def test_loop_report_prints_every_leg(spark):
    trips = curated_rides(rides_frame(spark, twelve_trips()))
    loops = sequences.trip_loops(trips, 3)
    want = [
        "Row(" + ", ".join(f"{k}={v!r}" for k, v in r.asDict().items()) + ")"
        for r in sorted(loops.collect(), key=lambda r: (r.bike_id, r.start_time_0))
    ]
    assert len(want) == 2 and _lines(reports.trip_loops_report(loops)) == want


def test_check_report(spark):
    def side(**files):
        rows = [(name, i, line) for name, text in files.items() for i, line in enumerate(text, 1)]
        return spark.createDataFrame(rows, "file_name string, line_no long, line string")

    expected, actual = side(b=["x y", ""], a=["1"]), side(b=[" xy", " "], c=["2"])
    got = _lines(reports.result_check_report(reconcile.result_verdicts(reconcile.compare_results(expected, actual))))
    rule, want = "-" * 58, []
    for name, outcome in [("a", "Test did not pass."), ("b", "Test passed!"), ("c", "Test did not pass.")]:
        want += [rule, "Checking :", name, name, "", outcome]
    assert got == [*want, rule, "Sorry, the output of some files is incorrect!", rule]


def test_paths_from_edge_files(spark, tmp_path):
    (tmp_path / "graph").mkdir()
    edges = [tuple(r) for r in links_frame(spark, SIX_NODES).collect()] + [(8, 8, 1)]
    (tmp_path / "graph" / "edges.txt").write_text("".join(f"{a} {b} {w}\n" for a, b, w in edges))
    main(["shortest_paths_report", str(tmp_path / "data"), str(tmp_path / "out"), "--files", f"road_links={tmp_path}/graph"])
    assert _written(tmp_path / "out") == [
        "Row(id=1, cost=0, path='1')",
        "Row(id=2, cost=3, path='1-2')",
        "Row(id=3, cost=4, path='1-3')",
        "Row(id=4, cost=5, path='1-2-4')",
        "Row(id=5, cost=6, path='1-2-4-5')",
        "Row(id=6, cost=10, path='1-2-4-5-6')",
        "Row(id=8, cost=None, path=None)",
    ]


def test_compare_two_folders(spark, tmp_path):
    for side, text in [("answers", "a b\nc\n"), ("attempts", "ab\nd\n")]:
        (tmp_path / side / "part1").mkdir(parents=True)
        (tmp_path / side / "part1" / "result.txt").write_text(text)
    main([
        "result_check_report", str(tmp_path / "data"), str(tmp_path / "out"),
        "--files", f"answer_lines={tmp_path}/answers", "--files", f"attempt_lines={tmp_path}/attempts",
    ])
    assert _written(tmp_path / "out")[1:6] == ["Checking :", "part1/result.txt", "part1/result.txt", "", "Test did not pass."]


def test_reports_from_trip_files(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    lines = [
        f"2031/05/01 0{hour}:00:00,2031/05/01 0{hour}:10:00,600,1,{a},47.6,-61.2,2,{b},47.6,-61.2,35143,Subscriber,1980,1,{hour}"
        for hour, (a, b) in enumerate(["AB", "BC", "CD", "DE", "EA", "BC"], 1)
    ]
    (tmp_path / "csv" / "day.csv").write_text("\n".join([*lines, "cut off,"]) + "\n")
    main(["trip_file_reports", str(tmp_path / "data"), str(tmp_path / "out"), "--files", f"ride_files={tmp_path}/csv"])
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected_lines")).collect()
    assert [row["line"] for row in rejected] == ["cut off,"] and rejected[0]["reason"]
    assert _written(tmp_path / "out" / "top_bikes") == ["Row(bike_id=35143, totalTime=3600, numTrips=6)"]
    assert _written(tmp_path / "out" / "traffic")[1] == "Row(station='B', num_departure_trips=2, num_arrival_trips=1)"
    assert len(_written(tmp_path / "out" / "trip_loops")) == 1
    assert len(_written(tmp_path / "out" / "station_rank")) == 5
    assert _written(tmp_path / "out" / "relocations") == [
        "Row(start_time='2031/05/01 05:10:00', start_station_name='A', stop_time='2031/05/01 06:00:00', stop_station_name='B')"
    ]


def test_curated_trips_are_stored_by_start_date(spark, tmp_path):
    days = [ride(n, 1, "A", "B", dt.datetime(2031, 5, 1 + n % 3)) for n in range(9)]
    for rows in (days, [row for row in days if row["trip_id"] % 3]):  # the second run has no trip of the first day
        rides_frame(spark, rows).write.mode("overwrite").parquet(str(tmp_path / "data" / "rides.parquet"))
        main(["ingest_rides", str(tmp_path / "data"), str(tmp_path / "out")])
        assert spark.read.parquet(str(tmp_path / "out")).count() == len(rows)
    assert sorted(path.name for path in (tmp_path / "out").glob("start_date=*")) == ["start_date=2031-05-02", "start_date=2031-05-03"]


def test_station_names(spark):
    docks = spark.createDataFrame(
        [(1, "Café Straße"), (2, "Main St"), (3, "MAIN ST"), (4, "Dock")], "station_id long, station_name string"
    )
    ends = [
        (9, " CAFÉ  STRASSE "), (2, "main st"), (3, "main st"), (3, "main st"), (2, "Old"), (3, "Old"), (9, "Old"),
        (9, "Lost"), (None, "Lost"), (2, None),
    ]
    rows = [ride(i, 1, None, None, dt.datetime(2031, 5, 1), start_station_id=k, start_station_name=n) for i, (k, n) in enumerate(ends)]
    got = {tuple(r) for r in names.station_name_map(rides_frame(spark, rows), docks).collect()}
    assert got == {
        (" CAFÉ  STRASSE ", 1, "Café Straße", "name", 1),
        ("main st", 3, "MAIN ST", "id", 3),
        ("Old", 2, "Main St", "id", 3),
        ("Lost", None, None, "none", 2),
    }


def test_every_catalog_station_has_a_zone(spark):
    docks = spark.createDataFrame(
        [(i, f"s{i}", 47.0 + (i % 2) + i / 1000, -61.0) for i in range(8)],
        "station_id long, station_name string, latitude float, longitude float",
    )
    trips = spark.createDataFrame([(0, 2), (0, 4), (2, 0), (1, 3)], "start_station_id long, stop_station_id long")
    zones = {r.station_id: r for r in models.station_zones(trips, docks, zones=2).collect()}
    assert len(zones) == 8 and zones[7].departures == 0 and zones[7].in_zone_share is None
    assert {zones[i].zone for i in (0, 2, 4, 6)} != {zones[i].zone for i in (1, 3, 5, 7)}
    assert zones[0].in_zone_share == 1.0
