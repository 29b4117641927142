"""Strict reading of times and raw lines, zone-less hours, and the command line's job names."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import ride, rides_frame
from tripgraph.__main__ import find_job
from tripgraph.functions.times import readable_time, strict_time
from tripgraph.operators.graph import core_numbers
from tripgraph.operators.parsing import split_lines
from tripgraph.operators.usage import hourly_station_departures
from tripgraph.plans import links, trips


def test_malformed_times_are_unreadable(spark):
    # Made-up broken times: second 60, a trailing line break, an impossible date.
    bad = ["2031/05/01 10:20:60", "2031/05/01 10:20:30\n", "2031/02/30 10:20:30", "2031-05-01T10:20:60", "", None]
    frame = spark.createDataFrame([(x,) for x in bad], "t string")
    assert frame.filter(strict_time("t").isNotNull() | readable_time("t").isNotNull()).count() == 0
    good = spark.createDataFrame([("2031/05/01 10:20:59",)], "t string")
    assert good.select(strict_time("t")).first()[0] == dt.datetime(2031, 5, 1, 10, 20, 59)


def test_one_carriage_return_is_removed(spark):
    # Made-up damaged lines.
    fields = "2031/05/01 10:20:30,2031/05/01 10:25:30,{},1,A,1.0,2.0,2,B,1.0,2.0,7,Subscriber,1980,1,{}"
    lines = [fields.format(300, 1) + "\r", "\r", "\r\r", fields.format("305\n", 2), fields.format(300, "3\r\n")]
    frame = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "source_file string, line_no long, line string")
    got = {r.line_no: r.reason for r in split_lines(frame).select("line_no", "reason").collect()}
    assert got == {0: None, 2: "field_count", 3: "bad_number", 4: "bad_number"}


def test_hours_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 does not exist in New York on this day.
        result = hourly_station_departures(rides_frame(spark, [ride(1, 1, "A", "B", dt.datetime(2031, 3, 9, 2, 30))]))
        assert dict(result.dtypes)["hour"] == "timestamp_ntz"
        assert result.first()["hour"] == dt.datetime(2031, 3, 9, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_command_line_finds_jobs_not_operators():
    assert find_job("shortest_paths") is links.shortest_paths
    assert find_job("station_traffic") is trips.station_traffic
    with pytest.raises(SystemExit):
        find_job("read_table")


def test_core_numbers_of_a_chain_and_a_ring(spark):
    pairs = [(i, i + 1) for i in range(12)] + [(20, 21), (21, 22), (20, 22)]
    frame = spark.createDataFrame(pairs, "node_a long, node_b long")
    nodes = frame.select(F.explode(F.array("node_a", "node_b")).alias("id")).distinct()
    got = {r.id: r.core for r in core_numbers(frame, nodes).collect()}
    assert got == {i: 1 for i in range(13)} | {20: 2, 21: 2, 22: 2}
