"""Readers, writers and the global numbering they rely on."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.builders import SIX_NODES, links_frame, rides_frame, twelve_trips
from tripgraph.functions.literals import integer_literal, row_line, string_literal
from tripgraph.operators.ordering import number_rows, running_sum
from tripgraph.sources.edges import read_edges, write_edges
from tripgraph.sources.lines import read_result_lines, write_result_lines
from tripgraph.sources.trips import TRIP_FIELDS, read_trips, write_trips


def test_number_rows_splits_a_hot_key(spark):
    # One key holds most rows; numbering must still be consecutive in order.
    rows = [(1 if i % 10 else 2, i) for i in range(5000)]
    df = spark.createDataFrame(rows, "k int, v int").repartition(7)
    numbered = number_rows(df, ["k", "v"], name="n", start=1).collect()
    got = sorted((r.n, r.k, r.v) for r in numbered)
    want = [(i + 1, k, v) for i, (k, v) in enumerate(sorted(rows))]
    assert got == want


def test_running_sum(spark):
    rows = [(i // 100, i, (-1) ** i * (i % 7)) for i in range(1000)]
    df = spark.createDataFrame(rows, "g int, t int, d int")
    got = {r.t: (r.running, r.row_no) for r in running_sum(df, ["g", "t"], "d").collect()}
    total = 0
    for pos, (_, t, d) in enumerate(sorted(rows, key=lambda r: (r[0], r[1]))):
        total += d
        assert got[t] == (total, pos)


def test_trip_file_round_trip(spark, tmp_path):
    rides = rides_frame(spark, twelve_trips()).withColumn("start_station_name", F.lit("Café \"Élan\" & 5 Ave"))
    path = str(tmp_path / "trips")
    write_trips(rides, path)
    back = read_trips(spark, path)
    names = [n for n, _ in TRIP_FIELDS]
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rides.select(*names).collect()))


def test_edge_file_round_trip(spark, tmp_path):
    links = links_frame(spark, SIX_NODES)
    path = str(tmp_path / "edges")
    write_edges(links, path)
    assert sorted(map(tuple, read_edges(spark, path).collect())) == sorted(map(tuple, links.collect()))


def test_result_lines_round_trip(spark, tmp_path):
    text = ["Row(a=1)", "", "  Row(b='x, y')", "Row(c=None)"] * 50
    lines = spark.createDataFrame([(i + 1, t) for i, t in enumerate(text)], "line_no long, line string")
    out = str(tmp_path / "out")
    write_result_lines(lines, out)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), encoding="utf-8") as handle:
        assert handle.read().split("\n")[:-1] == text
    back = read_result_lines(spark, out)
    assert [(r.line_no, r.line) for r in back.orderBy("line_no").collect()] == [(i + 1, t) for i, t in enumerate(text)]


def test_lines_are_numbered_over_file_splits_without_a_shuffle(spark, tmp_path):
    """Files read in many splits, an empty one and one of a single line."""
    texts = {"long": [f"line {n}" for n in range(500)], "other": ["", " ", "x"] * 100, "empty": [], "one": ["only"]}
    for name, lines in texts.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000b")
    try:
        back = read_result_lines(spark, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = {(row.file_name.rpartition("/")[2], row.line_no, row.line) for row in back.collect()}
    assert got == {(name, n, line) for name, lines in texts.items() for n, line in enumerate(lines, 1)}
    assert back.count() == len(got)
    assert "hashpartitioning" not in back._jdf.queryExecution().executedPlan().toString()


def test_row_literals_follow_python_repr(spark):
    # Names made up for the test: quotes, a backslash and a control character.
    names = ["Plain St", "O'Hara Ave", "Say \"hi\" & 'bye'", "Back\\slash", "Tab\tHere", "Café Élan", None]
    df = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "name string, n long")
    lines = df.select("n", row_line(station=string_literal("name"), count=integer_literal("n")).alias("line"))
    got = {r.n: r.line for r in lines.collect()}
    for i, n in enumerate(names):
        assert got[i] == f"Row(station={n!r}, count={i})"
