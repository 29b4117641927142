"""Jobs without reference SQL against plain Python computations on the stored tables."""

from __future__ import annotations

import collections
import math
import os
import re

import pytest

from tests.compare import duckdb_rows
from tests.conftest import odd_dir
from tests.test_graph_bruteforce import components, dijkstra
from tripgraph.plans import deliveries, trips
from tripgraph.plans.trips_sql import (
    STATION_EDGES_SQL,
    STATION_PAGERANK_SQL,
    STATION_TRAFFIC_SQL,
    STATION_TRAVEL_GRAPH_SQL,
    TOP_BIKES_SQL,
)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_station_components(spark, data_root, which):
    small_dir = odd_dir(data_root) if which == "odd" else os.path.join(data_root, which)
    if small_dir is None:
        pytest.skip("no table copy with odd rows")
    edges = duckdb_rows(small_dir, STATION_EDGES_SQL)
    names = {n for pair in edges for n in pair}
    want = components(names, [(a, b) for a, b in edges if a != b])
    got = {r.station: r.component for r in trips.station_components(spark, small_dir).collect()}
    assert got == want


def test_station_shortest_times(spark, small_dir):
    graph = duckdb_rows(small_dir, STATION_TRAVEL_GRAPH_SQL)
    adj = collections.defaultdict(list)
    for s, t, w in graph:
        adj[s].append((t, w))
    terminal = duckdb_rows(small_dir, "SELECT station_id FROM docks WHERE station_name = 'Grand Union Terminal'")[0][0]
    best = dijkstra(adj, terminal)
    got = {r.station_id: (r.cost, r.path) for r in trips.station_shortest_times(spark, small_dir).collect()}
    assert set(got) == set(adj)
    for node, value in got.items():
        want = best.get(node)
        assert value == ((want[0], "-".join(map(str, want[2]))) if want else (None, None))


def test_text_reports(spark, small_dir):
    traffic = sorted(duckdb_rows(small_dir, STATION_TRAFFIC_SQL), key=lambda r: r[0].encode("utf-8"))
    want = [f"Row(station={s!r}, num_departure_trips={d}, num_arrival_trips={a})" for s, d, a in traffic]
    got = [r.line for r in trips.traffic_report(spark, small_dir).orderBy("line_no").collect()]
    assert got == want
    bikes = duckdb_rows(small_dir, TOP_BIKES_SQL)
    want = [f"Row(bike_id={b}, totalTime={t}, numTrips={n})" for b, t, n in bikes]
    got = [(r.line_no, r.line) for r in trips.top_bikes_report(spark, small_dir).orderBy("line_no").collect()]
    assert got == list(enumerate(want, start=1))


def test_pagerank_report(spark, small_dir):
    ranks = duckdb_rows(small_dir, STATION_PAGERANK_SQL)
    rounded = sorted(((round(r, 2), name) for name, r in ranks), key=lambda x: (-x[0], x[1].encode("utf-8")))
    near_half = {name for name, r in ranks if abs(r * 100 - math.floor(r * 100) - 0.5) < 1e-7}
    got = [r.line for r in trips.pagerank_report(spark, small_dir).orderBy("line_no").collect()]
    assert len(got) == len(rounded)
    for line, (value, name) in zip(got, rounded):
        if name not in near_half:
            assert line == f"station_name={name}; pagerank={value!r}"


SLASH = re.compile(r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}$")


def _python_parse(lines):
    import datetime as dt

    def time_ok(text):
        if not SLASH.match(text):
            return False
        try:
            dt.datetime.strptime(text, "%Y/%m/%d %H:%M:%S")
            return True
        except ValueError:
            return False

    def integer(text, bits):
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            return False
        return -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)

    def decimal(text):
        return re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text) is not None

    kept, reasons = {}, {}
    for source_file, line_no, line in sorted(set(lines)):
        text = line[1:] if line.startswith("\ufeff") else line
        text = text[:-1] if text.endswith("\r") else text
        if text == "":
            continue
        f = text.split(",")
        if len(f) != 16:
            reasons[(source_file, line_no)] = "field_count"
        elif not (time_ok(f[0]) and time_ok(f[1])):
            reasons[(source_file, line_no)] = "bad_time"
        elif not (
            integer(f[2], 32) and integer(f[14], 32) and integer(f[3], 64) and integer(f[7], 64) and integer(f[15], 64)
            and all(decimal(f[i]) for i in (5, 6, 9, 10))
            and all(f[i] in ("", "\\N") or integer(f[i], 32) for i in (11, 13))
        ):
            reasons[(source_file, line_no)] = "bad_number"
        elif f[4] == "" or f[8] == "":
            reasons[(source_file, line_no)] = "empty_name"
        else:
            trip = int(f[15])
            if trip in kept:
                reasons[(source_file, line_no)] = "duplicate"
            else:
                kept[trip] = (source_file, line_no)
    return kept, reasons


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_parse_ride_files_matches_a_python_parser(spark, data_root, which):
    folder = odd_dir(data_root) if which == "odd" else os.path.join(data_root, which)
    if folder is None:
        pytest.skip("no table copy with odd rows")
    lines = duckdb_rows(folder, "SELECT source_file, line_no, line FROM ride_files")
    kept, reasons = _python_parse(lines)
    got = {r.trip_id: (r.source_file, r.line_no) for r in deliveries.parse_ride_files(spark, folder).collect()}
    assert got == kept
    rejected = {(r.source_file, r.line_no): r.reason for r in deliveries.ride_file_quarantine(spark, folder).collect()}
    assert rejected == reasons


def test_approximate_summaries_within_bounds(spark, small_dir):
    exact = dict(duckdb_rows(small_dir, f"""WITH {trips_sql_curated()}
        SELECT start_station_name, count(DISTINCT bike_id) FROM trips WHERE start_station_name IS NOT NULL GROUP BY 1"""))
    got = {r.station: r.bikes for r in trips.approx_distinct_bikes_per_station(spark, small_dir).collect()}
    assert set(got) == set(exact)
    close = sum(1 for s, n in exact.items() if abs(got[s] - n) <= 0.1 * n)
    assert close >= 0.95 * len(exact)
    assert all(abs(got[s] - n) <= 0.25 * n for s, n in exact.items() if n)
    routes = duckdb_rows(small_dir, f"SELECT count(*) FROM ({STATION_EDGES_SQL})")[0][0]
    assert abs(trips.approx_distinct_routes(spark, small_dir).first().routes - routes) <= 0.05 * routes
    durations = collections.defaultdict(list)
    for station, d in duckdb_rows(small_dir, f"""WITH {trips_sql_curated()}
            SELECT start_station_name, trip_duration FROM trips WHERE start_station_name IS NOT NULL"""):
        durations[station].append(d)
    for r in trips.approx_duration_quantiles(spark, small_dir).collect():
        values = sorted(v for v in durations[r.station] if v is not None)
        n = len(values)
        for q, got_q in ((0.5, r.p50), (0.9, r.p90)):
            if n == 0:
                assert got_q is None
                continue
            below = sum(v < got_q for v in values)
            at_or_below = sum(v <= got_q for v in values)
            assert below <= q * n + 0.01 * n + 1e-9 and at_or_below >= q * n - 0.01 * n - 1e-9


def test_sample_rate(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    sample = trips.sample_trips_by_station(spark, folder)
    total = duckdb_rows(folder, f"WITH {trips_sql_curated()} SELECT count(*) FROM trips WHERE start_station_name IS NOT NULL")[0][0]
    kept = sample.count()
    assert abs(kept - 0.01 * total) <= 4 * math.sqrt(0.0099 * total)
    assert sample.select("trip_id").distinct().count() == kept


def trips_sql_curated():
    from tripgraph.plans.trips_sql import CURATED

    return CURATED


@pytest.mark.parametrize("name", ["approx_heavy_routes"])
def test_heavy_routes(spark, small_dir, name):
    flows = duckdb_rows(small_dir, f"""WITH {trips_sql_curated()}
        SELECT start_station_name, stop_station_name, count(*) FROM trips
        WHERE start_station_name IS NOT NULL AND stop_station_name IS NOT NULL GROUP BY ALL""")
    total = sum(n for _, _, n in flows)
    got = {(r.start_station_name, r.stop_station_name): r.trips for r in trips.approx_heavy_routes(spark, small_dir).collect()}
    exact = {(a, b): n for a, b, n in flows}
    assert all(k in got for k, n in exact.items() if n >= 0.005 * total)
    assert all(exact[k] >= 0.004 * total and abs(v - exact[k]) <= 0.001 * total for k, v in got.items())
