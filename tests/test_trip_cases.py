"""Trip operators on a hand-made fleet of four bikes and twelve trips."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import ride, rides_frame, twelve_trips
from tripgraph.operators import approx, graph, ranking, sequences, usage
from tripgraph.operators.curate import curated_rides, latest_trips


@pytest.fixture(scope="module")
def trips(spark):
    return curated_rides(rides_frame(spark, twelve_trips())).cache()


def test_station_traffic(trips):
    got = {r.station: (r.num_departure_trips, r.num_arrival_trips) for r in usage.station_traffic(trips).collect()}
    assert got == {"A": (6, 5), "B": (3, 5), "C": (2, 1), "D": (0, 1), "E": (1, 0)}


def test_top_bikes_breaks_ties_by_lower_id(trips):
    got = [tuple(r) for r in usage.top_bikes(trips, 3).collect()]
    assert got == [(1, 2400, 4), (4, 2400, 4), (2, 1200, 2)]


def test_relocations(trips):
    got = [tuple(r) for r in sequences.fleet_relocations(trips).collect()]
    assert len(got) == 1
    bike, start_time, origin, stop_time, target = got[0]
    assert (bike, origin, target) == (2, "B", "C")
    assert start_time == "2031/05/01 08:10:00" and stop_time == "2031/05/01 09:00:00"
    assert [tuple(r)[1::2] for r in sequences.bike_relocations(trips, 2).collect()] == [("B", "C")]
    assert sequences.bike_relocations(trips, 1).count() == 0


@pytest.mark.parametrize("size,count", [(1, 1), (2, 3), (3, 2), (4, 0)])
def test_loops_by_size(trips, size, count):
    assert sequences.trip_loops(trips, size).count() == count


def test_loop_counts_table(trips):
    got = {r.k: r.loops for r in sequences.loop_counts_by_size(trips, 6).collect()}
    assert got == {1: 1, 2: 3, 3: 2, 4: 0, 5: 0, 6: 0}


def test_loop_columns(trips):
    loops = sequences.trip_loops(trips, 3)
    assert loops.columns[:5] == ["bike_id", "start_time_0", "stop_time_0", "start_station_name_0", "stop_station_name_0"]
    assert len(loops.columns) == 1 + 4 * 3
    assert {r.start_station_name_0 for r in loops.collect()} == {"A", "B"}


def test_trip_loops_rejects_empty_runs(trips):
    with pytest.raises(ValueError):
        sequences.trip_loops(trips, 0)


def test_successors(trips):
    got = {r.trip_id: list(r.next_trip_ids) for r in sequences.trip_successors(trips, 4).collect()}
    assert got[101] == [102, 103, 104]
    assert got[104] == []
    assert got[105] == [106]


def test_adjacency(trips):
    got = {r.start_station_name: (list(r.neighbours), r.num_neighbours) for r in graph.station_adjacency(graph.station_edges(trips)).collect()}
    assert got == {"A": (["A", "B"], 2), "B": (["A", "C"], 2), "C": (["A", "D"], 2), "E": (["A"], 1)}


def test_pagerank_one_round(trips):
    got = {r.id: r.pagerank for r in ranking.pagerank(graph.station_edges(trips), 0.15, 1).collect()}
    assert set(got) == {"A", "B", "C", "E"}
    for name, value in {"A": 2.275, "B": 0.575, "C": 0.575, "E": 0.15}.items():
        assert got[name] == pytest.approx(value, abs=1e-12)


def test_pagerank_needs_a_round(trips):
    with pytest.raises(ValueError):
        ranking.pagerank(graph.station_edges(trips), 0.15, 0)


def test_pagerank_ranks_never_below_reset(trips):
    ranks = ranking.pagerank(graph.station_edges(trips), 0.15, 10)
    assert ranks.filter(F.col("pagerank") < 0.15).count() == 0


def test_latest_version_wins(spark):
    t = dt.datetime(2031, 5, 2, 9, 0, 0)
    rows = [
        ride(1, 7, "A", "B", t, 600, received=dt.datetime(2031, 5, 2, 10)),
        ride(1, 7, "A", "C", t, 650, received=dt.datetime(2031, 5, 3, 10)),  # a later correction
        ride(1, 7, "A", "D", t, 700, received=dt.datetime(2031, 5, 1, 10)),  # an earlier delivery
        ride(2, 7, "B", "B", t, 100, received=dt.datetime(2031, 5, 2, 10)),
        ride(2, 7, "B", "B", t, 100, received=dt.datetime(2031, 5, 2, 10)),  # an exact copy
        ride(3, 8, "C", "A", t, None, received=dt.datetime(2031, 5, 2, 10)),
        ride(3, 8, "C", "E", t, 90, received=dt.datetime(2031, 5, 2, 10), stop_time="2031/05/02 09:00:00"),  # ties on arrival and stop: the larger duration wins
    ]
    got = {r.trip_id: (r.stop_station_name, r.trip_duration) for r in latest_trips(rides_frame(spark, rows)).collect()}
    assert got == {1: ("C", 650), 2: ("B", 100), 3: ("E", 90)}


def test_null_ends_are_skipped(spark):
    t = dt.datetime(2031, 5, 2, 9, 0, 0)
    rows = [ride(1, 7, "A", None, t), ride(2, None, None, "B", t), ride(3, 7, "A", "A", t)]
    trips = curated_rides(rides_frame(spark, rows))
    got = {r.station: (r.num_departure_trips, r.num_arrival_trips) for r in usage.station_traffic(trips).collect()}
    assert got == {"A": (2, 1), "B": (0, 1)}
    assert [r.bike_id for r in usage.top_bikes(trips).collect()] == [7]


def test_bike_order_reads_both_time_shapes(spark):
    t = dt.datetime(2031, 5, 2, 9, 0, 0)
    rows = [
        ride(10, 5, "A", "B", t),
        ride(11, 5, "C", "D", t + dt.timedelta(hours=2), start_time="2031-05-02T11:00:00"),
        ride(12, 5, "B", "C", t + dt.timedelta(hours=1)),
        ride(13, 5, "D", "A", t, start_time="not a time"),
    ]
    history = sequences.bike_history(curated_rides(rides_frame(spark, rows)), 5)
    assert [(r.seq, r.trip_id) for r in history.orderBy("seq").collect()] == [(1, 10), (2, 12), (3, 11)]


def test_occupancy_swing(spark):
    t = dt.datetime(2031, 5, 2, 9, 0, 0)
    rows = [
        ride(1, 1, "A", "B", t, 600),
        ride(2, 2, "A", "B", t + dt.timedelta(minutes=1), 600),
        ride(3, 3, "B", "A", t + dt.timedelta(minutes=10), 600),  # starts when trip 1 arrives at B
    ]
    got = {(r.station, str(r.day)): (r.max_balance, r.min_balance) for r in usage.station_occupancy_swing(curated_rides(rides_frame(spark, rows))).collect()}
    assert got[("A", "2031-05-02")] == (0, -2)
    assert got[("B", "2031-05-02")] == (1, 0)


def test_sample_is_repeatable_and_keyed_by_trip(trips):
    a = {r.trip_id for r in approx.sample_by_station(trips, 0.5, seed=3).collect()}
    b = {r.trip_id for r in approx.sample_by_station(trips.repartition(5), 0.5, seed=3).collect()}
    assert a == b
    assert approx.sample_by_station(trips, 1.0).count() == trips.count()
    assert approx.sample_by_station(trips, 0.0).count() == 0
