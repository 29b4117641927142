"""Per-bike sequence operators against a plain Python walk over random fleets."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.builders import ride, rides_frame
from tripgraph.operators import sequences
from tripgraph.operators.curate import curated_rides

STATIONS = ["A", "B", "C", "D", None]


def random_fleet(seed: int):
    """Made-up deliveries: one bike holds most trips; some names are NULL, some times unreadable, some trips re-sent."""
    rng = random.Random(seed)
    rows, trip_id = [], 0
    for bike in [1] * 40 + [2, 3, 3, 4, None]:
        trip_id += 1
        start = dt.datetime(2031, 5, 1) + dt.timedelta(minutes=rng.randrange(0, 5000))
        a, b = rng.choice(STATIONS), rng.choice(STATIONS)
        extra = {}
        if rng.random() < 0.1:
            extra["start_time"] = rng.choice(["garbage", None, start.strftime("%Y-%m-%dT%H:%M:%S")])
        rows.append(ride(trip_id, bike, a, b, start, rng.randrange(60, 900), **extra))
        if rng.random() < 0.1:
            rows.append(ride(trip_id, bike, a, rng.choice(STATIONS), start, 901, received=start + dt.timedelta(days=3)))
    return rows


def python_sequences(rows):
    latest = {}
    for r in rows:
        key = (r["received_at"], r["stop_time"], r["trip_duration"])
        if r["trip_id"] not in latest or key > latest[r["trip_id"]][0]:
            latest[r["trip_id"]] = (key, r)
    by_bike = {}
    for _, r in latest.values():
        text = r["start_time"]
        start = None
        for fmt in ("%Y/%m/%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S"):
            try:
                start = dt.datetime.strptime(text, fmt) if text else None
                break
            except ValueError:
                continue
        if r["bike_id"] is not None and start is not None:
            by_bike.setdefault(r["bike_id"], []).append((start, r["trip_id"], r))
    moves, successors, loops3 = set(), {}, 0
    for bike, trips in by_bike.items():
        trips.sort(key=lambda x: (x[0], x[1]))
        seq = [t[2] for t in trips]
        for i, r in enumerate(seq):
            successors[r["trip_id"]] = [s["trip_id"] for s in seq[i + 1 : i + 5]]
            if i + 1 < len(seq):
                a, b = r, seq[i + 1]
                if a["stop_station_name"] and b["start_station_name"] and a["stop_station_name"] != b["start_station_name"]:
                    moves.add((bike, a["stop_time"], a["stop_station_name"], b["start_time"], b["start_station_name"]))
            run = seq[i : i + 3]
            if len(run) == 3 and all(x["start_station_name"] and x["stop_station_name"] for x in run):
                chained = all(run[j]["start_station_name"] == run[j - 1]["stop_station_name"] for j in (1, 2))
                closed = run[2]["stop_station_name"] == run[0]["start_station_name"]
                simple = len({x["start_station_name"] for x in run}) == 3
                loops3 += chained and closed and simple
    return moves, successors, loops3


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sequences_match_a_python_walk(spark, seed):
    rows = random_fleet(seed)
    moves, successors, loops3 = python_sequences(rows)
    for partitions in (1, 5):
        trips = curated_rides(rides_frame(spark, rows).repartition(partitions))
        got_moves = {tuple(r) for r in sequences.fleet_relocations(trips).collect()}
        assert got_moves == moves
        got_next = {r.trip_id: list(r.next_trip_ids) for r in sequences.trip_successors(trips).collect()}
        assert got_next == successors
        assert sequences.trip_loops(trips, 3).count() == loops3
        gaps = sum(r.n_gaps for r in sequences.bike_idle_times(trips).collect())
        assert gaps == sum(1 for nxt in successors.values() if nxt)
