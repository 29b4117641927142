"""Physical plans: column pruning, filter pushdown, no single-task windows, no row-at-a-time Python."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tripgraph.operators.curate import latest_trips_where
from tripgraph.plans import deliveries, links, trips
from tripgraph.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_station_traffic_is_two_aggregates_without_joins(spark, small_dir):
    plan = _plan(trips.station_traffic(spark, small_dir))
    assert "Join" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "bike_id" not in scan and "user_type" not in scan


def test_top_bikes_is_a_top_k(spark, small_dir):
    plan = trips.top_bikes(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan or "Limit" in plan
    assert "Join" not in plan


def test_one_bike_filter_reaches_the_scan(spark, small_dir):
    rides = read_table(spark, small_dir, "rides")
    plan = _plan(latest_trips_where(rides, F.col("bike_id") == 35143, ["bike_id", "start_time"]))
    assert "EqualTo(bike_id,35143)" in plan


def test_adjacency_has_no_join(spark, small_dir):
    plan = _plan(trips.station_adjacency(spark, small_dir))
    assert "Join" not in plan


def test_sequence_jobs_never_window_by_bike(spark, small_dir):
    plan = _plan(trips.fleet_relocations(spark, small_dir))
    assert "bike_id" not in "".join(line for line in plan.splitlines() if "Window [" in line)


def test_curation_combines_copies_before_the_shuffle(spark, small_dir):
    plan = _plan(trips.curated(spark, small_dir, ["bike_id"]))
    assert "partial_max" in plan
    assert os.path.isdir(small_dir)


def test_validation_scans_once_per_grouping(spark, small_dir):
    links_plan = _plan(links.link_validation(spark, small_dir))
    assert links_plan.count("FileScan parquet") == 1
    rides_plan = _plan(deliveries.ride_validation(spark, small_dir))
    # Rides twice (row rules, copies) and the catalog for each end of a trip.
    assert rides_plan.count("FileScan parquet") == 4
