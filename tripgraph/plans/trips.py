"""Jobs over curated trips: usage, sequences, station graphs and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgraph.operators import approx, graph, models, names, ranking, reports, sequences, stock, usage
from tripgraph.operators.components import connected_components
from tripgraph.operators.curate import latest_trips, latest_trips_where
from tripgraph.operators.paths import shortest_paths
from tripgraph.session import cut_lineage
from tripgraph.sources.tables import read_table

DEFAULT_BIKE = 35143
MAIN_TERMINAL = "Grand Union Terminal"

NAMES = ["start_station_name", "stop_station_name"]
TIMES = ["start_time", "stop_time"]
SEQUENCE = ["bike_id", "start_time", "stop_time", "start_station_name", "stop_station_name"]


def curated(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """The latest version of every trip in ``rides``, with ``columns`` only."""
    return latest_trips(read_table(spark, data_dir, "rides"), columns)


def curated_bike(spark: SparkSession, data_dir: str, bike_id: int, columns: list[str]) -> DataFrame:
    """The latest version of every trip of one bike, curating only that bike's trips."""
    rides = read_table(spark, data_dir, "rides")
    return latest_trips_where(rides, F.col("bike_id") == F.lit(bike_id), columns)


def station_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips departing from and arriving at each station name."""
    return usage.station_traffic(curated(spark, data_dir, NAMES))


def traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station traffic as numbered ``Row(...)`` lines sorted by station."""
    return reports.traffic_report(station_traffic(spark, data_dir))


def top_bikes(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` bikes with the largest total recorded ride time."""
    return usage.top_bikes(curated(spark, data_dir, ["bike_id", "trip_duration"]), n)


def top_bikes_report(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The top bikes as numbered ``Row(...)`` lines."""
    return reports.top_bikes_report(top_bikes(spark, data_dir, n))


def bike_history(spark: SparkSession, data_dir: str, bike_id: int = DEFAULT_BIKE) -> DataFrame:
    """All trips of one bike in riding order."""
    cols = ["bike_id", "start_time", "stop_time", "trip_duration", *NAMES]
    return sequences.bike_history(curated_bike(spark, data_dir, bike_id, cols), bike_id)


def bike_relocations(spark: SparkSession, data_dir: str, bike_id: int = DEFAULT_BIKE) -> DataFrame:
    """One bike's moves between stations without a recorded trip, in riding order."""
    return sequences.bike_relocations(curated_bike(spark, data_dir, bike_id, SEQUENCE), bike_id)


def relocation_report(spark: SparkSession, data_dir: str, bike_id: int = DEFAULT_BIKE) -> DataFrame:
    """One bike's moves as numbered ``Row(...)`` lines in time order."""
    return reports.relocation_report(sequences.relocations(curated_bike(spark, data_dir, bike_id, SEQUENCE), bike_id))


def fleet_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every move of every bike between stations without a recorded trip."""
    return sequences.fleet_relocations(curated(spark, data_dir, SEQUENCE))


def relocation_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves counted per (from station, to station)."""
    return sequences.relocation_flows(fleet_relocations(spark, data_dir))


def station_relocation_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station name: bikes moved away and brought in without a trip."""
    return sequences.station_relocation_balance(fleet_relocations(spark, data_dir))


def trip_loops(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Runs of ``size`` consecutive trips of one bike forming a simple closed loop."""
    return sequences.trip_loops(curated(spark, data_dir, SEQUENCE), size)


def trip_loops_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed five-trip loops as numbered ``Row(...)`` lines."""
    return reports.trip_loops_report(trip_loops(spark, data_dir))


def loop_counts_by_size(spark: SparkSession, data_dir: str, max_size: int = 6) -> DataFrame:
    """Number of simple closed loops per loop size 1..``max_size``."""
    return sequences.loop_counts_by_size(curated(spark, data_dir, SEQUENCE), max_size)


def trip_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every ordered trip, the ids of the next four trips of its bike."""
    return sequences.trip_successors(curated(spark, data_dir, ["bike_id", "start_time"]))


def bike_idle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bike: number, total and longest idle gap between consecutive trips."""
    return sequences.bike_idle_times(curated(spark, data_dir, ["bike_id", *TIMES]))


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive trips of a bike where the next starts before the previous stopped."""
    return sequences.overlapping_trips(curated(spark, data_dir, ["bike_id", *TIMES]))


def station_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed station-name pairs ridden at least once."""
    return graph.station_edges(curated(spark, data_dir, NAMES))


def station_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct destinations of each station and their number."""
    return graph.station_adjacency(station_edges(spark, data_dir))


def station_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station name: distinct stations ridden to and from."""
    return graph.station_degrees(station_edges(spark, data_dir))


def station_pagerank(spark: SparkSession, data_dir: str, reset_probability: float = 0.15, iterations: int = 10) -> DataFrame:
    """Fixed-round unnormalised PageRank over distinct station routes."""
    ranks = ranking.pagerank(station_edges(spark, data_dir), reset_probability, iterations)
    return ranks.select(F.col("id").alias("station_name"), "pagerank")


def pagerank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station ranks as numbered ``station_name=<name>; pagerank=<rank>`` lines."""
    return reports.pagerank_report(station_pagerank(spark, data_dir))


def station_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of station names linked by any ride, labelled by their smallest name."""
    edges = station_edges(spark, data_dir)
    names = edges.select(F.explode(F.array("source", "target")).alias("id")).distinct()
    comps = connected_components(edges, names, a="source", b="target")
    return comps.select(F.col("id").alias("station"), "component")


def station_travel_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-id graph weighted by the fastest ride, both directions."""
    cols = ["start_station_id", "stop_station_id", "trip_duration"]
    return graph.station_travel_graph(curated(spark, data_dir, cols))


def station_shortest_times(spark: SparkSession, data_dir: str, terminal: str = MAIN_TERMINAL) -> DataFrame:
    """Fastest chain of rides from the main terminal to every station of the travel graph."""
    docks = read_table(spark, data_dir, "docks")
    found = docks.filter(F.col("station_name") == F.lit(terminal)).select("station_id").first()
    if found is None:
        raise ValueError(f"no catalog station named {terminal!r}")
    travel = cut_lineage(station_travel_graph(spark, data_dir))
    adjacency = travel.select(F.col("source").alias("src"), F.col("target").alias("dst"), "weight")
    nodes = travel.select(F.col("source").alias("id")).distinct()
    paths = shortest_paths(adjacency, nodes, found["station_id"])
    return paths.select(F.col("id").alias("station_id"), "cost", "path")


def nightly_station_stock(
    spark: SparkSession, data_dir: str, first_day: str = "2031-05-01", last_day: str = "2031-07-31"
) -> DataFrame:
    """Bikes standing at every catalog station at the end of each day, and the docks left free."""
    trips = curated(spark, data_dir, ["bike_id", *TIMES, "stop_station_id"])
    return stock.nightly_station_stock(trips, read_table(spark, data_dir, "docks"), first_day, last_day)


def station_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station name spelling found in trips, resolved to one catalog station."""
    cols = ["start_station_id", "start_station_name", "stop_station_id", "stop_station_name"]
    return names.station_name_map(curated(spark, data_dir, cols), read_table(spark, data_dir, "docks"))


def station_traffic_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and arrivals per station id, labelled with the catalog name."""
    trips = curated(spark, data_dir, ["start_station_id", "stop_station_id"])
    return usage.station_traffic_by_id(trips, read_table(spark, data_dir, "docks"))


def station_catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip station ids and names missing from or disagreeing with the catalog."""
    cols = ["start_station_id", "start_station_name", "stop_station_id", "stop_station_name"]
    return usage.station_catalog_check(curated(spark, data_dir, cols), read_table(spark, data_dir, "docks"))


def route_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count and ride time for every directed station route."""
    return usage.route_flows(curated(spark, data_dir, [*NAMES, "trip_duration"]))


def top_routes(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most ridden directed routes."""
    return usage.top_routes(curated(spark, data_dir, NAMES), n)


def hourly_station_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per station name and clock hour."""
    return usage.hourly_station_departures(curated(spark, data_dir, ["start_station_name", "start_time"]))


def daily_station_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily departures, arrivals and net gain per station name."""
    return usage.daily_station_balance(curated(spark, data_dir, [*NAMES, *TIMES]))


def station_occupancy_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day: highest and lowest running bike balance."""
    return usage.station_occupancy_swing(curated(spark, data_dir, [*NAMES, *TIMES]))


def bike_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and ride seconds per bike per day."""
    return usage.bike_daily_usage(curated(spark, data_dir, ["bike_id", "start_time", "trip_duration"]))


def bike_fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bike: trips, ride time, first and last use, stations visited."""
    cols = ["bike_id", "trip_duration", *TIMES, *NAMES]
    return usage.bike_fleet_summary(curated(spark, data_dir, cols))


def round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start station: trips returning to it and their share."""
    return usage.round_trips(curated(spark, data_dir, NAMES))


def user_type_mix_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start station: trips by subscribers, customers and others."""
    return usage.user_type_mix_by_station(curated(spark, data_dir, ["start_station_name", "user_type"]))


def rider_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per rider type and ten-year age band."""
    return usage.rider_age_profile(curated(spark, data_dir, ["user_type", "birth_year"]))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per whole minute of recorded duration."""
    return usage.duration_histogram(curated(spark, data_dir, ["trip_duration"]))


def busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips by hour of day, weekdays and weekends apart."""
    return usage.busiest_hours(curated(spark, data_dir, ["start_time"]))


def hub_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of departures from the busiest start station."""
    return usage.hub_share_by_day(curated(spark, data_dir, ["start_station_id", "start_time"]))


def trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line distance and average speed of trips with usable coordinates."""
    cols = [
        "trip_duration",
        "start_station_latitude",
        "start_station_longitude",
        "stop_station_latitude",
        "stop_station_longitude",
    ]
    return usage.trip_distance(curated(spark, data_dir, cols))


def duration_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose recorded duration disagrees with their times by over a minute."""
    return usage.duration_mismatch(curated(spark, data_dir, ["trip_duration", *TIMES]))


def approx_distinct_bikes_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct bikes departing from each station."""
    return approx.approx_distinct_bikes_per_station(curated(spark, data_dir, ["start_station_name", "bike_id"]))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile duration per start station."""
    return approx.approx_duration_quantiles(curated(spark, data_dir, ["start_station_name", "trip_duration"]))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct directed routes."""
    return approx.approx_distinct_routes(curated(spark, data_dir, NAMES))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes carrying at least half a percent of all trips."""
    return approx.heavy_routes(curated(spark, data_dir, NAMES))


def sample_trips_by_station(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A one-percent Bernoulli sample of trips within every start station."""
    return approx.sample_by_station(curated(spark, data_dir, ["start_station_name"]), fraction, seed)


MODEL_COLUMNS = [
    "start_time",
    "trip_duration",
    "start_station_id",
    "stop_station_id",
    "start_station_latitude",
    "start_station_longitude",
    "stop_station_latitude",
    "stop_station_longitude",
    "user_type",
    "birth_year",
    "gender",
]


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted duration of held-out trips from what is known when they start."""
    return models.predict_durations(cut_lineage(curated(spark, data_dir, MODEL_COLUMNS)))


def user_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted probability that a held-out trip was ridden by a casual customer."""
    return models.predict_customers(cut_lineage(curated(spark, data_dir, MODEL_COLUMNS)))


def station_demand_forecast(spark: SparkSession, data_dir: str, train_until: str = "2031-07-25 00:00:00") -> DataFrame:
    """Hourly departures per station for the week after ``train_until``."""
    trips = curated(spark, data_dir, ["start_station_id", "start_time"])
    return models.forecast_hourly_departures(trips, train_until)


def station_zones(spark: SparkSession, data_dir: str, zones: int = 20) -> DataFrame:
    """Rebalancing zones of catalog stations from position and shared traffic."""
    trips = cut_lineage(curated(spark, data_dir, ["start_station_id", "stop_station_id"]))
    return models.station_zones(trips, read_table(spark, data_dir, "docks"), zones)
