"""Approximate summaries and sampling with fixed-size state per group.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna summary
behind ``percentile_approx`` keep bounded state per group and merge partial
states across tasks, so a hot station costs no more memory than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_bikes_per_station(trips: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct non-NULL bikes that departed from each station name."""
    return (
        trips.filter(F.col("start_station_name").isNotNull())
        .groupBy(F.col("start_station_name").alias("station"))
        .agg(F.approx_count_distinct("bike_id", rsd).alias("bikes"))
    )


def approx_duration_quantiles(trips: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of recorded duration per start station.

    Rank error is at most 1/``accuracy`` of the station's durations.
    """
    q = F.percentile_approx("trip_duration", [0.5, 0.9], accuracy)
    return (
        trips.filter(F.col("start_station_name").isNotNull())
        .groupBy(F.col("start_station_name").alias("station"))
        .agg(q.alias("q"))
        .select("station", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))
    )


def approx_distinct_routes(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct directed (start name, stop name) routes."""
    both = F.col("start_station_name").isNotNull() & F.col("stop_station_name").isNotNull()
    route = F.xxhash64("start_station_name", "stop_station_name")
    return trips.filter(both).agg(F.approx_count_distinct(route, rsd).alias("routes"))


def heavy_routes(trips: DataFrame, share: float = 0.005) -> DataFrame:
    """Routes carrying at least ``share`` of all trips with both names, with their trip counts.

    Counts are exact (a partial aggregate per route); the total is one scalar.
    """
    both = trips.filter(F.col("start_station_name").isNotNull() & F.col("stop_station_name").isNotNull())
    per_route = both.groupBy("start_station_name", "stop_station_name").agg(F.count(F.lit(1)).alias("trips"))
    total = per_route.agg(F.sum("trips").alias("n")).first()["n"] or 0
    return per_route.filter(F.col("trips") >= F.lit(share * total))


def sample_by_station(trips: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each trip with a start station independently with probability ``fraction``.

    The draw is a hash of (seed, trip_id, station) mapped to [0, 1), so the
    same seed gives the same sample whatever the partitioning.
    """
    bits = F.xxhash64(F.lit(seed), "trip_id", "start_station_name").bitwiseAND(F.lit((1 << 53) - 1))
    u = bits / F.lit(float(1 << 53))
    return trips.filter(F.col("start_station_name").isNotNull() & (u < F.lit(fraction))).select(
        "trip_id", F.col("start_station_name").alias("station")
    )
