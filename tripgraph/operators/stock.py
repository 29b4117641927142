"""Bikes standing at stations at the end of each day, from trips alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripgraph.functions.times import readable_time


def nightly_station_stock(trips: DataFrame, docks: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """``(station_id, day, bikes, free_docks)`` for every catalog station and day.

    At the end of a day a bike stands where its last trip begun by then stopped,
    if that trip had stopped by then. Each bike is first reduced to its last trip
    per day, so the window over a bike holds at most one row per day. Trips
    without a bike or a readable start are left out.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    start = readable_time("start_time")
    # Trips before the period only matter as the place where it begins.
    day = F.greatest(F.to_date(start), first)
    trip = F.struct(start.alias("start"), "trip_id", "stop_station_id", F.to_date(readable_time("stop_time")).alias("stopped"))
    last_trips = (
        trips.filter(F.col("bike_id").isNotNull() & start.isNotNull() & (F.to_date(start) <= last))
        .groupBy("bike_id", day.alias("day"))
        .agg(F.max(trip).alias("trip"))
    )
    next_day = F.lead("day").over(Window.partitionBy("bike_id").orderBy("day"))
    stands = last_trips.select(
        F.col("trip.stop_station_id").alias("station_id"),
        F.greatest("day", F.col("trip.stopped")).alias("since"),
        F.coalesce(F.date_sub(next_day, 1), last).alias("until"),
        F.col("trip.stopped").alias("stopped"),
    ).filter("stopped IS NOT NULL AND since <= until")
    bikes = (
        stands.select("station_id", F.explode(F.sequence("since", "until")).alias("day"))
        .groupBy("station_id", "day")
        .agg(F.count(F.lit(1)).alias("bikes"))
    )
    nights = docks.select("station_id", "capacity", F.explode(F.sequence(first, last)).alias("day"))
    count = F.coalesce("bikes", F.lit(0))
    return nights.join(bikes, ["station_id", "day"], "left").select(
        "station_id", "day", count.cast("long").alias("bikes"), (F.col("capacity") - count).cast("long").alias("free_docks")
    )
