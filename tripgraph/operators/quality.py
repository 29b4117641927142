"""Data quality checks over trip records as delivered (before curation)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgraph.functions.times import seconds_between, strict_time

COORDINATES = [
    "start_station_latitude",
    "start_station_longitude",
    "stop_station_latitude",
    "stop_station_longitude",
]


def rows_per_rule(counts: DataFrame) -> DataFrame:
    """Turn the single row of ``counts``, one column per rule, into ``(rule, rows)`` rows."""
    return counts.unpivot([], counts.columns, "rule", "rows")


def ride_validation(rides: DataFrame, docks: DataFrame) -> DataFrame:
    """``(rule, rows)`` for all twelve rules, every rule always present.

    Row rules are one scalar aggregate over one scan, with both station ids
    looked up in the catalog. ``repeated_row`` and ``resent_trip`` share a second
    scan, grouped by whole rows and then by trip id.
    """
    known = docks.select(F.col("station_id").alias("_id")).distinct().withColumn("_known", F.lit(True))
    flagged = (
        rides.join(known.withColumnRenamed("_id", "start_station_id").withColumnRenamed("_known", "_s"), "start_station_id", "left")
        .join(known.withColumnRenamed("_id", "stop_station_id").withColumnRenamed("_known", "_t"), "stop_station_id", "left")
    )
    any_null = F.lit(False)
    any_zero = F.lit(False)
    for c in COORDINATES:
        any_null = any_null | F.col(c).isNull()
        any_zero = any_zero | (F.col(c) == 0)
    unknown = (F.col("start_station_id").isNotNull() & F.col("_s").isNull()) | (
        F.col("stop_station_id").isNotNull() & F.col("_t").isNull()
    )
    row_rules = flagged.agg(
        F.count_if(F.col("start_time").isNull()).alias("null_start_time"),
        F.count_if(F.col("start_time").isNotNull() & strict_time("start_time").isNull()).alias("bad_start_time"),
        F.count_if(F.col("stop_time").isNotNull() & strict_time("stop_time").isNull()).alias("bad_stop_time"),
        F.count_if(F.col("bike_id").isNull()).alias("null_bike"),
        F.count_if(F.col("trip_duration").isNull()).alias("null_duration"),
        F.count_if(F.col("trip_duration") < 0).alias("negative_duration"),
        F.count_if(F.col("stop_station_name").isNull()).alias("null_stop_station"),
        F.count_if(any_null).alias("null_coordinates"),
        F.count_if(any_zero).alias("zero_coordinates"),
        F.count_if(unknown).alias("unknown_station"),
    )
    copies = rides.groupBy(*rides.columns).agg(F.count(F.lit(1)).alias("n"))
    deliveries = (
        copies.groupBy("trip_id")
        .agg(F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("repeats"))
        .agg(
            F.coalesce(F.sum("repeats"), F.lit(0)).alias("repeated_row"),
            F.count_if(F.col("n") > 1).alias("resent_trip"),
        )
    )
    return rows_per_rule(row_rules).unionByName(rows_per_rule(deliveries))


def time_format_errors(rides: DataFrame) -> DataFrame:
    """Delivered rows whose start or stop time is missing or not ``yyyy/MM/dd HH:mm:ss``."""
    bad_start = strict_time("start_time").isNull()
    bad_stop = strict_time("stop_time").isNull()
    problem = (
        F.when(bad_start & bad_stop, F.lit("both")).when(bad_start, F.lit("start")).when(bad_stop, F.lit("stop"))
    )
    return rides.select("trip_id", "received_at", "start_time", "stop_time", problem.alias("problem")).filter(
        F.col("problem").isNotNull()
    )


def duplicate_deliveries(rides: DataFrame) -> DataFrame:
    """Trips delivered more than once: rows, distinct versions and first/last arrival.

    A version is a record ignoring ``source_file`` and ``received_at``.
    """
    content = [c for c in rides.columns if c not in ("source_file", "received_at")]
    per_trip = rides.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*content)).alias("versions"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return per_trip.filter(F.col("rows") > 1)


def late_arrivals(rides: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    """Per delivery file: rows, rows received more than a day after the trip stopped, largest lag."""
    lag = seconds_between(strict_time("stop_time"), F.col("received_at"))
    return (
        rides.select("source_file", lag.alias("lag"))
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag") > late_after_seconds).alias("late_rows"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )
