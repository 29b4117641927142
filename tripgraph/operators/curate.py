"""Curated trips: the latest delivered version of every trip.

Trip records arrive as daily deliveries. A trip may be delivered again (same
record, later ``received_at``), corrected (same ``trip_id``, other duration or
stop time) or copied exactly. The curated view keeps, per ``trip_id``, the
record with the latest ``received_at``, then the greatest ``stop_time``, then
the greatest ``trip_duration``, NULLs lowest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgraph.functions.times import readable_time

# Columns of a delivered trip record, in table order.
RIDE_COLUMNS = [
    "trip_id",
    "start_time",
    "stop_time",
    "trip_duration",
    "start_station_id",
    "start_station_name",
    "start_station_latitude",
    "start_station_longitude",
    "stop_station_id",
    "stop_station_name",
    "stop_station_latitude",
    "stop_station_longitude",
    "bike_id",
    "user_type",
    "birth_year",
    "gender",
    "source_file",
    "received_at",
]

VERSION_ORDER = ("received_at", "stop_time", "trip_duration")


def latest_trips(rides: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``trip_id``: its latest version, with ``columns`` (default: all).

    ``max`` over a struct compares fields in order with NULL lowest, so the
    version keys come first and the remaining columns only settle exact ties,
    which makes the pick deterministic. The aggregate is partial: copies of a
    trip collapse inside each map task before the shuffle, so a trip delivered
    very many times does not load one reducer. Ask only for the columns a job
    needs; the struct is built after column pruning.
    """
    wanted = [c for c in (columns or RIDE_COLUMNS) if c != "trip_id"]
    rest = [c for c in wanted if c not in VERSION_ORDER]
    version = F.struct(*[F.col(c) for c in (*VERSION_ORDER, *rest)])
    best = rides.groupBy("trip_id").agg(F.max(version).alias("_v"))
    return best.select("trip_id", *[F.col(f"_v.{c}").alias(c) for c in wanted])


def curated_rides(rides: DataFrame) -> DataFrame:
    """All delivered columns of the latest version of every trip."""
    return latest_trips(rides, RIDE_COLUMNS).select(*RIDE_COLUMNS)


def write_curated(curated: DataFrame, path: str, replace: bool = False) -> None:
    """Write the curated table partitioned by start date.

    Dynamic partition overwrite replaces only the start dates present in
    ``curated``, so an incremental run rewrites just the days it touched. With
    ``replace`` the table is written anew, and dates without trips go. Rows are
    first brought together by date, in parts of even size, so that neither many
    small files nor one huge day arise.
    """
    (
        curated.withColumn("start_date", F.to_date(readable_time("start_time")))
        .hint("rebalance", F.col("start_date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace else "dynamic")
        .partitionBy("start_date")
        .parquet(path)
    )


def latest_trips_where(rides: DataFrame, condition, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest versions satisfying ``condition`` (a Column), curating only candidate trips.

    A filter on a non-key column cannot move below the latest-version
    aggregate, because an older version may pass it while the latest does
    not. Instead, trips with any version passing the filter (found by a scan
    with the filter pushed into Parquet) are the only ones curated, and the
    filter is applied again to their latest versions. Only those trips enter
    the shuffle.
    """
    wanted = list(columns or RIDE_COLUMNS)
    candidates = rides.filter(condition).select("trip_id").distinct()
    versions = rides.join(candidates, "trip_id", "left_semi")
    return latest_trips(versions, wanted).filter(condition)
