"""Jobs over trip deliveries and raw trip files: curation, parsing and quality."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgraph.operators import quality, reports, sequences, usage
from tripgraph.operators.curate import curated_rides
from tripgraph.operators.graph import station_edges
from tripgraph.operators.parsing import parse_trip_lines
from tripgraph.operators.ranking import pagerank
from tripgraph.session import checkpoint_dir, cut_lineage
from tripgraph.sources.daily_files import read_daily_files, write_daily_files
from tripgraph.sources.tables import read_table

DEFAULT_BIKE = 35143
TRIP_REPORTS = ["traffic", "top_bikes", "relocations", "trip_loops", "station_rank"]


def ingest_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated trips table: the latest delivered version of every trip."""
    return curated_rides(read_table(spark, data_dir, "rides"))


def export_trip_files(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Publish the curated trips as daily files in ``folder``, by default a new one, and return what these hold."""
    folder = folder or f"{checkpoint_dir(spark).rstrip('/')}/trip-files-{uuid.uuid4().hex}"
    write_daily_files(ingest_rides(spark, data_dir), folder)
    return read_daily_files(spark, folder)


def parse_ride_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips from raw trip file lines, valid lines only, one per trip id."""
    trips, _ = parse_trip_lines(read_table(spark, data_dir, "ride_files"))
    return trips


def ride_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip file lines rejected by the parser, with the first rule each breaks."""
    _, rejected = parse_trip_lines(read_table(spark, data_dir, "ride_files"))
    return rejected


def trip_file_reports(
    spark: SparkSession, data_dir: str, bike_id: int = DEFAULT_BIKE, rejected_dir: str | None = None
) -> DataFrame:
    """``(report, line_no, line)``: the five trip reports over the valid lines of raw trip files.

    The other lines are written to ``rejected_dir``, by default a new folder, with the first rule each breaks.
    """
    valid, rejected = parse_trip_lines(read_table(spark, data_dir, "ride_files"))
    rejected_dir = rejected_dir or f"{checkpoint_dir(spark).rstrip('/')}/rejected-lines-{uuid.uuid4().hex}"
    rejected.write.mode("overwrite").parquet(rejected_dir)
    trips = cut_lineage(valid)
    ranks = pagerank(station_edges(trips)).withColumnRenamed("id", "station_name")
    made = [
        reports.traffic_report(usage.station_traffic(trips)),
        reports.top_bikes_report(usage.top_bikes(trips)),
        reports.relocation_report(sequences.relocations(trips, bike_id)),
        reports.trip_loops_report(sequences.trip_loops(trips)),
        reports.pagerank_report(ranks),
    ]
    named = [lines.select(F.lit(name).alias("report"), "line_no", "line") for name, lines in zip(TRIP_REPORTS, made, strict=True)]
    return reduce(DataFrame.unionByName, named)


def ride_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of delivered trip records breaking each data quality rule."""
    return quality.ride_validation(read_table(spark, data_dir, "rides"), read_table(spark, data_dir, "docks"))


def time_format_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered records with a missing or malformed start or stop time."""
    return quality.time_format_errors(read_table(spark, data_dir, "rides"))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips delivered more than once."""
    return quality.duplicate_deliveries(read_table(spark, data_dir, "rides"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file: records that arrived more than a day after the trip ended."""
    return quality.late_arrivals(read_table(spark, data_dir, "rides"))
