"""Ordered text reports: numbered ``(line_no, line)`` rows, one per output line.

Large reports are numbered with :func:`tripgraph.operators.ordering.number_rows`
(no single-task window); top-k reports rank their k rows directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripgraph.functions.literals import integer_literal, row_line, string_literal
from tripgraph.functions.times import readable_time
from tripgraph.operators.ordering import number_rows


def traffic_report(traffic: DataFrame) -> DataFrame:
    """``Row(station=..., num_departure_trips=..., num_arrival_trips=...)`` by station."""
    lines = traffic.select(
        "station",
        row_line(
            station=string_literal("station"),
            num_departure_trips=integer_literal("num_departure_trips"),
            num_arrival_trips=integer_literal("num_arrival_trips"),
        ).alias("line"),
    )
    return number_rows(lines, ["station"], name="line_no", start=1).select("line_no", "line")


def top_bikes_report(top: DataFrame) -> DataFrame:
    """``Row(bike_id=..., totalTime=..., numTrips=...)``, largest total first."""
    order = Window.orderBy(F.col("totalTime").desc_nulls_last(), F.col("bike_id"))
    return top.select(
        F.row_number().over(order).cast("long").alias("line_no"),
        row_line(
            bike_id=integer_literal("bike_id"),
            totalTime=integer_literal("totalTime"),
            numTrips=integer_literal("numTrips"),
        ).alias("line"),
    )


def relocation_report(moves: DataFrame) -> DataFrame:
    """One bike's moves as ``Row(start_time=..., ...)`` lines in time order.

    ``moves`` are :func:`tripgraph.operators.sequences.relocations` rows for one
    bike; they are ordered by the readable move start (others last), then the
    move stop as text, then the line.
    """
    lines = moves.select(
        readable_time("start_time").alias("_at"),
        F.col("stop_time").alias("_to"),
        row_line(
            start_time=string_literal("start_time"),
            start_station_name=string_literal("start_station_name"),
            stop_time=string_literal("stop_time"),
            stop_station_name=string_literal("stop_station_name"),
        ).alias("line"),
    )
    order = [F.col("_at").asc_nulls_last(), F.col("_to").asc_nulls_last(), F.col("line")]
    return number_rows(lines, order, name="line_no", start=1).select("line_no", "line")


def trip_loops_report(loops: DataFrame) -> DataFrame:
    """Loops as ``Row(bike_id=..., start_time_0=..., ...)`` lines by bike, first start and line.

    ``loops`` are :func:`tripgraph.operators.sequences.trip_loops` rows of any size.
    """
    legs = {name: string_literal(name) for name in loops.columns if name != "bike_id"}
    lines = loops.select(
        "bike_id",
        readable_time("start_time_0").alias("_at"),
        row_line(bike_id=integer_literal("bike_id"), **legs).alias("line"),
    )
    return number_rows(lines, ["bike_id", "_at", "line"], name="line_no", start=1).select("line_no", "line")


def shortest_paths_report(paths: DataFrame) -> DataFrame:
    """``Row(id=..., cost=..., path='...')`` for every node, by id; unreached nodes show ``None``."""
    path = F.coalesce(F.concat(F.lit("'"), "path", F.lit("'")), F.lit("None"))
    lines = paths.select("id", row_line(id=integer_literal("id"), cost=integer_literal("cost"), path=path).alias("line"))
    return number_rows(lines, ["id"], name="line_no", start=1).select("line_no", "line")


def result_check_report(verdicts: DataFrame) -> DataFrame:
    """A block of six lines per compared file, by file name, and three lines for the whole check.

    ``verdicts`` are :func:`tripgraph.operators.reconcile.result_verdicts` rows.
    """
    rule = F.lit("-" * 58)
    files = number_rows(verdicts.select("file_name", "passed"), ["file_name"], name="_file")
    outcome = F.when(F.col("passed"), "Test passed!").otherwise("Test did not pass.")
    block = F.array(rule, F.lit("Checking :"), "file_name", "file_name", F.lit(""), outcome)
    overall = F.when(F.col("failed") == 0, "Congratulations, the code passed all the tests!").otherwise(
        "Sorry, the output of some files is incorrect!"
    )
    total = files.agg(F.count(F.lit(1)).alias("_file"), F.count_if(~F.col("passed")).alias("failed"))
    lines = files.select("_file", F.posexplode(block).alias("_at", "line")).unionByName(
        total.select("_file", F.posexplode(F.array(rule, overall, rule)).alias("_at", "line"))
    )
    return lines.select((F.col("_file") * 6 + F.col("_at") + 1).alias("line_no"), "line")


def pagerank_report(ranks: DataFrame, digits: int = 2) -> DataFrame:
    """``station_name=<name>; pagerank=<rank>`` by rounded rank descending, then name.

    Ranks round half-to-even to ``digits`` places and print in the shortest
    form that reads back to the same double.
    """
    rounded = F.bround("pagerank", digits)
    lines = ranks.select(
        rounded.alias("_r"),
        "station_name",
        F.concat(F.lit("station_name="), F.col("station_name"), F.lit("; pagerank="), rounded.cast("string")).alias(
            "line"
        ),
    )
    order = [F.col("_r").desc(), F.col("station_name")]
    return number_rows(lines, order, name="line_no", start=1).select("line_no", "line")
