"""Per-bike trip sequences: relocations, loops, successors, gaps and overlaps.

A bike's trips are ordered by readable start time, then ``trip_id``. Instead of
a window partitioned by bike (one task per bike, however many trips it has),
every trip gets its global position in the (bike, start, trip) order. The next
trip of a bike is then the row at the next position with the same bike, an
equi-join on a unique key, and runs of trips are read within blocks of that order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripgraph.functions.times import readable_time, seconds_between
from tripgraph.operators.ordering import number_rows

SEQ = "_seq"
BLOCK_ROWS = 10_000
MOVE_COLUMNS = ["start_time", "start_station_name", "stop_time", "stop_station_name"]
LEG_FIELDS = ["start_time", "stop_time", "start_station_name", "stop_station_name"]


def ordered_trips(trips: DataFrame) -> DataFrame:
    """Trips with a bike and a readable start, numbered in riding order as ``_seq``.

    Adds ``_start`` (the readable start time). Trips with a NULL bike or an
    unreadable start are left out.
    """
    usable = trips.withColumn("_start", readable_time("start_time")).filter(
        F.col("bike_id").isNotNull() & F.col("_start").isNotNull()
    )
    return number_rows(usable, ["bike_id", "_start", "trip_id"], name=SEQ)


def consecutive_pairs(ordered: DataFrame, columns: Sequence[str], how: str = "inner") -> DataFrame:
    """Each ordered trip ``a`` with the next trip ``b`` of the same bike.

    Columns come out as ``a_<col>`` and ``b_<col>``. With ``how="left"`` a
    bike's last trip is kept with NULLs on the ``b`` side.
    """
    a = ordered.select("bike_id", SEQ, *[F.col(c).alias(f"a_{c}") for c in columns])
    b = ordered.select(
        "bike_id", (F.col(SEQ) - 1).alias(SEQ), *[F.col(c).alias(f"b_{c}") for c in columns]
    )
    return a.join(b, ["bike_id", SEQ], how)


def bike_history(trips: DataFrame, bike_id: int) -> DataFrame:
    """All trips of one bike in riding order, ``seq`` counting from 1."""
    one = trips.filter(F.col("bike_id") == F.lit(bike_id))
    ordered = ordered_trips(one)
    return ordered.select(
        (F.col(SEQ) + 1).cast("int").alias("seq"),
        "trip_id",
        "start_time",
        "stop_time",
        "trip_duration",
        "start_station_name",
        "stop_station_name",
    )


def relocations(trips: DataFrame, bike_id: int | None = None) -> DataFrame:
    """Moves of bikes between stations without a recorded trip.

    A move is a pair of consecutive trips ``(a, b)`` of a bike where ``a`` stops
    at a station name other than the one ``b`` starts from (both non-NULL). The
    columns describe the move: it starts where and when ``a`` stopped and ends
    where and when ``b`` started; times are the stored text. With ``bike_id``
    given only that bike is examined and the ``bike_id`` column is omitted;
    rows carry the helper ``_seq`` (the earlier trip's position) for ordering.
    """
    if bike_id is not None:
        trips = trips.filter(F.col("bike_id") == F.lit(bike_id))
    pairs = consecutive_pairs(
        ordered_trips(trips), ["stop_time", "stop_station_name", "start_time", "start_station_name"]
    )
    moves = pairs.filter(
        F.col("a_stop_station_name").isNotNull()
        & F.col("b_start_station_name").isNotNull()
        & (F.col("a_stop_station_name") != F.col("b_start_station_name"))
    ).select(
        "bike_id",
        SEQ,
        F.col("a_stop_time").alias("start_time"),
        F.col("a_stop_station_name").alias("start_station_name"),
        F.col("b_start_time").alias("stop_time"),
        F.col("b_start_station_name").alias("stop_station_name"),
    )
    return moves.drop("bike_id") if bike_id is not None else moves


def fleet_relocations(trips: DataFrame) -> DataFrame:
    """Every move of every bike: ``bike_id`` and the four move columns."""
    return relocations(trips).select("bike_id", *MOVE_COLUMNS)


def bike_relocations(trips: DataFrame, bike_id: int) -> DataFrame:
    """One bike's moves, in riding order."""
    return relocations(trips, bike_id).orderBy(SEQ).select(*MOVE_COLUMNS)


def relocation_flows(moves: DataFrame) -> DataFrame:
    """Moves counted per ``(from_station, to_station)``."""
    return moves.groupBy(
        F.col("start_station_name").alias("from_station"),
        F.col("stop_station_name").alias("to_station"),
    ).agg(F.count(F.lit(1)).alias("moves"))


def station_relocation_balance(moves: DataFrame) -> DataFrame:
    """Per station name: bikes moved away (``moved_out``) and brought in (``moved_in``)."""
    ends = moves.select(
        F.explode(
            F.array(
                F.struct(F.col("start_station_name").alias("station"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("stop_station_name").alias("station"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("e")
    ).select("e.*")
    return ends.groupBy("station").agg(
        F.sum("o").cast("long").alias("moved_out"), F.sum("i").cast("long").alias("moved_in")
    )


def trip_runs(ordered: DataFrame, size: int, fields: Sequence[str]) -> DataFrame:
    """Every ordered trip with the next ``size - 1`` trips of its bike.

    The riding order is cut into blocks of ``BLOCK_ROWS`` positions, each read
    together with the first ``size - 1`` trips of the next one, so a run may
    cross blocks and every window stays small however many trips a bike has.
    Output: ``bike_id``, ``trip_id`` and ``legs`` (array of structs with
    ``fields``); a run near the end of a bike's history is shorter than ``size``.
    """
    if size < 1:
        raise ValueError("a run needs at least one trip")
    block = F.floor(F.col(SEQ) / BLOCK_ROWS)
    also_before = F.when(F.col(SEQ) % BLOCK_ROWS < size - 1, F.array(block, block - 1)).otherwise(F.array(block))
    leg = F.struct("bike_id", "trip_id", *fields)
    onwards = Window.partitionBy("_block").orderBy(SEQ).rowsBetween(0, size - 1)
    runs = (
        ordered.select("bike_id", "trip_id", SEQ, leg.alias("_leg"), F.explode(also_before).alias("_block"))
        .withColumn("_legs", F.collect_list("_leg").over(onwards))
        .filter(F.col("_block") == block)
    )
    return runs.select(
        "bike_id", "trip_id", F.filter("_legs", lambda x: x["bike_id"] == F.col("bike_id")).alias("legs")
    )


def is_simple_loop(legs: str, k: int) -> str:
    """SQL predicate: the first ``k`` legs form a simple closed loop.

    k legs, no NULL name, each leg starts where the previous stopped, the last
    stops where the first started and the k start names are pairwise distinct.
    """
    run = f"slice({legs}, 1, {k})"
    parts = [
        f"size({run}) = {k}",
        f"forall({run}, x -> x.start_station_name IS NOT NULL AND x.stop_station_name IS NOT NULL)",
        f"get({run}, {k - 1}).stop_station_name = get({run}, 0).start_station_name",
        f"size(array_distinct(transform({run}, x -> x.start_station_name))) = {k}",
    ]
    if k > 1:
        parts.append(
            f"forall(sequence(1, {k - 1}), i -> "
            f"get({run}, i).start_station_name = get({run}, i - 1).stop_station_name)"
        )
    return "(" + " AND ".join(parts) + ")"


def loop_runs(trips: DataFrame, size: int = 5) -> DataFrame:
    """The loops of :func:`trip_loops`, each with the ``trip_id`` of its first trip."""
    return closed_loops(trip_runs(ordered_trips(trips), size, LEG_FIELDS), size)


def closed_loops(runs: DataFrame, size: int, keep: Sequence[str] = ()) -> DataFrame:
    """The ``runs`` (``bike_id``, ``trip_id``, ``legs``) that form a simple closed loop, with one column per leg and field.

    Further columns of ``runs`` named in ``keep`` come after ``bike_id``.
    """
    loops = runs.filter(F.expr(is_simple_loop("legs", size)))
    out = [F.col("trip_id"), F.col("bike_id"), *map(F.col, keep)]
    for i in range(size):
        for field in LEG_FIELDS:
            out.append(F.col("legs")[i][field].alias(f"{field}_{i}"))
    return loops.select(*out)


def trip_loops(trips: DataFrame, size: int = 5) -> DataFrame:
    """Runs of ``size`` consecutive trips of one bike that form a simple closed loop.

    Every trip starts a candidate run, so overlapping loops are all reported.
    Output: ``bike_id``, then ``start_time_i, stop_time_i, start_station_name_i,
    stop_station_name_i`` for each leg i.
    """
    return loop_runs(trips, size).drop("trip_id")


def loop_counts_by_size(trips: DataFrame, max_size: int = 6) -> DataFrame:
    """Number of simple closed loops for every size 1..``max_size`` (0 allowed)."""
    spark: SparkSession = trips.sparkSession
    runs = trip_runs(ordered_trips(trips), max_size, LEG_FIELDS)
    flags = F.array(
        *[
            F.struct(F.lit(k).alias("k"), F.expr(is_simple_loop("legs", k)).cast("long").alias("hit"))
            for k in range(1, max_size + 1)
        ]
    )
    counts = runs.select(F.explode(flags).alias("f")).groupBy("f.k").agg(F.sum("f.hit").alias("loops"))
    sizes = spark.range(1, max_size + 1).select(F.col("id").cast("int").alias("k"))
    return sizes.join(F.broadcast(counts), "k", "left").select(
        "k", F.coalesce("loops", F.lit(0)).cast("long").alias("loops")
    )


def trip_successors(trips: DataFrame, count: int = 4) -> DataFrame:
    """For every ordered trip, the ids of the next ``count`` trips of its bike."""
    runs = trip_runs(ordered_trips(trips), count + 1, [])
    return runs.select(
        "trip_id",
        "bike_id",
        F.transform(F.slice("legs", 2, count), lambda x: x["trip_id"]).alias("next_trip_ids"),
    )


def bike_idle_times(trips: DataFrame) -> DataFrame:
    """Per bike: number, total and longest idle gap between consecutive trips.

    gap = next start minus this stop, in seconds (negative kept), for pairs
    whose earlier stop time is readable.
    """
    ordered = ordered_trips(trips).withColumn("_stop", readable_time("stop_time"))
    pairs = consecutive_pairs(ordered, ["_stop", "_start"], how="left")
    gap = seconds_between(F.col("a__stop"), F.col("b__start"))
    return pairs.groupBy("bike_id").agg(
        F.count(gap).alias("n_gaps"),
        F.sum(gap).alias("total_idle_seconds"),
        F.max(gap).alias("max_idle_seconds"),
    )


def overlapping_trips(trips: DataFrame) -> DataFrame:
    """Consecutive trips of a bike where the next starts before the previous stopped."""
    ordered = ordered_trips(trips).withColumn("_stop", readable_time("stop_time"))
    pairs = consecutive_pairs(ordered, ["trip_id", "_stop", "_start"])
    overlap = seconds_between(F.col("b__start"), F.col("a__stop"))
    return pairs.select(
        "bike_id",
        F.col("a_trip_id").alias("trip_id"),
        F.col("b_trip_id").alias("next_trip_id"),
        overlap.alias("overlap_seconds"),
    ).filter(F.col("overlap_seconds") > 0)
