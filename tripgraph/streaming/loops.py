"""Closed trip loops of each bike, kept up to date batch by batch with retractions.

Only runs of trips around a changed trip can gain or lose a loop. Each batch
finds the loops among those trips as they were and as they are now, and writes
the difference. The cost follows the batch, not the table of all trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripgraph.operators.sequences import LEG_FIELDS, closed_loops
from tripgraph.streaming.riding_order import TRIP, neighbourhood, present_trips, record_entries, riding_log


def loop_changes(batch: DataFrame, batch_id: int, state_dir: str, size: int = 5) -> None:
    """Write the loops of ``size`` trips that ``batch`` adds and takes back to ``state_dir/changes/batch=<id>``.

    ``batch`` holds delivered trip records, whole days and in order of arrival.
    A loop is told by its first ``trip_id``.
    """
    spark = batch.sparkSession
    with riding_log(spark, state_dir) as log:
        present = present_trips(spark, log, batch_id)
        entries = record_entries(batch, batch_id, log, present)
        # A trip sent again unchanged leaves and enters, which comes to nothing.
        moved = entries.groupBy(*TRIP).agg(F.sum("sign").alias("sign")).filter("sign != 0")
        if present is None:
            changes = _loops(moved.withColumn("sign", F.lit(1)), size).drop("sign").withColumn("change", F.lit("added"))
        else:
            near = neighbourhood(moved, present, size - 1).withColumns({"was": F.lit(1), "sign": F.lit(1).cast("long")})
            # Brought together by bike once, for the trips as they were and as they are now.
            beside = near.unionByName(moved.withColumn("was", F.lit(0))).repartition(log[1], "bike_id")
            trips = beside.groupBy(*TRIP).agg(F.sum("was").alias("was"), F.sum("sign").alias("sign"))
            states = F.array(
                F.struct(F.lit(-1).alias("sign"), (F.col("was") > 0).alias("present")),
                F.struct(F.lit(1).alias("sign"), (F.col("sign") > 0).alias("present")),
            )
            found = _loops(trips.select(*TRIP, F.inline(states)).filter("present"), size)
            values = [name for name in found.columns if name != "sign"]
            differing = found.groupBy(*values).agg(F.sum("sign").alias("sign")).filter("sign != 0")
            changes = differing.withColumn("change", F.when(F.col("sign") > 0, "added").otherwise("removed")).drop("sign")
        changes.write.mode("overwrite").parquet(f"{state_dir}/changes/batch={batch_id}")


def _loops(trips: DataFrame, size: int) -> DataFrame:
    """The loops among the trips of each ``sign``."""
    # A batch has few trips of each bike, and they already lie together by bike.
    onwards = Window.partitionBy("bike_id", "sign").orderBy("started", "trip_id").rowsBetween(0, size - 1)
    legs = F.collect_list(F.struct(*LEG_FIELDS)).over(onwards)
    return closed_loops(trips.select("bike_id", "trip_id", "sign", legs.alias("legs")), size, ["sign"])


def read_changes(spark: SparkSession, state_dir: str) -> DataFrame:
    """All changes written so far: ``change`` ('added' or 'removed') and the loop."""
    return spark.read.parquet(f"{state_dir}/changes").drop("batch")
