"""Stream raw trip files through the parser into a trips table and a quarantine.

Files land in ``source_file`` order, so a trip kept from an earlier file is
never displaced by a later one. Each micro-batch of lines is parsed; its new
trips (smallest (source_file, line_no) per trip id) and its rejected lines are
written under a folder per batch, overwritten on replay. A line repeating a
trip kept in an earlier batch is quarantined as ``duplicate``. Only the trip
id column of earlier batches is read, never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripgraph.operators.parsing import parse_trip_lines
from tripgraph.streaming.ingest import read_table_if_present


def merge_parsed(batch: DataFrame, batch_id: int, trips_dir: str, quarantine_dir: str, staging_dir: str) -> None:
    """Parse one batch of lines; append its new trips and its rejected lines under ``batch=<id>``."""
    spark = batch.sparkSession
    trips, rejected = parse_trip_lines(batch)
    trips.write.mode("overwrite").parquet(f"{staging_dir}/trips")
    trips = spark.read.parquet(f"{staging_dir}/trips")
    stored = read_table_if_present(spark, trips_dir)
    if stored is not None:
        # Only the trip ids of earlier batches are read; a replayed batch ignores its own earlier attempt.
        earlier = stored.filter(F.col("batch") < batch_id).select(
            "trip_id", F.struct("source_file", "line_no").alias("kept")
        )
        against = trips.join(earlier, "trip_id", "left")
        repeat = F.col("kept").isNotNull() & (F.col("kept") < F.struct("source_file", "line_no"))
        again = against.filter(repeat).join(batch.select("source_file", "line_no", "line"), ["source_file", "line_no"])
        rejected = rejected.unionByName(
            again.select("source_file", "line_no", "line", F.lit("duplicate").alias("reason"))
        )
        trips = against.filter(~repeat).drop("kept")
    trips.write.mode("overwrite").parquet(f"{trips_dir}/batch={batch_id}")
    rejected.write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")


def start_parsing(lines: DataFrame, trips_dir: str, quarantine_dir: str, checkpoint_location: str, trigger: dict | None = None) -> StreamingQuery:
    """Start parsing streamed ``(source_file, line_no, line)`` rows."""

    def run(batch: DataFrame, batch_id: int) -> None:
        merge_parsed(batch, batch_id, trips_dir, quarantine_dir, f"{checkpoint_location}/staging/batch={batch_id}")

    writer = lines.writeStream.foreachBatch(run).option("checkpointLocation", f"{checkpoint_location}/stream")
    return writer.trigger(**(trigger or {"availableNow": True})).start()
