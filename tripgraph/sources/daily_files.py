"""Publish trips as one headerless comma-separated file per start day, and read such files back.

Nothing is quoted, so a line has exactly the 16 fields of a trip. Trips that
such a line cannot hold go to a table of their own with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgraph.functions.times import readable_time
from tripgraph.session import cut_lineage
from tripgraph.sources.lines import read_result_lines
from tripgraph.sources.trips import TRIP_FIELDS

REJECTED = "_rejected"  # readers skip names that begin with an underscore
_STAGED = "_staged"


def _reason() -> Column:
    # Why a trip has no line; NULL if it has one.
    texts = [F.coalesce(name, F.lit("")) for name, kind in TRIP_FIELDS if isinstance(kind, T.StringType)]
    return (
        F.when(readable_time("start_time").isNull(), "start time missing or unreadable")
        .when(readable_time("stop_time").isNull(), "stop time missing or unreadable")
        .when(F.concat(*texts).rlike("[,\r\n]"), "comma or line break in a text field")
    )


def _lines(trips: DataFrame) -> DataFrame:
    # Each trip's file, line and sort keys.
    # Both readable time formats differ only in their separators.
    fields = [F.translate(name, "-T", "/ ") if name.endswith("_time") else F.col(name).cast("string") for name, _ in TRIP_FIELDS]
    line = F.concat_ws(",", *[F.coalesce(field, F.lit("")) for field in fields])
    name = F.concat(F.translate(F.substring("start_time", 1, 10), "/-", "__"), F.lit(".csv"))
    return trips.select("trip_id", line.alias("line"), name.alias("file_name"), readable_time("start_time").alias("started"))


def write_daily_files(trips: DataFrame, folder: str) -> None:
    """Write ``trips`` as ``yyyy_MM_dd.csv`` files into the new ``folder``, by start time, then ``trip_id``.

    NULL becomes an empty field. Trips without a readable start or stop time
    and those with a comma or line break in a text field are written to the
    Parquet table ``_rejected`` in ``folder``, with their ``reason``. Each file
    is sorted and written by one task and appears under its name when it is
    complete.
    """
    spark = trips.sparkSession
    # Checked once, for both outputs. Lines would double what is written here, and are quickly made.
    rows = cut_lineage(trips.select("*", _reason().alias("reason")))
    rows.filter("reason IS NOT NULL").write.parquet(f"{folder}/{REJECTED}")
    (
        _lines(rows.filter("reason IS NULL"))
        .repartition("file_name")
        .sortWithinPartitions("file_name", "started", "trip_id")
        .select("file_name", "line")
        .write.partitionBy("file_name")
        .text(f"{folder}/{_STAGED}")
    )
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    staged = path(folder, _STAGED)
    store = staged.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for day in store.globStatus(path(staged, "file_name=*")) or []:
        name = day.getPath().getName().removeprefix("file_name=")
        [part] = store.globStatus(path(day.getPath(), "part-*"))
        if not store.rename(part.getPath(), path(folder, name)):
            raise OSError(f"cannot name {part.getPath()} {name}")
    store.delete(staged, True)


def read_daily_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, line_no, <16 trip fields>)`` from the files in ``folder``; empty fields are NULL."""
    lines = read_result_lines(spark, f"{folder}/*.csv")
    parts = F.split("line", ",", -1)
    fields = [F.nullif(parts[i], F.lit("")).cast(kind).alias(name) for i, (name, kind) in enumerate(TRIP_FIELDS)]
    return lines.select(F.substring_index("file_name", "/", -1).alias("file_name"), "line_no", *fields)
