"""Store folders of text files as the tables that the jobs read."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgraph.sources.edges import read_edges
from tripgraph.sources.lines import read_result_lines
from tripgraph.sources.trips import read_trips

LINE_TABLES = {"ride_files": "source_file", "answer_lines": "file_name", "attempt_lines": "file_name"}


def read_text_table(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """The text files under ``folder`` with the columns of table ``name``.

    ``rides`` are headerless trip CSV files, received when their file was last
    changed; ``road_links`` are space-separated edges; ``ride_files``,
    ``answer_lines`` and ``attempt_lines`` are numbered lines, whose files are
    named by their path below ``folder`` so that two folders can be compared.
    """
    if name == "rides":
        received = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
        return read_trips(spark, folder).select(
            "*", F.col("_metadata.file_name").alias("source_file"), received.alias("received_at")
        )
    if name == "road_links":
        return read_edges(spark, folder)
    if name not in LINE_TABLES:
        raise ValueError(f"no text form of table {name!r}")
    inside = F.substring_index("file_name", folder.rstrip("/") + "/", -1)
    lines = read_result_lines(spark, folder)
    return lines.select(inside.alias(LINE_TABLES[name]), "line_no", "line")


def store_text_table(spark: SparkSession, name: str, folder: str, data_dir: str) -> None:
    """Write the text files under ``folder`` as table ``name`` of ``data_dir``, which must not have it yet."""
    path = os.path.join(data_dir, f"{name}.parquet")
    read_text_table(spark, name, folder).write.mode("errorifexists").parquet(path)
