"""Numbered text lines: result files in, ordered result files out.

Line numbers are assigned without a global window, which would run in one task;
see :mod:`tripgraph.operators.ordering`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripgraph.operators.ordering import number_rows
from tripgraph.session import cut_lineage

__all__ = ["number_rows", "read_result_lines", "write_result_lines"]

BLOCK_LINES = 10_000


def read_result_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files as ``(file_name, line_no, line)``, numbered from 1 per file.

    Each file split is read in order, so rows of one split are contiguous in
    ``monotonically_increasing_id``; a line's number is its position inside the
    split plus the lines of earlier splits of the same file.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    )
    raw = cut_lineage(raw)
    blocks = raw.groupBy("file_name", "_block").agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy("file_name").orderBy("_block")
    blocks = blocks.select(
        "file_name",
        "_block",
        "_first",
        (F.sum("_rows").over(earlier) - F.col("_rows")).alias("_before"),
    )
    # One row per file split. Once stored, its size is known, and unless it is large the lines meet it without a shuffle.
    blocks = cut_lineage(blocks)
    return raw.join(blocks, ["file_name", "_block"]).select(
        "file_name",
        (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("long").alias("line_no"),
        "line",
    )


def write_result_lines(df: DataFrame, path: str, line_col: str = "line", order_col: str = "line_no") -> None:
    """Write ``line_col`` in ``order_col`` order as one UTF-8 text file under ``path``.

    ``order_col`` holds consecutive numbers. Blocks of lines are sorted and joined
    in parallel; the one task that writes the file only puts the blocks in order.
    """
    numbered = F.struct(F.col(order_col).alias("at"), F.coalesce(line_col, F.lit("")).alias("line"))
    blocks = df.groupBy(F.floor(F.col(order_col) / BLOCK_LINES).alias("block")).agg(
        F.sort_array(F.collect_list(numbered)).alias("lines")
    )
    (
        blocks.select("block", F.array_join("lines.line", "\n").alias("value"))
        .repartition(1)
        .sortWithinPartitions("block")
        .select("value")
        .write.mode("overwrite")
        .text(path)
    )
