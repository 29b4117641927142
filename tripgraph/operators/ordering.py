"""Global order without per-key windows.

A window partitioned by bike or station sends a whole key to one task, and one
key may hold a large share of all rows. These helpers range-partition on the
full sort key instead, so a hot key is split over several balanced tasks, and
stitch partitions together with a table that has one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgraph.session import cut_lineage

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _ranged(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    ranged = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    # Materialise once: the ids and the per-partition counts must describe the same rows.
    tagged = cut_lineage(tagged)
    return tagged.withColumn("_part", F.shiftright(F.col("_mid"), _PART_SHIFT))


def _partition_offsets(tagged: DataFrame, value: Column) -> DataFrame:
    sizes = tagged.groupBy("_part").agg(F.sum(value).alias("_total"))
    earlier = Window.orderBy("_part")
    return sizes.select(
        "_part", (F.sum("_total").over(earlier) - F.col("_total")).alias("_offset")
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str = "row_no",
    start: int = 0,
) -> DataFrame:
    """Add a consecutive long ``name`` (counting from ``start``) in ``order_by`` order.

    End ``order_by`` with a unique key so that the numbering is deterministic.
    """
    columns = df.columns
    tagged = _ranged(df, order_by)
    offsets = _partition_offsets(tagged, F.lit(1).cast("long"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _PART_SHIFT)
    return tagged.join(F.broadcast(offsets), "_part").select(
        *columns, (F.col("_offset") + local + F.lit(start)).cast("long").alias(name)
    )


def running_sum(
    df: DataFrame,
    order_by: Sequence[str | Column],
    value: str,
    name: str = "running",
    row_name: str = "row_no",
) -> DataFrame:
    """Add the inclusive running total of ``value`` over the whole ordered frame.

    Also adds ``row_name``, the row's global position, so callers can find the
    first row of a group. A segment's own running total is this value minus the
    total just before its first row, which an aggregate can find per group
    without sending the group to one task.
    """
    columns = df.columns
    tagged = _ranged(df, order_by)
    offsets = _partition_offsets(tagged, F.col(value).cast("long"))
    counts = _partition_offsets(tagged, F.lit(1).cast("long")).withColumnRenamed(
        "_offset", "_row_offset"
    )
    inside = Window.partitionBy("_part").orderBy("_mid").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_row = F.col("_mid") - F.shiftleft(F.col("_part"), _PART_SHIFT)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .join(F.broadcast(counts), "_part")
        .select(
            *columns,
            (F.col("_offset") + F.sum(F.col(value).cast("long")).over(inside)).alias(name),
            (F.col("_row_offset") + local_row).alias(row_name),
        )
    )
