"""Pick rows of a wide table by a list of ids without shuffling the whole table.

A join on ids moves every row of both sides once the list is too long to
broadcast. A fixed-size table of hashed marks, which can always be broadcast,
first tells the rows whose id is surely not on the list from the few that may
be; only those take part in the exact join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 17  # entries of 64 marks each in the broadcast table


def split_rows(rows: DataFrame, ids: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Those of ``rows`` whose ``keys`` are surely not in ``ids``, and the others, which must be compared."""
    mark = F.pmod(F.xxhash64(*keys), F.lit(64 * SLOTS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(mark, F.lit(64)).cast("int"))
    marks = ids.groupBy(F.floor(mark / 64).alias("_slot")).agg(F.bit_or(bit).alias("_marks"))
    joined = rows.withColumn("_slot", F.floor(mark / 64)).join(F.broadcast(marks), "_slot", "left")
    possible = F.coalesce(F.col("_marks").bitwiseAND(bit) != 0, F.lit(False))
    return joined.filter(~possible).select(rows["*"]), joined.filter(possible).select(rows["*"])


def rows_without(rows: DataFrame, ids: DataFrame, keys: list[str]) -> DataFrame:
    """The ``rows`` whose ``keys`` are not in ``ids``; rows with NULL keys stay."""
    surely, others = split_rows(rows, ids, keys)
    return surely.unionByName(others.join(ids.select(*keys), keys, "left_anti").select(*surely.columns))
