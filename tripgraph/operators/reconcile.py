"""Compare expected and submitted result files line by line.

Lines pair by ``(file_name, line_no)``. Two lines match when their normal
forms are equal: Unicode whitespace stripped at both ends, then every space
deleted. Blank lines count as lines; case, order and other characters matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgraph.functions.text import line_normal_form

KEYS = ["file_name", "line_no"]


def _one_line_per_key(lines: DataFrame, name: str) -> DataFrame:
    # Rows sharing a (file, line) key are copies; the aggregate also lays the
    # side out by the join key, so the full join below needs no extra shuffle.
    return lines.groupBy(*KEYS).agg(F.min("line").alias(name))


def compare_results(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """``(file_name, line_no, expected, actual, status)`` for every line on either side.

    status is ``match``, ``different``, ``missing`` (expected only) or
    ``extra`` (actual only).
    """
    e = _one_line_per_key(expected, "expected")
    a = _one_line_per_key(actual, "actual")
    paired = e.join(a, KEYS, "full")
    status = (
        F.when(F.col("expected").isNull(), F.lit("extra"))
        .when(F.col("actual").isNull(), F.lit("missing"))
        .when(line_normal_form("expected") == line_normal_form("actual"), F.lit("match"))
        .otherwise(F.lit("different"))
    )
    return paired.select(*KEYS, "expected", "actual", status.alias("status"))


def result_verdicts(comparison: DataFrame) -> DataFrame:
    """Per file: line counts on each side, pass/fail and the first differing line."""
    bad = F.col("status") != F.lit("match")
    per_file = comparison.groupBy("file_name").agg(
        F.count("expected").alias("n_expected"),
        F.count("actual").alias("n_actual"),
        F.count_if(bad).alias("_bad"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_difference"),
    )
    passed = (F.col("_bad") == 0) & (F.col("n_expected") == F.col("n_actual"))
    return per_file.select(
        "file_name", "n_expected", "n_actual", passed.alias("passed"), "first_difference"
    )


def all_passed(comparison: DataFrame) -> bool:
    """True only when every line of every file matches."""
    return comparison.filter(F.col("status") != F.lit("match")).limit(1).count() == 0
