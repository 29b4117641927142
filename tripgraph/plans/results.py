"""Jobs comparing expected and submitted result files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripgraph.operators import reconcile, reports
from tripgraph.sources.tables import read_table


def compare_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-by-line comparison of ``answer_lines`` (expected) and ``attempt_lines`` (actual)."""
    return reconcile.compare_results(
        read_table(spark, data_dir, "answer_lines"), read_table(spark, data_dir, "attempt_lines")
    )


def result_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail per result file."""
    return reconcile.result_verdicts(compare_results(spark, data_dir))


def result_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison as numbered report lines: one block per file, then the outcome."""
    return reports.result_check_report(result_verdicts(spark, data_dir))
