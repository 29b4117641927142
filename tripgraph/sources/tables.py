"""Stored Parquet tables, one file or folder per table name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
