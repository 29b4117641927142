"""Weighted edge lists: ``source target weight`` per line, space-separated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EDGE_SCHEMA = T.StructType(
    [
        T.StructField("source", T.LongType(), True),
        T.StructField("target", T.LongType(), True),
        T.StructField("weight", T.IntegerType(), True),
    ]
)


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Scan space-separated weighted edges with a fixed schema."""
    return (
        spark.read.schema(EDGE_SCHEMA)
        .option("header", "false")
        .option("sep", " ")
        .option("quote", "")
        .csv(path)
    )


def write_edges(df: DataFrame, path: str) -> None:
    """Write ``source target weight`` lines."""
    (
        df.select("source", "target", "weight")
        .write.mode("overwrite")
        .option("header", "false")
        .option("sep", " ")
        .csv(path)
    )
