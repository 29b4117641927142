"""The headerless 16-field trip file format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Field order of a trip file line.
TRIP_FIELDS = [
    ("start_time", T.StringType()),
    ("stop_time", T.StringType()),
    ("trip_duration", T.IntegerType()),
    ("start_station_id", T.LongType()),
    ("start_station_name", T.StringType()),
    ("start_station_latitude", T.FloatType()),
    ("start_station_longitude", T.FloatType()),
    ("stop_station_id", T.LongType()),
    ("stop_station_name", T.StringType()),
    ("stop_station_latitude", T.FloatType()),
    ("stop_station_longitude", T.FloatType()),
    ("bike_id", T.IntegerType()),
    ("user_type", T.StringType()),
    ("birth_year", T.IntegerType()),
    ("gender", T.IntegerType()),
    ("trip_id", T.LongType()),
]

TRIP_SCHEMA = T.StructType([T.StructField(name, kind, True) for name, kind in TRIP_FIELDS])


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Scan comma-separated trip files with no header and quoting off.

    The schema is fixed and positional. With quoting off a ``"`` is ordinary
    data, and a value that does not fit its column becomes NULL. Lines that
    need validation and a reason for rejection go through
    :func:`tripgraph.operators.parsing.parse_trip_lines` instead.
    """
    return (
        spark.read.schema(TRIP_SCHEMA)
        .option("header", "false")
        .option("quote", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def write_trips(df: DataFrame, path: str) -> None:
    """Write trips back in the same headerless comma-separated layout."""
    (
        df.select([name for name, _ in TRIP_FIELDS])
        .write.mode("overwrite")
        .option("header", "false")
        .option("quote", "")
        .option("nullValue", "")
        .csv(path)
    )
