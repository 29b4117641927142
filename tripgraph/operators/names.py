"""Station names as riders' records spell them, resolved to the station catalog."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The characters with the Unicode property White_Space.
WHITE_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")


def caseless_form(name: str) -> str:
    """Equal for names that differ only in case, canonical form or white space."""
    spaced = WHITE_SPACE.sub(" ", name).strip(" ")
    return unicodedata.normalize("NFD", unicodedata.normalize("NFD", spaced).casefold())


@F.pandas_udf(T.StringType())
def _caseless(names: pd.Series) -> pd.Series:
    return names.map(caseless_form, na_action="ignore")


def station_name_map(trips: DataFrame, docks: DataFrame) -> DataFrame:
    """``(station_name, station_id, catalog_name, matched_by, uses)`` per spelling found in trips.

    A spelling belongs to the one catalog station whose name it matches
    caselessly; otherwise to the catalog id most often recorded beside it
    (the smaller one on ties); otherwise to none.
    """
    ends = trips.select(
        F.explode(
            F.array(
                F.struct(F.col("start_station_name").alias("station_name"), F.col("start_station_id").alias("id")),
                F.struct(F.col("stop_station_name").alias("station_name"), F.col("stop_station_id").alias("id")),
            )
        ).alias("end")
    ).select("end.*")
    beside = ends.filter("station_name IS NOT NULL").groupBy("station_name", "id").agg(F.count(F.lit(1)).alias("n"))
    known = docks.select(F.col("station_id").alias("id"), F.lit(True).alias("known"))
    usual = F.max(F.when(F.col("known"), F.struct("n", (-F.col("id")).alias("minus_id"))))
    spellings = (
        beside.join(known, "id", "left")
        .groupBy("station_name")
        .agg(F.sum("n").alias("uses"), (-usual["minus_id"]).alias("usual_id"))
        .withColumn("form", _caseless("station_name"))
    )
    by_name = (
        docks.select(_caseless("station_name").alias("form"), "station_id")
        .groupBy("form")
        .agg(F.min("station_id").alias("named_id"), F.count(F.lit(1)).alias("stations"))
        .filter("stations = 1")
    )
    matched = F.when(F.col("named_id").isNotNull(), "name").when(F.col("usual_id").isNotNull(), "id").otherwise("none")
    resolved = spellings.join(by_name, "form", "left").select(
        "station_name", F.coalesce("named_id", "usual_id").alias("station_id"), matched.alias("matched_by"), "uses"
    )
    catalog = docks.select("station_id", F.col("station_name").alias("catalog_name"))
    return resolved.join(catalog, "station_id", "left").select(
        "station_name", "station_id", "catalog_name", "matched_by", "uses"
    )
