"""Parse raw headerless trip file lines into typed trips, with a quarantine.

Line preparation: drop one leading U+FEFF, then one trailing CR; empty lines
are skipped. Fields are split on every comma (quotes are data). A line is kept
when it has exactly 16 fields, both times are ``yyyy/MM/dd HH:mm:ss`` real
dates, integer and decimal fields parse into their column types, ``bike_id``
and ``birth_year`` are integers or empty or ``\\N`` (NULL), and both station
names are non-empty. A trip id seen on several valid lines keeps the line
with the smallest (source_file, line_no); the others are quarantined as
``duplicate``. Every check is a JVM expression on the split array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgraph.functions.times import strict_time
from tripgraph.session import cut_lineage
from tripgraph.sources.trips import TRIP_FIELDS

INTEGER_SHAPE = r"^[+-]?[0-9]+\z"
DECIMAL_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
NULL_MARKERS = ["", "\\N"]

_INDEX = {name: i for i, (name, _) in enumerate(TRIP_FIELDS)}
_REQUIRED_INTEGERS = ["trip_duration", "gender", "start_station_id", "stop_station_id", "trip_id"]
_OPTIONAL_INTEGERS = ["bike_id", "birth_year"]
_DECIMALS = ["start_station_latitude", "start_station_longitude", "stop_station_latitude", "stop_station_longitude"]
_NAMES = ["start_station_name", "stop_station_name"]
_TYPES = {name: kind.simpleString() for name, kind in TRIP_FIELDS}


def _field(name: str) -> Column:
    return F.get(F.col("_fields"), _INDEX[name])


def _integer(name: str) -> Column:
    text = _field(name)
    return F.when(text.rlike(INTEGER_SHAPE), text.try_cast(_TYPES[name]))


def _decimal(name: str) -> Column:
    text = _field(name)
    return F.when(text.rlike(DECIMAL_SHAPE), text.try_cast(_TYPES[name]))


def split_lines(lines: DataFrame) -> DataFrame:
    """Prepared lines with their fields, parsed values and first failing rule.

    Output: ``source_file, line_no, line`` (as stored), ``reason`` (NULL when
    valid) and one typed column per trip field.
    """
    prepared = F.regexp_replace(F.regexp_replace(F.col("line"), r"^\uFEFF", ""), r"\r\z", "")
    # A line is identified by (source_file, line_no); sources never repeat that key.
    base = (
        lines.withColumn("_text", prepared)
        .filter(F.col("_text") != F.lit(""))
        .withColumn("_fields", F.split(F.col("_text"), ",", -1))
    )
    typed = {name: _integer(name) for name in _REQUIRED_INTEGERS}
    for name in _OPTIONAL_INTEGERS:
        text = _field(name)
        typed[name] = F.when(text.isin(NULL_MARKERS), F.lit(None).cast(_TYPES[name])).otherwise(_integer(name))
    typed.update({name: _decimal(name) for name in _DECIMALS})
    for name in ["start_time", "stop_time", "user_type", *_NAMES]:
        typed[name] = _field(name)

    bad_number = F.lit(False)
    for name in _REQUIRED_INTEGERS + _DECIMALS:
        bad_number = bad_number | typed[name].isNull()
    for name in _OPTIONAL_INTEGERS:
        bad_number = bad_number | (~_field(name).isin(NULL_MARKERS) & typed[name].isNull())
    bad_time = strict_time(_field("start_time")).isNull() | strict_time(_field("stop_time")).isNull()
    empty_name = (_field("start_station_name") == F.lit("")) | (_field("stop_station_name") == F.lit(""))
    reason = (
        F.when(F.size("_fields") != len(TRIP_FIELDS), F.lit("field_count"))
        .when(bad_time, F.lit("bad_time"))
        .when(bad_number, F.lit("bad_number"))
        .when(empty_name, F.lit("empty_name"))
    )
    return base.select(
        "source_file",
        "line_no",
        "line",
        reason.alias("reason"),
        *[typed[name].alias(name) for name, _ in TRIP_FIELDS],
    )


def parse_trip_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(trips, quarantine)`` from raw ``(source_file, line_no, line)`` rows.

    ``trips`` has one row per trip id with the 16 typed fields plus the
    ``source_file`` and ``line_no`` of the kept line. ``quarantine`` has
    ``source_file, line_no, line, reason`` for every non-empty line not kept.
    """
    # Written once: the kept trips, the duplicates and the rejects all read it,
    # and the wide validation projection is then evaluated a single time.
    split = cut_lineage(split_lines(lines))
    valid = split.filter(F.col("reason").isNull())
    fields = [name for name, _ in TRIP_FIELDS if name != "trip_id"]
    # Smallest (source_file, line_no) per trip id; copies collapse in map tasks first.
    kept = valid.groupBy("trip_id").agg(F.min(F.struct("source_file", "line_no", *fields)).alias("k"))
    trips = kept.select("trip_id", *[F.col(f"k.{c}").alias(c) for c in fields], "k.source_file", "k.line_no")
    kept_keys = trips.select("source_file", "line_no")
    duplicates = valid.join(kept_keys, ["source_file", "line_no"], "left_anti").select(
        "source_file", "line_no", "line", F.lit("duplicate").alias("reason")
    )
    rejected = split.filter(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason")
    return trips, rejected.unionByName(duplicates)
