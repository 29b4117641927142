"""Result-file comparison: what must pass and what must fail."""

from __future__ import annotations

import pytest

from tripgraph.operators.reconcile import all_passed, compare_results, result_verdicts

SCHEMA = "file_name string, line_no bigint, line string"


def _lines(spark, name, text_lines):
    return spark.createDataFrame([(name, i + 1, t) for i, t in enumerate(text_lines)], SCHEMA)


EXPECTED = ["Row(bike_id=1, totalTime=2400, numTrips=4)", "Row(bike_id=4, totalTime=2400, numTrips=4)"]


@pytest.mark.parametrize(
    "actual",
    [
        EXPECTED,
        ["Row(bike_id=1,totalTime=2400,numTrips=4)", "Row(bike_id=4, totalTime=2400, numTrips=4)  "],
        ["\tRow(bike_id=1, totalTime=2400, numTrips=4)\r", " Row(bike_id=4, totalTime=2400, numTrips=4)　"],
    ],
    ids=["same", "spaces", "outer-whitespace"],
)
def test_passes(spark, actual):
    comparison = compare_results(_lines(spark, "f", EXPECTED), _lines(spark, "f", actual))
    assert all_passed(comparison)
    verdict = result_verdicts(comparison).collect()[0]
    assert verdict.passed and verdict.first_difference is None and verdict.n_actual == 2


@pytest.mark.parametrize(
    "actual,status,first",
    [
        (list(reversed(EXPECTED)), "different", 1),
        ([EXPECTED[0].lower(), EXPECTED[1]], "different", 1),
        (EXPECTED[:1], "missing", 2),
        (EXPECTED + [""], "extra", 3),
        ([EXPECTED[0], "Row(bike_id=4,\ttotalTime=2400, numTrips=4)"], "different", 2),
    ],
    ids=["swapped", "case", "missing-line", "extra-blank-line", "inner-tab"],
)
def test_fails(spark, actual, status, first):
    comparison = compare_results(_lines(spark, "f", EXPECTED), _lines(spark, "f", actual))
    assert not all_passed(comparison)
    assert status in {r.status for r in comparison.collect()}
    verdict = result_verdicts(comparison).collect()[0]
    assert not verdict.passed and verdict.first_difference == first


def test_files_on_one_side_only(spark):
    expected = _lines(spark, "a", ["x"]).unionByName(_lines(spark, "b", ["y", "z"]))
    actual = _lines(spark, "a", ["x"]).unionByName(_lines(spark, "c", ["w"]))
    got = {r.file_name: (r.n_expected, r.n_actual, r.passed, r.first_difference) for r in result_verdicts(compare_results(expected, actual)).collect()}
    assert got == {"a": (1, 1, True, None), "b": (2, 0, False, 1), "c": (0, 1, False, 1)}
