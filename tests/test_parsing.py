"""Raw trip lines: what the parser keeps and why it rejects the rest."""

from __future__ import annotations

from tripgraph.operators.parsing import parse_trip_lines

GOOD = "2031/05/01 00:41:46,2031/05/01 00:46:52,305,5999,Alder Ave,47.599018,-61.195320,1135,Glebe Ln,47.620701,-61.175785,22254,Subscriber,1979,0,900000000001"


def _swap(line, index, value):
    fields = line.split(",")
    fields[index] = value
    return ",".join(fields)


def test_rules_and_reasons(spark):
    # Lines below are made up for the test, one per rule.
    lines = [
        ("f1", 1, "\ufeff" + GOOD + "\r"),
        ("f1", 2, ""),
        ("f1", 3, "\r"),
        ("f1", 4, "start_time,stop_time,trip_duration,a,b,c,d,e,f,g,h,i,j,k,l,m"),
        ("f1", 5, _swap(GOOD, 4, "Alder, Ave")),
        ("f1", 6, _swap(GOOD, 2, "NaN")),
        ("f1", 7, _swap(GOOD, 2, "1e3")),
        ("f1", 8, _swap(_swap(GOOD, 11, ""), 15, "900000000002")),
        ("f1", 9, _swap(_swap(GOOD, 13, "\\N"), 15, "900000000003")),
        ("f1", 10, _swap(GOOD, 8, "")),
        ("f1", 11, _swap(GOOD, 0, "2031/02/30 00:41:46")),
        ("f2", 1, GOOD),
        ("f1", 12, GOOD[:40]),
        ("f1", 13, _swap(_swap(GOOD, 4, '"Alder Ave"'), 15, "900000000004")),
        ("f1", 14, _swap(GOOD, 5, "NaN")),
    ]
    frame = spark.createDataFrame(lines, "source_file string, line_no bigint, line string")
    trips, rejected = parse_trip_lines(frame)
    kept = {r.trip_id: r for r in trips.collect()}
    assert set(kept) == {900000000001, 900000000002, 900000000003, 900000000004}
    first = kept[900000000001]
    assert (first.source_file, first.line_no, first.start_station_name, first.trip_duration) == ("f1", 1, "Alder Ave", 305)
    assert first.stop_time == "2031/05/01 00:46:52" and first.gender == 0
    assert kept[900000000002].bike_id is None and kept[900000000003].birth_year is None
    assert kept[900000000004].start_station_name == '"Alder Ave"'
    reasons = {(r.source_file, r.line_no): r.reason for r in rejected.collect()}
    assert reasons == {
        ("f1", 4): "bad_time",
        ("f1", 5): "field_count",
        ("f1", 6): "bad_number",
        ("f1", 7): "bad_number",
        ("f1", 10): "empty_name",
        ("f1", 11): "bad_time",
        ("f2", 1): "duplicate",
        ("f1", 12): "field_count",
        ("f1", 14): "bad_number",
    }
    non_empty = len(lines) - 2
    assert trips.count() + rejected.count() == non_empty
