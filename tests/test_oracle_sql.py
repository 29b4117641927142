"""Every job with reference SQL returns exactly the rows that SQL returns in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.compare import TABLES, assert_same_rows, duckdb_rows
from tests.conftest import odd_dir
from tripgraph.plans import deliveries, deliveries_sql, links, links_sql, results, results_sql, trips, trips_sql

JOBS = {}
for module, sql_module in [
    (trips, trips_sql),
    (links, links_sql),
    (deliveries, deliveries_sql),
    (results, results_sql),
]:
    for name, sql in sql_module.ORACLE_SQL.items():
        JOBS[name] = (getattr(module, name), sql)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql_small(spark, small_dir, name):
    job, sql = JOBS[name]
    actual = [tuple(r) for r in job(spark, small_dir).collect()]
    assert_same_rows(actual, duckdb_rows(small_dir, sql), name)


@pytest.fixture(scope="module")
def odd_tables(data_root, tmp_path_factory):
    """The odd-row tables, minus trips whose versions tie on every ordering key yet differ.

    Which of those versions is the latest is not defined, so the curated
    trips of such a trip id may rightly differ between two engines.
    """
    folder = odd_dir(data_root)
    if folder is None:
        pytest.skip("no table copy with odd rows")
    out = tmp_path_factory.mktemp("odd")
    con = duckdb.connect()
    for name in TABLES:
        src = os.path.join(folder, f"{name}.parquet")
        if not os.path.exists(src):
            continue
        query = f"SELECT * FROM read_parquet('{src}')"
        if name == "rides":
            query = f"""WITH r AS ({query}),
            unclear AS (SELECT trip_id FROM r GROUP BY trip_id, received_at, stop_time, trip_duration
                        HAVING count(DISTINCT r) > 1)
            SELECT * FROM r WHERE trip_id NOT IN (SELECT trip_id FROM unclear)"""
        con.execute(f"COPY ({query}) TO '{out / (name + '.parquet')}' (FORMAT parquet)")
    return str(out)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql_odd_rows(spark, odd_tables, name):
    folder = odd_tables
    job, sql = JOBS[name]
    if name == "ingest_rides":
        # Versions tying on every ordering key may differ elsewhere; compare the keys only.
        actual = job(spark, folder).select("trip_id", "received_at", "stop_time", "trip_duration").collect()
        expected = duckdb_rows(folder, f"SELECT trip_id, received_at, stop_time, trip_duration FROM ({sql})")
        assert_same_rows([tuple(r) for r in actual], expected, name)
        return
    actual = [tuple(r) for r in job(spark, folder).collect()]
    assert_same_rows(actual, duckdb_rows(folder, sql), name)
