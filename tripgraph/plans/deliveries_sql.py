"""Reference SQL (DuckDB dialect) for the delivery and quality jobs."""

from __future__ import annotations

from tripgraph.plans.trips_sql import CURATED, strict

RIDE_COLUMNS = (
    "trip_id, start_time, stop_time, trip_duration, start_station_id, start_station_name, "
    "start_station_latitude, start_station_longitude, stop_station_id, stop_station_name, "
    "stop_station_latitude, stop_station_longitude, bike_id, user_type, birth_year, gender, source_file, received_at"
)

INGEST_RIDES_SQL = f"""WITH {CURATED}
SELECT {RIDE_COLUMNS} FROM trips"""

TIME_FORMAT_ERRORS_SQL = f"""SELECT trip_id, received_at, start_time, stop_time,
       CASE WHEN {strict('start_time')} IS NULL AND {strict('stop_time')} IS NULL THEN 'both'
            WHEN {strict('start_time')} IS NULL THEN 'start' ELSE 'stop' END AS problem
FROM rides WHERE {strict('start_time')} IS NULL OR {strict('stop_time')} IS NULL"""

DUPLICATE_DELIVERIES_SQL = """SELECT trip_id, count(*) AS rows,
       count(DISTINCT (start_time, stop_time, trip_duration, start_station_id, start_station_name,
                       start_station_latitude, start_station_longitude, stop_station_id, stop_station_name,
                       stop_station_latitude, stop_station_longitude, bike_id, user_type, birth_year, gender)) AS versions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM rides GROUP BY trip_id HAVING count(*) > 1"""

LATE_ARRIVALS_SQL = f"""WITH l AS (SELECT source_file, date_diff('second', {strict('stop_time')}, received_at) AS lag FROM rides)
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE lag > 86400) AS late_rows, CAST(max(lag) AS BIGINT) AS max_lag_seconds
FROM l GROUP BY source_file"""

RIDE_VALIDATION_SQL = f"""WITH r AS (
  SELECT rides.*, s.station_id IS NOT NULL AS s_known, t.station_id IS NOT NULL AS t_known
  FROM rides
  LEFT JOIN (SELECT DISTINCT station_id FROM docks) s ON s.station_id = rides.start_station_id
  LEFT JOIN (SELECT DISTINCT station_id FROM docks) t ON t.station_id = rides.stop_station_id
)
SELECT 'null_start_time' AS rule, count(*) FILTER (WHERE start_time IS NULL) AS rows FROM r
UNION ALL SELECT 'bad_start_time', count(*) FILTER (WHERE start_time IS NOT NULL AND {strict('start_time')} IS NULL) FROM r
UNION ALL SELECT 'bad_stop_time', count(*) FILTER (WHERE stop_time IS NOT NULL AND {strict('stop_time')} IS NULL) FROM r
UNION ALL SELECT 'null_bike', count(*) FILTER (WHERE bike_id IS NULL) FROM r
UNION ALL SELECT 'null_duration', count(*) FILTER (WHERE trip_duration IS NULL) FROM r
UNION ALL SELECT 'negative_duration', count(*) FILTER (WHERE trip_duration < 0) FROM r
UNION ALL SELECT 'null_stop_station', count(*) FILTER (WHERE stop_station_name IS NULL) FROM r
UNION ALL SELECT 'null_coordinates', count(*) FILTER (WHERE start_station_latitude IS NULL OR start_station_longitude IS NULL
                                                   OR stop_station_latitude IS NULL OR stop_station_longitude IS NULL) FROM r
UNION ALL SELECT 'zero_coordinates', count(*) FILTER (WHERE start_station_latitude = 0 OR start_station_longitude = 0
                                                   OR stop_station_latitude = 0 OR stop_station_longitude = 0) FROM r
UNION ALL SELECT 'unknown_station', count(*) FILTER (WHERE (start_station_id IS NOT NULL AND NOT s_known)
                                                  OR (stop_station_id IS NOT NULL AND NOT t_known)) FROM r
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT *, count(*) AS n FROM rides GROUP BY ALL)
UNION ALL SELECT 'resent_trip', count(*) FROM (SELECT trip_id FROM rides GROUP BY trip_id HAVING count(*) > 1)"""

# Jobs whose result SQL can state exactly, by job name.
ORACLE_SQL = {
    "ingest_rides": INGEST_RIDES_SQL,
    "time_format_errors": TIME_FORMAT_ERRORS_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "ride_validation": RIDE_VALIDATION_SQL,
}
