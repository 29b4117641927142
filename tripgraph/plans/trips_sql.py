"""Reference SQL (DuckDB dialect) for the trip jobs, used to test them.

Each constant states what one job returns over the stored tables, written
plainly with window functions; the Spark jobs compute the same rows without
per-key windows. Times are parsed with the same readable-shape rules.
"""

from __future__ import annotations

SLASH = r"[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"


def strict(col: str) -> str:
    """SQL: ``col`` as a timestamp when it is ``yyyy/MM/dd HH:mm:ss`` with a real date."""
    return f"(CASE WHEN regexp_full_match({col}, '{SLASH}') THEN try_strptime({col}, '%Y/%m/%d %H:%M:%S') END)"


def readable(col: str) -> str:
    """SQL: ``col`` as a timestamp in the stored or the ISO shape."""
    iso = f"(CASE WHEN regexp_full_match({col}, '{ISO}') THEN try_strptime({col}, '%Y-%m-%dT%H:%M:%S') END)"
    return f"coalesce({strict(col)}, {iso})"


CURATED = """trips AS (
  SELECT * FROM rides
  QUALIFY row_number() OVER (
    PARTITION BY trip_id
    ORDER BY received_at DESC NULLS LAST, stop_time DESC NULLS LAST, trip_duration DESC NULLS LAST) = 1
)"""

SEQUENCED = f"""{CURATED},
ordered AS (
  SELECT *, {readable('start_time')} AS st, {readable('stop_time')} AS sp FROM trips
),
seq AS (
  SELECT *, row_number() OVER w AS seq,
         lead(trip_id) OVER w AS next_trip_id,
         lead(start_time) OVER w AS next_start_time,
         lead(start_station_name) OVER w AS next_start_name,
         lead(st) OVER w AS next_st
  FROM ordered WHERE bike_id IS NOT NULL AND st IS NOT NULL
  WINDOW w AS (PARTITION BY bike_id ORDER BY st, trip_id)
)"""

STATION_TRAFFIC_SQL = f"""WITH {CURATED},
ends AS (
  SELECT start_station_name AS station, 1 AS dep, 0 AS arr FROM trips WHERE start_station_name IS NOT NULL
  UNION ALL
  SELECT stop_station_name, 0, 1 FROM trips WHERE stop_station_name IS NOT NULL
)
SELECT station, CAST(sum(dep) AS BIGINT) AS num_departure_trips, CAST(sum(arr) AS BIGINT) AS num_arrival_trips
FROM ends GROUP BY station"""

TOP_BIKES_SQL = f"""WITH {CURATED}
SELECT bike_id, CAST(sum(trip_duration) AS BIGINT) AS totalTime, count(trip_duration) AS numTrips
FROM trips WHERE bike_id IS NOT NULL
GROUP BY bike_id ORDER BY totalTime DESC NULLS LAST, bike_id LIMIT 10"""

MOVES = f"""{SEQUENCED},
moves AS (
  SELECT bike_id, seq, stop_time AS start_time, stop_station_name AS start_station_name,
         next_start_time AS stop_time, next_start_name AS stop_station_name
  FROM seq
  WHERE next_trip_id IS NOT NULL AND stop_station_name IS NOT NULL AND next_start_name IS NOT NULL
    AND stop_station_name <> next_start_name
)"""

BIKE_RELOCATIONS_SQL = f"""WITH {MOVES}
SELECT start_time, start_station_name, stop_time, stop_station_name FROM moves WHERE bike_id = 35143 ORDER BY seq"""

FLEET_RELOCATIONS_SQL = f"""WITH {MOVES}
SELECT bike_id, start_time, start_station_name, stop_time, stop_station_name FROM moves"""

RELOCATION_FLOWS_SQL = f"""WITH {MOVES}
SELECT start_station_name AS from_station, stop_station_name AS to_station, count(*) AS moves FROM moves GROUP BY ALL"""

STATION_RELOCATION_BALANCE_SQL = f"""WITH {MOVES},
ends AS (
  SELECT start_station_name AS station, 1 AS o, 0 AS i FROM moves
  UNION ALL SELECT stop_station_name, 0, 1 FROM moves
)
SELECT station, CAST(sum(o) AS BIGINT) AS moved_out, CAST(sum(i) AS BIGINT) AS moved_in FROM ends GROUP BY station"""


def _loop_sql(k: int) -> str:
    legs = ", ".join(
        f"lead(start_time, {i}) OVER w AS t{i}, lead(stop_time, {i}) OVER w AS u{i}, "
        f"lead(start_station_name, {i}) OVER w AS a{i}, lead(stop_station_name, {i}) OVER w AS b{i}"
        for i in range(k)
    )
    conds = [f"t{k - 1} IS NOT NULL"]
    conds += [f"a{i} IS NOT NULL AND b{i} IS NOT NULL" for i in range(k)]
    conds += [f"a{i} = b{i - 1}" for i in range(1, k)]
    conds.append(f"b{k - 1} = a0")
    conds += [f"a{i} <> a{j}" for i in range(k) for j in range(i + 1, k)]
    cols = ", ".join(
        f"t{i} AS start_time_{i}, u{i} AS stop_time_{i}, a{i} AS start_station_name_{i}, b{i} AS stop_station_name_{i}"
        for i in range(k)
    )
    return f"""WITH {SEQUENCED},
runs AS (SELECT bike_id, seq, {legs} FROM seq WINDOW w AS (PARTITION BY bike_id ORDER BY seq))
SELECT bike_id, {cols} FROM runs WHERE {' AND '.join(conds)}"""


TRIP_LOOPS_SQL = _loop_sql(5)

LOOP_COUNTS_BY_SIZE_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT {k} AS k, CAST(count(*) AS BIGINT) AS loops FROM ({_loop_sql(k)})" for k in range(1, 7)
) + "\n) ORDER BY k"

BIKE_HISTORY_SQL = f"""WITH {SEQUENCED}
SELECT CAST(seq AS INTEGER) AS seq, trip_id, start_time, stop_time, trip_duration, start_station_name, stop_station_name
FROM seq WHERE bike_id = 35143"""

TRIP_SUCCESSORS_SQL = f"""WITH {SEQUENCED},
nxt AS (
  SELECT trip_id, bike_id, list_filter([lead(trip_id, 1) OVER w, lead(trip_id, 2) OVER w,
                                         lead(trip_id, 3) OVER w, lead(trip_id, 4) OVER w], lambda x: x IS NOT NULL) AS next_trip_ids
  FROM seq WINDOW w AS (PARTITION BY bike_id ORDER BY seq)
)
SELECT trip_id, bike_id, next_trip_ids FROM nxt"""

BIKE_IDLE_TIMES_SQL = f"""WITH {SEQUENCED},
gaps AS (
  SELECT bike_id, CASE WHEN next_st IS NOT NULL AND sp IS NOT NULL THEN date_diff('second', sp, next_st) END AS gap FROM seq
)
SELECT bike_id, count(gap) AS n_gaps, CAST(sum(gap) AS BIGINT) AS total_idle_seconds, CAST(max(gap) AS BIGINT) AS max_idle_seconds
FROM gaps GROUP BY bike_id"""

OVERLAPPING_TRIPS_SQL = f"""WITH {SEQUENCED}
SELECT bike_id, trip_id, next_trip_id, CAST(date_diff('second', next_st, sp) AS BIGINT) AS overlap_seconds
FROM seq WHERE next_st IS NOT NULL AND sp IS NOT NULL AND date_diff('second', next_st, sp) > 0"""

STATION_EDGES_SQL = f"""WITH {CURATED}
SELECT DISTINCT start_station_name AS source, stop_station_name AS target
FROM trips WHERE start_station_name IS NOT NULL AND stop_station_name IS NOT NULL"""

STATION_ADJACENCY_SQL = f"""WITH {CURATED}
SELECT start_station_name, list_sort(list(DISTINCT stop_station_name)) AS neighbours,
       count(DISTINCT stop_station_name) AS num_neighbours
FROM trips WHERE start_station_name IS NOT NULL AND stop_station_name IS NOT NULL
GROUP BY start_station_name"""

STATION_DEGREES_SQL = f"""WITH {CURATED},
e AS (SELECT DISTINCT start_station_name AS s, stop_station_name AS t FROM trips
      WHERE start_station_name IS NOT NULL AND stop_station_name IS NOT NULL),
ends AS (SELECT s AS station, 1 AS o, 0 AS i FROM e UNION ALL SELECT t, 0, 1 FROM e)
SELECT station, CAST(sum(o) AS BIGINT) AS out_neighbours, CAST(sum(i) AS BIGINT) AS in_neighbours FROM ends GROUP BY station"""


def unrolled_pagerank(edges: str, rounds: int = 10, reset: float = 0.15) -> str:
    """SQL: fixed-round unnormalised PageRank over ``edges(s, t)`` (distinct, non-NULL), as CTEs."""
    parts = [
        f"d AS (SELECT s, count(*) AS deg FROM {edges} GROUP BY s)",
        "r0 AS (SELECT s AS id, CAST(1.0 AS DOUBLE) AS pr FROM d)",
    ]
    for i in range(1, rounds + 1):
        parts.append(
            f"r{i} AS MATERIALIZED (SELECT v.id, CAST({reset} AS DOUBLE) + CAST({1 - reset} AS DOUBLE) * coalesce(x.rs, 0) AS pr "
            f"FROM r0 v LEFT JOIN (SELECT e.t AS id, sum(p.pr / d.deg) AS rs FROM {edges} e "
            f"JOIN d ON e.s = d.s JOIN r{i - 1} p ON p.id = e.s GROUP BY e.t) x ON x.id = v.id)"
        )
    return ",\n".join(parts) + f"\nSELECT id, pr AS pagerank FROM r{rounds}"


STATION_PAGERANK_SQL = f"""WITH {CURATED},
station_edges AS (SELECT DISTINCT start_station_name AS s, stop_station_name AS t FROM trips
                  WHERE start_station_name IS NOT NULL AND stop_station_name IS NOT NULL),
ranks AS (WITH {unrolled_pagerank('station_edges')})
SELECT id AS station_name, pagerank FROM ranks"""

STATION_TRAVEL_GRAPH_SQL = f"""WITH {CURATED},
u AS (
  SELECT least(start_station_id, stop_station_id) AS a, greatest(start_station_id, stop_station_id) AS b,
         CAST(greatest(1, min(trip_duration)) AS BIGINT) AS w
  FROM trips
  WHERE start_station_id IS NOT NULL AND stop_station_id IS NOT NULL AND start_station_id <> stop_station_id
    AND trip_duration IS NOT NULL
  GROUP BY 1, 2
)
SELECT a AS source, b AS target, w AS weight FROM u UNION ALL SELECT b, a, w FROM u"""

STATION_TRAFFIC_BY_ID_SQL = f"""WITH {CURATED},
ends AS (
  SELECT start_station_id AS station_id, 1 AS dep, 0 AS arr FROM trips WHERE start_station_id IS NOT NULL
  UNION ALL SELECT stop_station_id, 0, 1 FROM trips WHERE stop_station_id IS NOT NULL
),
c AS (SELECT station_id, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals FROM ends GROUP BY 1)
SELECT c.station_id, d.station_name, c.departures, c.arrivals FROM c LEFT JOIN docks d USING (station_id)"""

STATION_CATALOG_CHECK_SQL = f"""WITH {CURATED},
ends AS (
  SELECT start_station_id AS station_id, start_station_name AS station_name FROM trips WHERE start_station_id IS NOT NULL
  UNION ALL SELECT stop_station_id, stop_station_name FROM trips WHERE stop_station_id IS NOT NULL
),
u AS (SELECT station_id, station_name, count(*) AS uses FROM ends GROUP BY ALL)
SELECT u.station_id, u.station_name, d.station_name AS catalog_name, u.uses
FROM u LEFT JOIN docks d USING (station_id)
WHERE d.station_name IS NULL OR u.station_name IS DISTINCT FROM d.station_name"""

ROUTE_FLOWS_SQL = f"""WITH {CURATED}
SELECT start_station_name, stop_station_name, count(*) AS trips,
       CAST(sum(trip_duration) AS BIGINT) AS total_duration, avg(trip_duration) AS avg_duration
FROM trips WHERE start_station_name IS NOT NULL AND stop_station_name IS NOT NULL GROUP BY ALL"""

TOP_ROUTES_SQL = f"""WITH {CURATED},
f AS (SELECT start_station_name, stop_station_name, count(*) AS trips FROM trips
      WHERE start_station_name IS NOT NULL AND stop_station_name IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, start_station_name, stop_station_name) AS INTEGER) AS rank,
       start_station_name, stop_station_name, trips
FROM f ORDER BY rank LIMIT 20"""

HOURLY_STATION_DEPARTURES_SQL = f"""WITH {CURATED}
SELECT start_station_name AS station, date_trunc('hour', {readable('start_time')}) AS hour, count(*) AS departures
FROM trips WHERE start_station_name IS NOT NULL AND {readable('start_time')} IS NOT NULL GROUP BY ALL"""

DAILY_STATION_BALANCE_SQL = f"""WITH {CURATED},
ends AS (
  SELECT start_station_name AS station, CAST({readable('start_time')} AS DATE) AS day, 1 AS dep, 0 AS arr FROM trips
  UNION ALL
  SELECT stop_station_name, CAST({readable('stop_time')} AS DATE), 0, 1 FROM trips
)
SELECT station, day, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM ends WHERE station IS NOT NULL AND day IS NOT NULL GROUP BY ALL"""

STATION_OCCUPANCY_SWING_SQL = f"""WITH {CURATED},
ev AS (
  SELECT start_station_name AS station, {readable('start_time')} AS ts, 1 AS kind, -1 AS delta, trip_id FROM trips
  UNION ALL
  SELECT stop_station_name, {readable('stop_time')}, 0, 1, trip_id FROM trips
),
walk AS (
  SELECT station, CAST(ts AS DATE) AS day,
         sum(delta) OVER (PARTITION BY station, CAST(ts AS DATE) ORDER BY ts, kind, trip_id ROWS UNBOUNDED PRECEDING) AS run
  FROM ev WHERE station IS NOT NULL AND ts IS NOT NULL
)
SELECT station, day, CAST(greatest(0, max(run)) AS BIGINT) AS max_balance, CAST(least(0, min(run)) AS BIGINT) AS min_balance
FROM walk GROUP BY ALL"""

BIKE_DAILY_USAGE_SQL = f"""WITH {CURATED}
SELECT bike_id, CAST({readable('start_time')} AS DATE) AS day, count(*) AS trips, CAST(sum(trip_duration) AS BIGINT) AS ride_seconds
FROM trips WHERE bike_id IS NOT NULL AND {readable('start_time')} IS NOT NULL GROUP BY ALL"""

BIKE_FLEET_SUMMARY_SQL = f"""WITH {CURATED},
names AS (
  SELECT bike_id, start_station_name AS name FROM trips UNION SELECT bike_id, stop_station_name FROM trips
),
s AS (SELECT bike_id, count(name) AS stations FROM names GROUP BY bike_id)
SELECT t.bike_id, count(*) AS trips, CAST(sum(trip_duration) AS BIGINT) AS ride_seconds,
       min({readable('start_time')}) AS first_start, max({readable('stop_time')}) AS last_stop,
       any_value(s.stations) AS stations
FROM trips t JOIN s USING (bike_id) WHERE t.bike_id IS NOT NULL GROUP BY t.bike_id"""

ROUND_TRIPS_SQL = f"""WITH {CURATED}
SELECT start_station_name AS station, count(*) AS trips,
       count(*) FILTER (WHERE stop_station_name = start_station_name) AS round_trips,
       count(*) FILTER (WHERE stop_station_name = start_station_name) / count(*) AS share
FROM trips WHERE start_station_name IS NOT NULL GROUP BY 1"""

USER_TYPE_MIX_BY_STATION_SQL = f"""WITH {CURATED}
SELECT start_station_name AS station,
       count(*) FILTER (WHERE user_type = 'Subscriber') AS subscriber_trips,
       count(*) FILTER (WHERE user_type = 'Customer') AS customer_trips,
       count(*) FILTER (WHERE user_type IS NULL OR user_type NOT IN ('Subscriber', 'Customer')) AS other_trips
FROM trips WHERE start_station_name IS NOT NULL GROUP BY 1"""

RIDER_AGE_PROFILE_SQL = f"""WITH {CURATED}
SELECT coalesce(user_type, 'unknown') AS user_type,
       CASE WHEN birth_year IS NULL OR birth_year < 1920 OR birth_year > 2015 THEN 'unknown'
            ELSE CAST(CAST(floor((2031 - birth_year) / 10) * 10 AS INTEGER) AS VARCHAR) || '-' ||
                 CAST(CAST(floor((2031 - birth_year) / 10) * 10 + 9 AS INTEGER) AS VARCHAR) END AS band,
       count(*) AS trips
FROM trips GROUP BY ALL"""

DURATION_HISTOGRAM_SQL = f"""WITH {CURATED}
SELECT CAST(CASE WHEN trip_duration < 0 THEN -1 WHEN trip_duration >= 3600 THEN 60 ELSE trip_duration // 60 END AS INTEGER) AS bucket,
       count(*) AS trips
FROM trips WHERE trip_duration IS NOT NULL GROUP BY 1"""

BUSIEST_HOURS_SQL = f"""WITH {CURATED},
t AS (SELECT {readable('start_time')} AS st FROM trips)
SELECT CASE WHEN dayofweek(st) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(hour(st) AS INTEGER) AS hour, count(*) AS trips
FROM t WHERE st IS NOT NULL GROUP BY ALL"""

HUB_SHARE_BY_DAY_SQL = f"""WITH {CURATED},
d AS (SELECT CAST({readable('start_time')} AS DATE) AS day, start_station_id AS s FROM trips),
u AS (SELECT * FROM d WHERE day IS NOT NULL AND s IS NOT NULL),
hub AS (SELECT s FROM u GROUP BY s ORDER BY count(*) DESC, s LIMIT 1)
SELECT day, (SELECT s FROM hub) AS hub_station_id, count(*) AS trips,
       count(*) FILTER (WHERE s = (SELECT s FROM hub)) AS hub_trips,
       count(*) FILTER (WHERE s = (SELECT s FROM hub)) / count(*) AS share
FROM u GROUP BY day"""

TRIP_DISTANCE_SQL = f"""WITH {CURATED},
c AS (
  SELECT trip_id, trip_duration,
         radians(CAST(start_station_latitude AS DOUBLE)) AS p1, radians(CAST(stop_station_latitude AS DOUBLE)) AS p2,
         radians(CAST(stop_station_latitude AS DOUBLE)) - radians(CAST(start_station_latitude AS DOUBLE)) AS dp,
         radians(CAST(stop_station_longitude AS DOUBLE)) - radians(CAST(start_station_longitude AS DOUBLE)) AS dl
  FROM trips
  WHERE start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL
    AND stop_station_latitude IS NOT NULL AND stop_station_longitude IS NOT NULL
    AND start_station_latitude <> 0 AND start_station_longitude <> 0
    AND stop_station_latitude <> 0 AND stop_station_longitude <> 0
),
d AS (SELECT trip_id, trip_duration, 2 * 6371.0 * asin(sqrt(pow(sin(dp / 2), 2) + cos(p1) * cos(p2) * pow(sin(dl / 2), 2))) AS km FROM c)
SELECT trip_id, km AS distance_km, CASE WHEN trip_duration > 0 THEN km / (trip_duration / 3600.0) END AS speed_kmh FROM d"""

DURATION_MISMATCH_SQL = f"""WITH {CURATED},
t AS (SELECT trip_id, trip_duration, date_diff('second', {readable('start_time')}, {readable('stop_time')}) AS e FROM trips)
SELECT trip_id, trip_duration, CAST(e AS BIGINT) AS elapsed_seconds FROM t
WHERE trip_duration IS NOT NULL AND e IS NOT NULL AND abs(trip_duration - e) > 60"""

# Jobs whose result SQL can state exactly, by job name.
NIGHTLY_STATION_STOCK_SQL = f"""WITH {CURATED},
days AS (SELECT CAST(unnest(generate_series(DATE '2031-05-01', DATE '2031-07-31', INTERVAL 1 DAY)) AS DATE) AS day),
begun AS (
  SELECT day, stop_station_id, {readable('stop_time')} AS sp
  FROM trips JOIN days ON {readable('start_time')} < day + INTERVAL 1 DAY
  WHERE bike_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY bike_id, day ORDER BY {readable('start_time')} DESC, trip_id DESC) = 1
),
standing AS (
  SELECT stop_station_id AS station_id, day, count(*) AS bikes
  FROM begun WHERE sp < day + INTERVAL 1 DAY GROUP BY ALL
)
SELECT station_id, day, coalesce(bikes, 0) AS bikes, capacity - coalesce(bikes, 0) AS free_docks
FROM docks CROSS JOIN days LEFT JOIN standing USING (station_id, day)"""

ORACLE_SQL = {
    "nightly_station_stock": NIGHTLY_STATION_STOCK_SQL,
    "station_traffic": STATION_TRAFFIC_SQL,
    "top_bikes": TOP_BIKES_SQL,
    "bike_relocations": BIKE_RELOCATIONS_SQL,
    "fleet_relocations": FLEET_RELOCATIONS_SQL,
    "relocation_flows": RELOCATION_FLOWS_SQL,
    "station_relocation_balance": STATION_RELOCATION_BALANCE_SQL,
    "trip_loops": TRIP_LOOPS_SQL,
    "loop_counts_by_size": LOOP_COUNTS_BY_SIZE_SQL,
    "bike_history": BIKE_HISTORY_SQL,
    "trip_successors": TRIP_SUCCESSORS_SQL,
    "bike_idle_times": BIKE_IDLE_TIMES_SQL,
    "overlapping_trips": OVERLAPPING_TRIPS_SQL,
    "station_edges": STATION_EDGES_SQL,
    "station_adjacency": STATION_ADJACENCY_SQL,
    "station_degrees": STATION_DEGREES_SQL,
    "station_pagerank": STATION_PAGERANK_SQL,
    "station_travel_graph": STATION_TRAVEL_GRAPH_SQL,
    "station_traffic_by_id": STATION_TRAFFIC_BY_ID_SQL,
    "station_catalog_check": STATION_CATALOG_CHECK_SQL,
    "route_flows": ROUTE_FLOWS_SQL,
    "top_routes": TOP_ROUTES_SQL,
    "hourly_station_departures": HOURLY_STATION_DEPARTURES_SQL,
    "daily_station_balance": DAILY_STATION_BALANCE_SQL,
    "station_occupancy_swing": STATION_OCCUPANCY_SWING_SQL,
    "bike_daily_usage": BIKE_DAILY_USAGE_SQL,
    "bike_fleet_summary": BIKE_FLEET_SUMMARY_SQL,
    "round_trips": ROUND_TRIPS_SQL,
    "user_type_mix_by_station": USER_TYPE_MIX_BY_STATION_SQL,
    "rider_age_profile": RIDER_AGE_PROFILE_SQL,
    "duration_histogram": DURATION_HISTOGRAM_SQL,
    "busiest_hours": BUSIEST_HOURS_SQL,
    "hub_share_by_day": HUB_SHARE_BY_DAY_SQL,
    "trip_distance": TRIP_DISTANCE_SQL,
    "duration_mismatch": DURATION_MISMATCH_SQL,
}
