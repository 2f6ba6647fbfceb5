"""DuckDB statements for the encounter rollups and traffic statistics (exact ones only)."""

from seawake.plans.core_sql import CLEAN_PINGS_SQL, FIND_ENCOUNTERS_SQL, encounters_sql, haversine_sql

SHIP_PAIR_ENCOUNTERS_SQL = f"""
SELECT mmsi_1, mmsi_2,
       arg_min(vessel_1, (dist_m, time_1, time_2)) AS vessel_1, arg_min(vessel_2, (dist_m, time_1, time_2)) AS vessel_2,
       count(*) AS ping_pairs, min(dist_m) AS min_dist_m,
       arg_min(time_1, (dist_m, time_1, time_2)) AS closest_time_1, arg_min(time_2, (dist_m, time_1, time_2)) AS closest_time_2,
       min(time_bucket) AS first_bucket, max(time_bucket) AS last_bucket
FROM ({FIND_ENCOUNTERS_SQL}) e GROUP BY mmsi_1, mmsi_2
"""

TOP_SHIP_PAIRS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY min_dist_m, mmsi_1, mmsi_2) AS INTEGER) AS rank, *
FROM ({SHIP_PAIR_ENCOUNTERS_SQL}) p QUALIFY rank <= 10
"""

DAILY_ENCOUNTERS_SQL = f"""
WITH e AS (SELECT *, CAST(time_1 AS DATE) AS day FROM ({FIND_ENCOUNTERS_SQL}) x)
SELECT day, count(*) AS encounters, count(DISTINCT (mmsi_1, mmsi_2)) AS ship_pairs,
       (SELECT count(DISTINCT m) FROM (SELECT mmsi_1 AS m FROM e e2 WHERE e2.day = e.day
                                       UNION ALL SELECT mmsi_2 FROM e e3 WHERE e3.day = e.day)) AS ships,
       min(dist_m) AS min_dist_m
FROM e GROUP BY day
"""

ENCOUNTER_CELLS_SQL = f"""
SELECT CAST(floor(((lat_1 + lat_2) / 2) / 0.05e0) AS BIGINT) AS cell_lat,
       CAST(floor(((lon_1 + lon_2) / 2) / 0.05e0) AS BIGINT) AS cell_lon,
       count(*) AS encounters, count(DISTINCT (mmsi_1, mmsi_2)) AS ship_pairs, min(dist_m) AS min_dist_m
FROM ({FIND_ENCOUNTERS_SQL}) e GROUP BY ALL
"""

SHIP_TYPE_ENCOUNTER_MATRIX_SQL = f"""
WITH t AS (
  SELECT mmsi, upper(trim(ship_type)) AS t, count(*) AS n FROM ({CLEAN_PINGS_SQL}) c
  WHERE ship_type IS NOT NULL AND upper(trim(ship_type)) <> '' GROUP BY ALL
),
best AS (SELECT mmsi, arg_min(t, (-n, t)) AS t FROM t GROUP BY mmsi),
p AS (
  SELECT coalesce(b1.t, 'UNKNOWN') AS t1, coalesce(b2.t, 'UNKNOWN') AS t2, min_dist_m
  FROM ({SHIP_PAIR_ENCOUNTERS_SQL}) s LEFT JOIN best b1 ON b1.mmsi = s.mmsi_1 LEFT JOIN best b2 ON b2.mmsi = s.mmsi_2
)
SELECT least(t1, t2) AS type_1, greatest(t1, t2) AS type_2, count(*) AS ship_pairs, min(min_dist_m) AS min_dist_m
FROM p GROUP BY ALL
"""

ENCOUNTER_TRACKS_SQL = f"""
SELECT p.rank, c.mmsi, c.name, c.ts, c.lat, c.lon, c.sog
FROM ({TOP_SHIP_PAIRS_SQL}) p JOIN ({CLEAN_PINGS_SQL}) c ON c.mmsi IN (p.mmsi_1, p.mmsi_2)
WHERE c.ts BETWEEN p.closest_time_1 - INTERVAL 10 MINUTE AND p.closest_time_1 + INTERVAL 10 MINUTE
"""

SLIDING_WINDOW_ENCOUNTERS_SQL = f"""
SELECT mmsi_1, mmsi_2, vessel_1, vessel_2, time_1, time_2, lat_1, lon_1, lat_2, lon_2, course_diff, dist_m,
       sog_1, sog_2, CAST(epoch(time_2) - epoch(time_1) AS BIGINT) AS gap_s
FROM ({encounters_sql(CLEAN_PINGS_SQL, time_rule="abs(epoch(a.ts) - epoch(b.ts)) <= 60")}) e
"""


def _sensitivity_sql() -> str:
    parts = []
    for d in (100, 250, 500, 1000):
        for c in (0, 10, 20, 40):
            enc = encounters_sql(CLEAN_PINGS_SQL, max_dist=str(d), min_course=str(c))
            parts.append(
                f"SELECT CAST({d} AS INTEGER) AS max_dist_m, CAST({c} AS INTEGER) AS min_course_diff, "
                f"count(*) AS encounters, count(DISTINCT (mmsi_1, mmsi_2)) AS ship_pairs, min(dist_m) AS min_dist_m "
                f"FROM ({enc}) e"
            )
    return " UNION ALL ".join(parts)


ENCOUNTER_SENSITIVITY_SQL = _sensitivity_sql()

TRAFFIC_DENSITY_GRID_SQL = f"""
SELECT CAST(floor(lat / 0.05e0) AS BIGINT) AS cell_lat, CAST(floor(lon / 0.05e0) AS BIGINT) AS cell_lon,
       count(*) AS pings, count(DISTINCT mmsi) AS ships, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({CLEAN_PINGS_SQL}) c GROUP BY ALL
"""

CELL_MINUTE_HOTSPOTS_SQL = f"""
WITH k AS (
  SELECT CAST(floor(lat / 0.05e0) AS BIGINT) AS cell_lat, CAST(floor(lon / 0.05e0) AS BIGINT) AS cell_lon,
         CAST(floor(epoch(ts) / 60) AS BIGINT) AS time_bucket, mmsi, count(*) AS n
  FROM ({CLEAN_PINGS_SQL}) c GROUP BY ALL
),
g AS (
  SELECT cell_lat, cell_lon, time_bucket, sum(n) AS pings, count(*) AS ships,
         CAST((sum(n) * sum(n) - sum(n * n)) / 2 AS BIGINT) AS candidate_pairs
  FROM k GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY pings DESC, cell_lat, cell_lon, time_bucket) AS INTEGER) AS rank,
       cell_lat, cell_lon, time_bucket, CAST(pings AS BIGINT) AS pings, ships, candidate_pairs
FROM g QUALIFY rank <= 20
"""

ENCOUNTER_GROUPS_SQL = f"""
WITH RECURSIVE pairs AS ({SHIP_PAIR_ENCOUNTERS_SQL}),
e AS (SELECT mmsi_1 AS a, mmsi_2 AS b FROM pairs UNION SELECT mmsi_2, mmsi_1 FROM pairs),
walk(node, reach) AS (
  SELECT a, a FROM e
  UNION
  SELECT e.b, walk.reach FROM walk JOIN e ON e.a = walk.node
),
g AS (SELECT node AS mmsi, min(reach) AS group_id FROM walk GROUP BY node)
SELECT g.mmsi, g.group_id, (SELECT count(*) FROM g g2 WHERE g2.group_id = g.group_id) AS group_size,
       (SELECT count(*) FROM pairs p JOIN g g3 ON g3.mmsi = p.mmsi_1 WHERE g3.group_id = g.group_id) AS group_pairs
FROM g
"""

CLOSEST_APPROACH_SQL = f"""
WITH pairs AS ({SHIP_PAIR_ENCOUNTERS_SQL}),
pings AS (
  SELECT mmsi, CAST(epoch(ts) AS BIGINT) AS e, min(lat) AS lat, arg_min(lon, (lat, lon)) AS lon
  FROM ({CLEAN_PINGS_SQL}) c GROUP BY mmsi, ts
),
secs AS (
  SELECT mmsi_1, mmsi_2, unnest(range(first_bucket * 60 - 600, last_bucket * 60 + 660)) AS t FROM pairs
),
j AS (
  SELECT s.mmsi_1, s.mmsi_2, s.t,
         b1.e AS b1e, b1.lat AS b1lat, b1.lon AS b1lon, a1.e AS a1e, a1.lat AS a1lat, a1.lon AS a1lon
  FROM secs s
  ASOF JOIN pings b1 ON b1.mmsi = s.mmsi_1 AND b1.e <= s.t
  ASOF JOIN pings a1 ON a1.mmsi = s.mmsi_1 AND a1.e >= s.t
),
k AS (
  SELECT j.*, b2.e AS b2e, b2.lat AS b2lat, b2.lon AS b2lon, a2.e AS a2e, a2.lat AS a2lat, a2.lon AS a2lon
  FROM j
  ASOF JOIN pings b2 ON b2.mmsi = j.mmsi_2 AND b2.e <= j.t
  ASOF JOIN pings a2 ON a2.mmsi = j.mmsi_2 AND a2.e >= j.t
),
q AS (
  SELECT mmsi_1, mmsi_2, t,
    CASE WHEN a1e = b1e THEN b1lat ELSE b1lat + (a1lat - b1lat) * ((t - b1e) / (a1e - b1e)) END AS lat_1,
    CASE WHEN a1e = b1e THEN b1lon ELSE b1lon + (a1lon - b1lon) * ((t - b1e) / (a1e - b1e)) END AS lon_1,
    CASE WHEN a2e = b2e THEN b2lat ELSE b2lat + (a2lat - b2lat) * ((t - b2e) / (a2e - b2e)) END AS lat_2,
    CASE WHEN a2e = b2e THEN b2lon ELSE b2lon + (a2lon - b2lon) * ((t - b2e) / (a2e - b2e)) END AS lon_2
  FROM k WHERE t - b1e <= 60 AND a1e - t <= 60 AND t - b2e <= 60 AND a2e - t <= 60
),
d AS (SELECT mmsi_1, mmsi_2, t, {haversine_sql('lat_1', 'lon_1', 'lat_2', 'lon_2', '6371000e0')} AS dist FROM q),
best AS (SELECT mmsi_1, mmsi_2, min(dist) AS cpa_m, arg_min(t, (dist, t)) AS t FROM d GROUP BY ALL)
SELECT p.mmsi_1, p.mmsi_2, make_timestamp(b.t * 1000000) AS cpa_ts, b.cpa_m, p.min_dist_m AS ping_min_dist_m
FROM pairs p LEFT JOIN best b USING (mmsi_1, mmsi_2)
"""
