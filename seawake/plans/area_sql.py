"""DuckDB statements for watch areas and incident checks."""

from seawake.plans.core_sql import (
    COLLISION_SUMMARY_SQL,
    DENIED_STATUS_LIST,
    EVENT_COLUMNS_SQL,
    FIND_ENCOUNTERS_SQL,
    KEYWORD_MATCH_SQL,
    MIN_SPEED_KEPT_SQL,
    REPORTS_SQL,
    encounters_sql,
    haversine_sql,
)
from seawake.plans.report_sql import VESSEL_LATEST_IDENTITY_SQL
from seawake.plans.report_sql import VALID_REPORTS_SQL

AREA_MEMBERSHIP_SQL = f"""
SELECT v.src_file, v.src_line, v.mmsi, v.ts, a.area_id,
       {haversine_sql('v.lat', 'v.lon', 'a.centre_lat', 'a.centre_lon', '3440.065e0')} AS dist_nm
FROM ({VALID_REPORTS_SQL}) v JOIN watch_areas a
  ON epoch(v.ts) >= epoch(a.starts_at) AND (a.ends_at IS NULL OR epoch(v.ts) < epoch(a.ends_at))
WHERE {haversine_sql('v.lat', 'v.lon', 'a.centre_lat', 'a.centre_lon', '3440.065e0')} <= a.radius_nm
"""

AREA_TRAFFIC_SUMMARY_SQL = f"""
WITH m AS ({AREA_MEMBERSHIP_SQL})
SELECT a.area_id, a.area_name, count(m.area_id) AS reports, count(DISTINCT m.mmsi) AS ships,
       min(m.ts) AS first_ts, max(m.ts) AS last_ts
FROM watch_areas a LEFT JOIN m ON m.area_id = a.area_id GROUP BY a.area_id, a.area_name
"""

INCIDENT_MATCHES_SQL = f"""
WITH i AS (SELECT * FROM incident_reports WHERE kind IN ('collision', 'near miss')),
h AS (
  SELECT i.incident_id, e.dist_m, e.time_1, e.time_2
  FROM i JOIN ({FIND_ENCOUNTERS_SQL}) e
    ON e.mmsi_1 = least(i.mmsi_a, i.mmsi_b) AND e.mmsi_2 = greatest(i.mmsi_a, i.mmsi_b)
  WHERE i.occurred_at IS NOT NULL
    AND abs(epoch(e.time_1) - epoch(i.occurred_at)) <= 7200
),
b AS (SELECT incident_id, min(dist_m) AS min_dist_m, arg_min(time_1, (dist_m, time_1, time_2)) AS closest_time
      FROM h GROUP BY incident_id)
SELECT i.incident_id, i.kind, b.incident_id IS NOT NULL AS matched, b.min_dist_m, b.closest_time
FROM i LEFT JOIN b USING (incident_id)
"""

INCIDENT_TRACKS_SQL = f"""
WITH s AS (
  SELECT DISTINCT incident_id, epoch(occurred_at) AS t, m AS mmsi
  FROM (SELECT incident_id, occurred_at, unnest([mmsi_a, mmsi_b]) AS m FROM incident_reports)
  WHERE occurred_at IS NOT NULL AND m IS NOT NULL
)
SELECT s.incident_id, v.mmsi, v.ts, v.lat, v.lon, v.sog, v.cog, v.nav_status
FROM s JOIN ({VALID_REPORTS_SQL}) v ON v.mmsi = s.mmsi
WHERE abs(epoch(v.ts) - s.t) <= 3600
"""

AREA_CLEAN_PINGS_SQL = f"""
WITH t AS (
  SELECT a.area_id, r.* FROM ({REPORTS_SQL}) r JOIN watch_areas a
    ON epoch(r.ts) >= epoch(a.starts_at) AND (a.ends_at IS NULL OR epoch(r.ts) < epoch(a.ends_at))
  WHERE r.mmsi IS NOT NULL AND r.lat IS NOT NULL AND NOT isnan(r.lat) AND r.lon IS NOT NULL AND NOT isnan(r.lon)
    AND r.sog IS NOT NULL AND NOT isnan(r.sog) AND r.mmsi BETWEEN 200000000 AND 799999999
    AND r.mobile_type IN ('Class A', 'Class B') AND r.lat BETWEEN 50 AND 70 AND r.lon BETWEEN 5 AND 35
    AND {haversine_sql('r.lat', 'r.lon', 'a.centre_lat', 'a.centre_lon', '3440.065e0')} <= a.radius_nm
),
p AS (
  SELECT *, lag(ts) OVER w AS prev_ts, lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon
  FROM t WINDOW w AS (PARTITION BY area_id, mmsi ORDER BY ts, lat, lon)
),
s AS (
  SELECT *, CASE WHEN epoch(ts) - epoch(prev_ts) > 0
    THEN {haversine_sql('prev_lat', 'prev_lon', 'lat', 'lon', '3440.065e0')} / ((epoch(ts) - epoch(prev_ts)) / 3600e0)
    ELSE 0e0 END AS speed
  FROM p
),
k AS (SELECT * FROM s WHERE speed <= 45 AND nav_status IS NOT NULL AND nav_status NOT IN ({DENIED_STATUS_LIST}))
SELECT area_id, mmsi, ts, lat, lon, sog, cog, nav_status, name, ship_type FROM k
WHERE (area_id, mmsi) IN (SELECT (area_id, mmsi) FROM k GROUP BY area_id, mmsi HAVING avg(sog) >= 1)
  AND sog >= 0.5 AND NOT ({KEYWORD_MATCH_SQL})
"""

AREA_ENCOUNTERS_SQL = encounters_sql(AREA_CLEAN_PINGS_SQL, part="area_id")

AREA_CLOSEST_ENCOUNTERS_SQL = f"""
SELECT area_id, {EVENT_COLUMNS_SQL} FROM ({AREA_ENCOUNTERS_SQL}) e
QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY dist_m, mmsi_1, mmsi_2, time_1, time_2) = 1
"""

RESPONDERS_NEAR_EVENT_SQL = f"""
WITH ev AS ({COLLISION_SUMMARY_SQL}),
rm AS (SELECT * FROM ({MIN_SPEED_KEPT_SQL}) m WHERE {KEYWORD_MATCH_SQL}),
j AS (
  SELECT rm.mmsi, rm.name, rm.ts, {haversine_sql('rm.lat', 'rm.lon', 'ev.mid_lat', 'ev.mid_lon', '3440.065e0')} AS d
  FROM rm, ev WHERE epoch(rm.ts) - epoch(ev.event_ts) BETWEEN 0 AND 7200
)
SELECT mmsi, min(name) AS name, min(ts) AS first_ts, min(d) AS min_dist_nm FROM j WHERE d <= 5 GROUP BY mmsi
"""

INCIDENT_VESSEL_MENTIONS_SQL = f"""
WITH n AS (
  SELECT mmsi, name, regexp_replace(lower(name), '\\s+', ' ', 'g') AS n
  FROM ({VESSEL_LATEST_IDENTITY_SQL}) v WHERE name IS NOT NULL AND length(name) >= 4
),
t AS (SELECT incident_id, regexp_replace(lower(narrative), '\\s+', ' ', 'g') AS t FROM incident_reports)
SELECT DISTINCT t.incident_id, n.mmsi, n.name FROM t JOIN n
  ON regexp_matches(t.t, '(^|[^\\pL\\pN])' || regexp_escape(n.n) || '([^\\pL\\pN]|$)')
"""
