"""DuckDB statements for ports, lanes, incident candidates and encounter motion."""

from seawake.plans.core_sql import CLEAN_PINGS_SQL, FIND_ENCOUNTERS_SQL, haversine_sql
from seawake.plans.report_sql import STOP_EPISODES_SQL, VALID_REPORTS_SQL
from seawake.plans.rollup_sql import SHIP_PAIR_ENCOUNTERS_SQL


def inside_sql(rows: str, kind: str) -> str:
    """Rows with the id of each chart area around them, by counting crossed edges."""
    return f"""
SELECT p.*, a.area_id, a.area_name, a.flow_deg FROM ({rows}) p JOIN chart_areas a ON a.kind = '{kind}'
WHERE len(list_filter(range(1, len(a.ring) + 1), lambda i:
  (a.ring[i].lon > p.lon) <> (a.ring[i % len(a.ring) + 1].lon > p.lon)
  AND p.lat < a.ring[i].lat + (p.lon - a.ring[i].lon) / (a.ring[i % len(a.ring) + 1].lon - a.ring[i].lon)
    * (a.ring[i % len(a.ring) + 1].lat - a.ring[i].lat))) % 2 = 1"""


VESSEL_PORT_CALLS_SQL = f"""
WITH v AS ({VALID_REPORTS_SQL}), i AS ({inside_sql('SELECT * FROM v', 'port')}),
t AS (SELECT DISTINCT mmsi, area_id, area_name, ts FROM i),
p AS (SELECT *, lag(ts) OVER (PARTITION BY mmsi, area_id ORDER BY ts) AS before FROM t),
f AS (SELECT *, CASE WHEN before IS NULL OR (epoch(ts) - epoch(before) > 1800
  AND EXISTS (SELECT 1 FROM v WHERE v.mmsi = p.mmsi AND v.ts > p.before AND v.ts < p.ts)) THEN 1 ELSE 0 END AS s FROM p),
n AS (SELECT *, sum(s) OVER (PARTITION BY mmsi, area_id ORDER BY ts) AS stay FROM f),
g AS (SELECT n.mmsi, n.area_id, n.area_name, stay, min(n.ts) AS arrived_at, max(n.ts) AS departed_at, count(*) AS reports
  FROM n JOIN i ON i.mmsi = n.mmsi AND i.area_id = n.area_id AND i.ts = n.ts GROUP BY ALL)
SELECT g.mmsi, area_id AS port_id, area_name AS port_name, arrived_at, departed_at, count(*) AS stops, g.reports
FROM g JOIN ({STOP_EPISODES_SQL}) e ON e.mmsi = g.mmsi
  AND least(epoch(departed_at), epoch(e.end_ts)) - greatest(epoch(arrived_at), epoch(e.start_ts)) >= 900
GROUP BY ALL
"""

PORT_VOYAGES_SQL = f"""
WITH c AS ({VESSEL_PORT_CALLS_SQL}),
v AS (SELECT a.mmsi, a.port_id AS from_port_id, a.departed_at, b.port_id AS to_port_id, b.arrived_at
  FROM c a JOIN c b ON b.mmsi = a.mmsi AND b.arrived_at > a.departed_at
  QUALIFY row_number() OVER (PARTITION BY a.mmsi, a.port_id, a.departed_at ORDER BY b.arrived_at, b.port_id) = 1),
s AS (SELECT *, lag(ts) OVER w AS pt, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon FROM ({CLEAN_PINGS_SQL}) q
  WINDOW w AS (PARTITION BY mmsi ORDER BY ts, lat, lon))
SELECT v.*, (epoch(arrived_at) - epoch(departed_at)) / 3600e0 AS hours,
  coalesce((SELECT sum({haversine_sql('plat', 'plon', 'lat', 'lon', '3440.065e0')}) FROM s
    WHERE s.mmsi = v.mmsi AND pt >= v.departed_at AND ts <= v.arrived_at), 0e0) AS distance_nm
FROM v
"""

LANE_WRONG_WAY_PASSAGES_SQL = f"""
WITH i AS (SELECT *, coalesce(cog >= 0 AND cog < 360
    AND least(abs(cog - flow_deg) % 360, 360 - abs(cog - flow_deg) % 360) > 135, false) AS w
  FROM ({inside_sql(CLEAN_PINGS_SQL, 'lane')}) x WHERE flow_deg IS NOT NULL),
p AS (SELECT *, lag(ts) OVER (PARTITION BY area_id, mmsi ORDER BY ts) AS before FROM i),
n AS (SELECT *, sum(CASE WHEN before IS NULL OR epoch(ts) - epoch(before) > 1800 THEN 1 ELSE 0 END)
  OVER (PARTITION BY area_id, mmsi ORDER BY ts) AS passage FROM p)
SELECT area_id, mmsi, min(ts) AS entered_at, max(ts) AS left_at, count(*) AS pings, count(*) FILTER (w) AS against_pings
FROM n GROUP BY area_id, mmsi, passage HAVING 2 * count(*) FILTER (w) > count(*)
"""

INCIDENT_CANDIDATE_SHIPS_SQL = f"""
WITH d AS (
  SELECT i.incident_id, v.mmsi, v.name, v.ts, i.mmsi_a, i.mmsi_b,
    {haversine_sql('v.lat', 'v.lon', 'i.lat', 'i.lon', '3440.065e0')} AS nm
  FROM incident_reports i JOIN ({VALID_REPORTS_SQL}) v ON abs(epoch(v.ts) - epoch(i.occurred_at)) <= 600
)
SELECT incident_id, mmsi, min(name) AS name, min(nm) AS min_dist_nm, arg_min(ts, (nm, ts)) AS closest_ts,
  coalesce(bool_or(mmsi = mmsi_a), false) OR coalesce(bool_or(mmsi = mmsi_b), false) AS named
FROM d WHERE nm <= 1 GROUP BY incident_id, mmsi
"""

ENCOUNTER_AFTERMATH_SQL = f"""
WITH s AS (
  SELECT mmsi_1, mmsi_2, mmsi_1 AS mmsi, closest_time_1 AS event_ts FROM ({SHIP_PAIR_ENCOUNTERS_SQL}) a
  UNION ALL SELECT mmsi_1, mmsi_2, mmsi_2, closest_time_2 FROM ({SHIP_PAIR_ENCOUNTERS_SQL}) b
),
r AS (SELECT s.*, epoch(v.ts) - epoch(s.event_ts) AS gap, (v.ts, v.src_file, v.src_line) AS o,
    CASE WHEN sog < 102.3 THEN sog END AS sog, CASE WHEN cog >= 0 AND cog < 360 THEN cog END AS cog
  FROM s LEFT JOIN ({VALID_REPORTS_SQL}) v ON v.mmsi = s.mmsi AND abs(epoch(v.ts) - epoch(s.event_ts)) <= 600),
g AS (SELECT mmsi_1, mmsi_2, mmsi, event_ts, count(*) FILTER (gap < 0) AS reports_before,
    count(*) FILTER (gap > 0) AS reports_after, avg(sog) FILTER (gap < 0) AS sog_before,
    avg(sog) FILTER (gap > 0) AS sog_after, arg_min(cog, o) FILTER (gap < 0 AND cog IS NOT NULL) AS a,
    arg_max(cog, o) FILTER (gap > 0 AND cog IS NOT NULL) AS b FROM r GROUP BY ALL)
SELECT mmsi_1, mmsi_2, mmsi, event_ts, reports_before, reports_after, sog_before, sog_after,
  least(abs(a - b), 360 - abs(a - b)) AS turn_deg FROM g
"""
