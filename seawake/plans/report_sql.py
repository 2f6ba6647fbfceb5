"""DuckDB statements for validation, de-duplication, ship state and feed checks."""

from seawake.plans.core_sql import REPORTS_SQL, haversine_sql

REASON_SQL = """CASE
  WHEN ts IS NULL THEN 'bad_time'
  WHEN mmsi IS NULL OR lat IS NULL OR isnan(lat) OR lon IS NULL OR isnan(lon) OR sog IS NULL OR isnan(sog)
    THEN 'missing_field'
  WHEN ts < TIMESTAMP '2021-12-01 00:00:00' OR ts >= TIMESTAMP '2022-01-01 00:00:00' THEN 'out_of_period'
  WHEN mmsi NOT BETWEEN 200000000 AND 799999999 THEN 'bad_mmsi'
  WHEN mobile_type IS NULL OR mobile_type NOT IN ('Class A', 'Class B') THEN 'bad_class'
  WHEN NOT (lat BETWEEN 50 AND 70 AND lon BETWEEN 5 AND 35) THEN 'out_of_region'
END"""

VALIDATE_REPORTS_SQL = f"SELECT src_file, src_line, mmsi, ts, {REASON_SQL} AS reason FROM ({REPORTS_SQL}) r"

VALID_REPORTS_SQL = f"SELECT * FROM ({REPORTS_SQL}) r WHERE ({REASON_SQL}) IS NULL"

CONTENT = ("ts_text, mobile_type, mmsi, lat, lon, nav_status, rot, sog, cog, heading, imo, callsign, name, "
           "ship_type, destination")

DEDUPE_REPORTS_SQL = f"""
SELECT {CONTENT}, arg_min(src_file, (src_file, src_line)) AS src_file, arg_min(src_line, (src_file, src_line)) AS src_line
FROM ais_reports GROUP BY {CONTENT}
"""

LATEST_POSITIONS_SQL = f"""
SELECT mmsi, ts, lat, lon, sog, cog, nav_status, name, src_file, src_line FROM ({VALID_REPORTS_SQL}) v
QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY ts DESC, src_file DESC, src_line DESC) = 1
"""

VESSEL_NAME_HISTORY_SQL = f"""
WITH n AS (
  SELECT mmsi, ts, src_file, src_line, trim(name) AS name FROM ({VALID_REPORTS_SQL}) v
  WHERE name IS NOT NULL AND trim(name) <> ''
),
f AS (
  SELECT *, lag(name) OVER (PARTITION BY mmsi ORDER BY ts, src_file, src_line) AS prev_name FROM n
),
r AS (
  SELECT *, sum(CASE WHEN prev_name IS NULL OR prev_name <> name THEN 1 ELSE 0 END) OVER (
      PARTITION BY mmsi ORDER BY ts, src_file, src_line RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM f
),
g AS (SELECT mmsi, run, min(name) AS name, min(ts) AS valid_from, count(*) AS reports FROM r GROUP BY mmsi, run)
SELECT mmsi, name, valid_from, lead(valid_from) OVER (PARTITION BY mmsi ORDER BY run) AS valid_to, reports FROM g
"""


def _latest_usable(field: str, extra: str = "") -> str:
    cond = f"{field} IS NOT NULL AND trim({field}) <> ''{extra}"
    return f"arg_max(trim({field}), (ts, src_file, src_line)) FILTER (WHERE {cond}) AS {field}"


RAW_WITH_TIME_SQL = r"""
SELECT *, CASE WHEN regexp_full_match(ts_text, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
               THEN try_strptime(ts_text, '%d/%m/%Y %H:%M:%S') END AS ts
FROM ais_reports
"""

VESSEL_LATEST_IDENTITY_SQL = f"""
WITH v AS (SELECT * FROM ({RAW_WITH_TIME_SQL}) r WHERE ({REASON_SQL}) IS NULL)
SELECT mmsi, {_latest_usable('name')}, {_latest_usable('ship_type')},
       {_latest_usable('callsign', " AND trim(callsign) <> 'Unknown'")},
       {_latest_usable('imo', " AND trim(imo) <> 'Unknown'")}, {_latest_usable('destination')},
       max(ts) AS last_seen, count(*) AS reports
FROM v GROUP BY mmsi
"""

STOP_EPISODES_SQL = f"""
WITH v AS (
  SELECT mmsi, ts, src_file, src_line, lat, lon, nav_status, coalesce(sog < 0.5, FALSE) AS slow
  FROM ({VALID_REPORTS_SQL}) x
),
f AS (SELECT *, lag(slow) OVER (PARTITION BY mmsi ORDER BY ts, src_file, src_line) AS prev_slow FROM v),
r AS (
  SELECT *, sum(CASE WHEN slow AND NOT coalesce(prev_slow, FALSE) THEN 1 ELSE 0 END) OVER (
      PARTITION BY mmsi ORDER BY ts, src_file, src_line RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM f
),
s AS (SELECT * FROM r WHERE slow),
st AS (
  SELECT mmsi, run, arg_min(nav_status, (-n, nav_status)) AS status FROM (
    SELECT mmsi, run, nav_status, count(*) AS n FROM s WHERE nav_status IS NOT NULL GROUP BY ALL) GROUP BY ALL
)
SELECT s.mmsi, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS reports, avg(lat) AS mean_lat,
       avg(lon) AS mean_lon, any_value(st.status) AS status
FROM s LEFT JOIN st USING (mmsi, run)
GROUP BY s.mmsi, s.run HAVING epoch(max(ts)) - epoch(min(ts)) >= 900
"""

NAV_STATUS_TRANSITIONS_SQL = f"""
WITH v AS (
  SELECT mmsi, nav_status, lag(nav_status) OVER (PARTITION BY mmsi ORDER BY ts, src_file, src_line) AS prev
  FROM ({VALID_REPORTS_SQL}) x WHERE nav_status IS NOT NULL
)
SELECT prev AS from_status, nav_status AS to_status, count(*) AS transitions, count(DISTINCT mmsi) AS ships
FROM v WHERE prev IS NOT NULL AND prev <> nav_status GROUP BY ALL
"""

FEED_COMPLETENESS_SQL = """
WITH d AS (
  SELECT file_name, min(file_day) AS file_day, count(*) AS deliveries, min(delivered_at) AS first_delivered_at,
         max(delivered_at) AS last_delivered_at
  FROM feed_files GROUP BY file_name
),
r AS (
  SELECT src_file, count(*) AS rows, count(DISTINCT src_line) AS distinct_lines, max(src_line) AS max_line
  FROM ais_reports GROUP BY src_file
)
SELECT file_name, file_day, deliveries, first_delivered_at, last_delivered_at,
       coalesce(rows, 0) AS rows, coalesce(distinct_lines, 0) AS distinct_lines, max_line,
       coalesce(max_line - distinct_lines, 0) AS missing_lines, coalesce(rows, 0) - coalesce(distinct_lines, 0)
         AS repeated_rows
FROM d LEFT JOIN r ON r.src_file = d.file_name
"""

LATE_REPORT_STATS_SQL = f"""
WITH f AS (SELECT DISTINCT file_name, file_day FROM feed_files),
r AS (SELECT src_file, CAST(ts AS DATE) AS day FROM ({REPORTS_SQL}) x),
j AS (SELECT f.file_day, r.day FROM r JOIN f ON f.file_name = r.src_file),
s AS (
  SELECT file_day, count(*) AS reports, count(*) FILTER (WHERE day < file_day) AS late_reports,
         CAST(max(date_diff('day', day, file_day)) FILTER (WHERE day < file_day) AS INTEGER) AS max_days_late
  FROM j GROUP BY file_day
)
SELECT d.file_day, coalesce(reports, 0) AS reports, coalesce(late_reports, 0) AS late_reports, max_days_late
FROM (SELECT DISTINCT file_day FROM feed_files) d LEFT JOIN s USING (file_day)
"""

MMSI_CONFLICTS_SQL = f"""
WITH p AS (
  SELECT DISTINCT mmsi, CAST(floor(epoch(ts) / 60) AS BIGINT) AS minute, lat, lon FROM ({REPORTS_SQL}) r
  WHERE mmsi IS NOT NULL AND ts IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL
    AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
c AS (
  SELECT DISTINCT a.mmsi, a.minute FROM p a JOIN p b ON a.mmsi = b.mmsi AND a.minute = b.minute
  WHERE {haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon', '3440.065e0')} > 10
),
n AS (
  SELECT mmsi, count(*) AS reports FROM ({REPORTS_SQL}) r
  WHERE mmsi IS NOT NULL AND ts IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL
    AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
  GROUP BY mmsi
)
SELECT mmsi, count(*) AS conflict_minutes, any_value(n.reports) AS reports FROM c JOIN n USING (mmsi) GROUP BY mmsi
"""

ANCHORAGE_AREAS_SQL = f"""
WITH RECURSIVE c AS (
  SELECT mmsi, lat, lon, CAST(floor(lat / 0.01e0) AS BIGINT) AS cy, CAST(floor(lon / 0.01e0) AS BIGINT) AS cx
  FROM ({VALID_REPORTS_SQL}) v WHERE nav_status = 'At anchor' AND sog < 0.5
),
busy AS (SELECT cy, cx FROM c GROUP BY cy, cx HAVING count(DISTINCT mmsi) >= 3),
e AS (
  SELECT a.cy AS ay, a.cx AS ax, b.cy AS ny, b.cx AS nx FROM busy a JOIN busy b
  ON abs(a.cy - b.cy) <= 1 AND abs(a.cx - b.cx) <= 1
),
walk(cy, cx, code) AS (
  SELECT cy, cx, cy * 100000000 + cx FROM busy
  UNION
  SELECT e.ny, e.nx, walk.code FROM walk JOIN e ON e.ay = walk.cy AND e.ax = walk.cx
),
comp AS (SELECT cy, cx, min(code) AS code FROM walk GROUP BY cy, cx)
SELECT CAST(floor(code / 100000000) AS BIGINT) AS first_cell_lat, CAST(code % 100000000 AS BIGINT) AS first_cell_lon,
       count(DISTINCT (c.cy, c.cx)) AS cells, count(DISTINCT c.mmsi) AS ships, count(*) AS reports,
       avg(c.lat) AS mean_lat, avg(c.lon) AS mean_lon
FROM c JOIN comp USING (cy, cx) GROUP BY code
"""
