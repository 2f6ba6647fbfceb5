"""DuckDB statements that state what the core detection queries return.

They read the landed tables as views named after them (ais_reports, ...) and
serve as an independent check of the Spark plans in tests: no grid, no time
slices, just the definitions written as plain SQL. Times come out as naive UTC
timestamps.
"""

# Parsed report table: day-first text that matches the whole pattern, read as UTC.
REPORTS_TEMPLATE = r"""
SELECT mmsi,
       CASE WHEN regexp_full_match(ts_text, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(ts_text, '%d/%m/%Y %H:%M:%S') END AS ts,
       mobile_type, lat, lon, nav_status, rot, sog, cog, heading, imo, callsign, name, ship_type,
       src_file, src_line
FROM {source}
"""


def reports_sql(source: str = "ais_reports") -> str:
    return REPORTS_TEMPLATE.replace("{source}", source)


REPORTS_SQL = reports_sql()
LOAD_REPORTS_SQL = REPORTS_SQL


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str, radius: str) -> str:
    h = (
        f"(pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))"
    )
    return f"({radius} * 2 * asin(sqrt(CASE WHEN {h} > 1 THEN 1e0 ELSE {h} END)))"


def geofenced_sql(source: str = "ais_reports") -> str:
    """Reports passing the row-level rules through the 50 nm geofence."""
    return f"""
SELECT * FROM ({reports_sql(source)}) r
WHERE ts IS NOT NULL AND mmsi IS NOT NULL
  AND lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon)
  AND sog IS NOT NULL AND NOT isnan(sog)
  AND ts >= TIMESTAMP '2021-12-01 00:00:00' AND ts < TIMESTAMP '2022-01-01 00:00:00'
  AND mmsi BETWEEN 200000000 AND 799999999
  AND mobile_type IN ('Class A', 'Class B')
  AND lat BETWEEN 50 AND 70 AND lon BETWEEN 5 AND 35
  AND {haversine_sql('lat', 'lon', '55.225e0', '14.245e0', '3440.065e0')} <= 50
"""


def implied_speeds_sql(source: str = "ais_reports") -> str:
    return f"""
WITH g AS ({geofenced_sql(source)}),
p AS (
  SELECT *, lag(ts) OVER w AS prev_ts, lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon
  FROM g WINDOW w AS (PARTITION BY mmsi ORDER BY ts, lat, lon)
),
s AS (
  SELECT *, {haversine_sql('prev_lat', 'prev_lon', 'lat', 'lon', '3440.065e0')} AS step_nm,
         (epoch(ts) - epoch(prev_ts)) / 3600e0 AS step_hours
  FROM p
)
SELECT mmsi, ts, lat, lon, prev_ts, prev_lat, prev_lon, step_nm, step_hours,
       CASE WHEN step_hours > 0 THEN step_nm / step_hours ELSE 0e0 END AS implied_speed_kn,
       sog, cog, nav_status, name, ship_type
FROM s
"""


DENIED_STATUS_LIST = (
    "'At anchor', 'Moored', 'Aground', 'Not under command', 'Restricted manoeuverability', "
    "'Constrained by her draught', 'Engaged in fishing'"
)


def status_kept_sql(source: str = "ais_reports") -> str:
    return f"""
SELECT * FROM ({implied_speeds_sql(source)}) i
WHERE implied_speed_kn <= 45 AND nav_status IS NOT NULL AND nav_status NOT IN ({DENIED_STATUS_LIST})
"""


KEYWORD_MATCH_SQL = " OR ".join(
    f"contains(upper(coalesce({col}, '')), '{w}')"
    for col in ("name", "ship_type")
    for w in ("SAR", "RESCUE", "PILOT", "TUG", "POLICE", "KBV", "NAVY", "GUARD")
)


def min_speed_kept_sql(source: str = "ais_reports") -> str:
    return f"""
WITH s AS ({status_kept_sql(source)})
SELECT * FROM s
WHERE mmsi IN (SELECT mmsi FROM s GROUP BY mmsi HAVING avg(sog) >= 1) AND sog >= 0.5
"""


def clean_pings_sql(source: str = "ais_reports") -> str:
    return f"""
SELECT mmsi, ts, lat, lon, sog, cog, nav_status, name, ship_type
FROM ({min_speed_kept_sql(source)}) m
WHERE NOT ({KEYWORD_MATCH_SQL})
"""


def encounters_sql(clean: str, time_rule: str = "a.tb = b.tb", max_dist: str = "500",
                   min_course: str = "20", part: str | None = None) -> str:
    """Encounters by brute force over pings of two ships in the same minute: no grid.

    `part` names an extra key column (such as area_id) within which pings pair.
    """
    same_part = f" AND a.{part} = b.{part}" if part else ""
    part_col = f"a.{part} AS {part}, " if part else ""
    part_key = f"{part}, " if part else ""
    return f"""
WITH c AS (
  SELECT *, CAST(floor(epoch(ts) / 60) AS BIGINT) AS tb FROM ({clean}) x
  WHERE sog >= 5 AND cog IS NOT NULL
),
p AS (
  SELECT {part_col}a.mmsi AS mmsi_1, b.mmsi AS mmsi_2, a.name AS vessel_1, b.name AS vessel_2,
         a.tb AS time_bucket, a.ts AS time_1, b.ts AS time_2,
         a.lat AS lat_1, a.lon AS lon_1, b.lat AS lat_2, b.lon AS lon_2,
         CASE WHEN abs(a.cog - b.cog) > 180 THEN 360 - abs(a.cog - b.cog) ELSE abs(a.cog - b.cog) END
           AS course_diff,
         {haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon', '6371000e0')} AS dist_m,
         a.sog AS sog_1, b.sog AS sog_2
  FROM c a JOIN c b ON {time_rule} AND a.mmsi < b.mmsi{same_part}
),
f AS (
  SELECT *, row_number() OVER (
      PARTITION BY {part_key}mmsi_1, mmsi_2, time_1, time_2
      ORDER BY dist_m, lat_1, lon_1, lat_2, lon_2, vessel_1 NULLS FIRST, vessel_2 NULLS FIRST,
               sog_1, sog_2, course_diff) AS rn
  FROM p WHERE course_diff >= {min_course} AND dist_m <= {max_dist}
)
SELECT {part_key}mmsi_1, mmsi_2, vessel_1, vessel_2, time_bucket, time_1, time_2, lat_1, lon_1, lat_2, lon_2,
       course_diff, dist_m, sog_1, sog_2
FROM f WHERE rn = 1
"""


def find_encounters_sql(source: str = "ais_reports") -> str:
    return encounters_sql(clean_pings_sql(source))


EVENT_COLUMNS_SQL = (
    "mmsi_1 AS mmsi_a, mmsi_2 AS mmsi_b, vessel_1 AS name_a, vessel_2 AS name_b, time_1 AS ts_a, "
    "time_2 AS ts_b, lat_1 AS lat_a, lon_1 AS lon_a, lat_2 AS lat_b, lon_2 AS lon_b, dist_m"
)


def closest_encounter_sql(source: str = "ais_reports") -> str:
    return f"""
SELECT {EVENT_COLUMNS_SQL} FROM ({find_encounters_sql(source)}) e
ORDER BY dist_m, mmsi_1, mmsi_2, time_1, time_2 LIMIT 1
"""


GEOFENCED_SQL = geofenced_sql()
IMPLIED_SPEEDS_SQL = f"""
SELECT mmsi, ts, lat, lon, prev_ts, prev_lat, prev_lon, step_nm, step_hours, implied_speed_kn
FROM ({implied_speeds_sql()}) s
"""
STATUS_KEPT_SQL = status_kept_sql()
VESSEL_MEAN_SPEED_SQL = f"""
SELECT mmsi, count(*) AS pings, avg(sog) AS mean_sog, avg(sog) >= 1 AS moving
FROM ({STATUS_KEPT_SQL}) s GROUP BY mmsi
"""
MIN_SPEED_KEPT_SQL = min_speed_kept_sql()
CLEAN_PINGS_SQL = clean_pings_sql()
FIND_ENCOUNTERS_SQL = find_encounters_sql()
CLOSEST_ENCOUNTER_SQL = closest_encounter_sql()
DETECT_COLLISION_SQL = CLOSEST_ENCOUNTER_SQL
DETECT_COLLISION_FOR_DAY_SQL = closest_encounter_sql(
    "(SELECT * FROM ais_reports WHERE starts_with(src_file, 'feed-2021-12-13'))")

TOP_ENCOUNTERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY dist_m, mmsi_1, mmsi_2, time_1, time_2) AS INTEGER) AS rank, *
FROM ({FIND_ENCOUNTERS_SQL}) e
QUALIFY rank <= 10
"""

COLLISION_SUMMARY_SQL = f"""
SELECT mmsi_a, name_a, mmsi_b, name_b, ts_a AS event_ts, (lat_a + lat_b) / 2 AS mid_lat,
       (lon_a + lon_b) / 2 AS mid_lon, dist_m
FROM ({CLOSEST_ENCOUNTER_SQL}) c
"""

RUN_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM ({CLEAN_PINGS_SQL}) c) AS clean_pings,
       (SELECT count(*) FROM ({FIND_ENCOUNTERS_SQL}) e) AS encounters
"""

EVENT_TRAJECTORIES_SQL = f"""
SELECT c.mmsi, c.name, c.ts, c.lat, c.lon, c.sog
FROM ({CLEAN_PINGS_SQL}) c JOIN ({CLOSEST_ENCOUNTER_SQL}) e ON c.mmsi IN (e.mmsi_a, e.mmsi_b)
WHERE c.ts BETWEEN e.ts_a - INTERVAL 10 MINUTE AND e.ts_a + INTERVAL 10 MINUTE
"""

DAILY_CLOSEST_ENCOUNTERS_SQL = f"""
SELECT CAST(time_1 AS DATE) AS day, {EVENT_COLUMNS_SQL}
FROM ({FIND_ENCOUNTERS_SQL}) e
QUALIFY row_number() OVER (PARTITION BY CAST(time_1 AS DATE)
                           ORDER BY dist_m, mmsi_1, mmsi_2, time_1, time_2) = 1
"""


def track_labels_sql(tracks: str) -> str:
    return f"""
SELECT mmsi,
       coalesce(arg_min(name, (ts, name)) FILTER (WHERE name IS NOT NULL), CAST(mmsi AS VARCHAR))
         || ' (' || CAST(mmsi AS VARCHAR) || ')' AS label,
       min(ts) AS start_ts, arg_min(lat, (ts, lat, lon)) AS start_lat, arg_min(lon, (ts, lat, lon)) AS start_lon,
       max(ts) AS end_ts, arg_max(lat, (ts, lat, lon)) AS end_lat, arg_max(lon, (ts, lat, lon)) AS end_lon,
       count(*) AS points
FROM ({tracks}) t GROUP BY mmsi
"""


VESSEL_LABELS_SQL = track_labels_sql(CLEAN_PINGS_SQL)
TRAJECTORY_PLOT_DATA_SQL = track_labels_sql(EVENT_TRAJECTORIES_SQL)

VESSEL_TRACK_LOOKUP_SQL = f"""
SELECT * FROM ({CLEAN_PINGS_SQL}) c
WHERE mmsi = 219000042 AND ts >= TIMESTAMP '2021-12-10 00:00:00' AND ts < TIMESTAMP '2021-12-11 00:00:00'
"""

SPEED_JUMP_FLAGS_SQL = f"""
SELECT mmsi, count(*) AS pings, count(*) FILTER (WHERE prev_ts IS NOT NULL AND implied_speed_kn > 45) AS jumps,
       max(implied_speed_kn) AS max_implied_speed_kn
FROM ({implied_speeds_sql()}) i GROUP BY mmsi HAVING jumps > 0
"""

EXCLUDED_SERVICE_VESSELS_SQL = f"""
WITH m AS (SELECT * FROM ({MIN_SPEED_KEPT_SQL}) x WHERE {KEYWORD_MATCH_SQL}),
w AS (
  SELECT DISTINCT mmsi, kw FROM m, (SELECT unnest(['GUARD', 'KBV', 'NAVY', 'PILOT', 'POLICE', 'RESCUE', 'SAR', 'TUG']) AS kw)
  WHERE contains(upper(coalesce(name, '')), kw) OR contains(upper(coalesce(ship_type, '')), kw)
)
SELECT m.mmsi, count(*) AS removed_pings, min(name) AS name,
       (SELECT string_agg(kw, ',' ORDER BY kw) FROM w WHERE w.mmsi = m.mmsi) AS words
FROM m GROUP BY m.mmsi
"""

MINUTE_POSITIONS_SQL = f"""
SELECT mmsi, time_bucket(INTERVAL 1 MINUTE, ts) AS minute, ts, lat, lon, sog, cog
FROM ({CLEAN_PINGS_SQL}) c
QUALIFY row_number() OVER (PARTITION BY mmsi, time_bucket(INTERVAL 1 MINUTE, ts)
                           ORDER BY ts DESC, lat, lon, sog, cog NULLS LAST) = 1
"""

VESSEL_DAILY_SUMMARY_SQL = f"""
WITH c AS (
  SELECT *, lag(ts) OVER w AS prev_ts, lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon
  FROM ({CLEAN_PINGS_SQL}) x WINDOW w AS (PARTITION BY mmsi ORDER BY ts, lat, lon)
)
SELECT mmsi, CAST(ts AS DATE) AS day, count(*) AS pings, min(ts) AS first_ts, max(ts) AS last_ts,
       avg(sog) AS mean_sog, max(sog) AS max_sog,
       coalesce(sum({haversine_sql('prev_lat', 'prev_lon', 'lat', 'lon', '3440.065e0')})
                FILTER (WHERE prev_ts IS NOT NULL AND CAST(prev_ts AS DATE) = CAST(ts AS DATE)), 0e0) AS distance_nm
FROM c GROUP BY mmsi, CAST(ts AS DATE)
"""

TRACK_SESSIONS_SQL = f"""
WITH c AS (
  SELECT *, lag(ts) OVER w AS prev_ts, lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon
  FROM ({CLEAN_PINGS_SQL}) x WINDOW w AS (PARTITION BY mmsi ORDER BY ts, lat, lon)
),
f AS (
  SELECT *, prev_ts IS NULL OR epoch(ts) - epoch(prev_ts) > 1800 AS is_start FROM c
),
n AS (
  SELECT *, sum(CASE WHEN is_start THEN 1 ELSE 0 END) OVER (
      PARTITION BY mmsi ORDER BY ts, lat, lon RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM f
)
SELECT mmsi, CAST(session_no AS INTEGER) AS session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS pings,
       coalesce(sum({haversine_sql('prev_lat', 'prev_lon', 'lat', 'lon', '3440.065e0')}) FILTER (WHERE NOT is_start), 0e0)
         AS distance_nm
FROM n GROUP BY mmsi, session_no
"""

_ROW_RULES_SQL = (
    ("required_fields", "ts IS NOT NULL AND mmsi IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lat) "
                        "AND lon IS NOT NULL AND NOT isnan(lon) AND sog IS NOT NULL AND NOT isnan(sog)"),
    ("period", "ts >= TIMESTAMP '2021-12-01 00:00:00' AND ts < TIMESTAMP '2022-01-01 00:00:00'"),
    ("mmsi", "mmsi BETWEEN 200000000 AND 799999999"),
    ("mobile_class", "mobile_type IN ('Class A', 'Class B')"),
    ("region", "lat BETWEEN 50 AND 70 AND lon BETWEEN 5 AND 35"),
    ("radius", f"{haversine_sql('lat', 'lon', '55.225e0', '14.245e0', '3440.065e0')} <= 50"),
)


def _funnel_sql() -> str:
    parts = ["SELECT 0 AS step_no, 'input' AS step, count(*) AS rows_left FROM ais_reports"]
    cond = "TRUE"
    for i, (name, rule) in enumerate(_ROW_RULES_SQL, start=1):
        cond = f"{cond} AND ({rule})"
        parts.append(f"SELECT {i}, '{name}', count(*) FROM ({REPORTS_SQL}) r WHERE {cond}")
    later = (
        ("speed_jumps", f"SELECT * FROM ({implied_speeds_sql()}) i WHERE implied_speed_kn <= 45"),
        ("status", STATUS_KEPT_SQL),
        ("mean_speed", f"WITH s AS ({STATUS_KEPT_SQL}) SELECT * FROM s WHERE mmsi IN "
                       "(SELECT mmsi FROM s GROUP BY mmsi HAVING avg(sog) >= 1)"),
        ("min_speed", MIN_SPEED_KEPT_SQL),
        ("keywords", CLEAN_PINGS_SQL),
    )
    for i, (name, sql) in enumerate(later, start=7):
        parts.append(f"SELECT {i}, '{name}', count(*) FROM ({sql}) x")
    return "SELECT CAST(step_no AS INTEGER) AS step_no, step, rows_left FROM (" + " UNION ALL ".join(parts) + ")"


CLEANING_FUNNEL_SQL = _funnel_sql()

PARSE_REPORT_TIMES_SQL = r"""
SELECT src_file, src_line, ts_text,
       CASE WHEN regexp_full_match(ts_text, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(ts_text, '%d/%m/%Y %H:%M:%S') END AS ts
FROM ais_reports
"""

GEOFENCED_REPORTS_SQL = f"""
SELECT mmsi, ts, lat, lon, sog, cog, nav_status, name, ship_type, src_file, src_line FROM ({GEOFENCED_SQL}) g
"""
