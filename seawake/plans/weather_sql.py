"""DuckDB statements for the weather around encounters."""

from seawake.plans.core_sql import FIND_ENCOUNTERS_SQL, MINUTE_POSITIONS_SQL, haversine_sql


def nearest_sql(positions: str, key: str, value: str) -> str:
    """The observation of each position (key, at, lat, lon), found by comparing it with all of them."""
    distance = haversine_sql("p.lat", "p.lon", "o.lat", "o.lon", "3440.065")
    return f"""
SELECT {key}, o.* FROM ({positions}) p JOIN weather_observations o
  ON {value} IS NOT NULL AND NOT isnan({value}) AND abs(epoch(p.at) - epoch(o.observed_at)) <= 3600 AND {distance} <= 30
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {distance}, abs(epoch(p.at) - epoch(o.observed_at)), obs_id DESC) = 1"""


_MIDDLE = "SELECT *, time_1 AS at, (lat_1 + lat_2) / 2 AS lat, (lon_1 + lon_2) / 2 AS lon FROM e"
_KEY = "mmsi_1, mmsi_2, time_1, time_2"

ENCOUNTER_WEATHER_SQL = f"""
WITH e AS MATERIALIZED ({FIND_ENCOUNTERS_SQL})
SELECT {_KEY}, dist_m, w.obs_id AS wind_obs_id, w.wind_ms,
       CASE WHEN NOT isnan(w.wind_from_deg) THEN w.wind_from_deg END AS wind_from_deg,
       v.obs_id AS visibility_obs_id, v.visibility_m
FROM e LEFT JOIN ({nearest_sql(_MIDDLE, _KEY, 'wind_ms')}) w USING ({_KEY})
LEFT JOIN ({nearest_sql(_MIDDLE, _KEY, 'visibility_m')}) v USING ({_KEY})
"""

ENCOUNTER_RATE_BY_VISIBILITY_SQL = f"""
WITH m AS MATERIALIZED ({MINUTE_POSITIONS_SQL}), e AS MATERIALIZED ({FIND_ENCOUNTERS_SQL}),
v AS ({nearest_sql('SELECT *, ts AS at FROM m', 'mmsi, minute', 'visibility_m')}),
c AS (SELECT m.mmsi, epoch(minute) / 60 AS bucket, CASE WHEN visibility_m IS NULL THEN 'unknown' WHEN visibility_m < 1000 THEN 'very poor'
  WHEN visibility_m < 3704 THEN 'poor' WHEN visibility_m < 9260 THEN 'moderate' ELSE 'good' END AS visibility
  FROM m LEFT JOIN v USING (mmsi, minute))
SELECT visibility, count(*) AS ship_minutes, count(*) FILTER (met) AS encounter_minutes,
       1000.0 * count(*) FILTER (met) / count(*) AS encounters_per_1000
FROM (SELECT *, (mmsi, bucket) IN (SELECT (mmsi_1, time_bucket) FROM e UNION SELECT (mmsi_2, time_bucket) FROM e) AS met FROM c) x
GROUP BY visibility
"""
