"""Schemas of the raw feed and of the tables the jobs produce."""

from __future__ import annotations

# The 14 fields of a delivered CSV file, bound by position; the header row is skipped.
CSV_SCHEMA = (
    "ts_text string, mobile_type string, mmsi long, lat double, lon double, nav_status string, rot double, "
    "sog double, cog double, heading double, imo string, callsign string, name string, ship_type string"
)

RAW_COLUMNS = (
    "ts_text", "mobile_type", "mmsi", "lat", "lon", "nav_status", "rot", "sog", "cog",
    "heading", "imo", "callsign", "name", "ship_type", "destination", "src_file", "src_line",
)

# The landed report table: the CSV fields plus what the landing adds.
RAW_SCHEMA = f"{CSV_SCHEMA}, destination string, src_file string, src_line long"

REPORT_COLUMNS = (
    "mmsi", "ts", "mobile_type", "lat", "lon", "nav_status", "rot", "sog", "cog", "heading",
    "imo", "callsign", "name", "ship_type", "src_file", "src_line",
)

CLEAN_COLUMNS = ("mmsi", "ts", "lat", "lon", "sog", "cog", "nav_status", "name", "ship_type")

ENCOUNTER_COLUMNS = (
    "mmsi_1", "mmsi_2", "vessel_1", "vessel_2", "time_bucket", "time_1", "time_2",
    "lat_1", "lon_1", "lat_2", "lon_2", "course_diff", "dist_m", "sog_1", "sog_2",
)

EVENT_COLUMNS = (
    "mmsi_a", "mmsi_b", "name_a", "name_b", "ts_a", "ts_b",
    "lat_a", "lon_a", "lat_b", "lon_b", "dist_m",
)

TRAJECTORY_COLUMNS = ("mmsi", "name", "ts", "lat", "lon", "sog")

TRAJECTORY_SCHEMA = "mmsi long, name string, ts timestamp, lat double, lon double, sog double"
