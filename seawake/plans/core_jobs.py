"""Ready-to-run jobs over a folder of landed tables, one function per result.

Each job takes a session and the folder holding the Parquet tables
(ais_reports, feed_files, watch_areas, incident_reports) and returns a
DataFrame; none of them collects. Jobs that write files put them in a run
folder under the session's checkpoint directory (shared storage on a
cluster) and fail if there is none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seawake.config import CleaningRules, epoch_seconds, utc
from seawake.operators import cleaning, encounters, tracks
from seawake.plans.detection import (
    collision_summary,
    detect_collision,
    materialize,
    plan_detection,
    run_counts,
    write_outputs,
)
from seawake.sources.reports import parse_report_time, read_reports, read_table
from seawake.sources.sinks import (
    read_trajectories,
    require_path,
    write_small_csv,
    write_sorted_csv,
    write_summary,
)

# The busiest ship of the feed (a passenger ferry) and the day looked up for it.
LOOKUP_MMSI = 219000042
LOOKUP_START = utc(2021, 12, 10)
LOOKUP_END = utc(2021, 12, 11)

# Delivered files of one report day, chosen by name prefix.
DAY_FILE_PREFIX = "feed-2021-12-13"


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for a run's files under the checkpoint directory, which all executors share."""
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a shared folder: this job writes files")
    return f"{base.rstrip('/')}/runs/{name}-{uuid.uuid4().hex}"


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_pings(read_reports(spark, folder), materialize=materialize)


def encounter_table(spark: SparkSession, folder: str) -> DataFrame:
    return encounters.find_encounters(clean_table(spark, folder))


def run_load_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw report, typed, with the report time parsed in UTC."""
    return read_reports(spark, folder)


def run_clean_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean pings, materialized for the later stages."""
    return materialize(clean_table(spark, folder))


def run_find_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters, built from materialized clean pings and materialized themselves."""
    clean = materialize(clean_table(spark, folder))
    return materialize(encounters.find_encounters(clean))


def run_closest_encounter(spark: SparkSession, folder: str) -> DataFrame:
    return encounters.closest_encounter(encounter_table(spark, folder))


def run_top_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """The ten closest ping pairs, also written as a CSV file with a header."""
    # Ten rows: computed once, then written and returned.
    top = materialize(encounters.top_encounters(encounter_table(spark, folder), 10))
    write_small_csv(top, run_folder(spark, "top_encounters"))
    return top


def run_event_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    """Both ships' tracks around the event, also written as CSV ordered by ship and time."""
    tracks_df = materialize(plan_detection(read_reports(spark, folder)).trajectories)
    write_sorted_csv(tracks_df, run_folder(spark, "event_trajectories"), "mmsi", "ts", "lat", "lon")
    return tracks_df


def run_collision_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The event summary row, also written as the summary text file."""
    summary = materialize(collision_summary(encounters.closest_encounter(encounter_table(spark, folder))))
    write_summary(summary, run_folder(spark, "collision_summary"))
    return summary


def run_run_counts(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_table(spark, folder)
    return run_counts(clean, encounters.find_encounters(clean))


def run_detect_collision(spark: SparkSession, folder: str) -> DataFrame:
    """The full job: materialize, write all outputs, return the closest encounter."""
    event, _ = detect_collision(read_reports(spark, folder), run_folder(spark, "detect_collision"))
    return event


def run_detect_collision_for_day(spark: SparkSession, folder: str) -> DataFrame:
    """The full job on the files of one report day, chosen by file-name prefix.

    The prefix test reaches the Parquet scan as a pushed string filter.
    """
    reports = read_reports(spark, folder).where(F.col("src_file").startswith(DAY_FILE_PREFIX))
    event, _ = detect_collision(reports, run_folder(spark, "detect_collision_for_day"))
    return event


def run_trajectory_plot_data(spark: SparkSession, folder: str) -> DataFrame:
    """Labels and end points of the ships in the saved trajectory file of a run."""
    out = run_folder(spark, "trajectory_plot_data")
    run = plan_detection(read_reports(spark, folder))
    write_outputs(run, out)
    require_path(spark, f"{out}/collision_summary", "summary file")
    return tracks.track_labels(read_trajectories(spark, f"{out}/trajectories"))


def run_daily_closest_encounters(spark: SparkSession, folder: str) -> DataFrame:
    return encounters.daily_closest_encounters(encounter_table(spark, folder))


def run_vessel_mean_speed(spark: SparkSession, folder: str) -> DataFrame:
    rules = CleaningRules()
    return cleaning.vessel_mean_speed(cleaning.stage(read_reports(spark, folder), "status", rules, materialize), rules)


def run_implied_speeds(spark: SparkSession, folder: str) -> DataFrame:
    rules = CleaningRules()
    geo = materialize(cleaning.geofenced_reports(read_reports(spark, folder), rules).select("mmsi", "ts", "lat", "lon"))
    return cleaning.with_implied_speed(geo, rules).select(
        "mmsi", "ts", "lat", "lon", "prev_ts", "prev_lat", "prev_lon", "step_nm", "step_hours",
        "implied_speed_kn",
    )


def run_speed_jump_flags(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.speed_jump_flags(run_implied_speeds(spark, folder), CleaningRules())


def run_cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.cleaning_funnel(read_reports(spark, folder), materialize)


def run_excluded_service_vessels(spark: SparkSession, folder: str) -> DataFrame:
    rules = CleaningRules()
    return cleaning.excluded_service_vessels(
        cleaning.stage(read_reports(spark, folder), "min_speed", rules, materialize), rules)


def run_vessel_labels(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.track_labels(clean_table(spark, folder))


def run_vessel_track_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """One ship's clean track; nothing is stored on the way, so its id reaches the scan."""
    return tracks.track_lookup(cleaning.clean_pings(read_reports(spark, folder)), LOOKUP_MMSI,
                               epoch_seconds(LOOKUP_START), epoch_seconds(LOOKUP_END))


def run_track_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.track_sessions(clean_table(spark, folder))


def run_vessel_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.vessel_daily_summary(clean_table(spark, folder))


def run_minute_positions(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.minute_positions(clean_table(spark, folder))


def run_parse_report_times(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw report's time text beside its parsed UTC time (NULL when unparseable)."""
    return read_table(spark, folder, "ais_reports").select(
        "src_file", "src_line", "ts_text", parse_report_time("ts_text").alias("ts"))


def run_geofenced_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reports passing the row rules through the geofence, with their line key."""
    return cleaning.geofenced_reports(read_reports(spark, folder)).select(
        *cleaning.CLEAN_COLUMNS, "src_file", "src_line")


def run_pair_candidates_per_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute: pings, grid-search candidate pairs and all cross-ship pairs."""
    return encounters.candidates_per_bucket(clean_table(spark, folder))
