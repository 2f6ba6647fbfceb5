"""The monthly safety report: all that is known about each ship pair that came close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seawake.operators import approach, collision_course, incidents, motion, rollups, validation, weather
from seawake.operators.cleaning import clean_pings
from seawake.operators.encounters import find_encounters
from seawake.plans.core_jobs import run_folder
from seawake.plans.detection import materialize
from seawake.sources.reports import distinct_lines, read_reports, read_table
from seawake.sources.sinks import write_sorted_csv
from seawake.streaming.reports import row_level_clean

PAIR = ["mmsi_1", "mmsi_2"]
REPORT_COLUMNS = (
    *PAIR, "vessel_1", "vessel_2", "closest_time_1", "min_dist_m", "cpa_m", "situation", "give_way_mmsi", "wind_ms",
    "visibility_m", "sog_after_1", "sog_after_2", "incident_id")


def closest_encounters(pairs: DataFrame, encounters: DataFrame) -> DataFrame:
    """The encounter of each ship pair from which its closest times come."""
    times = pairs.select(*PAIR, F.col("closest_time_1").alias("time_1"), F.col("closest_time_2").alias("time_2"))
    return encounters.join(times, [*PAIR, "time_1", "time_2"], "left_semi")


def reported_pairs(reports: DataFrame, encounters: DataFrame) -> DataFrame:
    """Each ship pair of an incident report that its encounters confirm, with the smallest incident_id."""
    matched = incidents.incident_matches(reports, encounters).where("matched").select("incident_id")
    return reports.join(matched, "incident_id", "left_semi").groupBy(
        F.least("mmsi_a", "mmsi_b").alias("mmsi_1"), F.greatest("mmsi_a", "mmsi_b").alias("mmsi_2")).agg(
        F.min("incident_id").alias("incident_id"))


def safety_report(pairs: DataFrame, approaches: DataFrame, situations: DataFrame, observed: DataFrame, aftermath: DataFrame,
                  reported: DataFrame) -> DataFrame:
    """One row per ship pair of `pairs`, NULL where another table has nothing on it.

    An incident_id of NULL marks a close pass that nobody reported.
    """
    def speed_after(ship: str):
        return F.max(F.when(F.col("mmsi") == F.col(ship), F.col("sog_after")))

    speeds = aftermath.groupBy(*PAIR).agg(speed_after("mmsi_1").alias("sog_after_1"), speed_after("mmsi_2").alias("sog_after_2"))
    parts = [
        approaches.select(*PAIR, "cpa_m"), situations.select(*PAIR, "situation", "give_way_mmsi"),
        observed.select(*PAIR, "wind_ms", "visibility_m"), speeds, reported]
    for part in parts:
        pairs = pairs.join(part, PAIR, "left")
    return pairs.select(*REPORT_COLUMNS)


def run_monthly_safety_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report on all ship pairs, also written as CSV with the closest pair first."""
    reports = materialize(read_reports(spark, folder).select(
        "mmsi", "ts", "lat", "lon", "sog", "cog", "nav_status", "name", "ship_type", "mobile_type", "src_file", "src_line"))
    clean = materialize(clean_pings(reports, materialize=materialize))
    encounters = materialize(find_encounters(clean))
    pairs = materialize(rollups.ship_pair_encounters(encounters))
    moving = distinct_lines(row_level_clean(reports))
    report = materialize(safety_report(
        pairs,
        approach.closest_approach(pairs, clean),
        collision_course.right_of_way(collision_course.collision_warnings(moving)),
        weather.encounter_weather(closest_encounters(pairs, encounters), read_table(spark, folder, "weather_observations")),
        motion.encounter_aftermath(pairs, validation.valid_reports(reports)),
        reported_pairs(read_table(spark, folder, "incident_reports"), encounters)))
    write_sorted_csv(report, run_folder(spark, "monthly_safety_report"), "min_dist_m", *PAIR)
    return report
