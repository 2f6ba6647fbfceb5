"""Jobs that bring in the watch areas and the incident reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seawake.config import CleaningRules
from seawake.operators import areas, cleaning, encounters, incidents, validation
from seawake.plans.core_jobs import encounter_table
from seawake.plans.detection import collision_summary
from seawake.plans.report_jobs import valid_table
from seawake.sources.reports import read_reports, read_table


def run_area_membership(spark: SparkSession, folder: str) -> DataFrame:
    return areas.area_membership(valid_table(spark, folder), read_table(spark, folder, "watch_areas"))


def run_area_traffic_summary(spark: SparkSession, folder: str) -> DataFrame:
    watch = read_table(spark, folder, "watch_areas")
    return areas.area_traffic_summary(areas.area_membership(valid_table(spark, folder), watch), watch)


def run_area_encounters(spark: SparkSession, folder: str) -> DataFrame:
    return areas.area_encounters(read_reports(spark, folder), read_table(spark, folder, "watch_areas"))


def run_area_closest_encounters(spark: SparkSession, folder: str) -> DataFrame:
    enc = areas.area_encounters(read_reports(spark, folder), read_table(spark, folder, "watch_areas"))
    return encounters.closest_per_group(enc, "area_id", None)


def run_incident_matches(spark: SparkSession, folder: str) -> DataFrame:
    return incidents.incident_matches(read_table(spark, folder, "incident_reports"), encounter_table(spark, folder))


def run_incident_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return incidents.incident_tracks(read_table(spark, folder, "incident_reports"), valid_table(spark, folder))


def run_incident_vessel_mentions(spark: SparkSession, folder: str) -> DataFrame:
    identities = validation.vessel_latest_identity(validation.valid_raw_reports(read_table(spark, folder, "ais_reports")))
    return incidents.incident_vessel_mentions(read_table(spark, folder, "incident_reports"), identities)


def run_responders_near_event(spark: SparkSession, folder: str) -> DataFrame:
    rules = CleaningRules()
    stages = dict(cleaning.cleaning_stages(read_reports(spark, folder), rules))
    clean = cleaning.select_clean_columns(stages["keywords"])
    summary = collision_summary(encounters.closest_encounter(encounters.find_encounters(clean)))
    return incidents.responders_near_event(incidents.keyword_removed(stages["min_speed"], rules), summary)
