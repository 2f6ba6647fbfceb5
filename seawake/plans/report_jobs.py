"""Jobs over the raw and valid reports: validation, de-duplication, ship state, feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seawake.operators import feeds, tracks, validation
from seawake.plans.core_jobs import run_folder
from seawake.sources.landing import ingest_new_files
from seawake.sources.reports import read_reports, read_table
from seawake.sources.state import StateTable


def valid_table(spark: SparkSession, folder: str) -> DataFrame:
    return validation.valid_reports(read_reports(spark, folder))


def run_validate_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reasons for every report; valid rows and the quarantine are also written."""
    reports = read_reports(spark, folder)
    validation.write_validated(reports, run_folder(spark, "validate_reports"))
    return validation.validate_reports(reports)


def run_dedupe_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The de-duplicated raw table, written and read back."""
    deduped = validation.dedupe_reports(read_table(spark, folder, "ais_reports"))
    out = run_folder(spark, "dedupe_reports")
    deduped.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _state_table(spark: SparkSession, name: str, table: str | None) -> StateTable:
    return StateTable(table or run_folder(spark, name))


def run_latest_positions(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge new report files into the latest-position table at `table` (by default a new one)."""
    return _state_table(spark, "latest_positions", table).merge_new_files(
        spark, valid_table(spark, folder), validation.merge_latest_positions)


def run_vessel_name_history(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge new report files into the name-history table at `table` (by default a new one)."""
    valid = valid_table(spark, folder)
    state = _state_table(spark, "vessel_name_history", table).merge_new_files(
        spark, valid, lambda current, new: validation.merge_name_history(current, new, valid))
    return state.select(*validation.HISTORY_COLUMNS)


def run_vessel_latest_identity(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge new report files into the ship identity table at `table` (by default a new one)."""
    rows = validation.valid_raw_reports(read_table(spark, folder, "ais_reports"))
    return validation.identity_view(_state_table(spark, "vessel_latest_identity", table).merge_new_files(
        spark, rows, validation.merge_vessel_identity))


def run_stop_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.stop_episodes(valid_table(spark, folder))


def run_nav_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.nav_status_transitions(valid_table(spark, folder))


def run_feed_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.feed_completeness(read_table(spark, folder, "feed_files"), read_table(spark, folder, "ais_reports"))


def run_late_report_stats(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.late_report_stats(read_table(spark, folder, "feed_files"), read_reports(spark, folder))


def run_ingest_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land every delivery in order into a fresh landing table and return it."""
    out = run_folder(spark, "ingest_new_files")
    return ingest_new_files(spark, read_table(spark, folder, "feed_files"), read_table(spark, folder, "ais_reports"),
                            f"{out}/landing", f"{out}/commits")
