"""The end-to-end collision detection job and its parts.

clean pings -> encounters -> closest encounter (the likely collision), its
top-k list, both ships' tracks around it, a summary and run counts. The clean
table and the encounter table are materialized once and every output is
derived from those same two tables, so all outputs describe one event.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seawake.config import CleaningRules, EncounterRules
from seawake.operators.cleaning import clean_pings
from seawake.operators.encounters import closest_encounter, find_encounters, top_encounters
from seawake.operators.tracks import event_trajectories
from seawake.sources.reports import read_reports_csv
from seawake.sources.sinks import write_small_csv, write_sorted_csv, write_summary

log = logging.getLogger(__name__)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a table once and cut its lineage.

    With a checkpoint folder configured (`spark.checkpoint.dir`, shared
    storage on a cluster) the table is checkpointed there, so a lost executor
    never forces a recomputation from the raw files. Without one it is
    persisted to memory and disk, which Spark rebuilds from lineage if needed.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        # Persist first: writing a checkpoint otherwise recomputes the plan a second time.
        df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return df.checkpoint(eager=True)
        finally:
            df.unpersist()
    materialized = df.persist(StorageLevel.MEMORY_AND_DISK)
    materialized.count()
    return materialized


def collision_summary(event: DataFrame) -> DataFrame:
    """One row per event: both ships, event time (ts_a), midpoint and distance."""
    return event.select(
        "mmsi_a", "name_a", "mmsi_b", "name_b",
        F.col("ts_a").alias("event_ts"),
        ((F.col("lat_a") + F.col("lat_b")) / 2).alias("mid_lat"),
        ((F.col("lon_a") + F.col("lon_b")) / 2).alias("mid_lon"),
        "dist_m",
    )


def run_counts(clean: DataFrame, encounters: DataFrame) -> DataFrame:
    """One row: clean ping and encounter counts (0 on empty input)."""
    a = clean.agg(F.count(F.lit(1)).alias("clean_pings")).withColumn("_one", F.lit(1))
    b = encounters.agg(F.count(F.lit(1)).alias("encounters")).withColumn("_one", F.lit(1))
    return a.join(b, "_one").drop("_one")


@dataclass
class DetectionRun:
    """All results of one run, derived from the same materialized tables."""

    clean: DataFrame
    encounters: DataFrame
    event: DataFrame
    top: DataFrame
    trajectories: DataFrame
    summary: DataFrame
    counts: DataFrame


def plan_detection(reports: DataFrame, cleaning: CleaningRules | None = None,
                   encounter_rules: EncounterRules | None = None, top_k: int = 10,
                   minutes: int = 10, persist: bool = True) -> DetectionRun:
    """Build every result of a run; clean pings and encounters are materialized once."""
    clean = clean_pings(reports, cleaning, materialize if persist else None)
    if persist:
        clean = materialize(clean)
    # The pair search is exact up to a latitude, which follows from the region kept by the cleaning rules.
    region = cleaning or CleaningRules()
    search = replace(encounter_rules or EncounterRules(), max_abs_lat=max(abs(region.lat_min), abs(region.lat_max)))
    encounters = find_encounters(clean, search)
    if persist:
        encounters = materialize(encounters)
    event = closest_encounter(encounters)
    return DetectionRun(
        clean=clean,
        encounters=encounters,
        event=event,
        top=top_encounters(encounters, top_k),
        trajectories=event_trajectories(clean, event, minutes),
        summary=collision_summary(event),
        counts=run_counts(clean, encounters),
    )


def write_outputs(run: DetectionRun, output_dir: str) -> None:
    """top_encounters/ (CSV), trajectories/ (CSV by mmsi, ts) and collision_summary/ (text).

    With no encounter the files still appear: CSVs with only a header and an
    empty summary.
    """
    out = output_dir.rstrip("/")
    write_small_csv(run.top, f"{out}/top_encounters")
    write_sorted_csv(run.trajectories, f"{out}/trajectories", "mmsi", "ts", "lat", "lon")
    write_summary(run.summary, f"{out}/collision_summary")


def detect_collision(reports: DataFrame, output_dir: str | None = None,
                     cleaning: CleaningRules | None = None,
                     encounter_rules: EncounterRules | None = None) -> tuple[DataFrame, DetectionRun]:
    """Run the detection; write the outputs when a folder is given.

    Returns the closest-encounter table (zero or one row) and the run.
    """
    run = plan_detection(reports, cleaning, encounter_rules)
    if output_dir is not None:
        write_outputs(run, output_dir)
        counts = run.counts.first()
        log.info("clean pings: %d, encounters: %d", counts["clean_pings"], counts["encounters"])
    return run.event, run


def detect_collision_from_files(spark: SparkSession, pattern: str, output_dir: str,
                                cleaning: CleaningRules | None = None) -> DetectionRun:
    """Entry point over delivered CSV files chosen by a path pattern.

    Prints the clean-ping and encounter counts of the run.
    """
    event, run = detect_collision(read_reports_csv(spark, pattern), output_dir, cleaning)
    counts = run.counts.first()
    print(f"clean pings: {counts['clean_pings']}, encounters: {counts['encounters']}")
    return run
