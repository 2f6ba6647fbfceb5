"""Jobs that train and apply the learned models."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from seawake.learn import models, ports
from seawake.operators import incidents
from seawake.plans.chart_jobs import run_port_voyages
from seawake.plans.core_jobs import encounter_table
from seawake.plans.detection import materialize
from seawake.plans.report_jobs import valid_table
from seawake.sources.reports import read_table

# Voyages that had arrived by then are learned from; later ones are forecast.
FORECAST_SINCE = datetime(2021, 12, 25, tzinfo=timezone.utc)


def run_vessel_type_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return models.vessel_type_classifier(valid_table(spark, folder), materialize)


def run_encounter_incident_classifier(spark: SparkSession, folder: str) -> DataFrame:
    enc = materialize(encounter_table(spark, folder))
    reports = read_table(spark, folder, "incident_reports")
    return models.encounter_incident_classifier(enc, incidents.incident_matches(reports, enc), reports)


def run_next_port_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return ports.next_port_forecast(run_port_voyages(spark, folder), FORECAST_SINCE, materialize)
