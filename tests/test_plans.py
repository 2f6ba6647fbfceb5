"""Physical plans have the intended shape: pushed filters, pruned scans, no pair explosions."""

from __future__ import annotations

import pytest
from seawake.plans import core_jobs
from seawake.plans.detection import materialize


def plan_text(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("module,job", [
    (core_jobs, "run_implied_speeds"), (core_jobs, "run_speed_jump_flags"), (core_jobs, "run_vessel_mean_speed"),
    (core_jobs, "run_excluded_service_vessels"),
])
def test_jobs_scan_the_raw_reports_once(spark, sf001, monkeypatch, module, job):
    scans = []

    def stored(df):
        scans.append(plan_text(df).count("FileScan parquet"))
        return materialize(df)

    monkeypatch.setattr(module, "materialize", stored)
    result = getattr(module, job)(spark, sf001)
    assert sum(scans) == 1 and "FileScan" not in plan_text(result)
