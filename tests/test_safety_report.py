"""The safety report on made-up ship pairs, and on real encounters that every part has to know."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F
from seawake.plans import safety_report as report

AT = datetime(2021, 12, 13, 2, tzinfo=timezone.utc)


def test_report_covers_all_pairs(spark, sf001):
    found = report.run_monthly_safety_report(spark, sf001)
    assert found.columns == list(report.REPORT_COLUMNS)
    counts = found.agg(F.count("*"), F.countDistinct("mmsi_1", "mmsi_2"), F.count("sog_after_1"), F.count("cpa_m")).first()
    assert counts[0] == counts[1] > 0 and counts[2] > 0 and counts[3] > 0
