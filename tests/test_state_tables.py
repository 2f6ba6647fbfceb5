"""State tables kept file by file, with stops in between, against tables built at once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from seawake.plans import report_jobs
from seawake.sources.reports import read_table

JOBS = (report_jobs.run_latest_positions, report_jobs.run_vessel_latest_identity, report_jobs.run_vessel_name_history)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_files_merged_one_at_a_time(spark, sf001, scratch, job):
    raw = read_table(spark, sf001, "ais_reports")
    files = [r[0] for r in raw.select("src_file").distinct().orderBy("src_file").limit(4).collect()]
    table = os.path.join(scratch, "table")
    for i in range(1, len(files) + 1):
        folder = os.path.join(scratch, str(i))
        raw.where(F.col("src_file").isin(files[:i])).write.parquet(os.path.join(folder, "ais_reports.parquet"))
        merged = job(spark, folder, table)
        if i == 2:  # a run that stopped after the rows and before the list of files
            merged.limit(0).write.parquet(os.path.join(table, "3", "rows"))
    assert len(os.listdir(table)) == len(files)
    whole = job(spark, folder, os.path.join(scratch, "at-once"))
    assert sorted(map(str, merged.collect())) == sorted(map(str, whole.collect())) and merged.count() > 0
    assert sorted(map(str, job(spark, folder, table).collect())) == sorted(map(str, whole.collect()))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_file_cut_short_and_then_whole(spark, sf001, scratch, job):
    raw = read_table(spark, sf001, "ais_reports").dropDuplicates(["src_file", "src_line"])
    file, lines = raw.groupBy("src_file").agg(F.max("src_line")).orderBy(F.desc("max(src_line)"), "src_file").first()
    whole = raw.where(F.col("src_file") == file)
    cut = whole.where(F.col("src_line") <= lines // 3)
    table = os.path.join(scratch, "table")
    for name, reports in (("first", cut), ("both", cut.unionByName(whole))):
        reports.write.parquet(os.path.join(scratch, name, "ais_reports.parquet"))
        merged = job(spark, os.path.join(scratch, name), table)
    at_once = job(spark, os.path.join(scratch, "both"), os.path.join(scratch, "at-once"))
    assert sorted(map(str, merged.collect())) == sorted(map(str, at_once.collect())) and merged.count() > 0
