"""Landing of delivered files: stops between and inside steps neither lose nor double lines."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from seawake.schema import RAW_COLUMNS
from seawake.sources import landing
from seawake.sources.reports import distinct_lines, read_table


def lines(df):
    return sorted(map(str, df.select(*RAW_COLUMNS).collect()))


def test_landing_survives_stops(spark, sf001, scratch, monkeypatch):
    feed, raw = read_table(spark, sf001, "feed_files"), read_table(spark, sf001, "ais_reports")
    again = feed.where("delivery_no > 1").select("file_name")
    some = feed.join(again, "file_name", "left_semi").union(feed.orderBy("file_name").limit(5)).distinct()
    raw = raw.join(some.select(F.col("file_name").alias("src_file")), "src_file", "left_semi")
    paths = os.path.join(scratch, "lines"), os.path.join(scratch, "log")
    landing.ingest_new_files(spark, some, raw, *paths, max_steps=1, files_per_step=2)

    # The next step stops after its lines are written and before they are committed.
    before, commit = lines(landing.read_landing(spark, *paths)), landing.LOG_SCHEMA
    with monkeypatch.context() as patch:
        patch.setattr(type(raw), "coalesce", lambda *_: (_ for _ in ()).throw(InterruptedError()))
        with pytest.raises(InterruptedError):
            landing.ingest_new_files(spark, some, raw, *paths, files_per_step=2)
    assert lines(landing.read_landing(spark, *paths)) == before and len(os.listdir(paths[0])) >= 2

    result = landing.ingest_new_files(spark, some, raw, *paths, files_per_step=2)
    assert lines(result) == lines(raw.dropDuplicates(["src_file", "src_line"]))
    assert spark.read.schema(commit).parquet(paths[1]).count() == some.count()


def test_a_second_delivery_replaces_and_adds_lines(spark, sf001, scratch):
    raw = read_table(spark, sf001, "ais_reports")
    name = raw.select("src_file").first()[0]
    first = raw.where((F.col("src_file") == name) & (F.col("src_line") <= 20)).dropDuplicates(["src_line"])
    second = first.where("src_line > 10").withColumn("name", F.lit("NEW")).union(
        first.withColumn("src_line", F.col("src_line") + 1000))
    feed = spark.createDataFrame([(name, 1, 1), (name, 2, 2)], "file_name string, delivery_no int, t long").select(
        "file_name", "delivery_no", F.timestamp_seconds("t").alias("delivered_at"))
    paths = os.path.join(scratch, "lines"), os.path.join(scratch, "log")
    landing.ingest_new_files(spark, feed.where("delivery_no = 1"), first, *paths)
    result = landing.ingest_new_files(spark, feed, second, *paths)
    assert lines(result) == lines(first.where("src_line <= 10").union(second))


def test_lines_are_not_sorted_before_their_copies_meet(spark, sf001):
    raw = read_table(spark, sf001, "ais_reports")
    once = distinct_lines(raw)
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Aggregate" not in plan[plan.rindex("Exchange"):]
    assert lines(once) == lines(raw.dropDuplicates(["src_file", "src_line"])) != lines(raw)
