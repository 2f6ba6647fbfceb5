"""Checks of the delivered feed files against the lines received.

Reports are first reduced per file (and per file and line, or per file and
report day) with partial aggregations; only those small per-file tables meet
the delivery log, so the join never moves report rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seawake.functions.geo import utc_day


def feed_completeness(feed_files: DataFrame, raw: DataFrame) -> DataFrame:
    """Per delivered file: deliveries, rows, distinct lines, gaps and repeats."""
    deliveries = feed_files.groupBy("file_name").agg(
        F.min("file_day").alias("file_day"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
    )
    per_line = raw.groupBy("src_file", "src_line").agg(F.count(F.lit(1)).alias("_n"))
    per_file = per_line.groupBy(F.col("src_file").alias("file_name")).agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_lines"), F.max("src_line").alias("max_line")
    )
    j = deliveries.join(per_file, "file_name", "left")
    rows = F.coalesce("rows", F.lit(0)).cast("long")
    distinct = F.coalesce("distinct_lines", F.lit(0)).cast("long")
    return j.select(
        "file_name", "file_day", "deliveries", "first_delivered_at", "last_delivered_at",
        rows.alias("rows"), distinct.alias("distinct_lines"), "max_line",
        F.coalesce(F.col("max_line") - F.col("distinct_lines"), F.lit(0)).cast("long").alias("missing_lines"),
        (rows - distinct).alias("repeated_rows"),
    )


def late_report_stats(feed_files: DataFrame, reports: DataFrame) -> DataFrame:
    """Per file day: reports, reports of an earlier UTC day, and the largest delay in days."""
    file_days = feed_files.select("file_name", "file_day").dropDuplicates(["file_name"])
    per_file = reports.groupBy(F.col("src_file").alias("file_name"), utc_day("ts").alias("_day")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    j = per_file.join(file_days, "file_name")
    late = F.col("_day").isNotNull() & (F.col("_day") < F.col("file_day"))
    stats = j.groupBy("file_day").agg(
        F.sum("_n").alias("reports"),
        F.sum(F.when(late, F.col("_n")).otherwise(F.lit(0))).alias("late_reports"),
        F.max(F.when(late, F.datediff("file_day", "_day"))).alias("max_days_late"),
    )
    days = file_days.select("file_day").distinct()
    return days.join(stats, "file_day", "left").select(
        "file_day",
        F.coalesce("reports", F.lit(0)).cast("long").alias("reports"),
        F.coalesce("late_reports", F.lit(0)).cast("long").alias("late_reports"),
        F.col("max_days_late").cast("int").alias("max_days_late"),
    )
