"""Incremental landing of delivered report files, safe to stop and restart.

Deliveries are applied in delivered_at order, a bounded number of files per
step. A step writes the full lines of its files, keyed by (src_file, src_line),
to a folder of its own: a re-delivery replaces the lines it repeats and adds new
ones. Appending the step's deliveries to the commit log is what switches readers
to these files, so a stop at any moment loses and doubles nothing. A restart
skips committed deliveries and writes an unfinished step again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seawake.schema import RAW_COLUMNS, RAW_SCHEMA
from seawake.sources.reports import LINE_KEY, distinct_lines

LOG_SCHEMA = "file_name string, delivery_no int, delivered_at timestamp, step int"
FILES_PER_STEP = 200
# Tasks that share the lines of one file when it is written.
WRITERS_PER_FILE = 4


def _read_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet folder, created empty on first use."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(jvm_path)
    return spark.read.schema(schema).parquet(path)


def read_landing(spark: SparkSession, landing_path: str, log_path: str) -> DataFrame:
    """All landed lines: of each file, those written by its latest committed step."""
    latest = _read_folder(spark, log_path, LOG_SCHEMA).groupBy(F.col("file_name").alias("src_file")).agg(
        F.max("step").alias("step"))
    lines = _read_folder(spark, landing_path, f"{RAW_SCHEMA}, step int")
    return lines.join(latest, ["src_file", "step"], "left_semi").select(*RAW_COLUMNS)


def pending_steps(feed_files: DataFrame, log: DataFrame, files_per_step: int = FILES_PER_STEP) -> list[list[tuple]]:
    """Uncommitted deliveries in delivered_at order, grouped into steps of distinct files.

    The delivery log holds one small row per delivered file, so it is read on
    the driver like a file listing; report rows never are.
    """
    open_ = feed_files.join(log, ["file_name", "delivery_no"], "left_anti").select(
        "file_name", "delivery_no", "delivered_at").orderBy("delivered_at", "file_name", "delivery_no")
    steps: list[list[tuple]] = []
    files: set[str] = set()
    for delivery in open_.collect():
        if not steps or delivery.file_name in files or len(files) == files_per_step:
            steps.append([])
            files = set()
        steps[-1].append(tuple(delivery))
        files.add(delivery.file_name)
    return steps


def apply_step(spark: SparkSession, raw: DataFrame, deliveries: list[tuple], landing_path: str, log_path: str) -> None:
    """Write the lines of one step's files, then commit its deliveries."""
    step = (_read_folder(spark, log_path, LOG_SCHEMA).agg(F.max("step")).first()[0] or 0) + 1
    records = spark.createDataFrame([(*d, step) for d in deliveries], LOG_SCHEMA)
    files = F.broadcast(records.select(F.col("file_name").alias("src_file")))  # at most files_per_step rows
    new = distinct_lines(raw.join(files, "src_file", "left_semi")).select(*RAW_COLUMNS)
    landed = read_landing(spark, landing_path, log_path).join(files, "src_file", "left_semi")
    lines = landed.join(new.select(*LINE_KEY), LINE_KEY, "left_anti").unionByName(new)
    lines.repartition("src_file", F.col("src_line") % WRITERS_PER_FILE).write.mode("overwrite").partitionBy(
        "src_file").parquet(f"{landing_path}/step={step}")
    records.coalesce(1).write.mode("append").parquet(log_path)


def ingest_new_files(spark: SparkSession, feed_files: DataFrame, raw: DataFrame, landing_path: str, log_path: str,
                     max_steps: int | None = None, files_per_step: int = FILES_PER_STEP) -> DataFrame:
    """Apply pending deliveries (all, or at most max_steps steps) and return the landing table."""
    steps = pending_steps(feed_files, _read_folder(spark, log_path, LOG_SCHEMA), files_per_step)
    for deliveries in steps[:max_steps]:
        apply_step(spark, raw, deliveries, landing_path, log_path)
    return read_landing(spark, landing_path, log_path)
