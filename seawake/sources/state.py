"""State tables that outlive a run: one row per ship, kept current file by file.

Every update writes a new version beside the old one: first the rows, then the
lines of the report files they cover. A version counts once both are complete,
so a run that stops half-way leaves the table as it was and the next run merges
the same files again. Older versions stay for readers that still use them and
can be deleted by a retention job.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


def covered_lines(reports: DataFrame) -> DataFrame:
    """Per file, the last line that occurs once, twice and so on.

    A delivery may be cut short but leaves out no line before its end, so these
    few rows tell which lines are there and how often.
    """
    lines = reports.groupBy("src_file", "src_line").agg(F.count(F.lit(1)).alias("copies"))
    return lines.groupBy("src_file", "copies").agg(F.max("src_line").alias("last_line"))


def uncovered(reports: DataFrame, lines: DataFrame, covered: DataFrame) -> DataFrame:
    """The reports that `covered` lacks; `lines` are the covered lines of all `reports`."""
    changed = lines.join(covered, lines.columns, "left_anti").select("src_file").distinct()
    copy = F.row_number().over(Window.partitionBy("src_file", "src_line").orderBy("src_line"))
    known = covered.select(F.col("src_file").alias("_file"), "copies", "last_line")
    return reports.join(changed, "src_file", "left_semi").withColumn("_copy", copy).join(
        known, (F.col("src_file") == F.col("_file")) & (F.col("src_line") <= F.col("last_line"))
        & (F.col("_copy") <= F.col("copies")), "left_anti").drop("_copy")


@dataclass(frozen=True)
class StateTable:
    """A versioned table at `path`, on storage that all executors share."""

    path: str

    def version(self, spark: SparkSession) -> int:
        """Number of the latest complete version, 0 if there is none."""
        done = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/*/files/_SUCCESS")
        found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
        return max((int(status.getPath().getParent().getParent().getName()) for status in found), default=0)

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The latest complete version, None before the first one."""
        version = self.version(spark)
        return spark.read.parquet(f"{self.path}/{version}/rows") if version else None

    def merge_new_files(self, spark: SparkSession, reports: DataFrame, merge: Merge) -> DataFrame:
        """Merge the reports that the table doesn't cover yet, and return the new version.

        `merge` gets the present table (None at first) and the new reports. A
        file that was delivered cut short and then whole adds the rest of its
        lines, and its first lines once more if `reports` repeats them.
        """
        version = self.version(spark)
        lines = covered_lines(reports)
        current = None
        if version:
            covered = spark.read.parquet(f"{self.path}/{version}/files")
            reports = uncovered(reports, lines, covered)
            if reports.isEmpty():
                return self.read(spark)
            lines, current = lines.unionByName(covered).distinct(), self.read(spark)
        target = f"{self.path}/{version + 1}"
        merge(current, reports).write.mode("overwrite").parquet(f"{target}/rows")
        lines.write.mode("overwrite").parquet(f"{target}/files")
        return self.read(spark)
