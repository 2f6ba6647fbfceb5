"""Writers and readers for the files a detection run leaves behind.

Times are written as `yyyy-MM-dd HH:mm:ss` in UTC whatever the session zone.
Empty inputs still produce files with a full header, so a downstream reader
never sees a missing file for a run that found nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seawake.functions.geo import utc_text
from seawake.schema import TRAJECTORY_SCHEMA

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# First two lines of the summary text file: a title and a rule of 40 '=' signs.
SUMMARY_TITLE = "Likely collision"
SUMMARY_RULE = "=" * 40


# Text survives unchanged: outer spaces stay, quotes are doubled, and empty text is "" where NULL is nothing.
CSV_OPTIONS = {
    "header": True, "timestampFormat": TIME_FORMAT, "timeZone": "UTC", "escape": '"',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}

# Stands for empty text while a file is read; no name holds this control character.
EMPTY_TEXT = "\x01"


def _csv_writer(df: DataFrame):
    return df.write.mode("overwrite").options(**CSV_OPTIONS)


def write_small_csv(df: DataFrame, path: str) -> None:
    """Write a table of a few rows (bounded by construction) as one CSV file with a header."""
    _csv_writer(df.coalesce(1)).csv(path)


def write_sorted_csv(df: DataFrame, path: str, *order: str) -> None:
    """Write a table as CSV part files that read back in `order`, header in every part.

    The global sort range-partitions the rows, so no single task holds them all.
    """
    _csv_writer(df.orderBy(*order)).csv(path)


def summary_lines(summary: DataFrame) -> DataFrame:
    """The summary text as (line_no, line) rows; no rows when there is no event.

    NULL names print as an empty value; the midpoint carries 6 decimals and
    the distance 1 decimal, halves rounded away from zero.
    """
    def text(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    def fixed(c, digits):
        return F.format_string(f"%.{digits}f", F.round(F.col(c), digits))

    body = F.array(
        F.lit(SUMMARY_TITLE),
        F.lit(SUMMARY_RULE),
        F.concat(F.lit("Vessel A MMSI: "), text("mmsi_a")),
        F.concat(F.lit("Vessel A Name: "), text("name_a")),
        F.concat(F.lit("Vessel B MMSI: "), text("mmsi_b")),
        F.concat(F.lit("Vessel B Name: "), text("name_b")),
        F.concat(F.lit("Timestamp: "), utc_text("event_ts")),
        F.concat(F.lit("Latitude: "), fixed("mid_lat", 6)),
        F.concat(F.lit("Longitude: "), fixed("mid_lon", 6)),
        F.concat(F.lit("Min distance: "), fixed("dist_m", 1), F.lit(" m")),
    )
    return summary.select(F.posexplode(body).alias("line_no", "line"))


def write_summary(summary: DataFrame, path: str) -> None:
    """Write the summary as one text file (at most ten lines)."""
    summary_lines(summary).orderBy("line_no").select("line").coalesce(1).write.mode("overwrite").text(path)


def read_trajectories(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved trajectory table back with ts as a UTC timestamp.

    Fails with FileNotFoundError when the folder does not exist.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        raise FileNotFoundError(f"no saved trajectory table at {path}")
    # Spark reads "" as NULL unless it stands for another text. A name may hold a line break.
    saved = spark.read.schema(TRAJECTORY_SCHEMA).options(**CSV_OPTIONS, multiLine=True, emptyValue=EMPTY_TEXT).csv(path)
    return saved.withColumn("name", F.when(F.col("name") == EMPTY_TEXT, "").otherwise(F.col("name")))


def require_path(spark: SparkSession, path: str, what: str) -> None:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path):
        raise FileNotFoundError(f"no saved {what} at {path}")
