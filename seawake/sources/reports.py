"""Reading raw position reports.

Two entry points produce the same report table: `read_reports_csv` scans the
delivered CSV files with the fixed 14-field layout, and `load_reports` types a
raw table already landed as Parquet. Both parse the day-first report time in
UTC and keep every row; bad values become NULL and never fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seawake.schema import CSV_SCHEMA, RAW_SCHEMA, REPORT_COLUMNS

# Layout of the report time text; the whole text must match.
REPORT_TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"


def parse_report_time(text: Column | str) -> Column:
    """Day-first report time text -> UTC timestamp, NULL for anything unparseable.

    The text must match the whole layout with two-digit fields; impossible
    dates (31/02) and times (24:00:00, second 60) give NULL, never an error.
    An explicit +0000 offset is appended before parsing, so the session time
    zone never shifts the result and no wall time falls in a DST gap. One
    native expression, so it stays cheap when the optimizer copies it into
    several pushed-down filters.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(REPORT_TIME_FORMAT + " xx"))


def read_reports_csv(spark: SparkSession, pattern: str | list[str]) -> DataFrame:
    """Scan delivered CSV files matching a path or glob into the report table.

    The schema is fixed (no inference) and fields bind by position; extra
    trailing fields are ignored, empty fields and bad numbers become NULL, and
    the text 'Unknown' stays text. A pattern that matches nothing is an error.
    src_file is the name of the file a row came from; src_line is not known to
    a CSV scan and is NULL.
    """
    fields = (
        spark.read.schema(CSV_SCHEMA)
        .options(header=True, mode="PERMISSIVE", enforceSchema=True, escape='"')
        .csv(pattern)
    )
    return load_reports(fields.select(
        "*", F.col("_metadata.file_name").alias("src_file"), F.lit(None).cast("long").alias("src_line")))


def load_reports(raw: DataFrame) -> DataFrame:
    """Typed report table from a raw one: every row kept, `ts` parsed, values unchanged.

    Output columns: mmsi, ts, mobile_type, lat, lon, nav_status, rot, sog, cog,
    heading, imo, callsign, name, ship_type, src_file, src_line.
    """
    return raw.select(
        *[parse_report_time("ts_text").alias("ts") if c == "ts" else F.col(c) for c in REPORT_COLUMNS]
    )


# What names a delivered line; rows that are equal in it are copies.
LINE_KEY = ["src_file", "src_line"]


def distinct_lines(rows: DataFrame) -> DataFrame:
    """Each delivered line once.

    Copies meet before they are dropped. Without the repartitioning every task
    would first sort the whole lines of its input for the few copies among them.
    """
    # Sorted by number first: file names begin alike, so that comparing them takes far longer.
    return rows.repartition(*LINE_KEY).dropDuplicates(LINE_KEY[::-1])


# Tables read with a fixed schema; the others describe themselves.
SCHEMAS = {"ais_reports": RAW_SCHEMA}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table `name` stored under `folder`."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The landed raw reports of `folder` as a typed report table."""
    return load_reports(read_table(spark, folder, "ais_reports"))
