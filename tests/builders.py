"""Small report tables built inside tests; all ships, names and positions are made up."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMA = (
    "ts_text string, mobile_type string, mmsi long, lat double, lon double, nav_status string, rot double, "
    "sog double, cog double, heading double, imo string, callsign string, name string, ship_type string, "
    "destination string, src_file string, src_line long"
)

BASE = datetime(2021, 12, 13, 2, 0, 0, tzinfo=timezone.utc)


def ts_text(moment: datetime) -> str:
    return moment.strftime("%d/%m/%Y %H:%M:%S")


def at(seconds: float) -> str:
    return ts_text(BASE + timedelta(seconds=seconds))


def report(mmsi: int, t: str | None, lat: float | None, lon: float | None, sog: float | None = 10.0,
           cog: float | None = 90.0, name: str | None = None, ship_type: str | None = "Cargo",
           status: str | None = "Under way using engine", mobile: str | None = "Class A",
           src_file: str = "feed-2021-12-13-0000.csv", src_line: int = 1) -> tuple:
    def num(v):
        return None if v is None else float(v)

    return (t, mobile, mmsi, num(lat), num(lon), status, None, num(sog), num(cog), None, "Unknown", "Unknown",
            name if name is not None else f"SHIP {mmsi}", ship_type, None, src_file, src_line)


def raw_table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    numbered = [r[:-1] + (r[-1] if r[-1] != 1 else i + 1,) for i, r in enumerate(rows)]
    return spark.createDataFrame(numbered, RAW_SCHEMA)
