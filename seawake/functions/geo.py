"""Column expressions for distances, grid cells and UTC calendar units.

All functions return native Spark expressions, so they run inside whole-stage
code generation. Calendar helpers work on epoch seconds and never on the
session time zone, so results are the same whatever zone the session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str | float


def _col(c: ColumnLike) -> Column:
    if isinstance(c, str):
        return F.col(c)
    if isinstance(c, (int, float)):
        return F.lit(float(c))
    return c


def haversine(lat1: ColumnLike, lon1: ColumnLike, lat2: ColumnLike, lon2: ColumnLike,
              radius: float) -> Column:
    """Great-circle distance in the unit of `radius`; NULL in, NULL out.

    h = sin^2(dphi/2) + cos(phi1) cos(phi2) sin^2(dlambda/2), d = 2 R asin(sqrt(h)).
    h is clamped to 1 so that rounding at antipodes cannot give NaN.
    """
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    half_dphi = F.sin(F.radians(lat2 - lat1) / 2)
    half_dlam = F.sin(F.radians(lon2 - lon1) / 2)
    h = half_dphi * half_dphi + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_dlam * half_dlam
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(float(radius)) * 2 * F.asin(F.sqrt(h))


def course_difference(cog1: ColumnLike, cog2: ColumnLike) -> Column:
    """Smaller angle between two courses in degrees: d, or 360 - d when d > 180."""
    d = F.abs(_col(cog1) - _col(cog2))
    return F.when(d > 180, F.lit(360.0) - d).otherwise(d)


def grid_index(coord: ColumnLike, cell_deg: float) -> Column:
    """Cell index of a coordinate, flooring towards minus infinity, as a long."""
    return F.floor(_col(coord) / F.lit(float(cell_deg))).cast("long")


def epoch_s(ts: ColumnLike) -> Column:
    return F.unix_seconds(_col(ts))


def time_bucket(ts: ColumnLike, bucket_seconds: int) -> Column:
    """floor(epoch seconds / bucket) as a long: a tumbling window index."""
    return F.floor(epoch_s(ts) / F.lit(bucket_seconds)).cast("long")


def utc_day(ts: ColumnLike) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(epoch_s(ts) / F.lit(86400)).cast("int"))


def utc_floor(ts: ColumnLike, seconds: int) -> Column:
    """The timestamp truncated to a multiple of `seconds` since the epoch (UTC)."""
    return F.timestamp_seconds(F.floor(epoch_s(ts) / F.lit(seconds)) * F.lit(seconds))


def valid_number(c: ColumnLike) -> Column:
    """True when a double is present and not NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def utc_text(ts: ColumnLike) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss' in UTC, whatever the session zone."""
    e = epoch_s(ts)
    day = F.date_from_unix_date(F.floor(e / F.lit(86400)).cast("int"))
    sec = F.pmod(e, F.lit(86400))
    return F.format_string(
        "%s %02d:%02d:%02d", day.cast("string"),
        F.floor(sec / 3600).cast("int"), F.floor(F.pmod(sec, F.lit(3600)) / 60).cast("int"),
        F.pmod(sec, F.lit(60)).cast("int"),
    )
