"""Ids whose reports within one minute lie impossibly far apart.

A minute of an id conflicts when two of its reports are more than max_nm apart.
Positions become points on the unit sphere, where that distance is a chord, so
nothing changes at the poles or at longitude 180. Each minute keeps the smallest
and largest x, y and z of its points. One axis wider than the chord proves a
conflict, and a box whose diagonal is no longer than the chord rules one out.
Only the few minutes in between are checked pair by pair, and there only the
points that are farther than the chord from some corner of the box.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seawake.config import EARTH_RADIUS_NM
from seawake.functions.geo import haversine, valid_number

AXES = ("x", "y", "z")
# Rounding of the coordinates must never decide; what is this close to the limit is checked exactly.
SLACK = 1e-9


def usable_positions(reports: DataFrame) -> DataFrame:
    """Reports with an id, a time and a position on the globe."""
    return reports.where(
        F.col("mmsi").isNotNull() & F.col("ts").isNotNull() & valid_number("lat") & valid_number("lon")
        & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    )


def _total(parts: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, parts)


def conflicting_minutes(reports: DataFrame, max_nm: float = 10.0) -> DataFrame:
    """(mmsi, minute) keys whose reports include two more than max_nm apart."""
    key = ["mmsi", "minute"]
    lat, lon = F.radians("lat"), F.radians("lon")
    points = (
        usable_positions(reports)
        .select("mmsi", F.floor(F.unix_seconds("ts") / 60).cast("long").alias("minute"), "lat", "lon")
        .distinct()
        .withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})
    )
    boxes = points.groupBy(*key).agg(*[f(a).alias(f"{a}_{n}") for a in AXES for n, f in (("min", F.min), ("max", F.max))])
    chord = 2 * math.sin(max_nm / EARTH_RADIUS_NM / 2)
    widths = [F.col(f"{a}_max") - F.col(f"{a}_min") for a in AXES]
    sure = F.greatest(*widths) > chord + SLACK
    possible = _total([w * w for w in widths]) > (chord - SLACK) ** 2
    open_boxes = boxes.where(possible & ~sure)
    to_corner = [F.greatest(F.col(a) - F.col(f"{a}_min"), F.col(f"{a}_max") - F.col(a)) for a in AXES]
    outer = points.join(open_boxes, key).where(_total([d * d for d in to_corner]) > (chord - SLACK) ** 2)
    a = outer.select(*key, F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"))
    b = outer.select(*key, F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"))
    checked = a.join(b, key).where(
        (F.col("lat_a") <= F.col("lat_b"))
        & (haversine("lat_a", "lon_a", "lat_b", "lon_b", EARTH_RADIUS_NM) > F.lit(float(max_nm))))
    return boxes.where(sure).select(*key).unionByName(checked.select(*key).distinct())


def mmsi_conflicts(reports: DataFrame, max_nm: float = 10.0) -> DataFrame:
    """Per id with a conflicting minute: conflict_minutes and its report count."""
    minutes = conflicting_minutes(reports, max_nm).groupBy("mmsi").agg(F.count(F.lit(1)).alias("conflict_minutes"))
    counts = usable_positions(reports).groupBy("mmsi").agg(F.count(F.lit(1)).alias("reports"))
    return minutes.join(counts, "mmsi").select("mmsi", "conflict_minutes", "reports")
