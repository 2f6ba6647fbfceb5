"""Parameters of the cleaning rules and the encounter search.

Every threshold is a field of a frozen dataclass so a run is fully described by
its configuration objects and can be varied (per watch area, per sensitivity
grid) without touching operator code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

# Mean earth radius in nautical miles (geofence, track steps) and in metres (ping pairs).
EARTH_RADIUS_NM = 3440.065
EARTH_RADIUS_M = 6_371_000.0

# Navigational statuses of ships that are not making way; exact spelling of the feed.
DENIED_STATUSES = (
    "At anchor",
    "Moored",
    "Aground",
    "Not under command",
    "Restricted manoeuverability",
    "Constrained by her draught",
    "Engaged in fishing",
)

# Words in a name or ship type that mark rescue, pilot, tug and patrol craft.
SERVICE_KEYWORDS = ("SAR", "RESCUE", "PILOT", "TUG", "POLICE", "KBV", "NAVY", "GUARD")


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(year, month, day, hour, minute, tzinfo=timezone.utc)


def epoch_seconds(moment: datetime | None) -> int | None:
    """Whole UTC epoch seconds of an aware datetime; naive values are read as UTC."""
    if moment is None:
        return None
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return int(moment.timestamp())


@dataclass(frozen=True)
class StudyArea:
    """A circle on the sphere and a half-open period [start, end); end None is open."""

    centre_lat: float = 55.225
    centre_lon: float = 14.245
    radius_nm: float = 50.0
    start: datetime | None = utc(2021, 12, 1)
    end: datetime | None = utc(2022, 1, 1)

    def __post_init__(self) -> None:
        if not -90.0 < self.centre_lat < 90.0:
            raise ValueError("centre latitude must lie strictly between the poles")
        if self.radius_nm < 0:
            raise ValueError("radius must not be negative")

    def bounding_box(self) -> tuple[float, float, float, float]:
        """(lat_min, lat_max, lon_min, lon_max) of a box that contains the whole circle.

        The latitude margin is radius/60 degrees plus a little slack for the
        nautical-mile radius of the earth model. The longitude margin is the
        larger of radius/(60 cos(lat)) and the exact spherical half-width
        asin(sin(r/R) / cos(lat)), which matters for wide circles far north.
        """
        ang = self.radius_nm / EARTH_RADIUS_NM
        dlat = max(self.radius_nm / 60.0, math.degrees(ang)) * (1 + 1e-9) + 1e-9
        cos_c = math.cos(math.radians(self.centre_lat))
        lat_edge = min(89.999999, abs(self.centre_lat) + dlat)
        cos_edge = math.cos(math.radians(lat_edge))
        ratio = math.sin(ang) / cos_edge if cos_edge > 0 else 2.0
        exact = math.degrees(math.asin(ratio)) if ratio < 1 else 180.0
        dlon = max(self.radius_nm / (60.0 * cos_c), exact) * (1 + 1e-9) + 1e-9
        return (
            self.centre_lat - dlat,
            self.centre_lat + dlat,
            self.centre_lon - dlon,
            self.centre_lon + dlon,
        )


@dataclass(frozen=True)
class CleaningRules:
    """The ordered cleaning rules that turn raw reports into clean pings."""

    area: StudyArea = field(default_factory=StudyArea)
    mmsi_min: int = 200_000_000
    mmsi_max: int = 799_999_999
    mobile_classes: tuple[str, ...] = ("Class A", "Class B")
    lat_min: float = 50.0
    lat_max: float = 70.0
    lon_min: float = 5.0
    lon_max: float = 35.0
    max_implied_speed_kn: float = 45.0
    denied_statuses: tuple[str, ...] = DENIED_STATUSES
    min_mean_sog_kn: float = 1.0
    min_sog_kn: float = 0.5
    denied_keywords: tuple[str, ...] = SERVICE_KEYWORDS
    # Width of the time slices that split one ship's track over several tasks
    # in ordered (previous-row) computations. A busy ship then never lands in a
    # single task; see operators.sequence.
    slice_seconds: int = 600
    # Slices of the sequential jump walk (operators.jumps): coarser, because
    # each slice is one call into Python.
    walk_slice_seconds: int = 10_800

    def __post_init__(self) -> None:
        if not (self.lat_min <= self.lat_max and self.lon_min <= self.lon_max):
            raise ValueError("empty region")
        if not (-180.0 <= self.lon_min and self.lon_max <= 180.0):
            raise ValueError("region must not cross the antimeridian")
        if self.slice_seconds <= 0:
            raise ValueError("slice_seconds must be positive")

    def for_area(self, area: StudyArea) -> "CleaningRules":
        return replace(self, area=area)


@dataclass(frozen=True)
class EncounterRules:
    """Rules for pairing pings of two ships."""

    max_dist_m: float = 500.0
    min_course_diff: float = 20.0
    min_sog_kn: float = 5.0
    bucket_seconds: int = 60
    # Largest |latitude| of pings searched; the grid below is exact up to it.
    max_abs_lat: float = 70.0

    def __post_init__(self) -> None:
        if self.max_dist_m <= 0 or self.bucket_seconds <= 0:
            raise ValueError("distance and bucket width must be positive")
        if not 0 <= self.max_abs_lat < 89.0:
            raise ValueError("the pair search grid needs |latitude| below 89 degrees")

    def search_grid(self) -> tuple[float, float]:
        """(cell height, cell width) in degrees of the pair-search grid.

        Two pings whose cells are not equal or adjacent are always farther apart
        than max_dist_m: a latitude gap of one cell height alone is farther, and
        a longitude gap of one cell width is farther at any latitude up to
        max_abs_lat. Cells are as small as that allows, so each ping meets as
        few candidates as possible.
        """
        ang = self.max_dist_m / EARTH_RADIUS_M
        height = math.degrees(ang)
        cos_max = math.cos(math.radians(self.max_abs_lat))
        width = math.degrees(2 * math.asin(min(1.0, math.sin(ang / 2) / cos_max)))
        slack = 1 + 1e-6
        return height * slack, width * slack
