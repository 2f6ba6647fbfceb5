"""GPS-jump removal that judges each report against the last report kept.

The walk is sequential within a ship: whether a report is kept depends on the
last kept report before it. To spread a busy ship over many tasks its track is
cut into time slices, and the walk takes three passes whatever the number of
slices:

1. Each slice lists the reports it can end on, for any report the walk starts
   from. Walks soon meet, so these are few.
2. Each slice tells, for every report an earlier slice can end on, where the
   walk leaves it. One small table row per slice and entry then settles, ship by
   ship, which entry is the true one.
3. Each slice is walked from its true entry.

A report that lies long enough before a slice is within the speed limit of any
place in the study area, so only entries from a few slices back matter.

Only id, time and position pass through Python. Reports equal in these share
their verdict, which is joined back to the reports.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seawake.config import EARTH_RADIUS_NM, CleaningRules
from seawake.functions.geo import epoch_s
from seawake.schema import CLEAN_COLUMNS

# The walk runs in Python workers; ship this module's code with the task so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINT = ["e", "lat", "lon"]


class Track:
    """One slice of a ship's distinct reports, in walking order (time, latitude, longitude)."""

    def __init__(self, rows: pa.Table, limit_kn: float):
        order = np.lexsort([rows[c].to_numpy() for c in reversed(POINT)])
        self.e, self.lat, self.lon = (rows[c].to_numpy()[order] for c in POINT)
        self.limit_kn, self.size = limit_kn, len(order)
        # The report that follows each one in a walk; `size` stands for none in this slice.
        self.following = np.arange(1, self.size + 1)
        sound = self.reachable(self.e[:-1], self.lat[:-1], self.lon[:-1], slice(1, None))
        self.breaks = np.flatnonzero(~sound)
        for i in self.breaks:
            self.following[i] = self.first_from(self.e[i], self.lat[i], self.lon[i], i + 2)

    def reachable(self, e, lat, lon, rows: slice) -> np.ndarray:
        """Whether reports imply a speed within the limit from the given ones; a gap of zero always does."""
        p0, p1 = np.radians(lat), np.radians(self.lat[rows])
        h = np.sin((p1 - p0) / 2) ** 2 + np.cos(p0) * np.cos(p1) * np.sin(np.radians(self.lon[rows] - lon) / 2) ** 2
        nm = EARTH_RADIUS_NM * 2 * np.arcsin(np.sqrt(np.minimum(h, 1.0)))
        hours = (self.e[rows] - e) / 3600.0
        return (hours <= 0) | (nm / np.where(hours > 0, hours, 1.0) <= self.limit_kn)

    def first_from(self, e, lat, lon, start: int) -> int:
        """The first report at or after `start` that is kept after the given one."""
        width = 16
        while start < self.size:
            hit = np.flatnonzero(self.reachable(e, lat, lon, slice(start, start + width)))
            if len(hit):
                return start + int(hit[0])
            start, width = start + width, width * 4
        return self.size

    def ends(self) -> np.ndarray:
        """For each report, the last one kept when a walk starts on it."""
        end = np.where(self.following < self.size, self.following, np.arange(self.size))
        while not np.array_equal(end, further := end[end]):
            end = further
        return end

    def kept_from(self, start: int) -> np.ndarray:
        """All reports kept by a walk that starts on `start`; sound stretches are taken whole."""
        parts = []
        while start < self.size:
            at = np.searchsorted(self.breaks, start)
            last = int(self.breaks[at]) if at < len(self.breaks) else self.size - 1
            parts.append(np.arange(start, last + 1))
            start = int(self.following[last])
        return np.concatenate([*parts, np.empty(0, np.int64)]).astype(np.int64)

    def points(self, rows: np.ndarray) -> list[pa.Array]:
        return [pa.array(column[rows]) for column in (self.e, self.lat, self.lon)]


def _possible_exits(limit_kn: float) -> Callable[[tuple, pa.Table], pa.Table]:
    """Reports a slice can end on; `usual` marks the end of a walk that keeps the slice's first report."""
    def exits(key: tuple, rows: pa.Table) -> pa.Table:
        track = Track(rows, limit_kn)
        ends = track.ends()
        found = np.unique(ends)
        return pa.table([*_repeat(key, len(found)), *track.points(found), pa.array(found == ends[0])],
                        names=["mmsi", "slice", *POINT, "usual"])

    return exits


def _moves(limit_kn: float) -> Callable[[tuple, pa.Table], pa.Table]:
    """For each entry into a slice, where the walk leaves it; an entry that no report follows stays."""
    def moves(key: tuple, rows: pa.Table) -> pa.Table:
        is_entry = rows["entry"].to_numpy()
        entries, own = rows.filter(pa.array(is_entry)), rows.filter(pa.array(~is_entry))
        if not own.num_rows:
            entries = entries.slice(0, 0)
        track = Track(own, limit_kn)
        ends = track.ends()
        left = []
        for e, lat, lon in zip(*(entries[c].to_pylist() for c in POINT)):
            first = track.first_from(e, lat, lon, 0)
            at = ends[first] if first < track.size else None
            left.append((e, lat, lon) if at is None else (track.e[at], track.lat[at], track.lon[at]))
        columns = [pa.array([row[i] for row in left], kind) for i, kind in enumerate((pa.int64(), pa.float64(), pa.float64()))]
        return pa.table([*_repeat(key, len(left)), *(entries[c] for c in POINT), *columns],
                        names=["mmsi", "slice", *POINT, "to_e", "to_lat", "to_lon"])

    return moves


def _true_entries(key: tuple, rows: pa.Table) -> pa.Table:
    """Follow one ship through its slices; rows without an entry hold a slice's usual exit."""
    usual, moves = {}, {}
    for number, e, lat, lon, *to in zip(*(rows[c].to_pylist() for c in ("slice", *POINT, "to_e", "to_lat", "to_lon"))):
        if e is None:
            usual[number] = tuple(to)
        else:
            moves[number, e, lat, lon] = tuple(to)
    entries, at = [], None
    for number in sorted(usual):
        if at is not None:
            entries.append((number, *at))
        # Entries from too far back to be listed are followed by the slice's first report.
        at = moves.get((number, *at), usual[number]) if at is not None else usual[number]
    columns = list(zip(*entries)) or [[]] * 4
    kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
    return pa.table([pa.array([key[0].as_py()] * len(entries), pa.int64()), *map(pa.array, columns, kinds)],
                    names=["mmsi", "slice", *POINT])


def _walk(limit_kn: float) -> Callable[[tuple, pa.Table], pa.Table]:
    """The reports of a slice kept by the walk from its entry, or from its first report without one."""
    def walk(key: tuple, rows: pa.Table) -> pa.Table:
        is_entry = rows["entry"].to_numpy()
        track = Track(rows.filter(pa.array(~is_entry)), limit_kn)
        entry = rows.filter(pa.array(is_entry)).select(POINT).to_pylist()
        kept = track.kept_from(track.first_from(**entry[0], start=0) if entry else 0)
        return pa.table([*_repeat(key, len(kept))[:1], *track.points(kept)], names=["mmsi", *POINT])

    return walk


def _repeat(key: tuple, times: int) -> list[pa.Array]:
    return [pa.array([part.as_py()] * times, pa.int64()) for part in key]


def iterative_jump_removal(geofenced: DataFrame, materialize, rules: CleaningRules | None = None) -> DataFrame:
    """Reports kept by walking each ship's track against its last kept report.

    `geofenced` holds the reports passing the row rules through the geofence.
    Output: the kept rows with the clean-ping columns, their values unchanged.
    """
    rules = rules or CleaningRules()
    limit, width = float(rules.max_implied_speed_kn), int(rules.walk_slice_seconds)
    # Crossing the whole study area at the speed limit takes this many slices.
    reach = math.ceil(2.001 * rules.area.radius_nm / limit * 3600 / width)
    reports = geofenced.select(*CLEAN_COLUMNS, epoch_s("ts").cast("long").alias("e"))
    points = materialize(reports.select("mmsi", F.floor(F.col("e") / width).alias("slice"), *POINT).distinct())
    slices = ["mmsi", "slice"]
    point_type = "e long, lat double, lon double"
    exits = materialize(points.groupBy(*slices).applyInArrow(
        _possible_exits(limit), f"mmsi long, slice long, {point_type}, usual boolean"))

    later = F.explode(F.sequence(F.col("slice") + 1, F.col("slice") + reach)).alias("slice")
    entries = exits.select("mmsi", later, *POINT, F.lit(True).alias("entry"))
    rows = points.withColumn("entry", F.lit(False))
    to = ["to_e", "to_lat", "to_lon"]
    moves = rows.unionByName(entries).groupBy(*slices).applyInArrow(
        _moves(limit), f"mmsi long, slice long, {point_type}, to_e long, to_lat double, to_lon double")
    usual = exits.where("usual").select(*slices, *[F.col(c).alias(t) for c, t in zip(POINT, to)])
    true_entries = moves.unionByName(usual, allowMissingColumns=True).groupBy("mmsi").applyInArrow(
        _true_entries, f"mmsi long, slice long, {point_type}")

    kept = rows.unionByName(true_entries.withColumn("entry", F.lit(True))).groupBy(*slices).applyInArrow(
        _walk(limit), f"mmsi long, {point_type}")
    return reports.join(kept, ["mmsi", *POINT], "left_semi").select(*CLEAN_COLUMNS)
