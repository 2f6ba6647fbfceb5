"""Smooths tracks: positions, speeds and courses without receiver noise.

A session's latitudes and longitudes are each replaced by the smoothing spline
through them, the curve that best trades closeness to the reports against
bending. Its equations form a narrow band, so a track takes time in proportion to
its length. What lies hours away has no influence left: after each report the
influence shrinks at least to 27 percent, and a session has two or more an hour.
So a track is smoothed in slices that see half a slice beyond their own ends, and
no session has to fit in one task.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seawake.config import EARTH_RADIUS_M, StudyArea
from seawake.functions.geo import epoch_s
from seawake.operators.motion import KNOT_MS
from seawake.operators.sequence import running_count, with_previous

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STIFFNESS = 100_000.0
SLICE_SECONDS = 86_400


def spline(t: np.ndarray, values: np.ndarray, weights: np.ndarray, stiffness: float) -> tuple[np.ndarray, np.ndarray]:
    """The smoothing spline and its slope at the rising times `t`.

    It makes sum(weights * (value - f)^2) + stiffness * integral(f''^2) smallest,
    for each column of `values`.
    """
    n = len(t)
    if n == 1:
        return values, np.zeros_like(values)
    h = np.diff(t)
    slopes = np.diff(values, axis=0) / h[:, None]
    bend = np.zeros_like(values)
    if n > 2:
        a, c, v = 1 / h[:-1], 1 / h[1:], stiffness / weights
        b = -a - c
        diagonal = (h[:-1] + h[1:]) / 3 + a * a * v[:-2] + b * b * v[1:-1] + c * c * v[2:]
        beside = h[1:-1] / 6 + b[:-1] * a[1:] * v[1:-2] + c[:-1] * b[1:] * v[2:-1]
        bend[1:-1] = solve_band(diagonal, beside, c[:-2] * a[2:] * v[2:-2], np.diff(slopes, axis=0))
        kinks = np.diff(bend, axis=0) / h[:, None]
        values = values - (stiffness / weights)[:, None] * np.diff(kinks, axis=0, prepend=0, append=0)
        slopes = np.diff(values, axis=0) / h[:, None]
    start = slopes - h[:, None] / 6 * (2 * bend[:-1] + bend[1:])
    end = slopes[-1] + h[-1] / 6 * (bend[-2] + 2 * bend[-1])
    return values, np.vstack([start, end])


def solve_band(diagonal: np.ndarray, beside: np.ndarray, next_: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solves a symmetric system with two bands beside the diagonal, for two right sides."""
    rows = zip(diagonal.tolist(), [0.0, *beside.tolist()], [0.0, 0.0, *next_.tolist()], right.tolist())
    steps, d1 = [], 1.0
    d2, l1, x1, y1, x2, y2 = 1.0, 0.0, 0.0, 0.0, 0.0, 0.0
    for d, b, c, (x, y) in rows:
        far = c / d2
        near = (b - far * d2 * l1) / d1
        d = d - near * near * d1 - far * far * d2
        x, y = x - near * x1 - far * x2, y - near * y1 - far * y2
        steps.append((d, near, far, x, y))
        d2, d1, l1, x2, y2, x1, y1 = d1, d, near, x1, y1, x, y
    out, near1, far1, far2 = [], 0.0, 0.0, 0.0
    x1 = y1 = x2 = y2 = 0.0
    for d, near, far, x, y in reversed(steps):
        x, y = x / d - near1 * x1 - far2 * x2, y / d - near1 * y1 - far2 * y2
        out.append((x, y))
        x2, y2, x1, y1, far2, far1, near1 = x1, y1, x, y, far1, far, near
    return np.array(out[::-1])


def smoothed_tracks(clean: DataFrame, materialize, stiffness: float = STIFFNESS, gap_seconds: int = 1800,
                    slice_seconds: int = SLICE_SECONDS, area: StudyArea | None = None) -> DataFrame:
    """One smoothed position per ship and time, with speed and course along the smoothed track.

    Sessions are those of `track_sessions`. Repeated and contradicting reports of
    one second all count. speed_kn is 0 below 0.01 and course_deg then NULL; both
    are NULL in a session with a single time.
    """
    squeeze = float(np.cos(np.radians((area or StudyArea()).centre_lat)))
    metres = EARTH_RADIUS_M * np.pi / 180
    half = slice_seconds // 2

    # Reports of one second weigh as much as they are many, so they can be averaged first.
    points = materialize(clean.groupBy("mmsi", "ts").agg(
        F.avg("lat").alias("lat"), F.avg("lon").alias("lon"), F.count(F.lit(1)).cast("double").alias("reports")))
    steps = with_previous(points, ["mmsi"], ["ts"], ["ts"], 600)
    flagged = steps.withColumn("_start", F.col("prev_ts").isNull() | (epoch_s("ts") - epoch_s("prev_ts") > gap_seconds))
    numbered = running_count(flagged, ["mmsi"], ["ts"], "_start", "session_no", 600)
    # Every point lies in its own slice and in the half of a neighbour's surroundings that is closer.
    at = epoch_s("ts")
    slices = numbered.select("mmsi", F.col("session_no").cast("int").alias("session_no"), at.alias("t"), "lat", "lon", "reports",
                             F.explode(F.array(F.floor((at - half) / slice_seconds), F.floor((at + half) / slice_seconds))).alias("slice"))

    def smooth(track: pa.Table) -> pa.Table:
        track = track.sort_by("t")
        t = track["t"].to_numpy()
        values = np.column_stack([track["lat"].to_numpy(), track["lon"].to_numpy()])
        smoothed, slopes = spline((t - t[0]).astype(float), values - values[0], track["reports"].to_numpy(), stiffness)
        north, east = slopes[:, 0] * metres, slopes[:, 1] * metres * squeeze
        speed = np.hypot(north, east) / KNOT_MS
        speed[speed < 0.01] = 0
        course = np.degrees(np.arctan2(east, north)) % 360
        alone = np.full(len(t), len(t) == 1)
        own = track["slice"].to_numpy() == t // slice_seconds
        return pa.table({
            "mmsi": track["mmsi"], "ts": track["t"], "session_no": track["session_no"],
            "lat": smoothed[:, 0] + values[0, 0], "lon": smoothed[:, 1] + values[0, 1],
            "speed_kn": pa.array(speed, mask=alone),
            "course_deg": pa.array(np.where(course == 360, 0, course), mask=alone | (speed == 0))}).filter(pa.array(own))

    return slices.groupBy("mmsi", "session_no", "slice").applyInArrow(
        smooth, "mmsi long, ts long, session_no int, lat double, lon double, speed_kn double, course_deg double").withColumn(
        "ts", F.timestamp_seconds("ts"))
