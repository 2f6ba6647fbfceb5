"""Smoothed tracks against a dense solution of the same equations."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import numpy as np
import pytest

from seawake.operators.smoothing import smoothed_tracks, spline
from seawake.plans.detection import materialize

A, B = 219000001, 219000002
SCHEMA = "mmsi long, ts timestamp, lat double, lon double"


def dense(t, values, weights, stiffness):
    """The same spline from full matrices, with its slope to the left of each time."""
    n, h = len(t), np.diff(t)
    q, r = np.zeros((n, n - 2)), np.zeros((n - 2, n - 2))
    for j in range(n - 2):
        q[j:j + 3, j] = 1 / h[j], -1 / h[j] - 1 / h[j + 1], 1 / h[j + 1]
        r[j, j] = (h[j] + h[j + 1]) / 3
        if j:
            r[j, j - 1] = r[j - 1, j] = h[j] / 6
    w = np.diag(weights)
    f = np.linalg.solve(w + stiffness * q @ np.linalg.solve(r, q.T), w @ values)
    bend = np.vstack([np.zeros(2), np.linalg.solve(r, q.T @ f), np.zeros(2)])
    return f, np.diff(f, axis=0) / h[:, None] + h[:, None] / 6 * (bend[:-1] + 2 * bend[1:])


@pytest.mark.parametrize("n", [3, 4, 5, 60])
def test_spline_matches_full_matrices(n):
    rng = np.random.default_rng(n)
    t = np.cumsum(rng.choice([1, 2, 10, 60, 1800], n)).astype(float)
    values, weights = np.cumsum(rng.normal(0, 5, (n, 2)), axis=0), rng.integers(1, 5, n).astype(float)
    smoothed, slopes = spline(t, values, weights, 100_000.0)
    expected, left = dense(t, values, weights, 100_000.0)
    assert np.allclose(smoothed, expected, atol=1e-6) and np.allclose(slopes[1:], left, atol=1e-7)


def test_short_tracks():
    assert spline(np.zeros(1), np.ones((1, 2)), np.ones(1), 1.0)[0].tolist() == [[1, 1]]
    values, slopes = spline(np.array([0.0, 4.0]), np.array([[0.0, 0], [2, 8]]), np.ones(2), 1.0)
    assert values.tolist() == [[0, 0], [2, 8]] and slopes.tolist() == [[0.5, 2]] * 2


def test_slices_give_the_track_as_a_whole(spark):
    rng = np.random.default_rng(9)
    start = int(datetime(2021, 12, 13, 5, tzinfo=timezone.utc).timestamp())
    gaps = np.where(rng.random(900) < 0.06, 1800, rng.integers(1, 600, 900))
    t = np.cumsum(np.r_[0, gaps])
    lat, lon = 55 + np.cumsum(rng.normal(0, 1e-3, 901)), 14 + np.cumsum(rng.normal(0, 1e-3, 901))
    repeats = rng.integers(1, 4, 901)
    rows = [(A, datetime.fromtimestamp(start + int(s), timezone.utc), float(y), float(x))
            for s, y, x, n in zip(t, lat, lon, repeats) for _ in range(n)]
    last = start + int(t[-1])
    moment = lambda s: datetime.fromtimestamp(last + s, timezone.utc)
    # A new session with a single time, and another ship that sails due east at ten knots.
    rows += [(A, moment(1801), 50.0, 10.0), (A, moment(1801), 52.0, 12.0)]
    step = 10 * 60 * 1852 / 3600 / (6371000 * math.pi / 180) / math.cos(math.radians(55.225))
    rows += [(B, moment(60 * i), 55.0, 14 + i * step) for i in range(30)]
    found = smoothed_tracks(spark.createDataFrame(rows, SCHEMA), materialize).orderBy("mmsi", "ts").collect()
    assert len(found) == 901 + 1 + 30 and t[-1] > 2.5 * 86400

    expected, slopes = spline(t.astype(float), np.column_stack([lat, lon]), repeats.astype(float), 100_000.0)
    assert np.allclose([(r.lat, r.lon) for r in found[:901]], expected, atol=1e-9)
    north, east = slopes.T * 6371000 * math.pi / 180 * np.array([[1], [math.cos(math.radians(55.225))]])
    speed = np.hypot(north, east) * 3600 / 1852
    assert np.allclose([r.speed_kn for r in found[:901]], speed, atol=1e-6)
    alone = found[901]
    assert (alone.session_no, alone.lat, alone.lon, alone.speed_kn, alone.course_deg) == (2, 51, 11, None, None)
    for r in found[902:]:
        assert r.speed_kn == pytest.approx(10) and r.course_deg == pytest.approx(90) and r.lat == pytest.approx(55)


def test_a_ship_at_rest_has_no_course(spark):
    rows = [(A, datetime(2021, 12, 13, 5, i, tzinfo=timezone.utc), 55.0, 14.0) for i in range(5)]
    found = smoothed_tracks(spark.createDataFrame(rows, SCHEMA), materialize).collect()
    assert {(r.speed_kn, r.course_deg) for r in found} == {(0, None)}
