"""Changes of speed against every possible way to cut small series."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from builders import at, raw_table, report

from seawake.operators.behaviour import behaviour_changes, change_points
from seawake.operators.validation import valid_reports
from seawake.sources.reports import load_reports

A, B = 219000001, 219000002


def every_cut(values, least, penalty):
    """The best of all ways to cut, by cost, number of cuts and their places."""
    n, ways = len(values), []
    for k in range(n // least):
        for cuts in combinations(range(least, n - least + 1), k):
            bounds = [0, *cuts, n]
            if min(np.diff(bounds)) >= least:
                cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(bounds, bounds[1:]))
                ways.append((round(cost + penalty * k, 6), k, cuts))
    return list(min(ways)[2]) if ways else []


@pytest.mark.parametrize("least", [1, 2, 3])
def test_cuts_match_every_possible_way(least):
    rng = np.random.default_rng(least)
    for n in [*range(1, 8), *[12] * 20]:
        levels = rng.integers(0, 4, n).astype(float) if rng.random() < 0.5 else np.repeat(rng.integers(0, 9, 5), 3)[:n].astype(float)
        penalty = float(rng.choice([0.5, 2, 6]))
        assert change_points(levels, least, penalty) == every_cut(levels, least, penalty), (levels, penalty)


def test_long_series_match_the_full_search():
    """Dropping hopeless cuts changes nothing."""
    rng = np.random.default_rng(4)
    values = np.round(np.repeat(rng.uniform(0, 20, 30), rng.integers(3, 40, 30)) + rng.normal(0, 1, 1)[0], 1)
    values = values + np.round(rng.normal(0, 1, len(values)), 1)
    best, last = [-50.0] + [np.inf] * len(values), [0] * (len(values) + 1)
    for end in range(10, len(values) + 1):
        for start in range(0, end - 9):
            part = values[start:end]
            cost = best[start] + 50 + ((part - part.mean()) ** 2).sum()
            if cost < best[end] - 1e-9:
                best[end], last[end] = cost, start
    cuts, end = [], len(values)
    while end := last[end]:
        cuts.insert(0, end)
    assert change_points(values, 10, 50.0) == cuts and len(cuts) > 5


def test_a_ship_that_slows_down(spark):
    speeds = [12.0] * 15 + [4.0] * 12
    rows = [report(A, at(60 * i + s), 55.2, 14.2, sog=v + d) for i, v in enumerate(speeds) for s, d in ((0, 0.5), (9, -0.5), (9, -0.5), (30, 0.5))]
    # A value that means "not available" counts for nothing, and a silence starts anew.
    rows += [report(A, at(60 * 3), 55.2, 14.2, sog=102.3), *(report(A, at(60 * (60 + i)), 55.2, 14.2, sog=20) for i in range(12))]
    rows += [report(B, at(60 * i), 55.2, 14.2, sog=9) for i in range(40)]
    found = behaviour_changes(valid_reports(load_reports(raw_table(spark, rows)))).selectExpr(
        "mmsi", "unix_seconds(changed_at) AS t", "sog_before", "sog_after", "minutes_before", "minutes_after").collect()
    start = 1639360800  # 2021-12-13 02:00 UTC
    assert [tuple(r) for r in found] == [(A, start + 15 * 60, pytest.approx(12), pytest.approx(4), 15, 12)]
