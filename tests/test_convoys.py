"""Groups of ships sailing together, against a plain loop over minutes and sets."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import numpy as np

from seawake.operators.convoys import ships_sailing_together
from seawake.plans.detection import materialize

EPOCH_MINUTE = 27_318_200


def apart_nm(a, b):
    (lat, lon), (lat_2, lon_2) = np.radians(a), np.radians(b)
    h = math.sin((lat_2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat_2) * math.sin((lon_2 - lon) / 2) ** 2
    return 2 * 3440.065 * math.asin(math.sqrt(h))


def clusters_of(places):
    """Sets of ships joined by chains of near ships."""
    found = []
    for ship, place in places.items():
        near = [c for c in found if any(apart_nm(place, places[other]) <= 0.5 for other in c)]
        found = [c for c in found if c not in near] + [frozenset({ship}).union(*near)]
    return {c for c in found if len(c) > 1}


def plain_loop(minutes, least):
    """Carries every set of ships that still share a cluster from minute to minute."""
    found, open_ = set(), {}
    for minute in range(min(minutes), max(minutes) + 2):
        clusters, following = clusters_of(minutes.get(minute, {})), {}
        for ships, since in [*open_.items(), *((c, minute) for c in clusters)]:
            for cluster in clusters:
                both = ships & cluster
                if len(both) > 1:
                    following[both] = min(since, following.get(both, since))
        found |= {(ships, since, minute - 1) for ships, since in open_.items()
                  if following.get(ships) != since and minute - since >= least}
        open_ = following
    return found


def test_groups_match_a_plain_loop(spark):
    rng = np.random.default_rng(5)
    minutes = {}
    place = np.array([55.0, 14.0]) + rng.normal(0, 0.004, (9, 2))
    for minute in range(EPOCH_MINUTE, EPOCH_MINUTE + 420):
        place += rng.normal(0, 0.0006, place.shape) + (np.array([55.0, 14.0]) - place) * 0.02
        minutes[minute] = {219_000_000 + i: tuple(map(float, p)) for i, p in enumerate(place) if rng.random() > 0.01}
    rows = [(ship, datetime.fromtimestamp(minute * 60, timezone.utc), *p) for minute, ships in minutes.items() for ship, p in ships.items()]
    table = spark.createDataFrame(rows, "mmsi long, minute timestamp, lat double, lon double")
    found = ships_sailing_together(table, materialize, min_minutes=5).selectExpr(
        "ships", "unix_seconds(first_minute) div 60 AS first", "unix_seconds(last_minute) div 60 AS last", "minutes").collect()
    expected = {(",".join(map(str, sorted(ships))), first, last) for ships, first, last in plain_loop(minutes, 5)}
    assert {(r.ships, r["first"], r["last"]) for r in found} == expected
    assert len(found) == len(expected) > 50 and all(r.minutes == r["last"] - r["first"] + 1 for r in found)
    assert max(r.ships.count(",") for r in found) > 2
    assert ships_sailing_together(table.limit(0), materialize).count() == 0
