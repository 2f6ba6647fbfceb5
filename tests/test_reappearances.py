"""Ships under a new id, against all pairs compared one by one."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from test_convoys import apart_nm

from seawake.operators.reappearances import probable_same_ship

START = datetime(2021, 12, 1, tzinfo=timezone.utc)
# Made-up names.
NAMES = ["NORDIC STAR", "BALTIC  QUEEN", "ÅSA AF ÖREGRUND", "SHORT", "Maria Elena", "STRAßE VON KIEL", "AAAAAAAAAA", None]
LETTERS = "ABCÖ "


def edited(name, rng):
    for _ in range(rng.integers(4)):
        at = int(rng.integers(len(name) + 1))
        name = name[:at] + (LETTERS[rng.integers(5)] if rng.random() < 0.6 else "") + name[at + int(rng.integers(2)):]
    return name


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_pairs_match_comparing_all(spark):
    rng, ships = np.random.default_rng(11), []
    for mmsi in range(140):
        name = NAMES[rng.integers(len(NAMES))]
        first = START + timedelta(seconds=int(rng.integers(4 * 86_400)))
        last = first + timedelta(seconds=int(rng.integers(2 * 86_400)))
        places = (np.array([55.0, 14.0]) + rng.normal(0, 3, (2, 2))).tolist()
        ids = [v if rng.random() < 0.3 else None for v in (["AbC1", "ABC1", "XY2"][rng.integers(3)], str(rng.integers(1, 3)))]
        ships.append((mmsi, name and edited(name, rng), *ids, (first, "f", 1, *places[0]), (last, "f", 2, *places[1])))
    report = "struct<ts: timestamp, src_file: string, src_line: long, lat: double, lon: double>"
    table = spark.createDataFrame(ships, f"mmsi long, name string, callsign string, imo string, first {report}, last {report}")
    found = {(r.mmsi_1, r.mmsi_2): r for r in probable_same_ship(
        table.select("mmsi", "first", "last"), table.select("mmsi", "name", "callsign", "imo")).collect()}

    expected = {}
    for one, name, *ids, _, last in ships:
        for two, name_2, *ids_2, first, _ in ships:
            hours = (first[0] - last[0]).total_seconds() / 3600
            plain, plain_2 = (re.sub(r"\s+", " ", n or "").upper() for n in (name, name_2))
            agree = all(not a or not b or a.upper() == b.upper() for a, b in zip(ids, ids_2))
            if 0 < hours <= 24 and min(len(plain), len(plain_2)) >= 8 and agree and edits(plain, plain_2) <= 2:
                if (far := apart_nm(last[3:], first[3:])) <= 45 * hours:
                    expected[one, two] = (name, name_2, edits(plain, plain_2), hours, far)
    assert found.keys() == expected.keys() and len(found) > 30
    for key, (name, name_2, changes, hours, far) in expected.items():
        r = found[key]
        assert (r.name_1, r.name_2, r.edits) == (name, name_2, changes)
        assert (r.gap_hours, r.distance_nm) == (pytest.approx(hours), pytest.approx(far))
