"""Distributed operators against brute-force versions on random small inputs.

Slices are made tiny so that every ordered computation crosses many slice
boundaries, and inputs include exact repeats and ties.
"""

from __future__ import annotations

import math
import random
from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from seawake.config import EARTH_RADIUS_NM, CleaningRules, EncounterRules
from seawake.operators import components, conflicts, encounters, jumps
from seawake.operators.sequence import running_count, with_previous
from seawake.plans.detection import materialize

T0 = 1639360800  # 2021-12-13 02:00:00 UTC


def hav(lat1, lon1, lat2, lon2, r):
    h = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(math.radians(lat1)) * math.cos(
        math.radians(lat2)) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return r * 2 * math.asin(math.sqrt(min(h, 1.0)))


def random_pings(spark, seed, ships=6, per_ship=40, spread=0.01, seconds=900):
    rnd = random.Random(seed)
    rows = []
    for s in range(ships):
        mmsi = 219000000 + s
        for _ in range(per_ship):
            t = T0 + rnd.randrange(seconds)
            row = (mmsi, t, 55.2 + rnd.random() * spread, 14.2 + rnd.random() * spread,
                   rnd.choice([4.0, 6.0, 12.0]), rnd.choice([None, 0.0, 45.0, 90.0, 200.0, 359.0]),
                   "Under way using engine", rnd.choice([None, f"S{s}"]), "Cargo")
            rows.append(row)
            if rnd.random() < 0.1:
                rows.append(row)
    df = spark.createDataFrame(rows, "mmsi long, e long, lat double, lon double, sog double, cog double, "
                                     "nav_status string, name string, ship_type string")
    return df.withColumn("ts", F.timestamp_seconds("e")).drop("e").repartition(3)


@pytest.mark.parametrize("seed", [1, 2])
def test_with_previous_equals_a_plain_window(spark, seed):
    df = random_pings(spark, seed)
    ours = with_previous(df, ["mmsi"], ["ts", "lat", "lon"], ["ts", "lat", "lon"], slice_seconds=7)
    w = Window.partitionBy("mmsi").orderBy("ts", "lat", "lon")
    plain = df.select("*", *[F.lag(c).over(w).alias("prev_" + c) for c in ("ts", "lat", "lon")])
    assert ours.exceptAll(plain).count() == 0 and plain.exceptAll(ours).count() == 0


def test_running_count_equals_a_plain_window(spark):
    df = random_pings(spark, 3).withColumn("flag", F.col("sog") > 5)
    ours = running_count(df, ["mmsi"], ["ts", "lat", "lon"], "flag", "n", slice_seconds=11)
    w = Window.partitionBy("mmsi").orderBy("ts", "lat", "lon")
    plain = df.withColumn("n", F.sum(F.col("flag").cast("long")).over(w))
    assert ours.exceptAll(plain).count() == 0 and plain.exceptAll(ours).count() == 0


def brute_encounters(pdf, rules, same_bucket=True, gap=60):
    best = {}
    rows = pdf.to_dict("records")
    for a in rows:
        for b in rows:
            if not a["mmsi"] < b["mmsi"] or a["cog"] is None or b["cog"] is None or pd.isna(a["cog"]) or pd.isna(b["cog"]):
                continue
            ta, tb = a["ts"], b["ts"]
            if same_bucket and ta // rules.bucket_seconds != tb // rules.bucket_seconds:
                continue
            if not same_bucket and abs(ta - tb) > gap:
                continue
            d = abs(a["cog"] - b["cog"])
            course = 360 - d if d > 180 else d
            dist = hav(a["lat"], a["lon"], b["lat"], b["lon"], 6371000.0)
            if course < rules.min_course_diff or min(a["sog"], b["sog"]) < rules.min_sog_kn or dist > rules.max_dist_m:
                continue
            key = (a["mmsi"], b["mmsi"], ta, tb)
            best[key] = min(best.get(key, (math.inf,)), (dist, a["lat"], a["lon"], b["lat"], b["lon"]))
    return best


def test_encounters_do_not_depend_on_partitioning(spark):
    df = random_pings(spark, 6, spread=0.02)
    a = encounters.find_encounters(df.repartition(1))
    b = encounters.find_encounters(df.repartition(7, "lat"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_connected_components_equal_union_find(spark):
    rnd = random.Random(7)
    edges = [(rnd.randrange(60), rnd.randrange(60)) for _ in range(45)] + [(100 + i, 101 + i) for i in range(30)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    expect = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r["node"]: r["component"] for r in components.connected_components(df, materialize).collect()}
    assert got == expect


def sequential_walk(pdf, max_kn):
    kept = []
    for _, g in pdf.sort_values(["mmsi", "e", "lat", "lon"]).groupby("mmsi"):
        last = None
        for r in g.itertuples():
            if last is None:
                ok = True
            else:
                gap = (r.e - last[0]) / 3600.0
                ok = (hav(last[1], last[2], r.lat, r.lon, EARTH_RADIUS_NM) / gap if gap > 0 else 0.0) <= max_kn
            if ok:
                kept.append((r.mmsi, r.e, r.lat, r.lon))
                last = (r.e, r.lat, r.lon)
    return sorted(kept)


def test_iterative_jump_removal_equals_a_sequential_walk(spark):
    rnd = random.Random(8)
    rows = []
    for s in range(3):
        lat, lon = 55.2, 14.2
        for i in range(120):
            lat += 0.0003
            spike = rnd.random() < 0.15
            rows.append((219000000 + s, T0 + i * 20 + (500 if s == 0 and i == 0 else 0),
                         lat + (0.08 if spike else 0.0), lon, 10.0, 90.0, "Under way using engine", "X", "Cargo"))
    rows.append((219000000, T0 - 5, 55.2, 14.25, 10.0, 90.0, "Under way using engine", "X", "Cargo"))
    df = spark.createDataFrame(rows, "mmsi long, e long, lat double, lon double, sog double, cog double, "
                                     "nav_status string, name string, ship_type string")
    geo = df.withColumn("ts", F.timestamp_seconds("e"))
    rules = replace(CleaningRules(), walk_slice_seconds=60)
    got = sorted((r[0], r[1], r[2], r[3]) for r in jumps.iterative_jump_removal(geo.drop("e"), materialize, rules)
                 .select("mmsi", F.unix_seconds("ts"), "lat", "lon").collect())
    assert got == sequential_walk(df.toPandas(), rules.max_implied_speed_kn)


def test_jump_walk_with_two_devices_on_one_id(spark):
    # Two devices 30 nm apart share an id over 60 slices; each time one falls silent for a while the walk may change over.
    rnd = random.Random(12)
    rows = [(219000000, T0 + i * 30, 55.0 + 0.5 * (i % 2) + rnd.random() * 0.001, 14.2, float("nan") if i % 7 else None)
            for i in range(1200) if not (i % 2 == (i // 300) % 2 and 80 < i % 300 < 220)]
    rows += rows[:50]
    df = spark.createDataFrame(rows, "mmsi long, e long, lat double, lon double, cog double")
    geo = df.withColumns({"ts": F.timestamp_seconds("e"), "sog": F.lit(9.0), "nav_status": F.lit("Moored"),
                          "name": F.lit("  X "), "ship_type": F.lit("")})
    stored = []
    result = jumps.iterative_jump_removal(geo.drop("e"), lambda t: stored.append(t) or materialize(t),
                                          replace(CleaningRules(), walk_slice_seconds=600)).toPandas()
    got = sorted((r.mmsi, int(r.ts.timestamp()), r.lat, r.lon) for r in result.itertuples())
    expect = sequential_walk(df.toPandas(), 45.0)
    assert len(stored) == 2 and len(got) == len(expect)
    assert [g[2:] for g in got] == [e[2:] for e in expect] and {lat > 55.25 for _, _, lat, _ in got} == {True, False}
    kept = {e[1:3] for e in expect}
    nan = sum(1 for r in rows if r[1:3] in kept and r[4] is not None)
    counted = jumps.iterative_jump_removal(geo.drop("e"), materialize).where(F.isnan("cog")).count()
    assert counted == nan


def test_id_conflicts_equal_brute_force(spark):
    rnd = random.Random(9)
    rows = []
    for m in range(5):
        for i in range(30):
            far = 0.3 if rnd.random() < 0.2 else 0.0
            rows.append((219000000 + m, T0 + rnd.randrange(180), 55.0 + rnd.random() * 0.05 + far, 14.0 + rnd.random() * 0.05))
    df = spark.createDataFrame(rows, "mmsi long, e long, lat double, lon double").withColumn("ts", F.timestamp_seconds("e"))
    expect = {}
    for m in {r[0] for r in rows}:
        pts = [r for r in rows if r[0] == m]
        minutes = {(p[1] // 60) for p in pts}
        bad = sum(1 for mi in minutes if any(hav(p[2], p[3], q[2], q[3], EARTH_RADIUS_NM) > 10
                                             for p in pts for q in pts if p[1] // 60 == mi and q[1] // 60 == mi))
        if bad:
            expect[m] = (bad, len(pts))
    got = {r["mmsi"]: (r["conflict_minutes"], r["reports"]) for r in conflicts.mmsi_conflicts(df).collect()}
    assert got == expect and got


def test_id_conflicts_undecided_by_extremes(spark):
    # Eight points that are the extremes in every tested direction and lie within
    # 10 nm of each other, plus one off-axis pair that decides the answer.
    def shape(mmsi, r_pair):
        pts = [(4.8 * math.cos(math.radians(a)), 4.8 * math.sin(math.radians(a))) for a in range(0, 360, 45)]
        a = math.radians(22.5)
        pts += [(r_pair * math.cos(a), r_pair * math.sin(a)), (-r_pair * math.cos(a), -r_pair * math.sin(a))]
        return [(mmsi, T0 + i, 55.0 + y / 60.0, 14.0 + x / (60.0 * math.cos(math.radians(55.0))))
                for i, (x, y) in enumerate(pts)]

    rows = shape(219000001, 5.15) + shape(219000002, 4.9)
    df = spark.createDataFrame(rows, "mmsi long, e long, lat double, lon double").withColumn("ts", F.timestamp_seconds("e"))
    got = {r["mmsi"]: r["conflict_minutes"] for r in conflicts.mmsi_conflicts(df).collect()}
    assert got == {219000001: 1}


def test_id_conflicts_across_the_date_line_and_near_a_pole(spark):
    minutes = {
        219000001: [(0.0, -179.99), (0.0, 179.99), (0.0, 0.0)],
        219000002: [(0.0, -179.99), (0.0, 179.99)],
        219000003: [(89.95, 0.0), (89.95, 180.0), (89.95, 90.0)],
        219000004: [(89.8, 0.0), (89.95, 180.0)],
    }
    rows = [(m, T0 + i, *p) for m, points in minutes.items() for i, p in enumerate(points)]
    df = spark.createDataFrame(rows, "mmsi long, e long, lat double, lon double").withColumn("ts", F.timestamp_seconds("e"))
    assert {r["mmsi"] for r in conflicts.mmsi_conflicts(df).collect()} == {219000001, 219000004}


def test_name_history_merge_equals_a_full_rebuild(spark):
    from seawake.operators import validation

    rnd = random.Random(10)
    rows = []
    for s in range(4):
        name = "ALPHA"
        for i in range(60):
            if rnd.random() < 0.15:
                name = rnd.choice(["ALPHA", "BRAVO", " CHARLIE ", "DELTA"])
            rows.append((219000000 + s, T0 + i * 30 + rnd.randrange(5), f"f{i % 7}", i,
                         rnd.choice([name, name, None, "  "])))
    df = spark.createDataFrame(rows, "mmsi long, e long, src_file string, src_line long, name string") \
        .withColumn("ts", F.timestamp_seconds("e")).drop("e")
    whole = validation.vessel_name_history(df)
    # Three batches: by file, so later batches hold reports older than earlier ones.
    batches = [df.where(F.col("src_file").isin(*files)) for files in (["f0", "f1", "f2"], ["f3", "f4"], ["f5", "f6"])]
    state, seen = None, None
    for b in batches:
        seen = b if seen is None else seen.unionByName(b)
        state = materialize(validation.merge_name_history(state, b, seen))
    merged = state.select(*validation.HISTORY_COLUMNS)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))
    # In time order, batch by batch, without late reports.
    state, seen = None, None
    for lo in range(0, 60, 20):
        b = df.where(F.col("src_line").between(lo, lo + 19))
        seen = b if seen is None else seen.unionByName(b)
        state = materialize(validation.merge_name_history(state, b, seen))
    assert sorted(map(tuple, state.select(*validation.HISTORY_COLUMNS).collect())) == sorted(map(tuple, whole.collect()))


def test_pair_counts_per_minute_equal_brute_force(spark):
    rules = EncounterRules()
    df = random_pings(spark, 11, spread=0.02)
    got = {r["time_bucket"]: r for r in encounters.candidates_per_bucket(df, rules).collect()}
    pdf = df.withColumn("e", F.unix_seconds("ts")).toPandas()
    pdf = pdf[(pdf.sog >= rules.min_sog_kn) & pdf.cog.notna()].drop_duplicates(
        ["mmsi", "e", "lat", "lon", "sog", "cog", "name"])
    close = brute_encounters(df.withColumn("ts", F.unix_seconds("ts")).toPandas(),
                             replace(rules, min_course_diff=-1.0, min_sog_kn=rules.min_sog_kn))
    for bucket, g in pdf.groupby(pdf.e // 60):
        n = g.groupby("mmsi").size()
        assert got[bucket]["pings"] == len(g)
        assert got[bucket]["all_pairs"] == (len(g) ** 2 - (n ** 2).sum()) // 2
        near = sum(1 for k in close if k[2] // 60 == bucket)
        assert near <= got[bucket]["grid_candidates"] <= got[bucket]["all_pairs"]
