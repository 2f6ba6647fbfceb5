"""A documented close encounter between two ships, reproduced from nine pings.

Times, positions and speeds are those of a published example; the courses are
chosen to give its course differences (they were not published).
"""

from __future__ import annotations

import math

from builders import raw_table, report
from pyspark.sql import functions as F

from seawake.operators import encounters
from seawake.plans.detection import collision_summary
from seawake.sources.reports import load_reports
from seawake.sources.sinks import summary_lines

PINGS = [
    (219021240, "KARIN HOEJ", "02:27:09", 55.223427, 14.244630, 6.0, 221.6),
    (219021240, "KARIN HOEJ", "02:27:18", 55.223260, 14.244362, 6.1, 222.0),
    (219021240, "KARIN HOEJ", "02:27:29", 55.223067, 14.243730, 10.3, 260.0),
    (232018267, "MV SCOT CARRIER", "02:27:29", 55.223097, 14.244907, 11.1, 269.6),
    (232018267, "MV SCOT CARRIER", "02:27:32", 55.223103, 14.244677, 10.1, 270.2),
    (232018267, "MV SCOT CARRIER", "02:27:36", 55.223107, 14.244457, 8.0, 269.9),
    (232018267, "MV SCOT CARRIER", "02:27:38", 55.223108, 14.244368, 7.0, 269.2),
    (232018267, "MV SCOT CARRIER", "02:27:41", 55.223112, 14.244242, 6.1, 269.8),
    (232018267, "MV SCOT CARRIER", "02:27:46", 55.223110, 14.244063, 5.1, 269.0),
]

TOP = [
    ("02:27:18", "02:27:38", 47.2, 16.905912), ("02:27:18", "02:27:36", 47.9, 18.048258),
    ("02:27:18", "02:27:41", 47.8, 18.131532), ("02:27:18", "02:27:46", 47.0, 25.255022),
    ("02:27:18", "02:27:32", 48.2, 26.531200), ("02:27:09", "02:27:32", 48.6, 36.150266),
    ("02:27:09", "02:27:36", 48.3, 37.235677), ("02:27:18", "02:27:29", 47.6, 39.029512),
    ("02:27:09", "02:27:38", 47.6, 39.170484), ("02:27:09", "02:27:29", 48.0, 40.683140),
]


def test_golden_encounter(spark):
    rows = [report(m, f"13/12/2021 {t}", lat, lon, sog=sog, cog=cog, name=n) for m, n, t, lat, lon, sog, cog in PINGS]
    clean = load_reports(raw_table(spark, rows)).select(
        "mmsi", "ts", "lat", "lon", "sog", "cog", "nav_status", "name", "ship_type")
    enc = encounters.find_encounters(clean)
    assert enc.count() == 12
    assert {r[0] for r in enc.select("time_bucket").collect()} == {27322707}
    top = encounters.top_encounters(enc, 10).select(
        "rank", F.date_format(F.to_utc_timestamp("time_1", F.current_timezone()), "HH:mm:ss"),
        F.date_format(F.to_utc_timestamp("time_2", F.current_timezone()), "HH:mm:ss"), "course_diff", "dist_m",
    ).orderBy("rank").collect()
    for (rank, t1, t2, course, dist), (e1, e2, ec, ed) in zip(top, TOP):
        assert (t1, t2) == (e1, e2)
        assert math.isclose(course, ec, abs_tol=1e-9) and math.isclose(dist, ed, abs_tol=1e-6)
    lines = [r["line"] for r in summary_lines(collision_summary(encounters.closest_encounter(enc)))
             .orderBy("line_no").collect()]
    assert lines[2:] == [
        "Vessel A MMSI: 219021240", "Vessel A Name: KARIN HOEJ", "Vessel B MMSI: 232018267",
        "Vessel B Name: MV SCOT CARRIER", "Timestamp: 2021-12-13 02:27:18", "Latitude: 55.223184",
        "Longitude: 14.244365", "Min distance: 16.9 m",
    ]


def test_files_round_trip(spark, scratch):
    import csv
    import os

    from seawake.plans.detection import detect_collision_from_files
    from seawake.sources.sinks import read_trajectories

    src = os.path.join(scratch, "in", "aisdk-2021-12-13.csv")
    os.makedirs(os.path.dirname(src))
    with open(src, "w", newline="") as f:
        w = csv.writer(f)
        w.writerow(["# Timestamp", "Type of mobile", "MMSI", "Latitude", "Longitude", "Navigational status", "ROT",
                    "SOG", "COG", "Heading", "IMO", "Callsign", "Name", "Ship type"])
        for m, n, t, lat, lon, sog, cog in PINGS:
            w.writerow([f"13/12/2021 {t}", "Class A", m, lat, lon, "Under way using engine", "", sog, cog, "",
                        "Unknown", "Unknown", n, "Cargo"])
    out = os.path.join(scratch, "out")
    run = detect_collision_from_files(spark, os.path.join(scratch, "in", "*.csv"), out)
    assert run.counts.first().asDict() == {"clean_pings": 9, "encounters": 12}
    top_file = [p for p in os.listdir(os.path.join(out, "top_encounters")) if p.endswith(".csv")][0]
    with open(os.path.join(out, "top_encounters", top_file)) as f:
        rows = list(csv.reader(f))
    assert rows[0][:3] == ["rank", "mmsi_1", "mmsi_2"] and len(rows) == 11
    assert rows[1][6:8] == ["2021-12-13 02:27:18", "2021-12-13 02:27:38"]
    tracks = read_trajectories(spark, os.path.join(out, "trajectories"))
    assert tracks.count() == 9
    text = "".join(open(os.path.join(out, "collision_summary", p)).read()
                   for p in sorted(os.listdir(os.path.join(out, "collision_summary"))) if p.startswith("part-"))
    assert text.splitlines()[6:] == ["Timestamp: 2021-12-13 02:27:18", "Latitude: 55.223184", "Longitude: 14.244365",
                                     "Min distance: 16.9 m"]
