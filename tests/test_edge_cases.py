"""Row rules, pair rules and outputs on small hand-built report tables."""

from __future__ import annotations

import math
import os

import pytest
from builders import at, raw_table, report
from pyspark.sql import functions as F

from seawake.config import EARTH_RADIUS_M, EncounterRules, StudyArea
from seawake.functions.geo import haversine
from seawake.operators import encounters, tracks
from seawake.plans.detection import collision_summary, plan_detection, write_outputs
from seawake.sources.reports import load_reports, parse_report_time, read_reports_csv
from seawake.sources.sinks import read_trajectories, summary_lines, write_sorted_csv

LAT, LON = 55.225, 14.245


def epochs(df, col="ts"):
    return [r[0] for r in df.select(F.unix_seconds(col)).collect()]


def test_report_time_parsing_is_strict_and_zone_free(spark):
    texts = ["13/12/2021 02:27:18", "31/02/2021 00:00:00", "01/12/2021 00:00:60", "bad", None, "",
             "1/12/2021 00:00:05", "01/12/2021 24:00:00", "2021-12-01T00:00:00", "01/12/2021",
             "01/12/2021 00:00:05 ", "14/03/2021 02:30:00", "01/12/2012 23:59:59"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.unix_seconds(parse_report_time("t"))).collect()]
    assert got == [1639362438, None, None, None, None, None, None, None, None, None, None, 1615689000, 1354406399]


def test_csv_reader_binds_by_position(spark, scratch):
    path = os.path.join(scratch, "feed-2021-12-13-0000.csv")
    # A made-up delivered line with an extra trailing field and a text value in a number field.
    with open(path, "w") as f:
        f.write("# Timestamp,Type of mobile,MMSI,Latitude,Longitude,Navigational status,ROT,SOG,COG,Heading,"
                "IMO,Callsign,Name,Ship type\n")
        f.write("13/12/2021 02:27:18,Class A,219000001,55.2,14.2,Unknown,,8.4,abc,,Unknown,X,SHIP A,Cargo,extra\n")
    df = read_reports_csv(spark, os.path.join(scratch, "*.csv"))
    row = df.first()
    assert row["nav_status"] == "Unknown" and row["imo"] == "Unknown"
    assert row["rot"] is None and row["cog"] is None and row["sog"] == 8.4
    assert row["src_file"] == "feed-2021-12-13-0000.csv"
    with pytest.raises(Exception):
        read_reports_csv(spark, os.path.join(scratch, "nothing-*.csv")).count()


def test_saved_tracks_keep_names_as_they_are(spark, scratch):
    # Made-up names with everything that a CSV file can lose.
    names = ["  PAD ", "", None, 'SAY "AHOY"', "A, B", "TWO\nLINES", "BACK\\", "ÆRØ", "\\\"", " "]
    rows = [(219000000 + i, n, 1639362438 + i, 55.1, float("nan"), None) for i, n in enumerate(names)]
    tracks = spark.createDataFrame(rows, "mmsi long, name string, e long, lat double, lon double, sog double").select(
        "mmsi", "name", F.timestamp_seconds("e").alias("ts"), "lat", "lon", "sog")
    path = os.path.join(scratch, "tracks")
    write_sorted_csv(tracks, path, "mmsi")
    assert [r.name for r in read_trajectories(spark, path).orderBy("mmsi").collect()] == names
    assert read_trajectories(spark, path).select("ts").exceptAll(tracks.select("ts")).isEmpty()


def _pairs(spark, rows, rules=None):
    clean = load_reports(raw_table(spark, rows)).select(
        "mmsi", "ts", "lat", "lon", "sog", "cog", "nav_status", "name", "ship_type")
    return encounters.find_encounters(clean, rules)


def test_same_minute_rule(spark):
    inside = [report(219000001, "13/12/2021 02:00:00", LAT, LON, cog=0),
              report(219000002, "13/12/2021 02:00:59", LAT, LON + 0.001, cog=90)]
    across = [report(219000001, "13/12/2021 02:00:59", LAT, LON, cog=0),
              report(219000002, "13/12/2021 02:01:00", LAT, LON + 0.001, cog=90)]
    assert _pairs(spark, inside).count() == 1
    assert _pairs(spark, across).count() == 0


def test_cell_corners_and_longitude_zero_pair_once(spark):
    h, w = EncounterRules().search_grid()
    cy, cx = math.floor(LAT / h), math.floor(LON / w)
    corner_lat, corner_lon = (cy + 1) * h, (cx + 1) * w
    rows = [report(219000001, at(0), corner_lat - 1e-4, corner_lon - 1e-4, cog=0),
            report(219000002, at(1), corner_lat + 1e-4, corner_lon + 1e-4, cog=90),
            report(219000003, at(2), 55.0, -0.0005, cog=0), report(219000004, at(3), 55.0, 0.0005, cog=90)]
    got = sorted((r[0], r[1]) for r in _pairs(spark, rows).select("mmsi_1", "mmsi_2").collect())
    assert got == [(219000001, 219000002), (219000003, 219000004)]


@pytest.mark.parametrize("c1,c2,expected", [(350, 10, 20.0), (0, 180, 180.0), (5, 355, None), (None, 10, None)])
def test_course_rule(spark, c1, c2, expected):
    rows = [report(219000001, at(0), LAT, LON, cog=c1), report(219000002, at(1), LAT, LON + 0.001, cog=c2)]
    got = [r[0] for r in _pairs(spark, rows).select("course_diff").collect()]
    assert got == ([] if expected is None else [expected])


def test_repeated_time_keeps_the_closer_position(spark):
    rows = [report(219000001, at(0), LAT, LON, cog=0), report(219000001, at(0), LAT, LON + 0.002, cog=0),
            report(219000002, at(1), LAT, LON + 0.003, cog=90)]
    got = _pairs(spark, rows).collect()
    assert len(got) == 1 and got[0]["lon_1"] == LON + 0.002


def test_top_encounters_break_ties_the_same_way(spark):
    rows = [report(219000001 + i, at(i), LAT, LON + (i % 2) * 0.001, cog=(i % 2) * 90) for i in range(6)]
    first = [tuple(r) for r in encounters.top_encounters(_pairs(spark, rows), 10).collect()]
    shuffled = raw_table(spark, list(reversed(rows))).repartition(5)
    clean = load_reports(shuffled).select("mmsi", "ts", "lat", "lon", "sog", "cog", "nav_status", "name", "ship_type")
    second = [tuple(r) for r in encounters.top_encounters(encounters.find_encounters(clean), 10).collect()]
    assert first == second and [r[0] for r in first] == list(range(1, len(first) + 1))


def test_trajectory_window_is_inclusive_and_keeps_repeats(spark):
    rows = [report(219000001, at(600), LAT, LON, cog=0), report(219000002, at(600), LAT, LON + 0.001, cog=90)]
    rows += [report(219000001, at(t), LAT, LON + t * 1e-6, cog=0) for t in (0, 1200, 1201, 1201)]
    rows += [report(219000001, at(1200), LAT, LON + 1200 * 1e-6, cog=0)]
    run = plan_detection(load_reports(raw_table(spark, rows)), persist=False)
    assert run.event.count() == 1
    got = sorted(epochs(run.trajectories))
    base = epochs(run.event, "ts_a")[0]
    assert got == [base - 600, base, base, base + 600, base + 600]


def test_empty_results_keep_their_schema(spark, scratch):
    rows = [report(219000001, at(t), LAT, LON + t * 1e-5) for t in (0, 10, 20)]
    run = plan_detection(load_reports(raw_table(spark, rows)), persist=False)
    assert run.event.count() == 0 and run.top.count() == 0 and run.trajectories.count() == 0
    assert run.counts.first().asDict() == {"clean_pings": 3, "encounters": 0}
    write_outputs(run, scratch)
    back = read_trajectories(spark, os.path.join(scratch, "trajectories"))
    assert back.count() == 0 and back.columns == ["mmsi", "name", "ts", "lat", "lon", "sog"]
    header = [p for p in os.listdir(os.path.join(scratch, "top_encounters")) if p.endswith(".csv")]
    assert header, "the top list is written even when empty"


def test_distance_edge_cases(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0, 2.0), (0.0, 0.0, 0.0, 180.0), (None, 2.0, 1.0, 2.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine("a", "b", "c", "d", EARTH_RADIUS_M)).collect()]
    assert got[0] == 0.0 and math.isclose(got[1], math.pi * EARTH_RADIUS_M) and got[2] is None


def test_summary_prints_null_names_empty_and_rounds_half_up(spark):
    event = spark.createDataFrame(
        [(219000001, None, 219000002, "B", 0.0, 0.0, 10.0, 10.00000049, 16.25)],
        "mmsi_a long, name_a string, mmsi_b long, name_b string, lat_a double, lon_a double, lat_b double, "
        "lon_b double, dist_m double",
    ).withColumn("ts_a", F.timestamp_seconds(F.lit(1639362438)))
    lines = [r["line"] for r in summary_lines(collision_summary(event)).orderBy("line_no").collect()]
    assert lines[3] == "Vessel A Name: " and lines[6] == "Timestamp: 2021-12-13 02:27:18"
    assert lines[7] == "Latitude: 5.000000" and lines[9] == "Min distance: 16.3 m"


def test_box_contains_circle_far_north():
    area = StudyArea(70.0, 20.0, 200.0)
    lat_min, lat_max, lon_min, lon_max = area.bounding_box()
    assert lon_max - 20.0 >= 9.78 and lat_max - 70.0 >= 200 / 60


def test_missing_saved_files_fail_clearly(spark, scratch):
    from seawake.sources.sinks import require_path

    with pytest.raises(FileNotFoundError):
        read_trajectories(spark, os.path.join(scratch, "nothing-here"))
    with pytest.raises(FileNotFoundError):
        require_path(spark, os.path.join(scratch, "no-summary"), "summary file")
