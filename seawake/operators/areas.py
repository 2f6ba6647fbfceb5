"""Watch areas: membership of reports, traffic per area and per-area detection.

Reports meet candidate areas through an equi-join on coarse cells (each
area is expanded to the cells its bounding box covers), then a box test and
the haversine test decide; there is no nested-loop join, and while the area
table is small the planner broadcasts it so no report is shuffled. The
per-area detection runs the whole cleaning and encounter search once over
all areas at the same time: the area id becomes part of every per-ship key
(windows, mean speed, pair search), so each area sees only its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seawake.config import EARTH_RADIUS_NM, CleaningRules, EncounterRules
from seawake.functions.geo import haversine
from seawake.operators import cleaning
from seawake.operators.encounters import ENCOUNTER_COLUMNS, find_encounters
from seawake.operators.sequence import with_previous

AREA_COLUMNS = ("area_id", "area_name", "centre_lat", "centre_lon", "radius_nm", "starts_at", "ends_at")


def _area_boxes(areas: DataFrame) -> DataFrame:
    """Areas with a bounding box that contains each circle (see StudyArea.bounding_box)."""
    ang = F.col("radius_nm") / F.lit(EARTH_RADIUS_NM)
    dlat = F.greatest(F.col("radius_nm") / 60.0, F.degrees(ang)) * (1 + 1e-9) + 1e-9
    edge = F.least(F.abs(F.col("centre_lat")) + dlat, F.lit(89.999999))
    ratio = F.sin(ang) / F.cos(F.radians(edge))
    exact = F.when(ratio < 1, F.degrees(F.asin(ratio))).otherwise(F.lit(180.0))
    dlon = F.greatest(F.col("radius_nm") / (60.0 * F.cos(F.radians("centre_lat"))), exact) * (1 + 1e-9) + 1e-9
    return areas.select(
        *AREA_COLUMNS,
        (F.col("centre_lat") - dlat).alias("_lat_min"), (F.col("centre_lat") + dlat).alias("_lat_max"),
        (F.col("centre_lon") - dlon).alias("_lon_min"), (F.col("centre_lon") + dlon).alias("_lon_max"),
    )


def tag_areas(reports: DataFrame, areas: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """One row per report and containing area, with area_id and dist_nm.

    A report is in an area when starts_at <= ts < ends_at (no end when NULL)
    and its haversine distance from the centre is at most radius_nm. Each
    area is expanded to the coarse cells its bounding box covers, and reports
    meet only the areas of their own cell through an equi-join (broadcast by
    the planner while the area table is small); the exact tests follow.
    """
    def idx(c: str):
        return F.floor(F.col(c) / F.lit(cell_deg)).cast("long")

    cells = (
        _area_boxes(areas)
        .withColumn("_cy", F.explode(F.sequence(idx("_lat_min"), idx("_lat_max"))))
        .withColumn("_cx", F.explode(F.sequence(idx("_lon_min"), idx("_lon_max"))))
    )
    keyed = reports.withColumn("_cy", idx("lat")).withColumn("_cx", idx("lon"))
    cond = (
        (F.col("ts") >= F.col("starts_at"))
        & (F.col("ends_at").isNull() | (F.col("ts") < F.col("ends_at")))
        & F.col("lat").between(F.col("_lat_min"), F.col("_lat_max"))
        & F.col("lon").between(F.col("_lon_min"), F.col("_lon_max"))
    )
    joined = keyed.join(cells, ["_cy", "_cx"]).where(cond).drop("_cy", "_cx")
    dist = haversine("lat", "lon", "centre_lat", "centre_lon", EARTH_RADIUS_NM)
    return joined.withColumn("dist_nm", dist).where(F.col("dist_nm") <= F.col("radius_nm"))


def area_membership(valid: DataFrame, areas: DataFrame) -> DataFrame:
    return tag_areas(valid, areas).select("src_file", "src_line", "mmsi", "ts", "area_id", "dist_nm")


def area_traffic_summary(membership: DataFrame, areas: DataFrame) -> DataFrame:
    """Reports, ships and time span per watch area; areas without reports included."""
    stats = membership.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("reports"), F.countDistinct("mmsi").alias("ships"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )
    return areas.select("area_id", "area_name").join(stats, "area_id", "left").select(
        "area_id", "area_name",
        F.coalesce("reports", F.lit(0)).cast("long").alias("reports"),
        F.coalesce("ships", F.lit(0)).cast("long").alias("ships"),
        "first_ts", "last_ts",
    )


def area_clean_pings(reports: DataFrame, areas: DataFrame, rules: CleaningRules | None = None) -> DataFrame:
    """clean_pings for every area at once, each with its own centre, radius and period.

    Rows are tagged with the areas that contain them (period and circle), then
    run through the rules after the geofence with (area_id, mmsi) as the ship
    key, so the implied-speed and mean-speed rules see only that area's rows.
    """
    rules = rules or CleaningRules()
    row_level = reports
    for step in (cleaning.drop_incomplete,
                 lambda d: cleaning.filter_valid_mmsi(d, rules),
                 lambda d: cleaning.filter_mobile_class(d, rules),
                 lambda d: cleaning.filter_region(d, rules)):
        row_level = step(row_level)
    tagged = tag_areas(row_level, areas).drop(*[c for c in AREA_COLUMNS if c != "area_id"],
                                              "_lat_min", "_lat_max", "_lon_min", "_lon_max", "dist_nm")
    key = ["area_id", "mmsi"]
    with_prev = with_previous(tagged, key, ["ts", "lat", "lon"], ["ts", "lat", "lon"], rules.slice_seconds)
    step_nm = haversine("prev_lat", "prev_lon", "lat", "lon", EARTH_RADIUS_NM)
    hours = (F.unix_seconds("ts") - F.unix_seconds("prev_ts")) / F.lit(3600.0)
    speed = F.when(hours > 0, step_nm / hours).otherwise(F.lit(0.0))
    kept = with_prev.where(speed <= F.lit(float(rules.max_implied_speed_kn)))
    kept = cleaning.exclude_statuses(kept, rules)
    moving = (
        kept.groupBy(*key).agg(F.avg("sog").alias("_m"))
        .where(F.col("_m") >= F.lit(float(rules.min_mean_sog_kn))).select(*key)
    )
    kept = kept.join(moving, key, "left_semi")
    kept = cleaning.exclude_keywords(cleaning.filter_min_speed(kept, rules), rules)
    return kept.select("area_id", *cleaning.CLEAN_COLUMNS)


def area_encounters(reports: DataFrame, areas: DataFrame, rules: CleaningRules | None = None,
                    encounter_rules: EncounterRules | None = None) -> DataFrame:
    """find_encounters within every area's own clean pings, with area_id."""
    clean = area_clean_pings(reports, areas, rules)
    return find_encounters(clean, encounter_rules, partition_cols=["area_id"]).select("area_id", *ENCOUNTER_COLUMNS)

