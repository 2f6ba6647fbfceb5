"""Reported incidents checked against the tracks and encounters.

Every join here is an equi-join: incidents meet encounters on the ship pair,
reports on (ship, hour) and narratives meet names on a shared word. So a
busy ship is split by hour, nothing plans as a nested loop, and the small
side is broadcast by the planner only when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seawake.config import EARTH_RADIUS_NM, CleaningRules
from seawake.functions.geo import epoch_s, haversine
from seawake.operators.cleaning import service_keyword_match

MATCHED_KINDS = ("collision", "near miss")
WORD = r"[\p{L}\p{N}]+"


def incident_matches(incidents: DataFrame, encounters: DataFrame, window_hours: float = 2.0) -> DataFrame:
    """For each collision or near-miss report: was its ship pair found near the stated time?

    matched needs both ids and the time; then min_dist_m and closest_time
    (time_1 of the first row by dist_m, time_1, time_2) come from the pair's
    encounters with time_1 within window_hours of occurred_at, ends included.
    """
    reports = incidents.where(F.col("kind").isin(*MATCHED_KINDS)).select("incident_id", "kind", "occurred_at",
                                                                      "mmsi_a", "mmsi_b")
    keyed = reports.where(
        F.col("mmsi_a").isNotNull() & F.col("mmsi_b").isNotNull() & F.col("occurred_at").isNotNull()
    ).select(
        "incident_id", "occurred_at",
        F.least("mmsi_a", "mmsi_b").alias("mmsi_1"), F.greatest("mmsi_a", "mmsi_b").alias("mmsi_2"),
    )
    reach = F.lit(int(window_hours * 3600))
    hits = keyed.join(encounters.select("mmsi_1", "mmsi_2", "time_1", "time_2", "dist_m"), ["mmsi_1", "mmsi_2"]).where(
        F.abs(epoch_s("time_1") - epoch_s("occurred_at")) <= reach
    )
    best = hits.groupBy("incident_id").agg(F.min(F.struct("dist_m", "time_1", "time_2")).alias("_b"))
    return reports.join(best, "incident_id", "left").select(
        "incident_id", "kind", F.col("_b").isNotNull().alias("matched"),
        F.col("_b.dist_m").alias("min_dist_m"), F.col("_b.time_1").alias("closest_time"),
    )


def _hour(ts_col) -> F.Column:
    return F.floor(epoch_s(ts_col) / F.lit(3600)).cast("long")


def incident_tracks(incidents: DataFrame, valid: DataFrame, window_hours: int = 1) -> DataFrame:
    """Valid reports of each incident's ships within window_hours of its stated time.

    Each (incident, ship) is expanded to the hours its window touches and
    joined to reports on (mmsi, hour), so a busy ship's reports stay spread
    over many tasks; the exact time test follows.
    """
    ships = (
        incidents.where(F.col("occurred_at").isNotNull())
        .select("incident_id", "occurred_at", F.explode(F.array("mmsi_a", "mmsi_b")).alias("mmsi"))
        .where(F.col("mmsi").isNotNull())
        .dropDuplicates(["incident_id", "mmsi"])
    )
    reach = int(window_hours * 3600)
    ships = ships.withColumn(
        "_hour",
        F.explode(F.sequence(_hour(F.col("occurred_at") - F.expr(f"INTERVAL {reach} SECONDS")),
                             _hour(F.col("occurred_at") + F.expr(f"INTERVAL {reach} SECONDS")))),
    )
    rows = valid.select("mmsi", "ts", "lat", "lon", "sog", "cog", "nav_status").withColumn("_hour", _hour("ts"))
    return rows.join(ships, ["mmsi", "_hour"]).where(
        F.abs(epoch_s("ts") - epoch_s("occurred_at")) <= F.lit(reach)
    ).select("incident_id", "mmsi", "ts", "lat", "lon", "sog", "cog", "nav_status")


def normalize_text(col) -> F.Column:
    """Lower-cased (Unicode) with every run of white space as one space."""
    return F.regexp_replace(F.lower(col), r"(?U)\s+", " ")


def incident_vessel_mentions(incidents: DataFrame, identities: DataFrame, min_len: int = 4) -> DataFrame:
    """(incident, ship) pairs where the narrative names the ship as a whole phrase.

    Names of at least min_len characters match case-insensitively, white
    space runs counting as one space, bounded by the text ends or by
    characters that are not letters or digits. Candidates come from an
    equi-join of each name's words with the word sequences of the narratives,
    so a common first word joins nothing by itself; each candidate is then
    confirmed with a bounded pattern match.
    """
    def words(text: str) -> F.Column:
        return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))

    names = (
        identities.where(F.col("name").isNotNull() & (F.length("name") >= min_len))
        .select("mmsi", "name", normalize_text(F.col("name")).alias("_n"))
        .withColumn("_words", words("_n")).where(F.size("_words") > 0)
    )
    longest = names.agg(F.max(F.size("_words"))).first()[0] or 1
    texts = incidents.select("incident_id", normalize_text(F.col("narrative")).alias("_t"))
    starts = texts.select("incident_id", words("_t").alias("_all")).where(F.size("_all") > 0).select(
        "incident_id", "_all", F.explode(F.sequence(F.lit(1), F.size("_all"))).alias("_from"))
    phrases = starts.select("incident_id", F.explode(F.transform(
        F.sequence(F.lit(1), F.least(F.lit(longest), F.size("_all") - F.col("_from") + 1)),
        lambda n: F.slice("_all", F.col("_from"), n))).alias("_words")).distinct()
    candidates = phrases.join(names, "_words").join(texts, "incident_id")
    escaped = F.regexp_replace("_n", r"([\\\[\]{}()*+?.^$|])", r"\\$1")
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])"), escaped, F.lit(r"(?![\p{L}\p{N}])"))
    return candidates.where(F.regexp_like("_t", pattern)).select(
        "incident_id", "mmsi", "name"
    ).dropDuplicates(["incident_id", "mmsi"])


def responders_near_event(removed: DataFrame, summary: DataFrame, hours: float = 2.0,
                          max_nm: float = 5.0) -> DataFrame:
    """Service craft (rows the keyword rule removes) near the event within `hours` after it.

    `summary` has at most one row (event_ts, mid_lat, mid_lon); it is
    expanded to the hours its window touches and joined on hour.
    """
    reach = int(hours * 3600)
    event = summary.select("event_ts", "mid_lat", "mid_lon").withColumn(
        "_hour", F.explode(F.sequence(_hour("event_ts"), _hour(F.col("event_ts") + F.expr(f"INTERVAL {reach} SECONDS"))))
    )
    rows = removed.select("mmsi", "name", "ts", "lat", "lon").withColumn("_hour", _hour("ts"))
    near = (
        rows.join(F.broadcast(event), "_hour")
        .withColumn("_dt", epoch_s("ts") - epoch_s("event_ts"))
        .where((F.col("_dt") >= 0) & (F.col("_dt") <= F.lit(reach)))
        .withColumn("_d", haversine("lat", "lon", "mid_lat", "mid_lon", EARTH_RADIUS_NM))
        .where(F.col("_d") <= F.lit(float(max_nm)))
    )
    return near.groupBy("mmsi").agg(
        F.min("name").alias("name"), F.min("ts").alias("first_ts"), F.min("_d").alias("min_dist_nm")
    )


def keyword_removed(after_min_speed: DataFrame, rules: CleaningRules | None = None) -> DataFrame:
    """The rows the keyword rule removes from the table it is applied to."""
    return after_min_speed.where(service_keyword_match(rules or CleaningRules()))
