"""Groups of ships that sail together for a while.

Ships near each other in a minute are linked, and chains of links make clusters.
Two ships sail together as long as they share a cluster minute after minute. Sharing
a cluster is transitive within each minute, so a group is known from the partners of
its smallest id alone: no set of ships has to be carried through the month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seawake.config import EARTH_RADIUS_M, EARTH_RADIUS_NM, EncounterRules
from seawake.functions.geo import epoch_s, grid_index, haversine
from seawake.operators.components import connected_components
from seawake.operators.encounters import neighbour_offsets

# Ids of ships have nine digits, so a minute and an id fit into one number.
IDS = 1_000_000_000
# Partner periods meet each other by these parts of the time, in minutes.
SLOT = 360


def ship_clusters(positions: DataFrame, materialize, max_nm: float = 0.5) -> DataFrame:
    """(minute, ships): the ids of each cluster of two ships or more, in order; minutes are counted from the epoch.

    `positions` has one row per ship and minute. Pairs are only formed between
    ships of one minute in neighbouring cells, whose number the sea bounds.
    """
    height, width = EncounterRules(max_dist_m=max_nm * EARTH_RADIUS_M / EARTH_RADIUS_NM).search_grid()
    placed = positions.select(
        F.floor(epoch_s("minute") / 60).alias("minute"), "mmsi", "lat", "lon",
        grid_index("lat", height).alias("cy"), grid_index("lon", width).alias("cx"))
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for _, dy, dx in neighbour_offsets(0)])
    spread = placed.select("*", F.inline(offsets)).select(
        "minute", (F.col("cy") + F.col("dy")).alias("cy"), (F.col("cx") + F.col("dx")).alias("cx"),
        *(F.col(c).alias(f"{c}_2") for c in ("mmsi", "lat", "lon")))

    def node(ship: str):
        return F.col("minute") * IDS + F.col(ship)

    links = placed.join(spread, ["minute", "cy", "cx"]).where(
        (F.col("mmsi") != F.col("mmsi_2"))
        & (haversine("lat", "lon", "lat_2", "lon_2", EARTH_RADIUS_NM) <= F.lit(float(max_nm)))
    ).select(node("mmsi").alias("a"), node("mmsi_2").alias("b"))
    return connected_components(links, materialize).groupBy("component").agg(
        F.sort_array(F.collect_list(F.col("node") % IDS)).alias("ships")).select(
        F.floor(F.col("component") / IDS).alias("minute"), "ships")


def _periods(rows: DataFrame, key: list[str]) -> DataFrame:
    """Joins periods (first, last) of a key that follow each other without a gap."""
    ordered = Window.partitionBy(*key).orderBy("first")
    starts = F.coalesce(F.lag("last").over(ordered) + 1 < F.col("first"), F.lit(True))
    numbered = rows.withColumn("_start", starts.cast("int")).withColumn("_period", F.sum("_start").over(ordered))
    return numbered.groupBy(*key, "_period").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_period")


def lasting_groups(clusters: DataFrame, materialize, min_minutes: int = 15) -> DataFrame:
    """The largest groups that share a cluster for `min_minutes` in a row: (ships, first, last).

    No ship can be added to a group for the same minutes, and no minute for the same ships.
    """
    # A cluster that doesn't change makes one row, whatever its duration.
    steady = _periods(clusters.select("ships", F.col("minute").alias("first"), F.col("minute").alias("last")), ["ships"])
    pairs = steady.select("first", "last", "ships", F.explode("ships").alias("ship")).select(
        "first", "last", "ship", F.explode("ships").alias("partner")).where("ship != partner")
    together = materialize(_periods(pairs, ["ship", "partner"]).where(F.col("last") - F.col("first") + 1 >= min_minutes))

    slots = F.explode(F.sequence(F.floor(F.col("first") / SLOT), F.floor(F.col("last") / SLOT))).alias("slot")
    partners = together.select("ship", "partner", F.col("first").alias("since"), F.col("last").alias("until"), slots)
    # A group starts with the first minute of one partner and ends with the last minute of one.
    larger = F.col("partner") > F.col("ship")
    starts = together.where(larger).select("ship", "first", F.col("last").alias("latest"), F.floor(F.col("first") / SLOT).alias("slot"))
    spans = starts.join(partners.where(larger), ["ship", "slot"]).where(
        (F.col("since") <= F.col("first")) & (F.col("until") <= F.col("latest"))
        & (F.col("until") - F.col("first") + 1 >= min_minutes)
    ).select("ship", "slot", "first", F.col("until").alias("last")).distinct()
    groups = spans.join(partners, ["ship", "slot"]).where(
        (F.col("since") <= F.col("first")) & (F.col("until") >= F.col("last"))
    ).groupBy("ship", "first", "last").agg(F.sort_array(F.collect_set("partner")).alias("partners"))
    # With a smaller id among them, the group is that ship's.
    return groups.where(F.col("partners")[0] > F.col("ship")).select(
        F.concat(F.array("ship"), "partners").alias("ships"), "first", "last")


def ships_sailing_together(positions: DataFrame, materialize, max_nm: float = 0.5, min_minutes: int = 15) -> DataFrame:
    """Groups of ships in one cluster for at least `min_minutes` consecutive minutes, with their ids as text."""
    groups = lasting_groups(ship_clusters(positions, materialize, max_nm), materialize, min_minutes)
    return groups.select(
        F.array_join("ships", ",").alias("ships"), F.timestamp_seconds(F.col("first") * 60).alias("first_minute"),
        F.timestamp_seconds(F.col("last") * 60).alias("last_minute"), (F.col("last") - F.col("first") + 1).alias("minutes"))
