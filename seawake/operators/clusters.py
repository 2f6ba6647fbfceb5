"""Groups of ships linked by encounters, and anchorages made of adjacent busy cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seawake.functions.geo import grid_index
from seawake.operators.components import connected_components

ANCHORAGE_CELL_DEG = 0.01
# Cell ids pack (cell_lat, cell_lon) into one long that sorts like the pair.
_CELL_OFFSET = 1 << 24
_CELL_SHIFT = 1 << 32


def encounter_groups(pairs: DataFrame, materialize) -> DataFrame:
    """Per ship in any pair: its component's smallest mmsi, ship count and pair count."""
    comp = connected_components(pairs.select(F.col("mmsi_1").alias("a"), F.col("mmsi_2").alias("b")), materialize)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    edges = pairs.select(F.col("mmsi_1").alias("node")).join(comp, "node").groupBy("component").agg(
        F.count(F.lit(1)).alias("group_pairs"))
    return comp.join(sizes, "component").join(edges, "component").select(
        F.col("node").alias("mmsi"), F.col("component").alias("group_id"), "group_size", "group_pairs"
    )


def anchorage_areas(valid: DataFrame, materialize, cell_deg: float = ANCHORAGE_CELL_DEG,
                    min_ships: int = 3, max_sog: float = 0.5) -> DataFrame:
    """Connected areas of busy anchorage cells (edge or corner neighbours).

    A cell is busy when reports at anchor below max_sog come from at least
    min_ships distinct ships. Neighbouring busy cells are found with an
    equi-join on shifted cell keys (four forward offsets cover every
    neighbour pair once), then grouped into components.
    """
    at_anchor = (
        valid.where((F.col("nav_status") == "At anchor") & (F.col("sog") < F.lit(float(max_sog))))
        .select("mmsi", "lat", "lon", grid_index("lat", cell_deg).alias("cell_lat"),
                grid_index("lon", cell_deg).alias("cell_lon"))
    )
    # Few cells, read by four branches below.
    busy = materialize(
        at_anchor.select("cell_lat", "cell_lon", "mmsi").distinct()
        .groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("_ships"))
        .where(F.col("_ships") >= min_ships)
        .select("cell_lat", "cell_lon",
                ((F.col("cell_lat") + _CELL_OFFSET) * _CELL_SHIFT + (F.col("cell_lon") + _CELL_OFFSET)).alias("cell"))
    )
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                        for dy, dx in ((0, 1), (1, -1), (1, 0), (1, 1))])
    shifted = busy.select(F.col("cell").alias("a"), F.inline(offsets), "cell_lat", "cell_lon").select(
        "a", (F.col("cell_lat") + F.col("dy")).alias("cell_lat"), (F.col("cell_lon") + F.col("dx")).alias("cell_lon"))
    edges = shifted.join(busy.select("cell_lat", "cell_lon", F.col("cell").alias("b")), ["cell_lat", "cell_lon"])
    comp = connected_components(edges.select("a", "b"), materialize)
    # Busy cells without busy neighbours are anchorages of their own.
    comp = busy.select(F.col("cell").alias("node")).join(comp, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
    rows = at_anchor.join(
        busy.select("cell_lat", "cell_lon", F.col("cell").alias("node")), ["cell_lat", "cell_lon"]
    ).join(comp, "node")
    stats = rows.groupBy("component").agg(
        F.count(F.lit(1)).alias("reports"), F.countDistinct("mmsi").alias("ships"),
        F.avg("lat").alias("mean_lat"), F.avg("lon").alias("mean_lon"),
    )
    cells = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cells"))
    first_lat = F.shiftright(F.col("component"), 32) - _CELL_OFFSET
    first_lon = F.col("component").bitwiseAND(F.lit(_CELL_SHIFT - 1)) - _CELL_OFFSET
    return stats.join(cells, "component").select(
        first_lat.alias("first_cell_lat"), first_lon.alias("first_cell_lon"),
        "cells", "ships", "reports", "mean_lat", "mean_lon",
    )
