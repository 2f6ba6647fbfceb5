"""Ships that reappear under another id soon after the old one fell silent.

Names that differ by at most two edits are found by an equi-join: cut in three parts,
one part of a name survives any two edits, at most two places from where it was. So
only names that share such a part, on the same day or the next, are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seawake.config import EARTH_RADIUS_NM
from seawake.functions.geo import epoch_s, haversine


def _part(length: Column, number: Column) -> tuple[Column, Column]:
    """Where a part (0, 1, ...) of a name of this length starts, from 1, and its length."""
    start, end = (F.floor(length * n / 3).cast("int") for n in (number, number + 1))
    return start + 1, end - start


def ship_spans(valid_raw: DataFrame) -> DataFrame:
    """Per ship, its first and last report as structs of ts, src_file, src_line, lat and lon."""
    report = F.struct("ts", "src_file", "src_line", "lat", "lon")
    return valid_raw.groupBy("mmsi").agg(F.min(report).alias("first"), F.max(report).alias("last"))


def probable_same_ship(spans: DataFrame, identities: DataFrame, max_hours: int = 24, max_kn: float = 45.0,
                       min_length: int = 8) -> DataFrame:
    """Pairs of ids, the earlier one first, that are probably one ship.

    The second id starts at most `max_hours` after the first one ends and within its
    reach, the names differ by at most two edits, and neither call sign nor IMO
    number contradicts. An id can be in several pairs.
    """
    edits = 2
    plain = F.upper(F.regexp_replace("name", r"(?U)\s+", " "))
    ships = spans.join(identities.select("mmsi", "name", "callsign", "imo"), "mmsi").withColumn("plain", plain).withColumn(
        "length", F.length("plain")).where(F.col("length") >= min_length)
    width = max_hours * 3600

    def slot(ts: str) -> Column:
        return F.floor(epoch_s(ts) / width)

    parts = F.array(F.lit(0), F.lit(1), F.lit(2))
    old = ships.select("*", F.explode(parts).alias("part"), F.explode(F.array(slot("last.ts"), slot("last.ts") + 1)).alias("slot"))
    start, size = _part(F.col("length"), F.col("part"))
    old = old.select(*(F.col(c).alias(f"{c}_1") for c in ships.columns), "part", "slot", F.col("length").alias("of"),
                     F.substr("plain", start, size).alias("text"))

    # The same part of any name of about this length, up to two places away.
    lengths = F.sequence(F.greatest(F.col("length") - edits, F.lit(min_length)), F.col("length") + edits)
    new = ships.select("*", slot("first.ts").alias("slot"), F.explode(parts).alias("part"), F.explode(lengths).alias("of"))
    start, size = _part(F.col("of"), F.col("part"))
    places = F.sequence(F.greatest(start - edits, F.lit(1)), start + edits)
    new = new.withColumn("text", F.explode(F.array_distinct(F.transform(places, lambda at: F.substr("plain", at, size)))))
    new = new.select(*(F.col(c).alias(f"{c}_2") for c in ships.columns), "part", "slot", "of", "text")

    gap = epoch_s("first_2.ts") - epoch_s("last_1.ts")

    def agree(field: str) -> Column:
        return F.coalesce(F.upper(f"{field}_1") == F.upper(f"{field}_2"), F.lit(True))

    near = old.join(new, ["slot", "part", "of", "text"]).where((gap > 0) & (gap <= width) & agree("callsign") & agree("imo"))
    measured = near.select(
        "mmsi_1", "mmsi_2", "name_1", "name_2", F.levenshtein("plain_1", "plain_2", edits).alias("edits"),
        (gap / 3600).alias("gap_hours"),
        haversine("last_1.lat", "last_1.lon", "first_2.lat", "first_2.lon", EARTH_RADIUS_NM).alias("distance_nm"))
    return measured.where((F.col("edits") >= 0) & (F.col("distance_nm") <= F.col("gap_hours") * max_kn)).dropDuplicates(
        ["mmsi_1", "mmsi_2"])
