"""Close encounters between ships: a space-time grid self-join and its rankings.

A pair of pings is an encounter when both ships differ, the pings fall in the
same time bucket (minute), their courses differ by at least the minimum, both
make way, and they are at most max_dist_m apart. Instead of comparing all
pings of a minute, pings are keyed by a grid cell small enough that any two
pings within the distance limit lie in the same or adjacent cells
(EncounterRules.search_grid). Each ping is joined with the pings of its own
cell and of four neighbours (half of the 3x3 neighbourhood, see
neighbour_offsets); the other four neighbour relations are the same pairs
seen from the other side. Pings meet in blocks of several cells, so that most
need two copies or fewer to meet all neighbours. The join is
an equi-join on (bucket, block) with a residual, so it plans as a sort-merge
join and never as a Cartesian product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seawake.config import EARTH_RADIUS_M, EncounterRules
from seawake.functions.geo import course_difference, grid_index, haversine, time_bucket, utc_day
from seawake.schema import ENCOUNTER_COLUMNS, EVENT_COLUMNS

_PAIR_SIDE = ("mmsi", "ts", "lat", "lon", "sog", "cog", "name")
_CANDIDATE_COLUMNS = {f"{c}_{i}" for c in _PAIR_SIDE for i in (1, 2)} | {"time_bucket", "course_diff", "dist_m"}


def neighbour_offsets(time_reach: int) -> list[tuple[int, int, int]]:
    """(dt, dy, dx) offsets searched from each ping: its own key plus half of the rest.

    With time_reach 0 only the 3x3 cells of the same bucket are neighbours;
    with 1 the adjacent buckets are too (3x3x3). Of every pair of opposite
    offsets only the lexicographically positive one is kept, so each
    unordered pair of keys is visited exactly once.
    """
    full = [
        (dt, dy, dx)
        for dt in range(-time_reach, time_reach + 1)
        for dy in (-1, 0, 1)
        for dx in (-1, 0, 1)
    ]
    return [o for o in full if o >= (0, 0, 0)]


def pair_candidates(pings: DataFrame, rules: EncounterRules, time_reach: int = 0,
                    partition_cols: tuple[str, ...] = (), block: int = 3, new: str | None = None) -> DataFrame:
    """Ping pairs of two ships in neighbouring (bucket, cell) keys.

    time_reach 0 pairs pings of the same bucket only; 1 also pairs adjacent
    buckets (for a sliding time rule checked afterwards). Only pings that can
    pass the one-sided pair rules (SOG at least the minimum, a course present)
    take part, and exact copies of a ping, which give identical pairs, are
    collapsed first. Output: time_bucket (of the first ping) and mmsi, ts,
    lat, lon, sog, cog, name suffixed _1 and _2, with mmsi_1 < mmsi_2.
    `partition_cols` (for example an area id) are extra key columns: only
    pings with equal values pair, and the values are carried to the output.

    Pings meet in blocks of `block` by `block` cells: larger ones need fewer
    copies of pings and test more pairs, but give the same ones. With `new`, a
    boolean column, only pairs with at least one such ping are searched.
    """
    cell_h, cell_w = rules.search_grid()
    parts, cell = list(partition_cols), ["_t", "_y", "_x"]
    key = [*parts, "_block"]

    def block_of(t: Column, y: Column, x: Column) -> Column:
        # One number, which Spark sorts far faster than three. The cells are compared below, so blocks may share it.
        return F.xxhash64(t, F.floor(y / block), F.floor(x / block)).alias("_block")

    # Hash-partition once by the join key; collapsing copies then needs no
    # shuffle of its own, and the join reuses this partitioning on its left side.
    side = (
        pings.where((F.col("sog") >= F.lit(float(rules.min_sog_kn))) & F.col("cog").isNotNull())
        .select(*parts, *_PAIR_SIDE, (F.col(new) if new else F.lit(True)).alias("_new"),
                time_bucket("ts", rules.bucket_seconds).alias("_t"), grid_index("lat", cell_h).alias("_y"),
                grid_index("lon", cell_w).alias("_x"))
        .select("*", block_of(*map(F.col, cell)))
        .repartition(*key)
        .dropDuplicates([*key, *cell, *_PAIR_SIDE, "_new"])
    )
    left = side.select(*key, *[F.col(c).alias(c + "_l") for c in (*cell, "_new", *_PAIR_SIDE)])
    # Pings that aren't new get no copies, so the new ones have to look for them on all sides.
    forward = neighbour_offsets(time_reach)
    offsets = sorted({*forward, *(tuple(-d for d in o) for o in forward)}) if new else forward
    blocks = F.array_distinct(F.array(*[
        block_of(*(F.col(c) + d for c, d in zip(cell, offset))) for offset in offsets]))
    right = side.where("_new").select(
        *parts, *[F.col(c).alias(c + "_r") for c in (*cell, *_PAIR_SIDE)], F.explode(blocks).alias("_block"))
    dt, dy, dx = (F.col(c + "_l") - F.col(c + "_r") for c in cell)
    ahead = (dt > 0) | ((dt == 0) & ((dy > 0) | ((dy == 0) & (
        (dx > 0) | ((dx == 0) & (F.col("mmsi_l") < F.col("mmsi_r")))))))
    # Stored pings take far less room in files than in memory, so Spark would broadcast millions of them through the driver.
    joined = left.join(right.hint("merge"), key).where(
        (F.col("mmsi_l") != F.col("mmsi_r")) & dt.between(-time_reach, time_reach) & dy.between(-1, 1) & dx.between(-1, 1) & (ahead | ~F.col("_new_l")))
    # As a row of a table of one, both pings are put in order once; as plain columns, Spark would copy the choice into every
    # rule on pairs and test them all within the join, whose code then gets too long for the JVM to compile.
    def ordered(first: str, second: str) -> Column:
        return F.array(F.struct(*[F.col(c + side).alias(c + n) for side, n in ((first, "_1"), (second, "_2")) for c in _PAIR_SIDE]))

    return joined.select(*parts, F.inline(F.when(F.col("mmsi_l") < F.col("mmsi_r"), ordered("_l", "_r")).otherwise(
        ordered("_r", "_l")))).withColumn("time_bucket", time_bucket("ts_1", rules.bucket_seconds))


def pair_rules(candidates: DataFrame, rules: EncounterRules) -> DataFrame:
    """Course, speed and distance rules, and the encounter columns."""
    return (
        candidates.withColumn("course_diff", course_difference("cog_1", "cog_2"))
        .where(F.col("course_diff") >= F.lit(float(rules.min_course_diff)))
        .where((F.col("sog_1") >= F.lit(float(rules.min_sog_kn))) & (F.col("sog_2") >= F.lit(float(rules.min_sog_kn))))
        .withColumn("dist_m", haversine("lat_1", "lon_1", "lat_2", "lon_2", EARTH_RADIUS_M))
        .where(F.col("dist_m") <= F.lit(float(rules.max_dist_m)))
        .select(
            *[c for c in candidates.columns if c not in _CANDIDATE_COLUMNS],
            "mmsi_1", "mmsi_2",
            F.col("name_1").alias("vessel_1"), F.col("name_2").alias("vessel_2"),
            "time_bucket",
            F.col("ts_1").alias("time_1"), F.col("ts_2").alias("time_2"),
            "lat_1", "lon_1", "lat_2", "lon_2", "course_diff", "dist_m", "sog_1", "sog_2",
        )
    )


def one_row_per_key(pairs: DataFrame, key: list[str], rest: list[str]) -> DataFrame:
    """Keep, per key, the row with the smallest (dist_m, lat_1, lon_1, lat_2, lon_2, ...).

    A min over a struct is a partial aggregation: no key is ever gathered in
    one place, however many repeated pings it has.
    """
    order = ["dist_m", "lat_1", "lon_1", "lat_2", "lon_2"]
    others = [c for c in rest if c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order + others])).alias("_best")
    return pairs.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{c}").alias(c) for c in order + others])


def dedupe_encounters(pairs: DataFrame, partition_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per (mmsi_1, mmsi_2, time_1, time_2): the closest candidate."""
    key = [*partition_cols, "mmsi_1", "mmsi_2", "time_1", "time_2"]
    rest = [c for c in pairs.columns if c not in key]
    deduped = one_row_per_key(pairs, key, rest)
    return deduped.select(*[c for c in pairs.columns])


def find_encounters(clean: DataFrame, rules: EncounterRules | None = None,
                    partition_cols: tuple[str, ...] | list[str] = (), new: str | None = None) -> DataFrame:
    """Encounters between clean pings: same bucket, non-parallel, both under way, close.

    Columns: mmsi_1, mmsi_2, vessel_1, vessel_2, time_bucket, time_1, time_2,
    lat_1, lon_1, lat_2, lon_2, course_diff, dist_m, sog_1, sog_2; one row per
    (mmsi_1, mmsi_2, time_1, time_2). dist_m is between pings, not the ships'
    closest approach. With `partition_cols` (such as an area id) the search
    runs independently within each partition value, which leads the output.
    `new` names a boolean column; then only encounters of such pings are found.
    """
    rules = rules or EncounterRules()
    parts = tuple(partition_cols)
    pairs = pair_rules(pair_candidates(clean, rules, partition_cols=parts, new=new), rules)
    return dedupe_encounters(pairs, parts).select(*parts, *ENCOUNTER_COLUMNS)


ORDER_KEYS = ("dist_m", "mmsi_1", "mmsi_2", "time_1", "time_2")


def rename_event(df: DataFrame, *extra: str) -> DataFrame:
    return df.select(
        *extra,
        F.col("mmsi_1").alias("mmsi_a"), F.col("mmsi_2").alias("mmsi_b"),
        F.col("vessel_1").alias("name_a"), F.col("vessel_2").alias("name_b"),
        F.col("time_1").alias("ts_a"), F.col("time_2").alias("ts_b"),
        F.col("lat_1").alias("lat_a"), F.col("lon_1").alias("lon_a"),
        F.col("lat_2").alias("lat_b"), F.col("lon_2").alias("lon_b"),
        "dist_m",
    )


def closest_encounter(encounters: DataFrame) -> DataFrame:
    """The likely collision: the encounter with the smallest distance, or no row.

    Ties go to the smallest mmsi_1, mmsi_2, time_1, time_2. Planned as a
    top-1 (TakeOrderedAndProject), so no full sort happens.
    """
    return rename_event(encounters.orderBy(*ORDER_KEYS).limit(1))


def top_encounters(encounters: DataFrame, k: int = 10) -> DataFrame:
    """The k closest ping pairs with rank 1..k; one ship pair may fill every place."""
    top = encounters.orderBy(*ORDER_KEYS).limit(k)
    rank = F.row_number().over(Window.orderBy(*ORDER_KEYS)).cast("int")
    return top.select(rank.alias("rank"), *ENCOUNTER_COLUMNS)


def closest_per_group(encounters: DataFrame, group_col: str, group_expr) -> DataFrame:
    """closest_encounter within every group (day, hour, area), via a partial min per group."""
    keyed = encounters.withColumn(group_col, group_expr) if group_expr is not None else encounters
    rest = [c for c in ENCOUNTER_COLUMNS if c not in ORDER_KEYS]
    best = F.min(F.struct(*[F.col(c) for c in list(ORDER_KEYS) + rest])).alias("_best")
    flat = keyed.groupBy(group_col).agg(best).select(
        group_col, *[F.col(f"_best.{c}").alias(c) for c in ENCOUNTER_COLUMNS]
    )
    return rename_event(flat, group_col)


def daily_closest_encounters(encounters: DataFrame) -> DataFrame:
    """The closest encounter of every UTC day of time_1."""
    return closest_per_group(encounters, "day", utc_day("time_1")).select("day", *EVENT_COLUMNS)


def candidates_per_bucket(pings: DataFrame, rules: EncounterRules | None = None) -> DataFrame:
    """Per time bucket: eligible pings, pairs the grid search tests, and all cross-ship pairs.

    all_pairs is what a search without the grid would test, computed from
    per-ship counts as (n^2 - sum n_s^2) / 2, so no pair is formed for it.
    Both counts are over pings after collapsing exact copies.
    """
    rules = rules or EncounterRules()
    eligible = (
        pings.where((F.col("sog") >= F.lit(float(rules.min_sog_kn))) & F.col("cog").isNotNull())
        .select(*_PAIR_SIDE).distinct()
        .withColumn("time_bucket", time_bucket("ts", rules.bucket_seconds))
    )
    per_ship = eligible.groupBy("time_bucket", "mmsi").agg(F.count(F.lit(1)).alias("n"))
    totals = per_ship.groupBy("time_bucket").agg(
        F.sum("n").alias("pings"), ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).cast("long")
        .alias("all_pairs"))
    grid = pair_candidates(pings, rules).groupBy("time_bucket").agg(F.count(F.lit(1)).alias("grid_candidates"))
    return totals.join(grid, "time_bucket", "left").select(
        "time_bucket", "pings", F.coalesce("grid_candidates", F.lit(0)).alias("grid_candidates"), "all_pairs")
