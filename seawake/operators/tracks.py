"""Per-ship track operators: event windows, labels, sessions, stops and resampling.

Everything that needs a ship's rows in order goes through
`operators.sequence`, which splits a track into time slices; everything that
summarises a ship or a ship-day is a partial aggregation (min/max over
structs, counts, sums), so a ship holding a large share of all reports is
spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seawake.config import EARTH_RADIUS_NM, CleaningRules
from seawake.functions.geo import epoch_s, haversine, utc_day, utc_floor
from seawake.operators.sequence import running_count, with_previous
from seawake.schema import CLEAN_COLUMNS, TRAJECTORY_COLUMNS


def event_trajectories(clean: DataFrame, event: DataFrame, minutes: int = 10,
                       time_col: str = "ts_a") -> DataFrame:
    """Both ships' clean pings from `minutes` before to `minutes` after the event, ends included.

    `event` has at most one row (mmsi_a, mmsi_b and the event time), so the
    two ship ids are a proven two-row table and are broadcast; the pings are
    never shuffled. Repeated pings stay. Columns: mmsi, name, ts, lat, lon, sog.
    """
    ships = event.select(
        F.explode(F.array("mmsi_a", "mmsi_b")).alias("mmsi"),
        F.col(time_col).alias("_event_ts"),
    )
    window = F.expr(f"INTERVAL {int(minutes)} MINUTES")
    return (
        clean.join(F.broadcast(ships), "mmsi")
        .where(F.col("ts").between(F.col("_event_ts") - window, F.col("_event_ts") + window))
        .select(*TRAJECTORY_COLUMNS)
    )


def track_labels(tracks: DataFrame) -> DataFrame:
    """Per ship: a '<name> (<mmsi>)' label and its first and last position.

    The name is the earliest non-NULL name by ts (ties: smallest name), else
    the id as text. First and last rows are taken in order of ts, lat, lon.
    All aggregates are partial, so busy ships cost no more than quiet ones.
    """
    pos = F.struct("ts", "lat", "lon")
    named = F.when(F.col("name").isNotNull(), F.struct("ts", "name"))
    agg = tracks.groupBy("mmsi").agg(
        F.min(named).alias("_named"),
        F.min(pos).alias("_first"),
        F.max(pos).alias("_last"),
        F.count(F.lit(1)).alias("points"),
    )
    label_name = F.coalesce(F.col("_named.name"), F.col("mmsi").cast("string"))
    return agg.select(
        "mmsi",
        F.format_string("%s (%s)", label_name, F.col("mmsi").cast("string")).alias("label"),
        F.col("_first.ts").alias("start_ts"), F.col("_first.lat").alias("start_lat"),
        F.col("_first.lon").alias("start_lon"),
        F.col("_last.ts").alias("end_ts"), F.col("_last.lat").alias("end_lat"),
        F.col("_last.lon").alias("end_lon"),
        "points",
    )


def track_lookup(clean: DataFrame, mmsi: int, start_epoch: int, end_epoch: int) -> DataFrame:
    """One ship's clean pings in [start, end).

    The id test is on the window's partition key, so Catalyst pushes it below
    the cleaning windows into the Parquet scan; the time test stays above them
    because a ping's predecessor may lie before the window.
    """
    return clean.where(
        (F.col("mmsi") == F.lit(int(mmsi)))
        & (epoch_s("ts") >= F.lit(int(start_epoch)))
        & (epoch_s("ts") < F.lit(int(end_epoch)))
    ).select(*CLEAN_COLUMNS)


def _with_steps(clean: DataFrame, slice_seconds: int) -> DataFrame:
    prev = with_previous(clean, ["mmsi"], ["ts", "lat", "lon"], ["ts", "lat", "lon"], slice_seconds)
    return prev.withColumn("_step_nm", haversine("prev_lat", "prev_lon", "lat", "lon", EARTH_RADIUS_NM))


def track_sessions(clean: DataFrame, gap_seconds: int = 1800,
                   rules: CleaningRules | None = None) -> DataFrame:
    """Split each ship's track into sessions at gaps longer than `gap_seconds`.

    A session starts at a ship's first row and at every row more than
    gap_seconds after its predecessor (order ts, lat, lon). Sessions are
    numbered by a running count of starts that runs across time slices, then
    summarised with partial aggregates.
    """
    rules = rules or CleaningRules()
    steps = _with_steps(clean, rules.slice_seconds)
    gap = epoch_s("ts") - epoch_s("prev_ts")
    flagged = steps.withColumn(
        "_start", F.col("prev_ts").isNull() | (gap > F.lit(int(gap_seconds)))
    )
    numbered = running_count(flagged, ["mmsi"], ["ts", "lat", "lon"], "_start", "session_no",
                             rules.slice_seconds)
    return numbered.groupBy("mmsi", "session_no").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("pings"),
        F.coalesce(F.sum(F.when(~F.col("_start"), F.col("_step_nm"))), F.lit(0.0)).alias("distance_nm"),
    ).select("mmsi", F.col("session_no").cast("int").alias("session_no"), "start_ts", "end_ts",
             "pings", "distance_nm")


def vessel_daily_summary(clean: DataFrame, rules: CleaningRules | None = None) -> DataFrame:
    """Per ship and UTC day: pings, first/last time, mean/top speed and distance sailed.

    Distance sums the steps between consecutive rows of the same day; a step
    across midnight belongs to no day.
    """
    rules = rules or CleaningRules()
    steps = _with_steps(clean, rules.slice_seconds).withColumn("day", utc_day("ts"))
    same_day = F.col("prev_ts").isNotNull() & (utc_day("prev_ts") == F.col("day"))
    return steps.groupBy("mmsi", "day").agg(
        F.count(F.lit(1)).alias("pings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.avg("sog").alias("mean_sog"),
        F.max("sog").alias("max_sog"),
        F.coalesce(F.sum(F.when(same_day, F.col("_step_nm"))), F.lit(0.0)).alias("distance_nm"),
    )


def minute_positions(clean: DataFrame) -> DataFrame:
    """One position per ship and UTC minute: the minute's last report.

    The latest ts wins; ties go to the smallest lat, lon, sog, then cog with
    NULL last. A min over a struct key, so no ship-minute is ever gathered.
    """
    pick = F.struct(
        (-F.unix_micros("ts")).alias("k0"), F.col("lat").alias("k1"), F.col("lon").alias("k2"),
        F.col("sog").alias("k3"), F.col("cog").isNull().alias("k4"), F.col("cog").alias("k5"),
        "ts", "lat", "lon", "sog", "cog",
    )
    return (
        clean.withColumn("minute", utc_floor("ts", 60))
        .groupBy("mmsi", "minute")
        .agg(F.min(pick).alias("_p"))
        .select("mmsi", "minute", *[F.col(f"_p.{c}").alias(c) for c in ("ts", "lat", "lon", "sog", "cog")])
    )


def _most_frequent(df: DataFrame, key: list[str], value: str, out: str) -> DataFrame:
    """Per key, the most frequent non-NULL value, ties to the smallest; NULL when none."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*key, value).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(*key).agg(F.min(F.struct((-F.col("_n")).alias("_neg"), F.col(value).alias("_v"))).alias("_b"))
    return best.select(*key, F.col("_b._v").alias(out))


def stop_episodes(valid: DataFrame, max_sog: float = 0.5, min_seconds: int = 900,
                  slice_seconds: int = 600) -> DataFrame:
    """Maximal runs of consecutive reports below `max_sog` lasting at least `min_seconds`.

    Rows are ordered per ship by ts, src_file, src_line. A run starts at a
    slow row whose predecessor is not slow; runs are numbered by a running
    count across time slices and summarised with partial aggregates.
    """
    order = ["ts", "src_file", "src_line"]
    base = valid.select("mmsi", "ts", "src_file", "src_line", "lat", "lon", "sog", "nav_status").withColumn(
        "_slow", F.coalesce(F.col("sog") < F.lit(float(max_sog)), F.lit(False))
    )
    prev = with_previous(base, ["mmsi"], order, ["_slow"], slice_seconds)
    flagged = prev.withColumn("_run_start", F.col("_slow") & ~F.coalesce(F.col("prev__slow"), F.lit(False)))
    numbered = running_count(flagged, ["mmsi"], order, "_run_start", "_run", slice_seconds).where("_slow")
    runs = numbered.groupBy("mmsi", "_run").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("reports"),
        F.avg("lat").alias("mean_lat"), F.avg("lon").alias("mean_lon"),
    ).where(epoch_s("end_ts") - epoch_s("start_ts") >= F.lit(int(min_seconds)))
    status = _most_frequent(numbered, ["mmsi", "_run"], "nav_status", "status")
    return runs.join(status, ["mmsi", "_run"], "left").select(
        "mmsi", "start_ts", "end_ts", "reports", "mean_lat", "mean_lon", "status"
    )


def nav_status_transitions(valid: DataFrame, slice_seconds: int = 600) -> DataFrame:
    """Counts of status changes between consecutive reports, over all ships."""
    order = ["ts", "src_file", "src_line"]
    base = valid.where(F.col("nav_status").isNotNull()).select("mmsi", *order, "nav_status")
    prev = with_previous(base, ["mmsi"], order, ["nav_status"], slice_seconds)
    changes = prev.where(F.col("prev_nav_status").isNotNull() & (F.col("prev_nav_status") != F.col("nav_status")))
    return changes.groupBy(F.col("prev_nav_status").alias("from_status"), F.col("nav_status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("mmsi").alias("ships")
    )
