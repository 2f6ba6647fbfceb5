"""Lasting changes of a ship's speed, found by exact change-point detection."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seawake.functions.geo import epoch_s, utc_floor
from seawake.operators.motion import NO_SPEED
from seawake.operators.sequence import running_count, with_previous

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Two ways to cut a series count as equally good up to this difference.
EQUAL = 1e-8


def change_points(values: np.ndarray, least: int, penalty: float) -> list[int]:
    """Where to cut a series so that squared deviations from each stretch's mean plus a penalty per cut are smallest.

    Stretches have at least `least` values. Equally good solutions are decided by
    fewer cuts, then by earlier ones. Each prefix builds on the best solutions of
    shorter ones; a last cut that is already worse than cutting now can't become
    best again and is dropped, so long series take nearly linear time.
    """
    n = len(values)
    centred = values.astype(np.longdouble) - values.mean()
    total, squares = np.r_[0, np.cumsum(centred)], np.r_[0, np.cumsum(centred ** 2)]
    # With this start, every stretch can pay the penalty and a series without cuts still costs none.
    best, cuts = np.full(n + 1, np.inf, np.longdouble), np.zeros(n + 1, np.int64)
    best[0], previous = -penalty, [0] * (n + 1)

    def path(end: int) -> list[int]:
        steps = []
        while end:
            steps.append(end)
            end = previous[end]
        return steps[::-1]

    open_ = np.zeros(1, np.int64)
    for end in range(least, n + 1):
        if end >= 2 * least:
            open_ = np.append(open_, end - least)
        cost = best[open_] + squares[end] - squares[open_] - (total[end] - total[open_]) ** 2 / (end - open_)
        good = open_[cost <= cost.min() + EQUAL]
        good = good[cuts[good] == cuts[good].min()]
        chosen = int(good[0]) if len(good) == 1 else min(map(int, good), key=path)
        best[end], previous[end] = cost[open_ == chosen][0] + penalty, chosen
        cuts[end] = cuts[chosen] + (chosen > 0)
        # From `least` values on, cutting at `end - least` was possible: what was worse than that then stays worse.
        at = end - least + 1
        if at >= least and at <= n - least:
            before = open_[open_ < at - least + 1]
            then = best[before] + squares[at] - squares[before] - (total[at] - total[before]) ** 2 / (at - before)
            open_ = np.r_[before[then <= best[at] + EQUAL], open_[open_ >= at - least + 1]]
    return path(n)[:-1] if n >= least else []


def behaviour_changes(valid: DataFrame, least: int = 10, penalty: float = 50.0, gap_seconds: int = 1800,
                      slice_seconds: int = 86_400) -> DataFrame:
    """One row per lasting change of speed, with the mean speeds and lengths of the stretches around it.

    A ship's value for a minute is its mean reported speed; silences over
    `gap_seconds` start a new series. A series holds one value for each minute,
    however many reports there are.
    """
    speeds = valid.where(F.col("sog") < NO_SPEED).groupBy("mmsi", utc_floor("ts", 60).alias("ts")).agg(F.avg("sog").alias("sog"))
    steps = with_previous(speeds, ["mmsi"], ["ts"], ["ts"], slice_seconds)
    flagged = steps.withColumn("_start", F.col("prev_ts").isNull() | (epoch_s("ts") - epoch_s("prev_ts") > gap_seconds))
    series = running_count(flagged, ["mmsi"], ["ts"], "_start", "series", slice_seconds).select(
        "mmsi", "series", epoch_s("ts").alias("t"), "sog")

    def cut(values: pa.Table) -> pa.Table:
        values = values.sort_by("t")
        t, sog = values["t"].to_numpy(), values["sog"].to_numpy()
        found = np.array(change_points(sog, least, penalty), np.int64)
        bounds = np.r_[0, found, len(sog)]
        sizes = np.diff(bounds)
        means = np.add.reduceat(sog, bounds[:-1]) / sizes
        return pa.table({
            "mmsi": pa.repeat(values["mmsi"][0], len(found)), "changed_at": t[found], "sog_before": means[:-1],
            "sog_after": means[1:], "minutes_before": sizes[:-1], "minutes_after": sizes[1:]})

    return series.groupBy("mmsi", "series").applyInArrow(
        cut, "mmsi long, changed_at long, sog_before double, sog_after double, minutes_before long, minutes_after long",
    ).withColumn("changed_at", F.timestamp_seconds("changed_at"))
