"""Ordered per-ship computations that never put one ship in one task.

A window partitioned by ship alone sends every report of a busy ship (a ferry
that holds a large share of all rows, or an id shared by many devices) to a
single task. Here a track is cut into fixed time slices and the window is
partitioned by (ship, slice), so a busy ship spreads over as many tasks as it
has slices. The first row of each slice still sees its true predecessor: the
last row of the ship's nearest earlier non-empty slice is found from a
per-slice summary (one row per ship and slice, built with partial
aggregation) and inserted in front of the slice as a carrier row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seawake.functions.geo import epoch_s

_SLICE = "_seq_slice"
_KIND = "_seq_kind"
_CARRY = "_seq_carry"


def with_previous(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    slice_seconds: int,
    prefix: str = "prev_",
) -> DataFrame:
    """Add `prefix + c` for every c in `carry`: its value on the row just before.

    Rows are ordered within `key` by `order`, whose first column is a non-NULL
    timestamp. The previous row may sit in an earlier slice; it is NULL only on
    a key's first row. `carry` must be determined by the `order` columns (or
    the order must be total) so that tied rows give the same answer in any
    physical order.
    """
    key, order, carry = list(key), list(order), list(carry)
    packed_cols = list(dict.fromkeys(order + carry))
    sliced = df.withColumn(_SLICE, F.floor(epoch_s(order[0]) / F.lit(slice_seconds)).cast("long"))

    # Last row of every (key, slice); partial aggregation keeps this cheap for busy keys.
    last = sliced.groupBy(*key, _SLICE).agg(
        F.max(F.struct(*[F.col(c) for c in packed_cols])).alias(_CARRY)
    )
    # Carrier for slice s: the last row of the key's previous non-empty slice.
    carriers = (
        last.select(*key, _SLICE, F.lag(_CARRY).over(Window.partitionBy(*key).orderBy(_SLICE)).alias(_CARRY))
        .where(F.col(_CARRY).isNotNull())
        .select(*key, _SLICE, F.lit(0).alias(_KIND), *[F.col(f"{_CARRY}.{c}").alias(c) for c in packed_cols])
    )
    rows = sliced.withColumn(_KIND, F.lit(1))
    both = rows.unionByName(carriers, allowMissingColumns=True)
    w = Window.partitionBy(*key, _SLICE).orderBy(_KIND, *order)
    return (
        both.select("*", *[F.lag(c).over(w).alias(prefix + c) for c in carry])
        .where(F.col(_KIND) == 1)
        .drop(_KIND, _SLICE)
    )


def running_count(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    flag: str,
    out: str,
    slice_seconds: int,
) -> DataFrame:
    """Add `out`: the number of rows with `flag` true at or before each row, per key.

    Rows tied in `order` count as one step (a RANGE frame), so ties always get
    the same number whatever their physical order. The count runs across time
    slices: each slice adds the flagged totals of the key's earlier slices,
    taken from a per-slice summary and joined back on (key, slice); the big
    side keeps the partitioning of the window, only the summary moves.
    """
    key, order = list(key), list(order)
    sliced = df.withColumn(_SLICE, F.floor(epoch_s(order[0]) / F.lit(slice_seconds)).cast("long"))
    ones = F.col(flag).cast("long")
    local = sliced.withColumn(
        "_local",
        F.sum(ones).over(
            Window.partitionBy(*key, _SLICE).orderBy(*order)
            .rangeBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    totals = sliced.groupBy(*key, _SLICE).agg(F.sum(ones).alias("_n"))
    before = Window.partitionBy(*key).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*key, _SLICE, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(offsets, [*key, _SLICE])
        .withColumn(out, F.col("_offset") + F.col("_local"))
        .drop("_offset", "_local", _SLICE)
    )
