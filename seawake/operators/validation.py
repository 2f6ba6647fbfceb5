"""Row-level validation, de-duplication and per-ship state tables.

`validate_reports` tags every report with the first row rule it breaks and
never fails on a bad row; the rows without a reason are the valid reports the
per-ship state tables (latest position, name history, latest identity) are
built from. State tables are keyed by ship and built with partial
aggregations, so they can be merged incrementally: merging a new batch into
an existing table gives the same table as building it from all rows at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seawake.config import CleaningRules, epoch_seconds
from seawake.operators.cleaning import in_period
from seawake.operators.sequence import running_count, with_previous
from seawake.functions.geo import valid_number
from seawake.sources.reports import parse_report_time

REASONS = ("bad_time", "missing_field", "out_of_period", "bad_mmsi", "bad_class", "out_of_region")


def rejection_reason(rules: CleaningRules | None = None) -> Column:
    """The first row rule a report breaks, NULL when it passes all of them."""
    rules = rules or CleaningRules()
    checks = [
        ("bad_time", F.col("ts").isNull()),
        ("missing_field", F.col("mmsi").isNull() | ~valid_number("lat") | ~valid_number("lon") | ~valid_number("sog")),
        ("out_of_period", ~in_period(F.col("ts"), epoch_seconds(rules.area.start), epoch_seconds(rules.area.end))),
        ("bad_mmsi", ~F.col("mmsi").between(rules.mmsi_min, rules.mmsi_max)),
        ("bad_class", ~F.coalesce(F.col("mobile_type").isin(*rules.mobile_classes), F.lit(False))),
        ("out_of_region", ~(F.col("lat").between(rules.lat_min, rules.lat_max)
                            & F.col("lon").between(rules.lon_min, rules.lon_max))),
    ]
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


def validate_reports(reports: DataFrame, rules: CleaningRules | None = None) -> DataFrame:
    """Every report with its rejection reason: src_file, src_line, mmsi, ts, reason."""
    return reports.select("src_file", "src_line", "mmsi", "ts", rejection_reason(rules).alias("reason"))


def valid_reports(reports: DataFrame, rules: CleaningRules | None = None) -> DataFrame:
    """Reports that pass every row rule (all report columns kept)."""
    return reports.where(rejection_reason(rules).isNull())


def write_validated(reports: DataFrame, path: str, rules: CleaningRules | None = None) -> None:
    """Write valid rows and a quarantine of rejects with their reason.

    The output folder holds two tables, `outcome=valid` and `outcome=quarantine`,
    each there even if it has no rows. Each is written by a scan of its own: one
    write of both would have to sort every task's rows by outcome first.
    """
    tagged = reports.withColumn("reason", rejection_reason(rules))
    for outcome, rows in (("valid", F.col("reason").isNull()), ("quarantine", F.col("reason").isNotNull())):
        tagged.where(rows).write.mode("overwrite").parquet(f"{path.rstrip('/')}/outcome={outcome}")


CONTENT_COLUMNS = (
    "ts_text", "mobile_type", "mmsi", "lat", "lon", "nav_status", "rot", "sog", "cog", "heading",
    "imo", "callsign", "name", "ship_type", "destination",
)


def dedupe_reports(raw: DataFrame) -> DataFrame:
    """One row per distinct report content; file and line of its first copy.

    Grouping compares NULL with NULL and NaN with NaN, text exactly. The first
    copy is the smallest (src_file, src_line). A partial aggregation, so a
    report received a huge number of times is merged in every task before
    the shuffle. Idempotent.
    """
    first = F.min(F.struct("src_file", "src_line")).alias("_first")
    return raw.groupBy(*CONTENT_COLUMNS).agg(first).select(
        *CONTENT_COLUMNS, F.col("_first.src_file").alias("src_file"), F.col("_first.src_line").alias("src_line")
    )


LATEST_COLUMNS = ("mmsi", "ts", "lat", "lon", "sog", "cog", "nav_status", "name", "src_file", "src_line")


def latest_positions(valid: DataFrame) -> DataFrame:
    """The latest valid report of every ship: largest ts, then src_file, then src_line."""
    pick = F.max(F.struct("ts", "src_file", "src_line", "lat", "lon", "sog", "cog", "nav_status", "name"))
    return valid.groupBy("mmsi").agg(pick.alias("_p")).select(
        "mmsi", *[F.col(f"_p.{c}").alias(c) for c in LATEST_COLUMNS if c != "mmsi"]
    )


def merge_latest_positions(current: DataFrame | None, new_valid: DataFrame) -> DataFrame:
    """Upsert a batch of valid reports into a latest-position table.

    A ship's row is replaced only by a report that is newer in (ts, src_file,
    src_line); a late report never overwrites a newer one. Merging batches in
    any order gives the table built from all reports at once.
    """
    update = latest_positions(new_valid)
    if current is None:
        return update
    return latest_positions(current.select(*LATEST_COLUMNS).unionByName(update.select(*LATEST_COLUMNS)))


HISTORY_COLUMNS = ("mmsi", "name", "valid_from", "valid_to", "reports")
_ORDER = ("ts", "src_file", "src_line")


def name_history_state(valid: DataFrame, slice_seconds: int = 600) -> DataFrame:
    """Name runs with their first and last report position (the stored form of the history).

    Columns: the history columns plus _first and _last, structs of
    (ts, src_file, src_line) of the run's first and last report.
    """
    order = list(_ORDER)
    named = (
        valid.select("mmsi", *order, F.trim(F.col("name")).alias("name"))
        .where(F.col("name").isNotNull() & (F.col("name") != ""))
    )
    prev = with_previous(named, ["mmsi"], order, ["name"], slice_seconds)
    flagged = prev.withColumn("_start", F.col("prev_name").isNull() | (F.col("prev_name") != F.col("name")))
    numbered = running_count(flagged, ["mmsi"], order, "_start", "_run", slice_seconds)
    pos = F.struct(*order)
    runs = numbered.groupBy("mmsi", "_run").agg(
        F.min(pos).alias("_first"), F.max(pos).alias("_last"),
        F.first("name").alias("name"), F.count(F.lit(1)).alias("reports"),
    ).withColumn("valid_from", F.col("_first.ts"))
    # The next run's first time closes the run before it.
    closes = runs.select("mmsi", (F.col("_run") - 1).alias("_run"), F.col("valid_from").alias("valid_to"))
    return runs.join(closes, ["mmsi", "_run"], "left").select(*HISTORY_COLUMNS, "_first", "_last")


def vessel_name_history(valid: DataFrame, slice_seconds: int = 600) -> DataFrame:
    """Runs of each ship's reported name with the period each name was in use.

    Reports without a usable name are skipped and never break a run. A run's
    valid_to is the first time of the ship's next run, NULL for the last one.
    """
    return name_history_state(valid, slice_seconds).select(*HISTORY_COLUMNS)


def merge_name_history(state: DataFrame | None, batch_valid: DataFrame, all_valid: DataFrame,
                       slice_seconds: int = 600) -> DataFrame:
    """Merge a batch of valid reports into a stored name history (slowly changing table).

    For ships whose new reports all come after their open run, the batch's
    own runs are appended: the open run is extended when the first new run
    keeps its name, and closed at the first new run otherwise. Ships that
    receive a report older than their open run's last one are rebuilt from
    their valid reports in `all_valid` (the reports up to and including the
    batch). The result equals the history built from all reports at once.
    """
    batch_state = name_history_state(batch_valid, slice_seconds)
    if state is None:
        return batch_state
    open_runs = state.where(F.col("valid_to").isNull())
    touched = batch_state.groupBy("mmsi").agg(F.min("_first").alias("_bfirst"))
    late = touched.join(open_runs.select("mmsi", "_last"), "mmsi").where(F.col("_bfirst") <= F.col("_last")).select("mmsi")
    rebuilt = name_history_state(all_valid.join(late, "mmsi", "left_semi"), slice_seconds)
    fresh = batch_state.join(late, "mmsi", "left_anti")
    fresh_ships = fresh.select("mmsi").distinct()
    first_new = fresh.groupBy("mmsi").agg(F.min(F.struct("_first", "name", "reports", "_last", "valid_to")).alias("_n"))
    stitched_open = open_runs.join(first_new, "mmsi").select(
        "mmsi", "name", "valid_from",
        F.when(F.col("_n.name") == F.col("name"), F.col("_n.valid_to")).otherwise(F.col("_n._first.ts")).alias("valid_to"),
        (F.col("reports") + F.when(F.col("_n.name") == F.col("name"), F.col("_n.reports")).otherwise(F.lit(0)))
        .alias("reports"),
        "_first",
        F.when(F.col("_n.name") == F.col("name"), F.col("_n._last")).otherwise(F.col("_last")).alias("_last"),
        F.col("_n._first").alias("_nfirst"), (F.col("_n.name") == F.col("name")).alias("_same"),
    )
    # The first new run disappears when it only extended the open run.
    absorbed = stitched_open.where("_same").select("mmsi", F.col("_nfirst").alias("_first"))
    new_runs = fresh.join(absorbed, ["mmsi", "_first"], "left_anti")
    kept = state.join(late, "mmsi", "left_anti").join(
        open_runs.join(fresh_ships, "mmsi").select("mmsi", "_first"), ["mmsi", "_first"], "left_anti")
    cols = [*HISTORY_COLUMNS, "_first", "_last"]
    return (
        kept.select(*cols)
        .unionByName(stitched_open.select(*cols))
        .unionByName(new_runs.select(*cols))
        .unionByName(rebuilt.select(*cols))
    )


IDENTITY_FIELDS = ("name", "ship_type", "callsign", "imo", "destination")


def vessel_latest_identity(valid_raw: DataFrame) -> DataFrame:
    """Per ship, each static field from its latest row where that field is usable.

    Usable: non-NULL, non-empty after trimming, and for callsign and imo not
    'Unknown'. Values are trimmed. `valid_raw` holds raw rows (with
    destination) of valid reports and a parsed `ts`.
    """
    return identity_view(merge_vessel_identity(None, valid_raw))


def valid_raw_reports(raw: DataFrame, rules: CleaningRules | None = None) -> DataFrame:
    """Raw rows (all columns, destination included) of valid reports, with parsed ts."""
    return valid_reports(raw.withColumn("ts", parse_report_time("ts_text")), rules)


def merge_vessel_identity(current: DataFrame | None, new_valid_raw: DataFrame) -> DataFrame:
    """Merge a batch of valid raw reports into a vessel identity table keyed by mmsi.

    The table keeps, per field, the (ts, src_file, src_line) of the value it
    holds, so a merge keeps whichever value is newer; counts add up. Merging
    batches in any order gives the table built from all reports at once.
    """
    def usable(field: str) -> Column:
        v = F.trim(F.col(field))
        ok = v.isNotNull() & (v != "")
        if field in ("callsign", "imo"):
            ok = ok & (v != "Unknown")
        return ok

    batch = new_valid_raw.groupBy("mmsi").agg(
        *[F.max(F.when(usable(f), F.struct("ts", "src_file", "src_line", F.trim(F.col(f)).alias("v")))).alias(f"_{f}")
          for f in IDENTITY_FIELDS],
        F.max("ts").alias("last_seen"), F.count(F.lit(1)).alias("reports"),
    )
    if current is not None:
        batch = current.unionByName(batch).groupBy("mmsi").agg(
            *[F.max(f"_{f}").alias(f"_{f}") for f in IDENTITY_FIELDS],
            F.max("last_seen").alias("last_seen"), F.sum("reports").alias("reports"),
        )
    return batch


def identity_view(state: DataFrame) -> DataFrame:
    """The identity table's public columns (values without their provenance)."""
    return state.select("mmsi", *[F.col(f"_{f}.v").alias(f) for f in IDENTITY_FIELDS], "last_seen",
                        F.col("reports").cast("long").alias("reports"))
