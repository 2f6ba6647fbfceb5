"""Valid and rejected reports go to tables of their own."""

from __future__ import annotations

from builders import at, raw_table, report

from seawake.operators.validation import write_validated
from seawake.sources.reports import load_reports


def test_both_tables_are_there_even_without_rejects(spark, scratch):
    good, bad = report(219000001, at(0), 55.2, 14.2), report(219000001, "bad", 55.2, 14.2)
    for name, rows, counts in (("good", [good], (1, 0)), ("mixed", [good, bad, bad], (1, 2))):
        write_validated(load_reports(raw_table(spark, rows)), f"{scratch}/{name}")
        tables = [spark.read.parquet(f"{scratch}/{name}/outcome={outcome}") for outcome in ("valid", "quarantine")]
        assert tuple(t.count() for t in tables) == counts
        assert {r.reason for r in tables[1].collect()} <= {"bad_time"}
