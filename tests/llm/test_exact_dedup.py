"""Exact deduplication against a dictionary of normalised texts."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from seawake.llm.exact_dedup import exact_duplicates

# Made-up rows: copies that differ in white space, blank and missing texts, a repeated row.
ROWS = [
    (5, "a b\tc"), (2, "abc"), (9, " a b c"), (7, "abd"), (3, None), (4, ""), (8, " \r\n\x0b\x0c"),
    (10, "a bc"), (11, "x" * 50_000), (12, "x " * 50_000), (13, "same"), (13, "same"), (None, "abd"),
]


def expected(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups["".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")].append((doc, text or ""))
    out = []
    for norm, members in groups.items():
        best = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0] or 0))[0]
        out += [(doc, best, len(members), hashlib.sha256(norm.encode()).hexdigest()) for doc, _ in members]
    return sorted(out, key=str)


def found(df):
    return sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in df.collect()], key=str)


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit("clashing name"))


def test_groups_match_brute_force(spark):
    result = exact_duplicates(table(spark, ROWS))
    assert found(result) == expected(ROWS)
    kept = [r.doc_id for r in result.where("kept").collect()]
    assert sorted(kept) == [7, 8, 9, 10, 12, 13]


def test_shared_hashes_do_not_merge_different_texts(spark):
    one_bucket = lambda text: F.lit(b"one")
    assert found(exact_duplicates(table(spark, ROWS), content_hash=one_bucket)) == expected(ROWS)


def test_empty_table(spark):
    assert exact_duplicates(table(spark, [])).count() == 0
