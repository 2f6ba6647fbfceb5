"""Line deduplication against a plain loop."""

from collections import Counter

from seawake.llm.line_dedup import drop_shared_lines

SPACE = " \t\n\x0b\x0c\r"


def low(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def expected(rows, limit):
    found = Counter(k for _, text in rows for k in {low(x) for x in (text or "").split("\n")} if k)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not low(x) or found[low(x)] < limit]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def check(spark, rows, limit):
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS version", "'x' AS line")
    result = drop_shared_lines(table, limit).select("document.doc_id", "kept_text", "n_lines", "n_dropped")
    assert sorted([tuple(r) for r in result.collect()], key=str) == expected(rows, limit)


def test_matches_brute_force(spark):
    # Made-up rows with odd white space, non-ASCII case, missing texts and ids, and one long text.
    rows = [(i, f"Own line {i}\n  All rights RESERVED\t\n\nÉté {i % 2}\r\nonce{i}") for i in range(6)]
    rows += [(6, None), (7, ""), (8, "all rights reserved"), (8, "all rights reserved"), (None, "été 0"),
             (9, "\n".join(["Twice", "twice"] * 3)), (10, " wide space \n" * 20_000), (8, "another text")]
    check(spark, rows, 3)


def test_empty_table(spark):
    check(spark, [], 2)
