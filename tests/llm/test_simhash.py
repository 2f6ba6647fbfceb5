"""SimHash against plain bit counting and a comparison of all pairs."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from seawake.llm.simhash import ShardTrees, fingerprint, link_fingerprints, near_duplicates


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values):
    """Smallest value reachable through links of two bits or fewer."""
    values, out = list(values), {}
    for start in sorted(values):
        stack = [] if start in out else [start]
        while stack:
            v = stack.pop()
            out[v] = start
            stack += [w for w in values if w not in out and (v ^ w).bit_count() <= 2 and w not in stack]
    return out


@pytest.mark.parametrize("text", ["", " \n", "One", "one two", "A b c", "a b c d a b c d", "Été B\tc\rD " * 50])
def test_fingerprint(text):
    assert fingerprint(text.encode()) == plain_fingerprint(text)


def near_values(seed, n):
    rng = random.Random(seed)
    values = {0, 3, (1 << 64) - 1}
    for _ in range(n):
        base = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 12)):
            values.add(base)
            for _ in range(rng.randrange(1, 4)):
                base ^= 1 << rng.randrange(64)
    return sorted(values)


def test_tree_search_finds_every_near_pair():
    values = np.array(near_values(1, 60), np.uint64)
    a, b = ShardTrees(values, np.zeros(len(values), np.int64)).within(np.arange(len(values)), 2)
    apart = np.bitwise_count(values[:, None] ^ values[None, :])
    assert set(zip(a.tolist(), b.tolist())) == {(i, j) for i, j in np.argwhere(apart <= 2).tolist() if i != j}


def test_links_match_all_pairs(spark):
    values = near_values(2, 150)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    group = {r.node % (1 << 64): r.component for r in found}
    expected = components(values)
    sizes = {c: list(expected.values()).count(c) for c in set(expected.values())}
    assert set(group) == {v for v, c in expected.items() if sizes[c] > 1}
    assert len({(group[v], expected[v]) for v in group}) == len({group[v] for v in group}) == sum(
        n > 1 for n in sizes.values())


def test_near_duplicates_of_odd_rows(spark):
    # Made-up rows: case and spacing copies, blanks, a repeated row, a missing id.
    rows = [(4, "one two three four"), (2, "ONE two\nthree  four"), (9, None), (7, ""), (8, "alone here today sir"),
            (8, "alone here today sir"), (None, "one two three four"), (5, "w " * 30_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    found = near_duplicates(table).collect()
    assert sorted([(r.doc_id, r.component_id) for r in found], key=str) == sorted(
        [(4, 2), (2, 2), (9, 7), (7, 7), (8, 8), (8, 8), (None, 2), (5, 5)], key=str)
    assert sorted(r.doc_id for r in found if r.kept) == [2, 5, 7, 8]
    assert near_duplicates(table.limit(0)).count() == 0
