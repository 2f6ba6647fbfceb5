"""Repeated passages against a plain dictionary of all stretches."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from seawake.llm import repeats
from seawake.llm.repeats import SuffixIndex, pieces_of, run_repeated_passages

SCHEMA = "doc_id long, text string, version string, at int"


def plain(texts, length=200):
    """(bytes, removed, runs, hash of the rest) of each text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d) + 1)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = sum(g > before for before, g in zip(b"\0" + gone, gone))
        out.append((len(d), len(d) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
    return out


def make(seed):
    """Invented texts with shared passages, copies, near copies and runs of one character."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéø日", k=rng.randrange(1, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passages = [prose(n) for n in (20, 40, 60, 90)]
    texts = [prose(rng.randrange(80)) + rng.choice([*passages, "", ""]) + prose(rng.randrange(80)) for _ in range(60)]
    copy = list(texts[0])
    for i in range(50, len(copy), 333):
        copy[i] = "X"
    edges = [w + passages[3] + w[::-1] for w in words[:70]]
    return texts + ["".join(copy), texts[1], texts[1], " " * 900, "b" + " " * 401, "ab" * 300, "z" * 200, "z" * 199,
                    None, "", "short"] + edges


@pytest.mark.parametrize("per_anchor", [500, 3])
def test_matches_a_plain_search(spark, monkeypatch, tmp_path, per_anchor):
    monkeypatch.setattr(repeats, "PIECES_PER_ANCHOR", per_anchor)
    monkeypatch.setattr(repeats, "PIECES_PER_TASK", 40)
    texts = make(per_anchor)
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts)] + [(3, texts[3], "clash", 0)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = run_repeated_passages(spark, str(tmp_path)).collect()
    expected = plain([r[1] for r in rows])
    assert sorted(map(tuple, found)) == sorted((r[0], *e) for r, e in zip(rows, expected))


def test_empty_table(spark):
    assert repeats.drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pieces_hold_every_stretch_once():
    texts = [(t or "").encode() for t in make(7)]
    text, at, count, _, _ = pieces_of(texts, 200, 72)
    covered = Counter((t, a + i) for t, a, n in zip(text, at, count) for i in range(n))
    assert covered == Counter((t, i) for t, d in enumerate(texts) for i in range(len(d) - 199))


def test_suffix_index_finds_repeats_over_batches():
    rng = np.random.default_rng(1)
    suffixes = rng.integers(97, 100, (3000, 6), np.uint8).reshape(-1).view("S6")
    index = SuffixIndex()
    for start in range(0, 3000, 170):
        index.add(suffixes[start:start + 170], np.arange(start, min(start + 170, 3000)))
    times = Counter(suffixes.tolist())
    assert set(np.concatenate(index.repeated)) == {i for i, s in enumerate(suffixes.tolist()) if times[s] > 1}
    sizes = [len(a.suffixes) for a in index.arrays]
    assert all(a >= 2 * b for a, b in zip(sizes, sizes[1:])) and sum(sizes) == len(times)
