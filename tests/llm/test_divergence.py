"""Source divergence against a plain count over invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from seawake.llm import divergence
from seawake.llm.divergence import source_divergence, words_of

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"
WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def plain(rows, min_documents, top):
    """Every term of every pair of sources, one after the other."""
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = WORD.findall(lower(text or ""))
        groups[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    out = set()
    for (lang, source), used in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= min_documents]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own, sources = shares(used), [s for (l, s) in groups if l == lang and s != source]
        usual = shares(sum((c for (l, _), c in groups.items() if l == lang), Counter()))
        apart = {s: sum(abs(own[t] - p) for t, p in shares(groups[lang, s]).items()) for s in sources}
        more = {t: own[t] - usual[t] for t in kept if used[t] and own[t] > usual[t]}
        for part, found, limit in (("pair", apart, len(apart)), ("term", more, top)):
            ranked = sorted(found.items(), key=lambda x: (-x[1], x[0].encode()))[:limit]
            out |= {(lang, source, part, item, value, i) for i, (item, value) in enumerate(ranked, 1)}
    return out


def make(seed):
    rng = random.Random(seed)
    words = ["the", "The", "øre", "Été", "été", "a", "b'c", "x1y", "naïve", "ÆØ", "ship", "SHIP", "fog", "日本", " q"]
    rows = [(rng.choice([" ", "\n", "-", "9"]).join(rng.choices(words[rng.randrange(8):], k=rng.randrange(60))),
             rng.choice(["de", "en", None]), rng.choice(["s1", "s2", "s10", "", None, "hot", "hot", "hot"]))
            for _ in range(150)]
    return rows + rows[:30] + [(None, "en", "quiet"), ("", "xx", "alone"), ("one word", "yy", "p"), ("two", "yy", "q"),
                               ("ship " * 3000, "de", "long")]


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_a_plain_count(spark, seed):
    rows = make(seed)
    table = spark.createDataFrame([(i, *r, "clash", 0) for i, r in enumerate(rows)], SCHEMA)
    found = source_divergence(table, min_documents=12, top_terms=4).select(
        "lang", "source", "part", "item", "value", "rank").collect()
    expected = plain(rows, 12, 4)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert {r.value for r in found if r.lang == "yy"} == {0}


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_full_trees_and_counts_are_passed_on(monkeypatch):
    terms = pa.RecordBatch.from_pylist([{"lang": "de", "source": s or "", "text": (t or "").encode()} for t, _, s in make(3)])
    paths = pa.RecordBatch.from_pylist([{"lang": "de", "times": i, "items": [
        {"source": s, "value": 3 * i + j, "base": j + 1} for j, s in enumerate("abcd"[i % 3:])]} for i in range(1, 9)])

    def summed(function, batch, keys):
        total = Counter()
        for found in function(iter([batch, batch])):
            for row in found.to_pylist():
                total[tuple(row[k] for k in keys)] += row.get("n", row.get("value"))
        return total

    calls = ((divergence._count_terms, terms, ("source", "term")), (divergence._correct_pairs, paths, ("source", "item")))
    whole = [summed(*call) for call in calls]
    monkeypatch.setattr(divergence, "TREE_NODES", 5)
    monkeypatch.setattr(divergence, "COUNTS_HELD", 5)
    assert [summed(*call) for call in calls] == whole and all(whole)


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(divergence, "BYTES_AT_ONCE", 7)
    text = "Eins zwei, drei-vier fünf sechsundsiebzig  acht ".encode()
    assert [w.decode() for part in words_of(text) for w in part] == WORD.findall(lower(text.decode()))
