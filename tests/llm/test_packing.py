"""Packing: nothing lost, no gaps or overlaps, few sequences, and ids equal to the tokenizers library."""

import math
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seawake.llm.packing import complete_bins, cut_documents, pack_documents, pack_pieces

LENGTHS = {
    "spread": np.random.default_rng(1).integers(1, 1025, 4000),
    "hard to pair": np.random.default_rng(2).integers(257, 513, 60),
    "one length": np.full(100, 342),
    "single": np.array([1024]),
}


@pytest.mark.parametrize("lengths", LENGTHS.values(), ids=LENGTHS)
def test_packing_keeps_all_and_comes_near_the_bound(lengths):
    counts = np.bincount(lengths, minlength=1025)
    packing = complete_bins(counts, 1024)
    used = np.bincount([n for filling, times in packing for n in filling * times], minlength=1025)
    assert (used == counts).all() and all(sum(filling) <= 1024 for filling, _ in packing)
    bound = max(math.ceil(lengths.sum() / 1024), (lengths > 512).sum())
    if len(set(lengths)) == 1:
        bound = math.ceil(len(lengths) / (1024 // lengths[0]))
    assert sum(times for _, times in packing) <= bound * 1.01 + 2


def optimum(lengths, capacity):
    """Fewest bins by trying every assignment."""
    best = len(lengths)

    def assign(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(lengths):
            best = len(bins)
            return
        for j in range(len(bins)):
            if bins[j] + lengths[i] <= capacity:
                assign(i + 1, [*bins[:j], bins[j] + lengths[i], *bins[j + 1:]])
        assign(i + 1, [*bins, lengths[i]])

    assign(0, [])
    return best


def test_small_packings_are_the_best_possible():
    rng = np.random.default_rng(3)
    for _ in range(60):
        lengths = rng.integers(1, 21, rng.integers(1, 9))
        packing = complete_bins(np.bincount(lengths, minlength=21), 20)
        assert sum(times for _, times in packing) == optimum(sorted(lengths, reverse=True), 20), lengths


def check_layout(rows):
    rows = sorted(rows, key=lambda r: (r.sequence_id, r.offset))
    for _, members in groupby(rows, key=lambda r: r.sequence_id):
        at = 0
        for r in members:
            assert r.offset == at
            at += r.length
        assert at <= 1024


def test_documents(spark, vocabulary_file):
    # Made-up rows: missing, empty, repeated, and one long enough to be cut.
    texts = [None, "", "one two", "one two", "word " * 5000, "exactly " * 1023, "<|endoftext|>"]
    table = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    library = Tokenizer.from_file(vocabulary_file)
    ids = [[*library.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    pieces = sorted(cut_documents(table, vocabulary_file).collect(), key=lambda r: (r.doc_id, r.piece))
    for doc, own in groupby(pieces, key=lambda r: r.doc_id):
        own = list(own)
        assert [i for r in own for i in np.frombuffer(r.ids, "<u4").tolist()] == ids[doc]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert all(r.length == 1024 for r in own[1:]) and len(own) == math.ceil(len(ids[doc]) / 1024)
    packed = pack_documents(table, vocabulary_file).collect()
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids) for r in packed) == [tuple(r) for r in pieces]
    check_layout(packed)


def test_pieces_of_many_tasks(spark):
    table = spark.range(5000).select("id", (1 + F.col("id") % 700).alias("length"), F.lit("x").alias("offset"))
    packed = pack_pieces(table, pieces_per_task=1000).collect()
    assert sorted(r.id for r in packed) == list(range(5000))
    check_layout(packed)
    assert pack_pieces(table.limit(0)).count() == 0


def test_texts_with_very_long_white_space(spark, vocabulary_file):
    """The ids are those of the tokenizers library, whatever surrounds the run."""
    texts = [" " * 2_000_000, "\n" * 2_000_000, "Word" + " " * 1_200_000 + "word", "a\n" + "\n" * 1_000_000 + " 1 b" + "\t" * 12_000,
             "x" + " \n" * 6_000 + "<|endoftext|> y", " " * 10_000 + "é"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    pieces = cut_documents(table, vocabulary_file).orderBy("doc_id", "piece").select("doc_id", "ids").collect()
    expected = Tokenizer.from_file(vocabulary_file)
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(p.ids for p in pieces if p.doc_id == i), "<u4").tolist()
        assert ids == expected.encode(text, add_special_tokens=False).ids + [2]
