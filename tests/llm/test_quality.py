"""Quality network: chunked reading, gradients, and held-out accuracy."""

import os

import numpy as np
from pyspark.sql import functions as F

from seawake.llm import quality
from seawake.llm.quality import ByteNetwork, run_quality_scores, score_quality, train


def test_chunks_cover_every_window(monkeypatch):
    text = bytes(np.random.default_rng(0).integers(0, 256, 1000, np.uint8))
    network = ByteNetwork(1)
    whole = network.strongest(text)
    monkeypatch.setattr(quality, "CHUNK", 7)
    for a, b in zip(whole, network.strongest(text)):
        assert np.allclose(a, b, atol=1e-5)


def test_gradients():
    network, text, label = ByteNetwork(2), b"some bytes to differentiate", 1
    loss = lambda: -np.log(network.score(text))
    for values, gradient in zip(network.parameters(), network.gradients(text, label)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before = values[at]
        values[at] = before + 1e-2
        high = loss()
        values[at] = before - 1e-2
        low = loss()
        values[at] = before
        assert np.isclose((high - low) / 2e-2, gradient[at], rtol=0.05, atol=1e-3)


def test_odd_texts(spark):
    table = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "x" * 300_000, 1)], "doc_id long, text string, score int")
    scores = {r.document.doc_id: r.score for r in score_quality(table, ByteNetwork()).collect()}
    assert scores[1] == scores[2] and all(0 <= s <= 1 for s in scores.values())
    assert score_quality(table.limit(0), ByteNetwork()).count() == 0
    assert train([], []).score(b"anything") == 0.5


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    truth = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    found = run_quality_scores(spark, folder).join(truth, "doc_id").where("held_out AND quality IS NOT NULL")
    right = F.avg((F.col("quality") == F.col("predicted")).cast("int"))
    by_label = {r.quality: r[1] for r in found.groupBy("quality").agg(right).collect()}
    assert by_label[1] > 0.97 and by_label[0] > 0.8
