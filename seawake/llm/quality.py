"""Text quality from a byte-level convolutional network, trained and run in numpy.

Learned filters slide over the bytes of a text. A text is read in overlapping
chunks that together cover all of it, each filter keeps its strongest response
anywhere, and these maxima are combined into one probability. The filters are
small and the training sample is bounded, so the driver trains the network;
Spark scores the documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from seawake.llm.tables import held_out, read_table, text_of

WIDTH, CODE, FILTERS = 6, 8, 32
CHUNK = 1 << 14
# The training sample: at most about this many labelled texts, none longer than this many characters.
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 2000, 8000
EPOCHS, BATCH, STEP, DECAY = 12, 16, 0.005, 1e-4
KEEP_FROM = 0.3


class ByteNetwork:
    """Byte codes, filters and output weights; every array is trained."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.codes = rng.normal(0, 0.5, (256, CODE)).astype(np.float32)
        self.filters = rng.normal(0, (WIDTH * CODE) ** -0.5, (WIDTH * CODE, FILTERS)).astype(np.float32)
        self.shift = np.zeros(FILTERS, np.float32)
        self.weights = rng.normal(0, 0.1, FILTERS).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.codes, self.filters, self.shift, self.weights, self.bias]

    def strongest(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest response over the whole text, and where its window starts."""
        data = np.frombuffer(text.ljust(WIDTH, b"\0"), np.uint8)
        best, place = np.full(FILTERS, -np.inf, np.float32), np.zeros(FILTERS, np.int64)
        for start in range(0, len(data) - WIDTH + 1, CHUNK):
            # Chunks overlap by a window less one byte, so no window is missed.
            coded = self.codes[data[start:start + CHUNK + WIDTH - 1]]
            windows = np.lib.stride_tricks.sliding_window_view(coded, WIDTH, axis=0).transpose(0, 2, 1)
            response = windows.reshape(-1, WIDTH * CODE) @ self.filters
            at = response.argmax(axis=0)
            top = response[at, np.arange(FILTERS)]
            better = top > best
            best[better], place[better] = top[better], start + at[better]
        return best + self.shift, place

    def score(self, text: bytes) -> float:
        """Probability of label 1."""
        best, _ = self.strongest(text)
        return float(1 / (1 + np.exp(-np.clip(np.tanh(best) @ self.weights + self.bias[0], -30, 30))))

    def gradients(self, text: bytes, label: int) -> list[np.ndarray]:
        """Of the log loss. Only the windows with the highest responses get any."""
        best, place = self.strongest(text)
        active = np.tanh(best)
        error = 1 / (1 + np.exp(-np.clip(active @ self.weights + self.bias[0], -30, 30))) - label
        data = np.frombuffer(text.ljust(WIDTH, b"\0"), np.uint8)[place[:, None] + np.arange(WIDTH)]
        shift = (error * self.weights * (1 - active ** 2)).astype(np.float32)
        windows = self.codes[data].reshape(FILTERS, -1)
        codes = np.zeros_like(self.codes)
        np.add.at(codes, data.ravel(), (self.filters.T * shift[:, None]).reshape(-1, CODE))
        return [codes, windows.T * shift, shift, active * error, np.array([error], np.float32)]


def train(texts: list[bytes], labels: list[int], seed: int = 0) -> ByteNetwork:
    """Fit a network with Adam; both labels weigh the same, however rare one is.

    Without any texts the network scores everything 0.5.
    """
    network, rng = ByteNetwork(seed), np.random.default_rng(seed)
    if not texts:
        network.weights[:] = 0
    labels = np.array(labels, np.int64)
    share = np.bincount(labels, minlength=2) / max(1, len(labels))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in network.parameters()]
    step = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(texts))
        for batch in (order[i:i + BATCH] for i in range(0, len(order), BATCH)):
            step += 1
            each = [[g * (0.5 / share[labels[i]]) for g in network.gradients(texts[i], labels[i])] for i in batch]
            rate = STEP * (1 - epoch / EPOCHS)
            for value, (mean, square), *parts in zip(network.parameters(), moments, *each):
                gradient = sum(parts) / len(parts) + DECAY * value
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient ** 2 - square)
                value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return network


def labelled_sample(documents: DataFrame, labels: DataFrame) -> tuple[list[bytes], list[int]]:
    """A bounded random sample of texts with their labels, for `train`.

    `documents` has doc_id and text, `labels` has doc_id and label (0 or 1).
    """
    labels = labels.dropna(subset=["doc_id", "label"])
    # Hashing the ids picks the same sample on every run.
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, labels.count()))) < SAMPLE_TEXTS)
    texts = documents.select("doc_id", text_of("text").alias("text")).where(F.length("text") <= SAMPLE_CHARACTERS)
    rows = texts.join(F.broadcast(picked.limit(2 * SAMPLE_TEXTS)), "doc_id").orderBy("doc_id", "text").limit(
        2 * SAMPLE_TEXTS).collect()
    return [r.text.encode() for r in rows], [int(r.label) for r in rows]


def quality_score(text: Column, network: ByteNetwork) -> Column:
    """Probability that a text is of good quality, for a text column without NULL."""

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([network.score(t) for t in texts.to_pylist()], pa.float64())

    return score(text.cast("binary"))


def score_quality(documents: DataFrame, network: ByteNetwork, text_column: str = "text") -> DataFrame:
    """Every input row as (document, score).

    `document` is a struct of the original columns, so no names can clash. NULL
    is scored as empty text, and texts of any length are read whole. Repeated
    rows get equal scores and an empty table gives an empty result.
    """
    return documents.select(F.struct("*").alias("document"), quality_score(text_of(text_column), network).alias("score"))


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the whole documents table, learned from the labels of documents that aren't held out."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out("doc_id"))
    network = train(*labelled_sample(documents, labels.select("doc_id", F.col("quality").alias("label"))))
    return score_quality(documents, network).select(
        "document.doc_id", held_out("document.doc_id").alias("held_out"), "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
