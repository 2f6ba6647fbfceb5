"""Language identification: the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of hashed letter n-grams. The training
texts of each language are clustered, so that its different kinds of text have a
centroid each, and a text gets the language of the centroid with the highest
cosine. A text too far from every centroid is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from seawake.llm.tables import held_out, read_table, text_of

GRAM_SIZES = (2, 3)
BINS_LOG2 = 12
CENTROIDS_PER_LANGUAGE = 4
ROUNDS = 15
# The training sample: at most about this many texts of each language, none longer than this many characters.
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 1000, 20_000
# A text is rejected below this share of the lowest cosine that any training text of its length or longer
# has with its centroid. Lengths count by powers of two: few n-grams give low cosines in any language.
# From 2^LONG_CLASS n-grams on, length no longer matters. Below 2^WORD_CLASS, a word or two, there is too
# little to go by, so any likeness is enough.
REJECT_SHARE, LONG_CLASS, WORD_CLASS = 0.5, 8, 5
ANY_LIKENESS = 1e-6
# Some training texts carry the wrong label. So clusters with less than this share of a language's texts
# make no centroid, and this share of the lowest cosines of long texts sets no limit.
MIN_CLUSTER_SHARE, STRAY_SHARE = 0.03, 0.02
LENGTH_CLASSES = 32
UNDETERMINED = "und"
# Bytes that stay in n-grams: a to z and all parts of letters outside ASCII.
LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of letters and word ends occurs in the whole text."""
    words = text.lower().encode().translate(LETTERS).split()
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    counts = np.zeros(1 << BINS_LOG2, np.float32)
    for size in GRAM_SIZES:
        if len(data) >= size:
            code = np.full(len(data) - size + 1, size, np.uint32)
            for i in range(size):
                code = code * np.uint32(257) + data[i:len(data) - size + 1 + i]
            counts += np.bincount((code * np.uint32(2654435761)) >> np.uint32(32 - BINS_LOG2), minlength=len(counts))
    return counts


def length_class(counts: np.ndarray) -> np.ndarray:
    """The power of two that the number of n-grams reaches."""
    return np.log2(np.maximum(counts.sum(axis=-1), 1)).astype(int).clip(max=LENGTH_CLASSES - 1)


def normalized(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def clusters(vectors: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    """Spherical k-means centroids."""
    centroids = vectors[rng.choice(len(vectors), min(count, len(vectors)), replace=False)]
    for _ in range(ROUNDS):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = normalized(np.array([
            vectors[nearest == i].mean(axis=0) if (nearest == i).any() else vectors[rng.integers(len(vectors))]
            for i in range(len(centroids))]))
    return centroids


def reject_limits(lengths: np.ndarray, cosines: np.ndarray) -> list[float]:
    """The least cosine for each length class, from the classes and cosines of a language's training texts."""
    long = np.sort(cosines[lengths >= LONG_CLASS])
    usual = long[int(STRAY_SHARE * len(long))] if len(long) else 1.0
    short = lengths < LONG_CLASS
    return [ANY_LIKENESS] * WORD_CLASS + [
        REJECT_SHARE * float(cosines[short & (lengths >= min(length, lengths.max(initial=0)))].min(initial=usual))
        for length in range(WORD_CLASS, LENGTH_CLASSES)]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    centroids: np.ndarray
    least: np.ndarray  # by centroid and length class

    def identify(self, text: str) -> tuple[str, float, bool]:
        """(language, cosine with its nearest centroid, whether that is near enough)."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        counts = gram_counts(text)
        cosines = self.centroids @ normalized(np.log1p(counts) * self.weights)
        best = int(cosines.argmax())
        cosine = min(1.0, max(0.0, float(cosines[best])))
        return self.languages[best], cosine, bool(cosine >= self.least[best, length_class(counts)])


def train(texts: list[str], languages: list[str], seed: int = 0) -> LanguageModel:
    """Centroids from labelled texts. Without any texts every text is undetermined."""
    if not texts:
        return LanguageModel([], np.ones(1), np.ones((0, 1)), np.ones((0, LENGTH_CLASSES)))
    counts = np.array([gram_counts(t) for t in texts])
    weights = np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + np.float32(0.1)
    vectors, labels, rng = normalized(np.log1p(counts) * weights), np.array(languages), np.random.default_rng(seed)
    names, centroids, least = [], [], []
    for language in sorted(set(languages)):
        own = vectors[labels == language]
        found = clusters(own, CENTROIDS_PER_LANGUAGE, rng)
        members = np.bincount((own @ found.T).argmax(axis=1), minlength=len(found))
        found = found[members >= MIN_CLUSTER_SHARE * len(own)]
        names += [language] * len(found)
        centroids.append(found)
        near = (own @ found.T).max(axis=1)
        least += [reject_limits(length_class(counts[labels == language])[near > 0], near[near > 0])] * len(found)
    return LanguageModel(names, weights, np.concatenate(centroids), np.array(least))


def labelled_sample(documents: DataFrame) -> tuple[list[str], list[str]]:
    """A bounded random sample of (text, language) with as many texts of each language, for `train`."""
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = F.broadcast(labelled.groupBy("lang").count())
    # Hashing the ids picks the same sample on every run.
    picked = labelled.where(F.length("text") <= SAMPLE_CHARACTERS).join(sizes, "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.col("count")) < SAMPLE_TEXTS)
    rows = picked.select("doc_id", "text", "lang").orderBy("doc_id", "text").limit(
        SAMPLE_TEXTS * 2 * max(1, labelled.select("lang").distinct().count())).collect()
    return [r.text for r in rows], [r.lang for r in rows]


def language_of(text: Column, model: LanguageModel) -> Column:
    """(lang, score, near) of a text column without NULL."""
    fields = [StructField("lang", StringType()), StructField("score", DoubleType()), StructField("near", BooleanType())]

    @F.arrow_udf(StructType(fields))
    def identify(texts: pa.Array) -> pa.Array:
        found = [model.identify(t) for t in texts.to_pylist()]
        columns = zip(*found) if found else ([], [], [])
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.bool_()))], ["lang", "score", "near"])

    return identify(text)


def identify_languages(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Every input row as (document, language), `language` holding lang, score and near.

    `document` is a struct of the original columns, so no names can clash.
    `score` is the cosine with the nearest centroid and `near` is false for
    texts that are too far from all of them. NULL and texts without a letter are
    "und" with score 0, and never near. Repeated rows get equal results and an
    empty table gives an empty one.
    """
    return documents.select(F.struct("*").alias("document"), language_of(text_of(text_column), model).alias("language"))


def run_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of the whole documents table, learned from documents that aren't held out."""
    documents = read_table(spark, folder, "documents")
    model = train(*labelled_sample(documents.where(~held_out("doc_id"))))
    return identify_languages(documents, model).select(
        "document.doc_id", held_out("document.doc_id").alias("held_out"), F.col("language.lang").alias("lang_pred"),
        "language.score")
