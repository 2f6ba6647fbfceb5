"""Exact top-k search by inner product with MaxScore pruning.

The terms of a query are its components, and the posting list of a term holds
that component of every candidate. Each term has a largest possible contribution
to a score. Terms whose contributions together can't lift a candidate over the
k-th best score so far are non-essential. The essential posting lists are
traversed for all candidates; the others are only probed for candidates whose
score bound still competes.

Queries come in blocks and candidates in shards of bounded size. Every block
meets every shard, each pair as one task group, and the shards' best are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seawake.llm.tables import read_table

QUERIES_PER_BLOCK = 2048
CANDIDATES_PER_SHARD = 8192
# Candidates scored between two updates of a query's threshold, and terms probed between two checks of the bounds.
CANDIDATES_PER_STEP = 2048
TERMS_PER_PROBE = 8


def as_matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of numbers as an exact matrix; shorter vectors end in zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    matrix = np.zeros((len(vectors), sizes.max(initial=0)), np.int64)
    matrix[np.repeat(np.arange(len(sizes)), sizes),
           np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy()
    return matrix


def best_first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the k highest scores, equal scores by smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def max_score(query: np.ndarray, own_id: int, postings: np.ndarray, ids: np.ndarray, k: int) -> tuple:
    """Ids and scores of the k best candidates for one query.

    `postings` has a row for each term. Numbers must be exact in its type.
    """
    top_ids, top_scores = ids[:0], postings[0, :0] if len(postings) else np.empty(0)
    for at in range(0, len(ids), CANDIDATES_PER_STEP):
        part, alive = postings[:, at:at + CANDIDATES_PER_STEP], np.flatnonzero(ids[at:at + CANDIDATES_PER_STEP] != own_id)
        threshold = top_scores.min() if len(top_scores) == k else None
        bounds = query * part.min(axis=1), query * part.max(axis=1)
        least, most = np.minimum(*bounds), np.maximum(*bounds)
        order = np.argsort(least - most, kind="stable")
        if threshold is None:
            essential = len(order)
        else:
            # From the smallest spread up, terms stay non-essential while they can't reach the threshold alone.
            reach = least.sum() + np.cumsum((most - least)[order][::-1])
            essential = len(order) - int(np.searchsorted(reach, threshold))
        terms = order[:essential]
        scores = (query[terms] @ part[terms])[alive]
        while threshold is not None and len(alive):
            competes = scores + most[order[essential:]].sum() >= threshold
            alive, scores = alive[competes], scores[competes]
            if essential == len(order):
                break
            terms = order[essential:essential + TERMS_PER_PROBE]
            scores = scores + query[terms] @ part[np.ix_(terms, alive)]
            essential += len(terms)
        all_ids, all_scores = np.r_[top_ids, ids[at + alive]], np.r_[top_scores, scores]
        chosen = best_first(all_scores, all_ids, k)
        top_ids, top_scores = all_ids[chosen], all_scores[chosen]
    return top_ids, top_scores


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """The k candidates with the highest inner product for each query, as (query_id, rank, vec_id, score).

    Both tables have a long `vec_id` and a `vector` (array of longs); other
    columns are ignored. A candidate with the query's own id takes no part.
    Equal scores go to the smaller id, and a query with fewer than k candidates
    gets them all. NULL vectors and ids are left out. If a query id is repeated
    its smallest vector counts; repeated candidates count each. Scores are exact
    and must fit a long. Empty tables give an empty result.
    """
    present = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    queries = queries.where(present).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    candidates = candidates.where(present).select("vec_id", "vector")
    blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))
    shards = max(1, math.ceil(candidates.count() / CANDIDATES_PER_SHARD))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if asked.num_rows and held.num_rows:
            wanted, vectors = as_matrix(asked["vector"]), as_matrix(held["vector"])
            width = max(wanted.shape[1], vectors.shape[1])
            wanted, vectors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (wanted, vectors))
            # Floating-point products are quickest and exact up to 2^53; beyond that Python's integers are.
            largest = float(np.abs(wanted).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * width
            kind = np.float64 if largest * 4 < 2 ** 53 else object
            postings, ids = np.ascontiguousarray(vectors.T.astype(kind)), held["vec_id"].to_numpy()
            for query_id, query in zip(asked["vec_id"].to_pylist(), wanted.astype(kind)):
                best, scores = max_score(query, query_id, postings, ids, k)
                found["query_id"] += [query_id] * len(best)
                found["vec_id"] += best.tolist()
                found["score"] += map(int, scores)
        return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})

    block_of = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    shard_of = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards))
    asked = queries.withColumn("block", block_of).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    held = candidates.withColumn("shard", shard_of).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = [F.col("block").cast("long"), F.col("shard").cast("long")]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best matches in the whole embeddings table for every hundredth vector.

    Components are scaled to whole numbers, so scores are exact. Vectors with a
    missing or non-finite component take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, folder, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    return top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors)
