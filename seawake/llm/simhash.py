"""SimHash near-deduplication: fingerprints linked within a few bits, found with BK-trees.

A BK-tree keeps each fingerprint's children under their Hamming distance to it,
so a search follows only the edges whose distance is within the radius of the
query's. One tree over all documents would not fit anywhere, so the
fingerprints are dealt into shards. The 64 bits are cut into six blocks, and
each choice of four blocks is one way of sharding: fingerprints that differ in
at most two bits differ in at most two blocks, so they share a shard under at
least one choice. A shard agrees on 42 or more bits and so holds at most 2^22
distinct fingerprints, whatever the documents are.

Each shard returns a star per connected group in place of all its links, and
the stars are merged into components over the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from seawake.llm.tables import materialize, read_table, text_of, version_of, with_row_number
from seawake.operators.components import connected_components

BLOCKS = (11, 11, 11, 11, 10, 10)
MAX_DISTANCE = 2
QUERIES_AT_ONCE = 1 << 15
# For every byte value, its eight bits from the lowest up.
BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: bytes, words_per_shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash: a bit is set if it is set in over half of the shingle hashes.

    Words are separated by ASCII whitespace and lower-cased in A-Z. A text with
    fewer words than a shingle is one shingle; one without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= words_per_shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), seed)
    windows = zip(*(words[i:] for i in range(words_per_shingle)))
    hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in map(b" ".join, windows)), np.uint64)
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BITS
    return int(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprint_column(words_per_shingle: int):
    @F.arrow_udf(LongType())
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = [fingerprint(text, words_per_shingle) for text in texts.to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprints


def _masks() -> list[int]:
    """One mask per choice of four of the six blocks, as signed 64-bit numbers."""
    starts = np.cumsum((0, *BLOCKS))
    blocks = [((1 << size) - 1) << int(start) for size, start in zip(BLOCKS, starts)]
    masks = [sum(chosen) for chosen in combinations(blocks, len(BLOCKS) - MAX_DISTANCE)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


class ShardTrees:
    """BK-trees of many shards, held in arrays and built and searched level by level.

    `values` are distinct within a shard; `shard_start[i]` is the index of the
    first value of the shard of value i, which is the root of its tree.
    """

    def __init__(self, values: np.ndarray, shard_start: np.ndarray):
        self.values, self.roots = values, shard_start
        waiting = np.flatnonzero(shard_start != np.arange(len(values)))
        node = shard_start[waiting]
        edges, children = [], []
        while len(waiting):
            # Under each node, the first value at a distance becomes the child there; the others move on to it.
            edge = node * 65 + distance(values[waiting], values[node])
            found, first, which = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(found)
            children.append(waiting[first])
            node = waiting[first][which]
            rest = node != waiting
            waiting, node = waiting[rest], node[rest]
        self.edges = np.concatenate(edges) if edges else np.empty(0, np.int64)
        order = np.argsort(self.edges)
        self.edges = self.edges[order]
        self.children = (np.concatenate(children) if children else np.empty(0, np.int64))[order]

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """All (query, other value) index pairs of one shard at most `radius` bits apart."""
        sources, targets = [], []
        query, node = queries, self.roots[queries]
        while len(query):
            apart = distance(self.values[query], self.values[node])
            near = (apart <= radius) & (query != node)
            sources.append(query[near])
            targets.append(node[near])
            nearest = np.maximum(apart - radius, 1)
            begin = np.searchsorted(self.edges, node * 65 + nearest)
            end = np.searchsorted(self.edges, node * 65 + np.minimum(apart + radius, 64), side="right")
            count = end - begin
            follow = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
            query, node = np.repeat(query, count), self.children[follow]
        return np.concatenate(sources), np.concatenate(targets)


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of `size` nodes the smallest node that the links a-b connect it with."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        for side in (a, b):
            np.minimum.at(root, before[side], low)
            np.minimum.at(root, side, low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _link_shards(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stars (a, b) of the fingerprints linked inside each shard; rows arrive sorted by shard."""

    def stars(choice: np.ndarray, shard: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        new = np.r_[True, (choice[1:] != choice[:-1]) | (shard[1:] != shard[:-1])]
        start = np.flatnonzero(new)[np.cumsum(new) - 1]
        size = np.bincount(start, minlength=len(start))[start]
        shared = size > 1
        moved = np.cumsum(shared) - 1
        value, start = value[shared], moved[start[shared]]
        trees = ShardTrees(value.view(np.uint64), start)
        root = np.arange(len(value))
        for i in range(0, len(value), QUERIES_AT_ONCE):
            # A shard leaves at most 22 bits free, so a query has at most 253 links.
            a, b = trees.within(np.arange(i, min(i + QUERIES_AT_ONCE, len(value))), MAX_DISTANCE)
            root = _roots(len(value), np.r_[np.arange(len(value)), a], np.r_[root, b])
        leaf = root != np.arange(len(value))
        return pa.RecordBatch.from_arrays([pa.array(value[root[leaf]]), pa.array(value[leaf])], names=["a", "b"])

    held = None
    for batch in tables:
        now = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
        held = now if held is None else [np.concatenate(x) for x in zip(held, now)]
        choice, shard, _ = held
        if not len(choice):
            continue
        # The last shard may go on in the next batch.
        ended = np.flatnonzero((choice != choice[-1]) | (shard != shard[-1]))
        cut = ended[-1] + 1 if len(ended) else 0
        if cut:
            yield stars(*(x[:cut] for x in held))
            held = [x[cut:] for x in held]
    if held is not None and len(held[0]):
        yield stars(*held)


def link_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """(node, component) for each `fingerprint` that has another one within two bits."""
    choices = F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("shard"))
        for i, mask in enumerate(_masks())])
    sharded = fingerprints.select("fingerprint").distinct().select("fingerprint", F.inline(choices))
    sharded = sharded.select("choice", "shard", "fingerprint").repartition("choice", "shard")
    stars = sharded.sortWithinPartitions("choice", "shard").mapInArrow(_link_shards, "a long, b long")
    return connected_components(stars, materialize)


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words_per_shingle: int = 3) -> DataFrame:
    """One row per input row: doc_id, version, fingerprint, component_id and kept.

    Documents are linked when their fingerprints differ in at most two bits, and
    `component_id` is the smallest id that links reach. One row of each
    component is `kept`: the one with that id. `version` tells apart texts under
    one id. NULL, empty and blank texts have fingerprint zero and are linked
    like any others. A missing id sorts last. An empty table gives an empty
    result; other columns are ignored.
    """
    fingerprints = _fingerprint_column(words_per_shingle)
    rows = with_row_number(documents.select(
        F.col(id_column).alias("doc_id"), version_of(text_column).alias("version"),
        fingerprints(text_of(text_column).cast("binary")).alias("fingerprint")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")).alias("first")
    lowest = rows.groupBy("fingerprint").agg(first)
    linked = link_fingerprints(rows).withColumnRenamed("node", "fingerprint")
    named = materialize(lowest.join(linked, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")))
    lead = named.groupBy("component").agg(F.min("first").alias("lead"))
    of_fingerprint = named.join(lead, "component").select("fingerprint", "lead")
    return rows.join(of_fingerprint, "fingerprint").select(
        "doc_id", "version", "fingerprint", F.col("lead.doc_id").alias("component_id"),
        (F.col("row") == F.col("lead.row")).alias("kept"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the whole documents table, fingerprints in hexadecimal."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
