"""Removes passages of some length that occur more than once, with suffix arrays.

A suffix array of all text would need an entry for each byte. So only suffixes
that may repeat get one. Every stretch of `length` bytes has an anchor, the part
of ANCHOR bytes in it with the smallest hash, and equal stretches have equal
anchors. Neighbouring stretches with one anchor form a piece:

- pieces whose anchor occurs once hold nothing repeated;
- pieces that occur as a whole elsewhere hold only repeated stretches;
- the others, mostly the edges of repeated passages, go to the suffix index.

Each task indexes the pieces of some anchors. It keeps a family of sorted suffix
arrays, cut at `length` bytes: a new batch is sorted, scanned against the arrays
that exist for matches of full length, and then merged with them whenever two are
about equally large, so that there are few arrays and each suffix moves rarely.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from seawake.llm.tables import materialize, read_table, store, text_of, version_of

PASSAGE = 200
ANCHOR = 72
# Texts are searched for anchors in parts of this many bytes.
BYTES_AT_ONCE = 1 << 19
PIECES_PER_TASK = 4000
PIECES_PER_BATCH = 500
# Pieces of an anchor with more different ones than this are cut again, by anchors only this much shorter than a stretch.
PIECES_PER_ANCHOR = 500
CLOSE_ANCHOR = 10
BASE = 0x9E3779B97F4A7C15
PLACE_BITS = 24


@cache
def powers(base: int, size: int) -> np.ndarray:
    values = np.full(size, base, np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


def scrambled(hashes: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes, so that their order has nothing to do with the text."""
    for _ in range(2):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def pieces_of(texts: list[bytes], length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Pieces of some texts: number of the text, place in it, stretches, hash of the anchor and of the whole piece."""
    data, sizes = np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts])
    if len(data) < length:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    up, down = powers(BASE, 1 << 21), powers(pow(BASE, -1, 1 << 64), 1 << 21)
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)])]
    hashes = scrambled((sums[anchor:] - sums[:-anchor]) * down[:len(data) - anchor + 1])
    # Hash and place in one number: the smallest is the leftmost anchor of the smallest hash.
    low = np.uint64(PLACE_BITS)
    best = (hashes >> low << low) | np.arange(len(hashes), dtype=np.uint64)
    width, reach = length - anchor + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        best = np.minimum(best[:-step], best[step:])
        reach += step
    ends = np.repeat(np.cumsum(sizes), sizes)[:len(best)]
    at = np.flatnonzero(np.arange(len(best)) + length <= ends)
    place = (best[at] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1) | (np.diff(at, prepend=-2) != 1))
    start, place = at[first], place[first]
    count = np.diff(np.r_[first, len(at)])
    # The anchor's place in the piece counts too, as the stretches are compared by it.
    whole = scrambled((sums[start + count + length - 1] - sums[start]) * down[start] + (place - start).astype(np.uint64))
    text = np.searchsorted(np.cumsum(sizes), start, side="right")
    return text, start - (np.cumsum(sizes) - sizes)[text], count, hashes[place].view(np.int64), whole.view(np.int64)


def _find_pieces(length: int, anchor: int):
    """Arrow function from texts to the pieces of each text, with the text's other columns."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, texts, held = [], [], [], 0
            for row, text in enumerate(batch.column("text").to_pylist()):
                # Parts overlap so that every stretch lies in one of them.
                for start in range(0, max(len(text) - length + 1, 0), BYTES_AT_ONCE):
                    rows.append(row)
                    starts.append(start)
                    texts.append(text[start:start + BYTES_AT_ONCE + length - 1])
                    held += len(texts[-1])
                    if held >= BYTES_AT_ONCE:
                        yield found(batch, rows, starts, texts)
                        rows, starts, texts, held = [], [], [], 0
            yield found(batch, rows, starts, texts)

    def found(batch: pa.RecordBatch, rows: list[int], starts: list[int], texts: list[bytes]) -> pa.RecordBatch:
        text, at, count, anchors, whole = pieces_of(texts, length, anchor)
        row = pa.array(np.array(rows, np.int64)[text])
        others = [name for name in batch.schema.names if name != "text"]
        return pa.RecordBatch.from_arrays(
            [*(batch.column(name).take(row) for name in others),
             pa.array((np.array(starts, np.int64)[text] + at).astype(np.int32)), pa.array(count.astype(np.int32)),
             pa.array(anchors), pa.array(whole)], names=[*others, "at", "count", "anchor", "whole"])

    return find


@dataclass
class SuffixArray:
    """Different suffixes in order, where each was first seen, and whether that place is known to be repeated."""

    suffixes: np.ndarray
    owners: np.ndarray
    known: np.ndarray

    def merged(self, other: SuffixArray) -> SuffixArray:
        at = np.searchsorted(self.suffixes, other.suffixes)
        return SuffixArray(*(np.insert(a, at, b) for a, b in (
            (self.suffixes, other.suffixes), (self.owners, other.owners), (self.known, other.known))))


class SuffixIndex:
    """A family of suffix arrays, each less than half as large as the one before."""

    def __init__(self):
        self.arrays: list[SuffixArray] = []
        self.repeated: list[np.ndarray] = []

    def add(self, suffixes: np.ndarray, owners: np.ndarray) -> None:
        """Add a batch; the owners of suffixes that occur elsewhere, in this batch or before, go to `repeated`."""
        order = np.argsort(suffixes, kind="stable")
        suffixes, owners = suffixes[order], owners[order]
        first = np.flatnonzero(np.r_[True, suffixes[1:] != suffixes[:-1]])
        times = np.diff(np.r_[first, len(suffixes)])
        self.repeated.append(owners[np.repeat(times > 1, times)])
        batch = SuffixArray(suffixes[first], owners[first], times > 1)
        for array in self.arrays:
            at = np.minimum(np.searchsorted(array.suffixes, batch.suffixes), len(array.suffixes) - 1)
            match = array.suffixes[at] == batch.suffixes
            earlier = at[match]
            self.repeated += [batch.owners[match], array.owners[earlier[~array.known[earlier]]]]
            array.known[earlier] = True
            batch = SuffixArray(*(x[~match] for x in (batch.suffixes, batch.owners, batch.known)))
        if len(batch.suffixes):
            self.arrays.append(batch)
        while len(self.arrays) > 1 and 2 * len(self.arrays[-1].suffixes) > len(self.arrays[-2].suffixes):
            last = self.arrays.pop()
            self.arrays[-1] = self.arrays[-1].merged(last)


def _search_pieces(length: int):
    """Arrow function from pieces (with their bytes) to the stretches in them that occur elsewhere."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, places, seen = SuffixIndex(), [], 0
        for batch in batches:
            places.append(batch.select(["doc", "version", "at", "unique"]))
            for start in range(0, len(batch), PIECES_PER_BATCH):
                texts = batch.column("bytes")[start:start + PIECES_PER_BATCH].to_pylist()
                data, sizes = np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts])
                counts = sizes - length + 1
                within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                windows = np.lib.stride_tricks.sliding_window_view(data, length)
                suffixes = windows[np.repeat(np.cumsum(sizes) - sizes, counts) + within].reshape(-1).view(f"S{length}")
                index.add(suffixes, (np.repeat(np.arange(seen, seen + len(texts)), counts) << 16) + within)
                seen += len(texts)
        if not seen:
            return
        found = np.unique(np.concatenate(index.repeated))
        first = np.flatnonzero(np.diff(found, prepend=-2) != 1)
        piece, start = found[first] >> 16, found[first] & 0xFFFF
        end = start + np.diff(np.r_[first, len(found)]) - 1 + length
        owner = pa.Table.from_batches(places).take(pa.array(piece))
        at = owner["at"].to_numpy()
        spans = pa.table({"doc": owner["doc"], "version": owner["version"], "start": pa.array((at + start).astype(np.int32)),
                          "end": pa.array((at + end).astype(np.int32))})
        yield from spans.filter(owner["unique"]).combine_chunks().to_batches()

    return search


SPAN = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])


@F.arrow_udf(StructType([StructField("kept", BinaryType()), StructField("removed", ArrayType(SPAN))]))
def _without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        removed = []
        for span in sorted(found or [], key=lambda s: s["start"]):
            if removed and span["start"] <= removed[-1]["end"]:
                removed[-1]["end"] = max(removed[-1]["end"], span["end"])
            else:
                removed.append(span)
        bounds = [0, *(edge for span in removed for edge in (span["start"], span["end"])), len(text)]
        rows.append({"kept": b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])), "removed": removed})
    return pa.array(rows, pa.struct([("kept", pa.binary()), ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))


def drop_repeated_passages(documents: DataFrame, length: int = PASSAGE, id_column: str = "doc_id",
                           text_column: str = "text") -> DataFrame:
    """Every input row as (doc_id, text, kept, removed), without bytes of passages that occur twice or more.

    A byte goes if any `length` bytes around it, at least 73, also start at another
    place of any text, its own included. All copies go, as they are judged on the
    texts as given. `text` and `kept` are UTF-8 bytes, and a cut may split a
    character; `removed` lists the stretches that went (start, end) in order.

    NULL text is empty text, and texts under `length` bytes stay whole. Matches
    never cross texts. Repeated rows count as copies of each other. An empty table
    gives an empty result; other columns are ignored.
    """
    if length <= ANCHOR:
        raise ValueError(f"passages need more than {ANCHOR} bytes")
    texts = documents.select(F.col(id_column).alias("doc"), version_of(text_column).alias("version"),
                             text_of(text_column).cast("binary").alias("text"))
    doc = texts.schema["doc"].dataType.simpleString()
    # Found anew for each use: that takes less than storing and reading them.
    pieces = texts.mapInArrow(_find_pieces(length, ANCHOR),
                              f"doc {doc}, version long, at int, count int, anchor long, whole long")
    found = store(pieces.join(_shared_anchors(pieces), "anchor"))

    # Under anchors with different pieces, those that occur once are open. The others are there to be compared.
    place = F.struct("doc", "version", "at", "count")
    kinds = materialize(found.where("mixed").groupBy("anchor", "whole").agg(
        F.count(F.lit(1)).alias("times"), F.min(place).alias("place")).select(
        "anchor", "place.*", (F.col("times") == 1).alias("unique")))
    anchors = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.max("unique").alias("open")).where("open")
    compared = materialize(kinds.join(anchors.drop("open"), "anchor"))

    def same_text(other: DataFrame):
        return texts["doc"].eqNullSafe(other["from"]) & (texts["version"] == other["of"])

    asked = compared.withColumnsRenamed({"doc": "from", "version": "of"})
    cut = texts.join(asked, same_text(asked)).select(
        "doc", "version", "at", "count", "anchor", "unique", "kinds",
        F.substring("text", F.col("at") + 1, F.col("count") + length - 1).alias("bytes"))
    tasks = max(1, -(-compared.where(F.col("kinds") <= PIECES_PER_ANCHOR).count() // PIECES_PER_TASK))
    indexed = cut.where(F.col("kinds") <= PIECES_PER_ANCHOR).repartition(tasks, "anchor").mapInArrow(
        _search_pieces(length), f"doc {doc}, version long, start int, end int")

    single = compared.where("unique").select(F.col("doc").alias("from"), F.col("version").alias("of"), F.col("at").alias("place"))
    whole = found.join(single, F.col("doc").eqNullSafe(F.col("from")) & (F.col("version") == F.col("of")) & (
        F.col("at") == F.col("place")), "left_anti").select(
        "doc", "version", F.col("at").alias("start"), (F.col("at") + F.col("count") + length - 1).alias("end"))
    spans = whole.unionByName(indexed)
    if not compared.where(F.col("kinds") > PIECES_PER_ANCHOR).isEmpty():
        spans = spans.unionByName(_cut_again(cut.where(F.col("kinds") > PIECES_PER_ANCHOR), doc, length))
    spans = spans.groupBy(F.col("doc").alias("from"), F.col("version").alias("of")).agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = texts.join(spans, same_text(spans), "left").select("doc", "text", _without_spans("text", "spans").alias("cut"))
    return joined.select(F.col("doc").alias("doc_id"), "text", "cut.kept", "cut.removed")


def _shared_anchors(pieces: DataFrame) -> DataFrame:
    """Anchors that occur more than once, and whether their pieces differ."""
    return materialize(pieces.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("times"), F.min("whole").alias("low"), F.max("whole").alias("high")).where(
        "times > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed")))


def _cut_again(pieces: DataFrame, doc: str, length: int) -> DataFrame:
    """Repeated stretches of anchors that too many different pieces share for one task.

    This is how the edges of a very common passage look: the same bytes, each time
    followed by others. Anchors nearly as long as a stretch tell most of them apart.
    What is left differs in a few bytes only, and its stretches are counted by hash,
    so copies add up in every task before they meet.
    """
    closer = pieces.select("doc", "version", F.col("at").alias("base"), "unique", "bytes", F.col("bytes").alias("text")).mapInArrow(
        _find_pieces(length, length - CLOSE_ANCHOR),
        f"doc {doc}, version long, base int, unique boolean, bytes binary, at int, count int, anchor long, whole long")
    found = store(closer.join(_shared_anchors(closer), "anchor"))
    # Equal pieces count once. They hold only repeated stretches; the single ones are compared with them by stretch.
    kinds = materialize(found.where("mixed").groupBy("anchor", "whole").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("doc", "version", "unique", "base", "at", "count", "bytes")).alias("one")))
    stretches = materialize(kinds.select("one.*", (F.col("times") == 1).alias("single")).select(
        "doc", "version", "base", "at", (F.col("unique") & F.col("single")).alias("unique"), F.posexplode(F.transform(
            F.sequence(F.lit(1), F.col("count")),
            lambda i: F.unhex(F.md5(F.substring(F.col("bytes"), F.col("at") + i, F.lit(length)))))).alias("i", "digest")))
    repeated = materialize(stretches.groupBy("digest").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("digest"))

    def spans(table: DataFrame, first, count) -> DataFrame:
        start = F.col("base") + first
        return table.where("unique").select("doc", "version", start.alias("start"), (start + count + length - 1).alias("end"))

    several = found.where("mixed").join(kinds.where("times > 1").select("anchor", "whole"), ["anchor", "whole"], "left_semi")
    return spans(found.where("NOT mixed"), F.col("at"), F.col("count")).unionByName(
        spans(several, F.col("at"), F.col("count"))).unionByName(
        spans(stretches.join(repeated, "digest", "left_semi"), F.col("at") + F.col("i"), F.lit(1)))


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text of the whole documents table without repeated passages of 200 bytes."""
    cut = drop_repeated_passages(read_table(spark, folder, "documents"))
    return cut.select(
        "doc_id", F.length("text").cast("long").alias("n_bytes"),
        (F.length("text") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
