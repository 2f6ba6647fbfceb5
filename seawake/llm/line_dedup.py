"""Line deduplication: drop lines that many documents share.

Every line is normalised and hashed to 128 bits. Spark counts the documents per
hash, keeps the hashes at or over the limit, and joins them back to the narrow
(document, position, hash) rows. Only the positions to drop travel to the
documents, whose texts are shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from seawake.llm.tables import materialize, read_table, text_of, version_of


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: outer ASCII whitespace and A-Z case don't count."""
    return line.strip().lower()


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, positions, first, hashes = [], [], [], []
        for text in batch.column("text").to_pylist():
            seen = set()
            before = len(hashes)
            for position, line in enumerate(text.split(b"\n")):
                if key := line_key(line):
                    digest = xxhash.xxh3_128_digest(key)
                    positions.append(position)
                    first.append(digest not in seen)
                    hashes.append(digest)
                    seen.add(digest)
            counts.append(len(hashes) - before)
        rows = pa.array(np.repeat(np.arange(len(counts)), counts))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc").take(rows), batch.column("version").take(rows), pa.array(positions, pa.int32()),
             pa.array(first, pa.bool_()), pa.array(hashes, pa.binary())],
            names=["doc", "version", "position", "first", "line"])


@F.arrow_udf(StringType())
def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    def rest(text: str, positions: list[int] | None) -> str:
        if not positions:
            return text
        gone = set(positions)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pa.array(map(rest, texts.to_pylist(), dropped.to_pylist()), pa.string())


def drop_shared_lines(documents: DataFrame, min_documents: int = 10, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Every input row as (document, kept_text, n_lines, n_dropped).

    `document` is a struct of the row's original columns, so no column name can
    clash. Texts are split at newlines; a line found in at least `min_documents`
    rows, however often in each, goes from all of them. Lines that are blank
    after stripping always stay. NULL text is one empty line, and a text that
    loses every line becomes empty. Rows repeated under one id each count as a
    document and lose the same lines. An empty table gives an empty result.
    """
    id_type = documents.schema[id_column].dataType.simpleString()
    keyed = documents.select(
        F.struct("*").alias("document"), F.col(id_column).alias("doc"), text_of(text_column).alias("text"),
        version_of(text_column).alias("version"))
    lines = materialize(
        keyed.select("doc", "version", F.col("text").cast("binary").alias("text")).mapInArrow(
            _hash_lines, f"doc {id_type}, version long, position int, first boolean, line binary"))
    # Stored by itself, so that Spark can split a line that very many rows hold when it joins.
    shared = materialize(lines.where("first").groupBy("line").agg(F.count(F.lit(1)).alias("found")).where(
        F.col("found") >= min_documents).select("line"))
    dropped = lines.join(shared, "line", "left_semi").groupBy("doc", "version").agg(
        F.collect_set("position").alias("dropped")).withColumnsRenamed({"doc": "from", "version": "of"})
    joined = keyed.join(dropped, F.col("doc").eqNullSafe(F.col("from")) & (F.col("version") == F.col("of")), "left")
    return joined.select(
        "document", _without_lines("text", "dropped").alias("kept_text"),
        F.size(F.split("text", "\n", -1)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def run_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from each document of the whole documents table, with a hash of what stays."""
    return drop_shared_lines(read_table(spark, folder, "documents")).select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
