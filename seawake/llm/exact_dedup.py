"""Exact deduplication: group by a 128-bit content hash, confirm by comparing texts.

Texts count as equal when they are identical after deleting ASCII whitespace.
Only narrow rows (id, hashes, length) are grouped and joined. Whole texts move
once, and only the rows of groups with more than one member are normalised
again, to prove that a shared hash means a shared text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seawake.llm.tables import materialize, read_table, text_of, with_row_number


def normalized_text(text: Column) -> Column:
    """The text without any ASCII whitespace."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def md5_bytes(text: Column) -> Column:
    """The 16 bytes of a text's MD5."""
    return F.unhex(F.md5(text))


def _best(length: str, doc: str, row: str) -> Column:
    # Longest original first, then the smallest id (a missing id last), then any one of repeated rows.
    return F.min(F.struct(
        (-F.col(length)).alias("length"), F.col(doc).isNull().alias("missing"), F.col(doc).alias("doc"),
        F.col(row).alias("row")))


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     content_hash=md5_bytes) -> DataFrame:
    """One row per input row with its duplicate group and whether the row stays.

    Returns doc_id, keep_id (id of the row that stays), group_size, kept and
    text_sha256 (of the normalised text). Of equal texts the row with the most
    code points stays, then the one with the smallest id. NULL text is empty
    text, so NULL, empty and blank texts form one group. Rows repeated under one
    id are separate rows of their group, of which one stays at most. An empty
    table gives an empty result; other columns are ignored.

    `content_hash` maps normalised text to its group key. Texts that share a key
    but differ are told apart by their bytes, so any hash gives exact groups.
    """
    text = text_of(text_column)
    keyed = documents.select(F.col(id_column).alias("doc"), text.alias("text")).withColumn(
        "norm", normalized_text(F.col("text")))
    digests = with_row_number(keyed.select(
        "doc", content_hash(F.col("norm")).alias("digest"), F.sha2("norm", 256).alias("sha"),
        F.length("text").alias("length")))

    groups = materialize(digests.groupBy("digest").agg(
        F.count(F.lit(1)).alias("size"), _best("length", "doc", "row").alias("best")))
    collided = materialize(_collided_hashes(keyed, digests, groups, content_hash))
    if collided.isEmpty():
        return _members(digests, groups, ["digest"])

    # Different texts under one hash: their second, longer hash tells them apart.
    clashing = digests.join(collided, "digest", "left_semi")
    split = clashing.groupBy("digest", "sha").agg(
        F.count(F.lit(1)).alias("size"), _best("length", "doc", "row").alias("best"))
    plain = digests.join(collided, "digest", "left_anti")
    return _members(plain, groups, ["digest"]).unionByName(_members(clashing, split, ["digest", "sha"]))


def _collided_hashes(keyed: DataFrame, digests: DataFrame, groups: DataFrame, content_hash) -> DataFrame:
    """Hashes under which more than one distinct text lies, found by comparing the texts."""
    repeated = groups.where(F.col("size") > 1).select("digest")
    members = digests.join(repeated, "digest", "left_semi").select(F.col("doc").alias("member"))
    texts = keyed.select("doc", "text").join(members, F.col("doc").eqNullSafe(F.col("member")), "left_semi")
    normal = texts.select(normalized_text(F.col("text")).alias("norm"))
    # Copies collapse inside each task before anything is shuffled.
    distinct = normal.select(content_hash(F.col("norm")).alias("digest"), "norm").distinct()
    return distinct.groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("digest")


def _members(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    return rows.join(groups, keys).select(
        F.col("doc").alias("doc_id"), F.col("best.doc").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"), F.col("sha").alias("text_sha256"))


def run_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates of the whole documents table."""
    return exact_duplicates(read_table(spark, folder, "documents"))
