"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a table. The result is stored
as Parquet and read again as the next stage's docs, so a stage never recomputes
an earlier one and a lost executor costs one stage at most.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seawake.llm import language, line_dedup, packing, pii, simhash
from seawake.llm.tables import read_table, version_of


def _documents(table: DataFrame, columns: list[str], text: Column | None = None) -> DataFrame:
    """The original columns out of a `document` struct, with another text if one is given.

    The length in n_chars follows the text.
    """
    fields = {name: F.col(f"document.`{name}`") for name in columns}
    if text is not None:
        # A column of its own first: next to an alias `text`, lambdas in the expression would read that alias.
        table = table.withColumn("new_text", text)
        fields["text"] = F.col("new_text")
        if "n_chars" in fields:
            fields["n_chars"] = F.length("new_text").cast("long")
    return table.select(*(value.alias(name) for name, value in fields.items()))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those too far from every known language.

    The model learns from the labelled rows of the table itself.
    """
    model = language.train(*language.labelled_sample(docs))
    return _documents(language.identify_languages(docs, model).where("language.near"), docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the lines that ten or more documents share; the documents stay, even when no line is left."""
    return _documents(line_dedup.drop_shared_lines(docs), docs.columns, F.col("kept_text"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    # Rows repeated under one id and text share this key, so any one of them may stay.
    key = F.struct("doc_id", "version").alias("key")
    kept = simhash.near_duplicates(docs).where("kept").select(key)
    rows = docs.select(F.struct("*").alias("document"), "doc_id", version_of("text").alias("version")).select(
        "document", key)
    return _documents(rows.join(kept, "key", "left_semi").dropDuplicates(["key"]), docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind, like <EMAIL>."""
    found = pii.find_personal_data(docs)
    return _documents(found, docs.columns, pii.redact(F.col("text"), F.concat(*pii.KINDS)))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and place their pieces in sequences of 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", known_language),
    ("line_dedup", without_shared_lines),
    ("near_dedup", without_near_duplicates),
    ("personal_data", without_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of a folder.

    Stage results are stored in a new folder under `spark.checkpoint.dir`, which
    all executors share, and the last one is returned.
    """
    shared = spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stored = f"{shared}/corpus-{uuid4().hex}/{name}"
        stage(spark, docs, folder).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
