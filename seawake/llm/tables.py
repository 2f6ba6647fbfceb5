"""Shared helpers of the corpus operators: reading tables and cutting lineage."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seawake.plans.detection import materialize

__all__ = ["held_out", "materialize", "read_table", "store", "text_of", "version_of", "with_row_number"]

def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_of(column: str) -> Column:
    """A text column with NULL read as empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def store(table: DataFrame) -> DataFrame:
    """Materialize a table with large values as compressed Parquet.

    The files go to a new folder under `spark.checkpoint.dir`. Without that
    setting the table is persisted like any other.
    """
    spark = table.sparkSession
    shared = spark.sparkContext.getCheckpointDir()
    if not shared:
        return materialize(table)
    stored = f"{shared}/stored-{uuid4().hex}"
    table.write.option("compression", "zstd").parquet(stored)
    return spark.read.schema(table.schema).parquet(stored)


def with_row_number(table: DataFrame, name: str = "row") -> DataFrame:
    """Materialize a table with a unique number per row.

    The numbers depend on how the rows are dealt over partitions, so they are
    only stable because the table is stored before anyone reads them.
    """
    return materialize(table.withColumn(name, F.monotonically_increasing_id()))


def version_of(text: str) -> Column:
    """A hash that tells apart different texts stored under one document id.

    Together with the id it keys a row. Rows equal in both are the same
    document repeated and get the same treatment.
    """
    return F.xxhash64(text_of(text))



def held_out(doc_id: str) -> Column:
    """Whether a document is kept from training: a fifth of the ids, picked by their checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0
