"""Labelled documents to fit classifiers on, split by document id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by the checksum of the id's digits; their labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def training_texts(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``text`` and ``label`` of at most ``limit`` labelled documents that are not held out.

    The sample is even: it takes the smallest hashes of the id. Its ids are few enough to
    broadcast, so only the documents chosen leave the scan.
    """
    chosen = (labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label"))
              .filter(F.col("label").isin(0, 1) & ~is_held_out(F.col("labelled_id")))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(limit))
    return (documents.select("doc_id", F.col("text").cast("string"))
            .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
            .select(F.coalesce("text", F.lit("")).alias("text"), "label"))
