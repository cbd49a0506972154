"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(key: str, parts: int) -> Column:
    """The CRC-32 of a key written as text, modulo ``parts``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def sample(documents: DataFrame, labels: DataFrame, label: str, rows: int, key: str = "doc_id",
           text: str = "text") -> DataFrame:
    """At most ``rows`` labelled documents, drawn by the hash of their key, as
    (doc_id, text, label). Rows without a label are left out."""
    drawn = (
        labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("_doc")).agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("_doc"), "_doc").limit(rows)
    )
    return documents.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text")).join(
        F.broadcast(drawn), F.col(key) == F.col("_doc")).select(
        F.col("_doc").cast("long").alias("doc_id"), "text", F.col("label").cast("int").alias("label"))
