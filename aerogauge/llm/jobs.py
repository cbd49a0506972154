"""Corpus jobs over a folder of input tables, ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerogauge.llm import (
    credentials, labelled, masked_lm, ngram_join, packing, piece_codec, quality, sharding, toxicity, vectors,
    word_table,
)
from aerogauge.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest integer inner products for every 50th vector."""
    embeddings = _table(spark, folder, "embeddings")
    return vectors.exact_top_k(embeddings, embeddings.where("vec_id % 50 = 0"), k=5)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.with_checksum(packing.pack_documents(_table(spark, folder, "documents"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def near_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """About the twenty nearest vectors by inner product for every 20th vector."""
    embeddings = _table(spark, folder, "embeddings")
    return vectors.near_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"), k=20)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credential-like spans of all documents, judged by who else holds them."""
    return credentials.digest(credentials.scan(_table(spark, folder, "documents")))


def equal_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal row counts, equal texts together."""
    return sharding.balanced_shards(_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies and how many documents it is linked to."""
    return ngram_join.near_duplicates(_table(spark, folder, "documents"))


def _held_out(part: int, parts: int) -> Column:
    return labelled.remainder("doc_id", parts) == part


def quality_model(documents: DataFrame, labels: DataFrame) -> quality.Neighbours:
    """Learns quality from all labels but a quarter."""
    return quality.fit(documents, labels.where(~_held_out(2, 4)))


def toxicity_grammar(documents: DataFrame, labels: DataFrame) -> toxicity.Grammar:
    """Learns toxicity from all labels but a fifth."""
    return toxicity.fit(documents, labels.where(~_held_out(0, 5)))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document. A quarter of the labels is held out."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality_model(documents, labels)
    return quality.score(documents, model).select(
        "doc_id", _held_out(2, 4).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document. A fifth of the labels is held out."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    grammar = toxicity_grammar(documents, labels)
    return toxicity.score(documents, grammar).select(
        "doc_id", _held_out(0, 5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def masked_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a network trained on all of them."""
    documents = _table(spark, folder, "documents")
    return masked_lm.score(documents, masked_lm.train(documents))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    encoded = piece_codec.decode(piece_codec.encode(_table(spark, folder, "documents")))
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_ids"),
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


def word_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = word_table.encode(_table(spark, folder, "documents"), tokenizer)
    return word_table.digest(word_table.decode(encoded, tokenizer))
