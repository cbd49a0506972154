"""From raw documents to packed training sequences, one written stage after another."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerogauge.llm import credentials, jobs, ngram_join, packing, quality, toxicity
from aerogauge.session import run_folder
from aerogauge.sources.tables import table_path


def _new_name(docs: DataFrame) -> str:
    """A column name that the documents don't have."""
    name = "_score"
    while name in docs.columns:
        name += "_"
    return name


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that score below 0.7 for quality. Without any label
    for these documents nothing can be judged, and all of them stay."""
    model = jobs.quality_model(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    if not len(model.labels):
        return docs
    name = _new_name(docs)
    return quality.score(docs, model, to=name).where(F.col(name) >= 0.7).drop(name)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that score 0.5 or more for toxicity."""
    grammar = jobs.toxicity_grammar(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    name = _new_name(docs)
    return toxicity.score(docs, grammar, to=name).where(F.col(name) < 0.5).drop(name)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the least id of every class of near copies."""
    others = ngram_join.near_duplicates(docs).where("class_id <> doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials in the texts and counts their characters anew."""
    clean = credentials.mask(docs, credentials.scan(docs))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_copy),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table. Each stage's result is written as
    Parquet in the shared checkpoint folder and read again by the next."""
    folder = run_folder(spark, "pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
