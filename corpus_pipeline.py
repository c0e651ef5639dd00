"""Prepare a corpus for training: keep good texts, drop copies, mix the sources, encode.

Each stage takes the session, the documents that the stage before has left and
the folder of the tables, and returns a DataFrame.  Between stages the documents are
written as Parquet and read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tminus.llm import exact_duplicates, mixing, near_duplicates, quality_model, sentencepiece
from tminus.llm.staging import documents, staged


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality_model.good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_duplicates.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as the sources' schedules ask for, and add the ``position`` they give them."""
    return mixing.training_order(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every text, in the order of training."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    # Sorted before it is encoded, so that nothing is encoded twice to find the ranges.
    docs = docs.orderBy("position", "doc_id")
    return sentencepiece.encode(docs, model).select("doc_id", "source", "lang", "ids", "position")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("MinHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` under ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
