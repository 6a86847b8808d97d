"""The corpus pipeline: from raw documents to encoded training data.

Every stage takes (spark, docs, data_dir) and returns a table; ``run`` writes
each one below the shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import bpe, exact_dedup, mixing, near_dup, quality
from tidemark.llm.store import stored, table


def quality_filter(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality vote rejects."""
    return quality.good_documents(docs, table(spark, data_dir, "labels"))


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.without_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of similar texts."""
    return near_dup.without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take sources by their target weights, repeating documents where asked."""
    return mixing.mixed_rows(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))


STAGES = [
    ("quality_filter", quality_filter),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
