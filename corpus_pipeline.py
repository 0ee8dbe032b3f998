"""The corpus pipeline: from raw documents to token ids, in five stages.

Each stage works on all documents that the one before it kept. Between stages the documents are
written as Parquet and read again, so a lost executor never repeats more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabtext.llm import bpe, decontamination, ngram_join, quality_rules, secrets
from tabtext.llm.rows import read, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail the current quality policy."""
    return quality_rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% or more of its five-word n-grams."""
    return ngram_join.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold ten or more words in a row of a benchmark item."""
    return decontamination.remove_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask."""
    return secrets.mask_secrets(docs, length_column="n_chars")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as token ids."""
    return bpe.encode_documents(docs, bpe.load_definition())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_credentials),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
