"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame that is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyrocast.llm import decontamination, near_duplicates, packing, quality_rules, queries, secret_scan
from pyrocast.llm.vocabulary import tokenizer_file
from pyrocast.sources.stored import stored
from pyrocast.sources.tables import read_table

# Percent of their shingles' union that two documents share when one of them is enough for training.
SIMILAR = 80


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality_rules.keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, SIMILAR)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.remove_benchmark(docs, read_table(spark, folder, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with live-looking secrets replaced."""
    return secret_scan.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's place in training sequences."""
    return packing.pack_documents(docs, tokenizer_file(queries.TOKENIZER))


STAGES = [("quality", quality), ("near_duplicates", deduplicate), ("decontamination", decontaminate),
          ("secrets", redact), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
