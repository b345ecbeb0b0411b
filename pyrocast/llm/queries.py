"""Ready-made jobs of the corpus operators over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyrocast.llm import (
    collocations, decontamination, hidden_markov, near_duplicates, packing, paragraphs, quality_rules, secret_scan,
    spelling_variants, substring_dedup, token_counts, token_store,
)
from pyrocast.llm.vocabulary import tokenizer_file
from pyrocast.session import new_work_folder
from pyrocast.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file(TOKENIZER))


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file(TOKENIZER))


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in each document, by windows of ten words."""
    return decontamination.contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements, failed rules and verdict of every document."""
    return quality_rules.quality_report(read_table(spark, folder, "documents"))


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, told apart from widely copied examples."""
    return secret_scan.secret_report(read_table(spark, folder, "documents"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 85 percent or more."""
    return near_duplicates.group_documents(read_table(spark, folder, "documents"))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs that repeat an earlier document's, with the place that is kept."""
    return paragraphs.repeated_paragraphs(read_table(spark, folder, "documents"))


def language_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a hidden Markov model of the corpus."""
    return hidden_markov.score_documents(read_table(spark, folder, "documents"))


def substring_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the 50-byte strings of earlier ones."""
    return substring_dedup.remove_repeats(read_table(spark, folder, "documents"))


def token_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents to a new token store and reads each back by its key."""
    store = new_work_folder(spark, "token-store")
    token_store.write_store(read_table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER), store)
    places = token_store.find_documents(token_store.stored_keys(spark, store), store)
    return token_store.read_documents(places, store).select("doc_id", "start", "n_tokens", "ids_crc32", "copy")


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def spelling_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of the corpus with its more usual spelling."""
    return spelling_variants.spelling_variants(read_table(spark, folder, "documents"))
