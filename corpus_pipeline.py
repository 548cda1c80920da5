"""Corpus pipeline from raw documents to token ids: filter, deduplicate, sanitize, mix and encode.

Each stage is written to shared storage and read back, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftledger.functions.sql import with_columns
from shiftledger.llm import bpe
from shiftledger.llm.jaccard_join import drop_near_duplicates
from shiftledger.llm.mixing import mix_documents
from shiftledger.llm.pii import sanitize
from shiftledger.llm.quality import drop_low_quality
from shiftledger.llm.queries import TRAINING_MIX, multilingual_ranks, read_corpus_table
from shiftledger.scratch import new_scratch_path
from shiftledger.sources.tables import write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive, including those with null or empty text."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per group of exact and near duplicates. Rows with a null id are dropped."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask protected entities and the terms that disclose them. All rows are kept, and null text stays null."""
    return _update_char_count(sanitize(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, truncate and repeat documents to meet each source's target. Repeated documents keep their original id."""
    return _update_char_count(mix_documents(docs, TRAINING_MIX))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, token `ids` and `n_tokens` for each row, including repeats. Null text yields no tokens."""
    return with_columns(
        bpe.encode(docs, multilingual_ranks()), n_tokens="bigint(size(ids))"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the `documents` table in `sf_dir` and return the final stage's output."""
    docs = read_corpus_table(spark, sf_dir)
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    return with_columns(docs, n_chars="bigint(length(text))")
