"""Query entry points for the corpus operators. Each takes a Spark session and the input data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shiftledger.functions.sql import with_columns
from shiftledger.llm import bpe
from shiftledger.llm.embedding_dedup import cluster_embeddings
from shiftledger.llm.html_text import extract_text
from shiftledger.llm.jaccard_join import cluster_by_jaccard
from shiftledger.llm.mixing import MixOptions, plan_mix, count_sampled_tokens
from shiftledger.llm.pii import ENTITY_KINDS, find_personal_data
from shiftledger.llm.quality import measure_quality
from shiftledger.llm.token_counts import count_tokens
from shiftledger.llm.toxicity import classify, train_chain
from shiftledger.llm.warc import read_warc, resolve_revisits, write_warc
from shiftledger.scratch import new_scratch_path
from shiftledger.sources.tables import table_path, repartition_if_small

CONTEXT_TOKENS = 1024
TRAINING_MIX = MixOptions(
    weights=(5, 2, 1), budget=1.5, max_epochs=2, block_size=CONTEXT_TOKENS
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table, repartitioning it if small so that all cores are used. The first column is the id."""
    df = spark.read.parquet(table_path(data_dir, name))
    return repartition_if_small(df, df.columns[0])


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def multilingual_ranks(tokenizer_dir: str | None = None) -> bpe.Ranks:
    """Load the multilingual BPE vocabulary used to encode the corpus."""
    return bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir),
        tokenizer_file("byte_bpe_50k.json", tokenizer_dir),
    )
    return with_columns(counts, over_limit=f"n_tokens > {CONTEXT_TOKENS}")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC to the shared scratch directory, then read back the records and resolve revisits."""
    warc_dir = new_scratch_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    return resolve_revisits(read_warc(spark, warc_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    ranks = multilingual_ranks(tokenizer_dir)
    return bpe.decode(
        bpe.encode(read_corpus_table(spark, data_dir), ranks), ranks
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(btrim(to_json(ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return measure_quality(read_corpus_table(spark, data_dir))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and links, at Jaccard threshold 0.8 on five-word shingles."""
    return cluster_by_jaccard(read_corpus_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity label and probability, using a classifier chain that scores spam first."""
    docs = read_corpus_table(spark, data_dir)
    labels = with_columns(
        read_corpus_table(spark, data_dir, "labels"), spam="1 - quality"
    )
    chain = train_chain(docs, labels, ["spam", "toxic"])
    return classify(docs, chain).select("doc_id", "is_toxic", "p_toxic", "p_spam")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each page."""
    return extract_text(read_corpus_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for the training mix, along with its source's size and target."""
    return count_sampled_tokens(
        plan_mix(read_corpus_table(spark, data_dir), TRAINING_MIX)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document PII counts by kind, a digest of the entity spans, and all spans including term spans."""

    def serialize_spans(condition: str) -> str:
        span_expr = "concat_ws(':', s.kind, s.start, s.end)"
        return f"concat_ws(',', transform(filter(spans, s -> {condition}), s -> {span_expr}))"

    return find_personal_data(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in ENTITY_KINDS
        ),
        f"sha2({serialize_spans("s.kind != 'term'")}, 256) AS base_sha256",
        f"{serialize_spans('true')} AS spans",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's connected component and links, at a cosine similarity threshold of 0.9."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
