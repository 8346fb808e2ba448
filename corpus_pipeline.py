"""Corpus preprocessing pipeline: filter, deduplicate, redact, mix and tokenize raw documents.

Each stage consumes the previous stage's full output. All stages but the last preserve the `documents` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from reelmill.llm.bpe import encode_texts, load_vocabulary
from reelmill.llm.jaccard import drop_near_duplicates
from reelmill.llm.mixing import mix_sources
from reelmill.llm.quality import filter_by_policy
from reelmill.llm.queries import SOURCE_WEIGHTS, read_corpus
from reelmill.llm.secret_scan import redact_secrets
from reelmill.llm.staging import materialize_and_clean_shuffle


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including those with null or empty text."""
    return filter_by_policy(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group. Documents with no words are all kept."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped, and text without credentials is unchanged."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match each source's target share of the word count.

    A row can appear up to three times. Documents with no words are dropped.
    """
    return mix_sources(docs, SOURCE_WEIGHTS).whole_documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `ids` and `n_tokens`. Null or empty text yields no tokens."""
    return encode_texts(docs, load_vocabulary()).withColumn(
        "n_tokens", size("ids").cast("bigint")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared storage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = materialize_and_clean_shuffle(stage_fn(spark, docs, sf_dir))
    return docs
