"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
)

from reelmill.llm.bpe import decode_ids, encode_texts, ids_digest, load_vocabulary
from reelmill.llm.jaccard import jaccard_join
from reelmill.llm.licenses import scan_licenses
from reelmill.llm.mixing import mix_sources
from reelmill.llm.neighbours import nearest_neighbours
from reelmill.llm.quality import (
    BASE,
    compute_rule_ablations,
    apply_policy,
    with_quality_metrics,
)
from reelmill.llm.repeats import remove_repeats
from reelmill.llm.secret_scan import BASE_RULES, find_secrets
from reelmill.llm.toxicity import learn_lexicon, score_toxicity
from reelmill.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is a multiple of 20."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return jaccard_join(read_corpus(spark, data_dir)).components()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained without the labels of the 25% `held_out` split."""
    docs = read_corpus(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    lexicon = learn_lexicon(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    scores = score_toxicity(docs, lexicon)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "terms",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = load_vocabulary()
    return decode_ids(
        encode_texts(read_corpus(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        ids_digest(col("ids"), vocabulary).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document lies in duplicate 200-byte substrings, with a digest of the remainder."""
    return remove_repeats(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, failure bitmask and results under the base and standard policies."""
    metrics = apply_policy(
        with_quality_metrics(read_corpus(spark, data_dir).select("doc_id", "text"))
    )
    report = metrics.withColumn("base_failed", ~BASE.keeps(col("failures"))).drop(
        "text"
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return report.select(*leading_cols, *report.drop(*leading_cols).columns)


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words recovered by removing each quality rule from each policy."""
    return compute_rule_ablations(with_quality_metrics(read_corpus(spark, data_dir)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mix the same size as the corpus."""
    return mix_sources(
        read_corpus(spark, data_dir).select("doc_id", "text", "source"), SOURCE_WEIGHTS
    ).takings()


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document mentions or grants."""
    return scan_licenses(read_corpus(spark, data_dir))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document, with counts and a digest of those matched by the base rules."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    return filter_urls(read_corpus(spark, data_dir, "pages"), URL_RULES)
