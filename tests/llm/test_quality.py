import random

import pytest
from pyspark.sql.functions import avg, col

from reelmill.llm import quality
from reelmill.llm.__main__ import main
from reelmill.llm.queries import quality_ablations, quality_report, read_corpus
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_matches_statement,
    make_edge_case_rows,
    prose,
    table,
)
from tests.support import assert_same_rows, get_executed_plan, to_sorted_rows

BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Synthetic samples: one clean document and several kinds of low-quality text.
SAMPLES = [
    (1, prose(1, 80)),
    (2, "Too short."),
    (3, prose(3, 80).upper()),
    (4, prose(4, 80).replace(" ", " | ")),
    (5, "\n".join([prose(5, 12)] * 6)),
    (6, prose(6, 80)[:-1]),
]


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "c\n", "#\t", "\n", "\r\n"], k=size))
        for size in range(0, 300, 3)
    ]
    rows = [*make_edge_case_rows(), *enumerate(repetitive_texts)]
    metrics_df = quality.with_quality_metrics(table(spark, rows)).select(
        "doc_id", *BASE_COLUMNS
    )
    assert_same_rows(
        metrics_df,
        [(doc_id, *brute_force.compute_text_metrics(text)) for doc_id, text in rows],
    )


def test_failed_rules_set_bitmask_and_policies_use_only_bitmask(spark):
    failures_df = quality.with_quality_metrics(table(spark, SAMPLES)).select(
        "doc_id", "failures"
    )
    expected_failures = [[], [quality.TOO_SHORT], [quality.CAPITALS], [quality.SYMBOLS]]
    expected_failures += [
        [quality.REPEATED_WORDS, quality.REPEATED_LINES],
        [quality.UNFINISHED_LINES],
    ]
    assert [bitmask for _, bitmask in to_sorted_rows(failures_df)] == [
        quality.mask(rules) for rules in expected_failures
    ]
    passing_ids = [
        [
            row[0]
            for row in to_sorted_rows(
                quality.apply_policy(failures_df, policy).filter("kept")
            )
        ]
        for policy in quality.POLICIES
    ]
    assert passing_ids == [[1, 3, 4, 6], [1, 6], [1]]


def test_ablations_report_data_recovered_by_disabling_each_rule(spark):
    ablations = {
        row[:2]: row[2:]
        for row in to_sorted_rows(
            quality.compute_rule_ablations(
                quality.with_quality_metrics(table(spark, SAMPLES))
            )
        )
    }
    lines_mask = quality.mask([quality.REPEATED_LINES])
    assert ablations["standard-1", "repeated_words"] == (
        2,
        1,
        1,
        72,
        lines_mask,
        lines_mask,
    )
    assert ablations["strict-1", "repeated_words"] == (
        1,
        1,
        0,
        0,
        lines_mask,
        lines_mask,
    )
    assert ablations["strict-1", "long_words"] == (1, 0, 0, 0, None, None)


def test_filter_preserves_passing_rows_and_ablations_handle_empty_input(spark):
    docs_df = table(spark, [*SAMPLES, SAMPLES[0], (7, None)])
    assert_same_rows(
        quality.filter_by_policy(docs_df), docs_df.filter("doc_id IN (1, 6)")
    )
    assert (
        quality.compute_rule_ablations(
            quality.with_quality_metrics(table(spark, []))
        ).count()
        == 0
    )


def test_policy_filter_computes_metrics_once_without_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        quality.filter_by_policy(read_corpus(spark, sample_dir)).select("doc_id")
    )
    assert sum("xxhash64" in line for line in plan.splitlines()) == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_standard_policy_agrees_with_labels(spark, sample_dir, tmp_path):
    main(["quality_report", "--data", sample_dir, "--output", str(tmp_path / "report")])
    labelled_df = spark.read.parquet(str(tmp_path / "report")).join(
        read_corpus(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


@pytest.mark.parametrize("query", [quality_report, quality_ablations])
def test_query_matches_reference_sql_on_sample_corpus_with_edge_cases(
    spark, sample_dir, tmp_path, query
):
    rows = [
        *read_corpus(spark, sample_dir).select("doc_id", "text").collect(),
        *make_edge_case_rows(),
        *SAMPLES,
    ]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_matches_statement(query, spark, str(tmp_path))
