"""Tests for the corpus pipeline. The documents and the password they contain are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from reelmill.llm.bpe import decode_ids, load_vocabulary
from reelmill.llm.mixing import mix_sources
from reelmill.llm.queries import SOURCE_WEIGHTS
from reelmill.workspace import stage
from tests.llm.corpora import mutate_text, make_edge_case_rows, prose, table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
TEXTS = [
    *((doc_id, prose(doc_id, 200)) for doc_id in range(20)),
    (20, prose(0, 200)),
    (21, mutate_text(prose(1, 200), 0, 2)),
    (22, prose(22, 200).replace(" ", "### ")),
    (23, f"password=not-a-real-one {prose(23, 200)}"),
    *make_edge_case_rows(),
]


def test_each_stage_transforms_previous_stage_output(spark):
    rows = [
        (*row, None, ("a", "b", None)[i % 3], len(row[1] or ""))
        for i, row in enumerate(TEXTS)
    ]
    results = [table(spark, rows, SCHEMA)]
    for _, transform in corpus_pipeline.STAGES:
        results.append(stage(transform(spark, results[-1], "")))
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    filtered, deduplicated, redacted, mixed = (
        [(row.doc_id, row.text) for row in df.collect()] for df in results[1:-1]
    )

    assert {doc_id for doc_id, _ in filtered} == {*range(22), 23, None, 900, 901, 902}
    assert len(deduplicated) == len(filtered) - 4 and not {20, 21} & {
        doc_id for doc_id, _ in deduplicated
    }
    assert set(redacted) - set(deduplicated) == {
        (23, f"password=[REDACTED] {prose(23, 200)}")
    }
    assert len(redacted) == len(deduplicated)
    words_before, words_after = (
        sum(len(text.split()) for _, text in docs) for docs in (redacted, mixed)
    )
    allocations = mix_sources(results[3], SOURCE_WEIGHTS).takings().collect()
    assert sum(row.taken for row in allocations) == pytest.approx(
        words_before, abs=2
    ) and len(mixed) > len(redacted)
    assert words_after == sum(
        int(row.taken / row.size + 0.5) * row.size for row in allocations
    )
    assert set(mixed) <= set(redacted)
    assert results[-2].filter("n_chars <> length(text)").count() == 0
    decoded = decode_ids(results[-1], load_vocabulary()).select("text").collect()
    assert sorted(text for (text,) in decoded) == sorted(text for _, text in mixed)


def test_mix_rounds_small_source_targets_to_nearest_whole_document(spark):
    texts = [prose(doc_id, 80) for doc_id in range(30)]
    rows = [
        (doc_id, text, None, f"site-{doc_id:02}", len(text))
        for doc_id, text in enumerate(texts)
    ]
    mixed = corpus_pipeline.mix(spark, table(spark, rows, SCHEMA), "").collect()
    # The source weights give targets that cycle through 150, 60 and 30 words.
    expected = Counter(
        {(doc_id, text): (2, 1, 0)[doc_id % 3] for doc_id, text in enumerate(texts)}
    )
    assert Counter((row.doc_id, row.text) for row in mixed) == expected


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == ["doc_id", "ids", "n_tokens"] and result_df.count() == 0
