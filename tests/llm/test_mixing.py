from collections import Counter, defaultdict
from itertools import cycle

import pytest

from reelmill.llm.mixing import mix_sources
from tests.llm import brute_force
from tests.llm.corpora import make_edge_case_rows, prose, table
from tests.support import assert_same_rows, to_sorted_rows

SCHEMA = "doc_id bigint, text string, source string"
SOURCES = ["hot", "hot", "hot", None, "Zed", "é", "hot", "\uffff", "😀"]
ROWS = [
    *(
        (doc_id, prose(doc_id, 20 + doc_id * 7 % 300), source)
        for doc_id, source in zip(range(180), cycle(SOURCES))
    ),
    *((*row, "odd") for row in make_edge_case_rows()),
    (500, "three small words", "tiny"),
    (501, None, "void"),
]


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(table(spark, ROWS, SCHEMA), (5, 2, 1), block_words=64)


@pytest.fixture(scope="module")
def takings(mix):
    return mix.takings().collect()


def test_sources_meet_word_targets_within_document_epoch_cap(takings):
    assert_same_rows(
        [row[:2] for row in takings],
        [(doc_id, len(brute_force.words(text))) for doc_id, text, _ in ROWS],
    )
    sizes, sampled_words = Counter(), Counter()
    for row in takings:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = brute_force.compute_word_targets(
        sizes, dict(zip(sorted_sources, cycle((5, 2, 1))))
    )
    assert targets["tiny"] == 9 and sum(targets.values()) == pytest.approx(
        sizes.total()
    )
    for row in takings:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            abs(sampled_words[row.source] - row.target) <= 0.5
            and row.taken <= 3 * row.size
        )


def test_schedule_has_equal_sized_blocks_and_interleaves_sources_evenly(mix):
    block_sizes = defaultdict(int)
    for chunk in sorted(
        mix.schedule().select("slot", "place", "source", "n_words").collect(),
        key=lambda row: row[:2],
    ):
        assert chunk.place == block_sizes[chunk.slot, chunk.source]
        block_sizes[chunk.slot, chunk.source] += chunk.n_words
    assert (
        max(
            Counter(
                source
                for (_, source), num_words in block_sizes.items()
                if num_words != 64
            ).values()
        )
        == 1
    )
    sources = [source for _, source in block_sizes]
    assert len({slot for slot, _ in block_sizes}) == len(sources)
    for start in range(0, len(sources) - 100, 37):
        window = Counter(sources[start : start + 100])
        assert all(
            abs(window[source] - 100 * count / len(sources)) < 4
            for source, count in Counter(sources).items()
        )


def test_mixed_documents_contain_exactly_the_sampled_words(mix, takings):
    documents = mix.documents()
    word_counts = Counter()
    expected = Counter()
    for row in documents.collect():
        assert any(
            text and text.startswith(row.text)
            for doc_id, text, _ in ROWS
            if doc_id == row.doc_id
        )
        word_counts[row.doc_id] += len(brute_force.words(row.text))
    for row in takings:
        expected[row.doc_id] += row.taken
    assert word_counts == expected and documents.columns == mix.docs.columns


def test_mix_is_independent_of_row_order_and_partitioning(spark, takings):
    rerun = mix_sources(
        table(spark, ROWS[::-1], SCHEMA)
        .repartition(5)
        .select("doc_id", "text", "source"),
        (5, 2, 1),
    )
    assert_same_rows(rerun.takings(), takings)


def test_accepts_weights_by_source_name(spark):
    rows = [(1, prose(1, 100), "a"), (2, prose(2, 100), "b"), (3, prose(3, 200), "c")]
    actual = (
        mix_sources(table(spark, rows, SCHEMA), {"a": 3, "b": 1}, share=0.5)
        .takings()
        .select("doc_id", "taken")
    )
    assert to_sorted_rows(actual) == [(1, 150), (2, 50), (3, 0)]


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(table(spark, [], SCHEMA), (5, 2, 1)).takings().count() == 0


def test_heavily_duplicated_row_is_replicated_across_partitions(spark):
    rows = [(1, "one two", "a")] * 10_007 + [(2, "three four five", "a")]
    docs = table(spark, rows, "doc_id bigint, text string, source string")
    mixed_rows = (
        mix_sources(docs, [1], share=2)
        .documents()
        .selectExpr("doc_id", "spark_partition_id()")
        .collect()
    )
    assert Counter(doc_id for doc_id, _ in mixed_rows) == {1: 20_014, 2: 2}
    assert (
        max(Counter(partition_id for _, partition_id in mixed_rows).values())
        < len(mixed_rows) / 3
    )
