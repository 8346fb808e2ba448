"""Tests for secret scanning and redaction. All credentials are synthetic."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmill.llm.queries import secret_report
from reelmill.llm.secret_scan import RULES, find_secrets, redact_secrets
from reelmill.llm.trigrams import MATCH_ALL, TrigramIndex, trigram_query
from tests.llm import brute_force
from tests.llm.corpora import make_edge_case_rows, prose, table
from tests.support import assert_same_rows, to_sorted_rows

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "EXAMPLE0" * 2


def candidates(pattern: re.Pattern, texts: list[str | None]) -> list[int]:
    query = trigram_query(pattern)
    return (
        TrigramIndex(pa.array(texts, pa.string()), query.trigrams())
        .candidates(query)
        .tolist()
    )


@pytest.mark.parametrize(
    "pattern",
    [
        "abc",
        "(?i)ab?cK",
        "a(bc|é|ck)+a",
        "[ab]{2}c[^a]kab",
        r"\babc|k",
        "ab(?=c)ck*",
        "(abc)*(?i:ABk)",
        "(?ai)kab.*?é",
    ],
)
@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "b", "c", "k", "ab", "abc", "\u212a", "é", " ", "A"])
        ),
        min_size=40,
    )
)
def test_trigram_index_has_no_false_negatives(pattern, fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    matching_indices = {i for i, text in enumerate(texts) if re.search(pattern, text)}
    assert matching_indices <= set(candidates(re.compile(pattern), texts))


def test_index_prunes_candidates_unless_rule_has_no_required_trigram():
    texts = [prose(1, 500), "my Api_Key", None, "pass", "word", ACCESS, ""]
    patterns = {rule.kind: re.compile(rule.pattern, re.ASCII) for rule in RULES}
    assert (
        candidates(patterns["assign"], texts),
        candidates(patterns["access"], texts),
    ) == ([1], [5])
    assert [
        kind
        for kind, pattern in patterns.items()
        if trigram_query(pattern) == MATCH_ALL
    ] == ["hex"]


def test_secret_report_matches_brute_force(spark, tmp_path):
    texts = [
        f'😀 TOKEN" = "{HEX}" and {ACCESS}, {ACCESS[:15]}, {HEX[:31]}',
        "secret=token=1 passwd:1234567 apikey : 'abcdefgh' to\u212aen=abcdefgh password=\nabcdefgh",
        f"{prose(1, 30_000)} {HEX}api_key={ACCESS}",
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts)]
    expected = []
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    for doc_id, text in rows:
        spans = brute_force.find_base_secrets(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(secret_report(spark, str(tmp_path)), expected)


def test_detects_additional_credential_types(spark):
    samples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nAAAA\n-----END RSA PRIVATE KEY-----",
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "X" * 12,
        "google": "AIza" + "X" * 35,
        "stripe": "sk_live_" + "X" * 16,
        "jwt": ".".join(["eyJ" + "X" * 9] * 3),
        "url_login": "://me:example@",
    }
    secrets_df = find_secrets(table(spark, list(enumerate(samples.values())))).select(
        "doc_id", "secrets"
    )
    assert [spans for _, spans in to_sorted_rows(secrets_df)] == [
        [(kind, 0, len(text))] for kind, text in samples.items()
    ]


def test_redaction_changes_only_secrets(spark):
    docs_df = table(
        spark, [*make_edge_case_rows(), (1, f"{ACCESS} é token={HEX}, {HEX}")]
    )
    expected_df = table(
        spark,
        [*make_edge_case_rows(), (1, "[REDACTED] é token=[REDACTED], [REDACTED]")],
    )
    assert_same_rows(redact_secrets(docs_df), expected_df)
    assert find_secrets(table(spark, [])).collect() == []


def test_redacted_code_stays_well_formed_and_has_no_findings(spark):
    template = (
        '{{"api_key": "{}", "url": "https://me:{}@example.com/", "passwd": "short"}}'
    )
    redacted_df = redact_secrets(
        table(spark, [(1, template.format(f"x{HEX}y", "made[up"))])
    )
    assert to_sorted_rows(find_secrets(redacted_df).select("text", "secrets")) == [
        (template.format(*["[REDACTED]"] * 2), [])
    ]
