"""Tests for URL filtering. All URLs are synthetic."""

import math
from collections import Counter, defaultdict

import pytest

from reelmill.llm.queries import URL_RULES
from reelmill.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls, score_addresses
from tests.llm.corpora import prose, table
from tests.support import assert_same_rows, to_sorted_rows

SCHEMA = "page_id bigint, url string"


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            1,
            "https://A.Example.NET/en/x?q=/de/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        (2, "http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        (2, "http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        (3, "http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
        (4, "http://example.net?next=://x/", "example.net", "", None, ALLOW),
        (
            5,
            "x://É.org/fr/\n" + "a" * 20_000,
            "É.org",
            "/fr/\n" + "a" * 20_000,
            "org/fr/",
            ALLOW,
        ),
        (6, "http://example.com:80/de/", "example.com:80", "/de/", None, ALLOW),
        (
            None,
            "ftp://example.com/de/",
            "example.com",
            "/de/",
            "example.com/de/",
            BLOCK,
        ),
        (7, "example.net/", "", "", None, ALLOW),
        (8, None, "", "", None, ALLOW),
    ]
    classified_df = filter_urls(
        table(spark, [case[:2] for case in cases], SCHEMA), URL_RULES
    )
    assert_same_rows(
        classified_df.select(classified_df.columns[:5]),
        [(case[0], *case[2:]) for case in cases],
    )
    assert filter_urls(table(spark, [], SCHEMA), URL_RULES).count() == 0


def test_scores_match_reference_witten_bell_model(spark):
    rows = [
        (word, (ALLOW, BLOCK, None)[len(word) % 3]) for word in prose(1, 300).split()
    ]
    scored_rows = score_addresses(
        table(spark, rows, "address string, label string"), order=2
    ).collect()
    ngram_counts = defaultdict(Counter)

    def extract_ngrams(address: str):
        padded = f"\x02\x02{address}\x03"
        return [
            ([padded[i - context_len : i] for context_len in range(3)], padded[i])
            for i in range(2, len(padded))
        ]

    def log_probability(label: str, contexts: list[str], character: str) -> float:
        probability = 1 / 256
        for counts in filter(
            None, (ngram_counts[label, context] for context in contexts)
        ):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        return math.log(probability)

    for row in scored_rows:
        for contexts, character in [] if row.held_out else extract_ngrams(row.address):
            for context in contexts:
                ngram_counts[row.label, context][character] += 1
    assert len(scored_rows) == len(set(rows))
    for row in scored_rows:
        log_ratios = [
            log_probability(BLOCK, *ngram) - log_probability(ALLOW, *ngram)
            for ngram in extract_ngrams(row.address)
        ]
        assert row.log_ratio == pytest.approx(
            sum(log_ratios) / len(log_ratios), abs=1e-5
        )


def test_unmatched_urls_are_classified_by_similarity_to_matched_urls(spark):
    templates = {
        BLOCK: "win-{}-casino.{}/bonus/free-spins",
        ALLOW: "{}-library.{}/articles/history",
    }
    rows = [
        (
            i * 2 + (verdict == BLOCK),
            "https://" + template.format(word, verdict if i % 4 else "test"),
        )
        for i, word in enumerate(prose(2, 200).split())
        for verdict, template in templates.items()
    ]
    classified_df = filter_urls(
        table(spark, rows, SCHEMA),
        [UrlRule(verdict, verdict, "/") for verdict in templates],
    )
    unmatched_rows = to_sorted_rows(
        classified_df.filter("rule IS NULL").select("page_id", "verdict")
    )
    assert len(unmatched_rows) == 100 and all(
        (verdict == BLOCK) == page_id % 2 for page_id, verdict in unmatched_rows
    )
