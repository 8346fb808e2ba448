import pytest

from reelmill.llm.license_notices import NOTICES
from reelmill.llm.licenses import WINDOW, bands_needed, scan_licenses
from reelmill.llm.queries import license_report, read_corpus
from tests.llm.corpora import make_edge_case_rows, prose, table
from tests.support import assert_same_rows, get_executed_plan, to_sorted_rows

# "Kiln" is a fictional program name used for testing.
GPL_HEADER = """Kiln is free software: you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version. Kiln is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
details. You should have received a copy of the GNU General Public License along with Kiln."""

ORIGINAL_ISC = """Permission to use, copy, modify, and distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""


def detect_licenses(spark, texts: list[str]) -> list[list[str]]:
    return [
        names
        for _, names, _ in to_sorted_rows(
            scan_licenses(table(spark, list(enumerate(texts))))
        )
    ]


def test_detects_every_notice_at_any_window_offset(spark):
    cases = [
        (notice, offset) for notice in NOTICES for offset in range(0, WINDOW + 1, 3)
    ]
    texts = [
        f"{prose(1, offset)} {text.upper()}\n{prose(2, offset % 5)}"
        for (_, text), offset in cases
    ]
    actual = to_sorted_rows(scan_licenses(table(spark, list(enumerate(texts)))))
    assert [matches for *_, matches in actual] == [
        [(name, 1.0, offset)] for (name, _), offset in cases
    ]


def test_containment_accepts_small_edits_but_not_fragments_or_scattered_phrases(spark):
    words = prose(7, 200).split()
    rows = [
        (1, " ".join([*words[:90], "changed", *words[91:]])),
        (2, " ".join(words[:120])),
        (
            3,
            f" {prose(8, 300)} ".join(
                " ".join(words[start : start + 52]) for start in range(0, 200, 50)
            ),
        ),
    ]
    actual = to_sorted_rows(
        scan_licenses(table(spark, rows), [("Made-Up", " ".join(words))])
    )
    assert [matches for *_, matches in actual] == [[("Made-Up", 195 / 198, 0)], [], []]


def test_standard_headers_report_correct_license_and_version(spark):
    gpl_v2 = GPL_HEADER.format(2)
    gpl_v3 = GPL_HEADER.format(3)
    distant_notices = (
        f"{gpl_v3} {prose(1, 500)} terms of the GNU General Public License as published"
    )
    actual = detect_licenses(
        spark, [ORIGINAL_ISC, gpl_v2, gpl_v3, f"{gpl_v2} {gpl_v3}", distant_notices]
    )
    assert actual == [
        ["ISC"],
        ["GPL-2.0"],
        ["GPL-3.0"],
        ["GPL-2.0", "GPL-3.0"],
        ["GPL-1.0-or-later", "GPL-3.0"],
    ]


def test_detects_lightly_edited_full_notices(spark):
    full_notices = [
        (name, text.split()) for name, text in NOTICES if len(text.split()) > 60
    ]
    assert {name for name, _ in full_notices} >= {
        "MIT",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "ISC",
        "Apache-2.0",
        "GPL-3.0",
    }
    # Apply synthetic edits by replacing every 30th word.
    texts = [
        " ".join("changed" if i % 30 == 4 else word for i, word in enumerate(words))
        for _, words in full_notices
    ]
    assert detect_licenses(spark, texts) == [[name] for name, _ in full_notices]


def test_preserves_edge_case_rows_and_scans_long_text_in_full(spark):
    licensed_rows = [
        (
            None,
            f"{prose(1, 40_000)} All rights reserved. Released under the MIT License.",
        )
    ] * 2
    expected = [(doc_id, []) for doc_id, _ in make_edge_case_rows()] + [
        (None, ["LicenseRef-All-Rights-Reserved", "MIT"])
    ] * 2
    assert_same_rows(
        scan_licenses(table(spark, make_edge_case_rows() + licensed_rows)).drop(
            "matches"
        ),
        expected,
    )
    assert scan_licenses(table(spark, [])).count() == 0


def test_band_count_meets_target_false_negative_rate():
    assert (1 - 1 / WINDOW) ** bands_needed(1, containment=1, miss=1e-6) <= 1e-6
    assert bands_needed(4, 1, 1e-6, band_rows=2) > bands_needed(4, 1, 1e-6)


def test_rejects_notice_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(table(spark, []), [("MIT", "MIT License")])


def test_sample_corpus_scan_runs_in_jvm_and_finds_all_apache_notices(spark, sample_dir):
    report = license_report(spark, sample_dir)
    docs = read_corpus(spark, sample_dir)
    actual = report.filter("array_contains(licenses, 'Apache-2.0')").select("doc_id")
    assert (
        to_sorted_rows(actual)
        == to_sorted_rows(
            docs.filter("text LIKE '%Apache License, Version 2.0%'").select("doc_id")
        )
        != []
    )
    assert not any(
        node in get_executed_plan(report)
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
