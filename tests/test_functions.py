"""Tests for column functions, using hand-computed cases and text round trips.

The malformed inputs are synthetic.
"""

import json
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import struct, to_json, transform

from reelmill.functions import casts, csv_text, dates, json_text, patterns, text
from reelmill.functions.durations import extract_duration_parts, parse_duration
from reelmill.functions.money import (
    collapse_money_range,
    extract_money_text,
    parse_money,
)
from tests.odd_tables import to_csv_text as render_csv
from tests.support import evaluate

few_large_examples = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def many(strategy):
    return st.lists(strategy, min_size=20, max_size=60)


def check(spark, function, cases: dict, dtype: str = "string") -> None:
    assert dict(zip(cases, evaluate(spark, function, cases, dtype))) == cases


def read_date(column):
    return dates.parse_mixed_dates(dates.extract_date_text(column))


def test_parse_money(spark):
    cases = {
        "$12.5 million": 12_500_000,
        "$1.5 Billion": 1_500_000_000,
        "$3 millon": 3_000_000,
        "$1,234,567": 1_234_567,
        "US$4\xa0million (est.)": 4_000_000,
        "$10–12 million": 12_000_000,
        "$5[1] million": 5_000_000,
        "$2 million or $3 million": 2_000_000,
        "$1.234": 1.234,
        "$1,234,567 million": 1234,
        "$1 million\r2-3 million": 3_000_000,
        "$1 million\n2-3 million": 1_000_000,
    }
    unparseable = [
        "$5 million (1990–91)",
        "$1.234.567",
        "$1,234 million",
        "$500",
        "£5 million",
        "$5-million",
        "",
        None,
    ]
    check(spark, parse_money, cases | dict.fromkeys(unparseable))


def test_money_range_collapsing_and_text_extraction(spark):
    check(spark, collapse_money_range, {"about $10—12 million": "about $12 million"})
    check(
        spark, extract_money_text, {"US$ 4 MILLION or so": "$ 4 MILLION", "none": None}
    )


def test_parse_mixed_dates(spark):
    cases = {
        "July 14, 1996": date(1996, 7, 14),
        "July\xa014,\xa01996": date(1996, 7, 14),
        "1996/07/14": date(1996, 7, 14),
        "14 July 1996": date(1996, 7, 1),
        "July 4, 1996": date(1996, 1, 1),
        "1996-07-04": date(1996, 1, 1),
        "1995 (festival), July 14, 1996": date(1995, 1, 1),
    }
    check(
        spark,
        read_date,
        cases
        | dict.fromkeys(
            ["unreleased", "February 30, 1996", "1996-13-10", "0000", None]
        ),
    )


def test_parse_duration(spark):
    cases = {
        "102 minutes": 102,
        "1 hour 45 minutes": 105,
        "2h": 120,
        "98 min 120 min": 98,
        "90–95 minutes": 95,
        "1 hour and 30 minutes": 60,
        "1.5 hours": 300,
        "102 Minutes": 0,
        "": 0,
        None: None,
    }
    check(spark, parse_duration, cases)
    check(
        spark,
        extract_duration_parts,
        {"1 hr 5": ("1", "5", ""), "7 min": ("", "", "7")},
    )


@few_large_examples
@given(many(st.integers(1000, 10**15)))
def test_amounts_with_thousands_separators_round_trip(spark, amounts):
    assert (
        evaluate(spark, parse_money, [f"US${amount:,}[2] (est.)" for amount in amounts])
        == amounts
    )


@few_large_examples
@given(
    many(st.dates(date(1000, 1, 1)).map(lambda day: day.replace(day=max(day.day, 10))))
)
def test_full_dates_round_trip(spark, days):
    long_form_dates = [
        f"{patterns.MONTHS[day.month - 1]} {day.day}, {day.year}" for day in days
    ]
    assert (
        evaluate(spark, read_date, long_form_dates + [day.isoformat() for day in days])
        == days + days
    )


@few_large_examples
@given(many(st.integers(0, 5000)))
def test_hours_and_minutes_round_trip(spark, minutes):
    assert (
        evaluate(
            spark,
            parse_duration,
            [f"{total // 60} hours {total % 60} minutes" for total in minutes],
        )
        == minutes
    )


@few_large_examples
@given(
    many(st.lists(st.text(alphabet='a ,"\r\n\\é', max_size=6), min_size=2, max_size=4))
)
def test_csv_round_trip(spark, rows):
    def parse_csv(content):
        records = csv_text.split_records(content)
        return transform(
            records,
            lambda record: transform(
                csv_text.split_fields(record), csv_text.field_value
            ),
        )

    assert evaluate(spark, parse_csv, [render_csv(rows)]) == [
        [[field or None for field in row] for row in rows]
    ]


def test_split_records_preserves_long_quoted_field(spark):
    field = '"' + 'x""\n' * 100_000 + '"'
    assert evaluate(spark, csv_text.split_records, [f"a,{field}\nb"]) == [
        [f"a,{field}", "b"]
    ]


def test_text_cleaning(spark):
    check(
        spark,
        text.extract_id,
        {"/title/tt12345678/": "tt1234567", "TT1234567": None, "tt123456": None},
    )
    check(spark, text.strip_citations, {"Ada[1]\xa0 Vell[a]": "AdaVell[a]"})
    check(spark, text.trim_white_space, {"\xa0\t a b\u2003\n": "a b"})
    check(spark, text.strip_carriage_return, {"a\r\r": "a\r", "a": "a"})
    assert evaluate(
        spark, text.flatten_text, [["a", "b"], [], None], "array<string>"
    ) == ["a b", "", None]


def test_lenient_casts(spark):
    check(
        spark,
        casts.parse_int,
        {"+007": 7, "-1": -1} | dict.fromkeys(["1.0", "1\n", " 1", "٣", str(2**63)]),
    )
    check(
        spark,
        casts.parse_number,
        {"2e-06": 2e-6, ".5": 0.5}
        | dict.fromkeys(["1e999", "NaN", "1d", "0x1p3", "."]),
    )
    check(
        spark,
        casts.parse_date,
        {"2024-02-29": date(2024, 2, 29)}
        | dict.fromkeys(["2023-02-29", "2024-2-9", "2024"]),
    )
    check(spark, casts.to_number_or, {"3": 3, "": 0, "x": 0, None: 0})
    check(spark, casts.text_flag, {"True": True, "true": False, None: False})


@pytest.mark.parametrize(
    ("cast", "cases"),
    [
        (
            casts.strict_int,
            {" 12 ": (12, None), "3.5": (None, "not_integer"), None: (None, "missing")},
        ),
        (
            casts.strict_optional_int,
            {"7": (7, None), "": (None, None), "x": (None, "not_integer")},
        ),
        (
            casts.strict_number,
            {"1.5": (1.5, None), "NA": (None, None), "rising": (None, "not_number")},
        ),
        (
            casts.strict_date,
            {
                "2001-02-03": (date(2001, 2, 3), None),
                "null": (None, None),
                "soon": (None, "not_date"),
            },
        ),
    ],
)
def test_strict_casts_return_value_or_error_code(spark, cast, cases):
    check(
        spark,
        lambda column: struct(
            cast.value(column), cast.fault(column, cast.value(column))
        ),
        cases,
    )


def test_epoch_conversions_ignore_session_time_zone(spark):
    max_epoch = dates.MAX_EPOCH_SECONDS
    timestamp_cases = {
        0: datetime(1970, 1, 1),
        max_epoch: datetime(9999, 12, 31, 23, 59, 59),
        max_epoch + 1: None,
        -1: None,
        None: None,
    }
    check(spark, dates.epoch_to_timestamp, timestamp_cases, "bigint")
    check(
        spark,
        dates.epoch_to_date,
        {86_399: date(1970, 1, 1), max_epoch: date(9999, 12, 31), 2**62: None},
        "bigint",
    )
    epoch_cases = {
        datetime(1970, 1, 2, 0, 0, 1, 999_999): 86_401,
        datetime(1969, 12, 31, 23, 59, 59, 500_000): -1,
    }
    check(spark, dates.timestamp_to_epoch, epoch_cases, "timestamp_ntz")


def test_parse_record_requires_single_complete_json_object(spark):
    malformed = [
        '{"a":1} x',
        '{"a":1}{}',
        '{"a":1},{}',
        '{"a":1}]',
        '{"a":1},{"end of the parsed text":0}',
        '{"a":1},{"end of the parsed text":0}]',
        '{"a":{"b":1,"b":2}} x',
        '{"a":1,}',
        '{"a":NaN}',
        "{'a':1}",
        "[{}]",
        "null",
        "",
    ]
    valid = {" {} ": "{}", '{"a":1,"b":null,"a":[2]}': '{"b":null,"a":[2]}'}
    check(
        spark,
        lambda column: to_json(json_text.parse_record(column)),
        valid | dict.fromkeys(malformed),
    )


def test_duplicate_key_in_nested_object_does_not_affect_other_values(spark):
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    other_fields = (
        r'"text":"{\"s\":1}","list":["x",2],"none":null,"number":2.5,"digits":"12"'
    )
    cases = {
        f'{{"a":0,"a":{{"b":1,"b":2}},{other_fields}}}': f'{{"a":{{}},{other_fields}}}',
        '{"a":["so",{"b":1,"b":2},3,""]}': '{"a":["so",""]}',
    }
    check(spark, lambda column: to_json(json_text.parse_record(column)), cases)


def test_cells_distinguish_json_value_types(spark):
    def describe_value(column):
        value = json_text.parse_record(column)["key"]
        return struct(
            json_text.value_kind(value),
            json_text.to_cell(value),
            json_text.string_value(value),
        )

    cases = [
        ('["a"]', ("scalar", ['["a"]'], '["a"]')),
        (["a", 1, None, ["b"], "c"], ("list", ["a", "c"], None)),
        ([], ("list", [], None)),
        (1984, ("scalar", ["1984"], None)),
        (10**25, ("scalar", [str(10**25)], None)),
        (-(10**45), ("scalar", [str(-(10**45))], str(-(10**45)))),
        (2.0, ("scalar", None, None)),
        (True, ("scalar", None, None)),
        (None, ("null", None, None)),
    ]
    check(
        spark,
        describe_value,
        {json.dumps({"key": value}): expected for value, expected in cases},
    )
