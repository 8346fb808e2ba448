"""Tests for record, column, aggregation and join operators."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import col, count, to_json, when

from reelmill.errors import MissingColumnError
from reelmill.operators import aggregates, columns, joins, records
from reelmill.operators.quality import split_rejects
from reelmill.sources.scrape import parse_records
from tests.support import assert_same_rows, to_sorted_rows, settings


def make_records(spark, *objects):
    rows = [(record_no, json.dumps(value)) for record_no, value in enumerate(objects)]
    return parse_records(
        spark.createDataFrame(rows, "record_no int, record_json string")
    ).drop("record_json")


def collect_json_objects(df, column="rec"):
    return [
        text and json.loads(text)
        for (text,) in df.orderBy("record_no").select(to_json(column)).collect()
    ]


def test_key_with_null_value_counts_as_present(spark):
    df = make_records(
        spark,
        {"a": None, "id": 1},
        {"b": 1, "id": None},
        {"a": 1},
        {"A": 1, "id": 1},
        {"a": 1, "id": 1, "x": None},
        [],
    )
    assert to_sorted_rows(
        records.filter_key_presence(df, ["a", "b"], ["id"], ["x"]).select("record_no")
    ) == [(0,), (1,)]


def test_fold_keys_to_map_removes_keys_from_record(spark):
    df = make_records(
        spark, {"French": "X", "Hangul": ["Y"], "title": "Z"}, {"title": "W"}
    )
    result_df = records.fold_keys_to_map(df, ["French", "Hangul"], "alt")
    assert collect_json_objects(result_df) == [{"title": "Z"}, {"title": "W"}]
    assert collect_json_objects(result_df, "alt") == [
        {"French": "X", "Hangul": ["Y"]},
        None,
    ]


def test_merge_synonym_keys_uses_highest_priority_key_even_if_null(spark):
    df = make_records(
        spark,
        {"weak": "A", "strong": None, "target": "C"},
        {"weak": "A", "target": "C"},
        {"other": 1},
    )
    merged_df = records.merge_synonym_keys(df, {"target": ["strong", "weak"]})
    assert collect_json_objects(merged_df) == [
        {"target": None},
        {"target": "A"},
        {"other": 1},
    ]


def test_colliding_keys_get_unique_column_names(spark):
    wide_df = records.records_to_table(
        make_records(
            spark, {"Budget": "a", "budget": ["b"]}, {"Budget ": 3, "record_no": "x"}
        )
    )
    assert wide_df.columns == [
        "record_no",
        "budget",
        "budget_2",
        "budget_3",
        "record_no_2",
    ]
    assert to_sorted_rows(records.table_to_cells(wide_df, ["record_no"]).dropna()) == [
        (0, "Budget", ["a"]),
        (0, "budget", ["b"]),
        (1, "Budget ", ["3"]),
        (1, "record_no", ["x"]),
    ]


def test_prunes_column_with_exactly_90_percent_nulls(spark):
    df = spark.range(10).selectExpr(
        "if(id < 2, id, NULL) AS `eight.nulls`", "if(id < 1, id, NULL) AS `nine.nulls`"
    )
    assert to_sorted_rows(aggregates.null_profile(df)) == [
        ("eight.nulls", 10, 8),
        ("nine.nulls", 10, 9),
    ]
    sparse_df = make_records(
        spark, {"eight": 1, "nine": 1}, {"eight": "", "nine": None}, *[{}] * 8
    )
    assert records.prune_sparse_columns(sparse_df).columns == ["record_no", "eight"]


def test_deduplication_keeps_whole_rows_and_groups_null_keys(spark):
    df = spark.createDataFrame(
        [(2, "a", "x"), (1, "a", None), (4, None, "y"), (3, None, "z")],
        "n int, key string, v string",
    )
    deduped_df = aggregates.dedupe_keep_first(df, ["key"], ["n"], copies=count("*"))
    assert to_sorted_rows(deduped_df) == [(1, "a", None, 2), (3, None, "z", 2)]
    assert to_sorted_rows(aggregates.dedupe_keep_last(df, ["key"], ["n"])) == [
        (2, "a", "x"),
        (4, None, "y"),
    ]


def test_pivots_counts_and_joins_histogram(spark):
    votes_df = spark.createDataFrame(
        [
            (7, 1, 4.0),
            (7, 1, 4.0),
            (8, 1, 0.5),
            (None, 3, 0.5),
            (9, None, 4.0),
            (9, 1, None),
            (9, 1, float("nan")),
        ],
        "user int, film int, rating double",
    )
    pivoted_df = aggregates.pivot_counts(
        aggregates.count_by(votes_df, ["film", "rating"], "user"), "film", "rating"
    )
    histogram_df = columns.prefix_columns(
        pivoted_df, "rating_", ["film"], decimal_sep="."
    )
    assert histogram_df.columns == ["film", "rating_0.5", "rating_4.0"]
    assert to_sorted_rows(histogram_df) == [(1, 1, 2), (3, 0, None)]
    films_df = spark.createDataFrame(
        [(None, 1), (None, 2), (5, None)], "budget int, id int"
    )
    assert to_sorted_rows(
        joins.attach_histogram(films_df, histogram_df, "id", "film")
    ) == [
        (None, 1, 1, 2),
        (None, 2, 0, 0),
        (5, None, 0, 0),
    ]


def test_exceeding_pivot_limit_raises_instead_of_truncating(spark):
    with settings(spark, {"spark.sql.pivotMaxValues": "3"}), pytest.raises(
        ValueError, match="more than 3"
    ):
        aggregates.column_values(spark.range(4), "id")


def test_value_counts_distinguishes_lists_from_strings(spark):
    df = make_records(
        spark, {"k": ["a"]}, {"k": ["a"]}, {"k": "a"}, {"k": None}, {}
    ).selectExpr("rec['k'] AS k")
    assert to_sorted_rows(aggregates.value_counts(df, "k")) == [
        ('"a"', 1),
        ('["a"]', 2),
        ("null", 2),
    ]


@pytest.mark.parametrize(
    "step",
    [
        lambda df: columns.drop_columns(df, ["ID"]),
        lambda df: columns.select_ordered(df, ["id", "ID"]),
        lambda df: columns.rename_columns(df, {"ID": "x"}),
        lambda df: columns.clean_money_column(df, "ID", "x"),
    ],
)
def test_missing_column_error_includes_column_name(spark, step):
    with pytest.raises(MissingColumnError, match="ID"):
        step(spark.range(1))


def test_clean_money_column_allows_case_only_rename(spark):
    df = spark.createDataFrame([(["$4", "million"],), (None,)], "Budget array<string>")
    cleaned_df = columns.clean_money_column(df, "Budget", "budget")
    assert (cleaned_df.columns, to_sorted_rows(cleaned_df)) == (
        ["budget"],
        [(None,), (4e6,)],
    )


def test_filter_adult_keeps_only_exact_false_flag(spark):
    df = spark.createDataFrame(
        list(enumerate(["False", "True", "false", "False ", None])),
        "n int, adult string",
    )
    assert to_sorted_rows(columns.filter_adult(df)) == [(0,)]


def test_drop_date_conflicts_uses_exclusive_bounds_and_keeps_nulls(spark):
    after = date(1996, 1, 1)
    before = date(1965, 1, 1)
    old_date = date(1964, 12, 31)
    valid_rows = [
        (after, old_date),
        (None, old_date),
        (date(1996, 1, 2), before),
        (date(1996, 1, 2), None),
    ]
    df = spark.createDataFrame(
        [*valid_rows, (date(1996, 1, 2), old_date)], "late date, early date"
    )
    assert_same_rows(
        columns.drop_date_conflicts(df, "late", after, "early", before), valid_rows
    )


def test_fill_zero_from_replaces_only_zeros(spark):
    df = spark.createDataFrame(
        [(1, 0, 7), (2, 5, 7), (3, None, 7), (4, 0, None)], "n int, own int, spare int"
    )
    assert to_sorted_rows(columns.fill_zero_from(df, {"own": "spare"})) == [
        (1, 7),
        (2, 5),
        (3, None),
        (4, None),
    ]


def test_encodes_nested_columns_as_compact_json(spark):
    df = spark.createDataFrame(
        [(1, ['é "q"', "\n"]), (2, []), (3, None)], "n int, names array<string>"
    )
    assert to_sorted_rows(columns.encode_nested_columns(df)) == [
        (1, '["é \\"q\\"","\\n"]'),
        (2, "[]"),
        (3, None),
    ]


def test_join_sources_with_column_suffixes_and_optional_null_safe_keys(spark):
    left_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, v int")
    right_df = spark.createDataFrame(
        [("a", 3), ("a", 4), (None, 5)], "key string, v int"
    )
    suffixed_dfs = joins.suffix_overlaps(left_df, right_df, "key", ("_l", "_r"))
    assert joins.join_sources(*suffixed_dfs, "key").columns == ["key", "v_l", "v_r"]
    assert to_sorted_rows(joins.join_sources(*suffixed_dfs, "key")) == [
        ("a", 1, 3),
        ("a", 1, 4),
    ]
    assert to_sorted_rows(joins.join_sources(*suffixed_dfs, "key", null_safe=True)) == [
        (None, 2, 5),
        ("a", 1, 3),
        ("a", 1, 4),
    ]


def test_salted_many_to_many_join_matches_inner_join(spark):
    left_df = spark.range(90).selectExpr(
        "if(id < 60, 0, id % 7) AS key", "id div 2 AS l"
    )
    right_df = spark.range(50).selectExpr(
        "if(id < 25, 0, nullif(id % 9, 8)) AS key", "id AS r"
    )
    assert_same_rows(
        joins.join_many_to_many(left_df, right_df, ["key"], cell_rows=8),
        left_df.join(right_df, "key"),
    )


def test_split_rejects_reports_every_invalid_value(spark):
    df = spark.createDataFrame(
        [(1, "1", "2"), (2, "x", "y"), (3, None, "z")], "n int, a string, b string"
    )
    checks = {
        name: (col(name), when(col(name).rlike("[a-z]"), "letters")) for name in "ab"
    }
    valid_df, rejects_df = split_rejects(df, checks, ["n"])
    assert to_sorted_rows(valid_df) == [(1, "1", "2")]
    assert to_sorted_rows(rejects_df) == [
        (2, "a", "x", "letters"),
        (2, "b", "y", "letters"),
        (3, "b", "z", "letters"),
    ]
