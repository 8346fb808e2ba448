"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmill.llm.queries import read_corpus
from reelmill.sql import build_statement
from tests.support import assert_same_rows

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "size",
    "kept",
    "failures",
    "n_words",
    "score",
    "ids",
    "secrets",
    "place",
    "odd.name",
)


def prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices("abcdeéfghijklmno", k=rng.randint(3, 8)))
            for _ in range(num_words)
        )
        + "."
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = rng.choice(["", "other", f"word{rng.random()}"])
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blank text, very long text, duplicate rows and IDs, and unusual characters."""
    return [
        (-3, None),
        (-2, ""),
        (-1, " \t\r\n\x0b\x0c"),
        (None, prose(901, 60)),
        (None, prose(902, 60)),
        (900, prose(902, 60)),
        (None, None),
        (901, prose(903, 70)),
        (901, prose(903, 70)),
        (901, prose(904, 50)),
        (902, prose(905, 30_000)),
        (903, "x" * 5000),
        (904, "Ab cD"),
        (905, "aB\n\nCd"),
        (906, "É\u00a0ü\u2028😀\x00 中文\x1c İ\u0085 " * 12),
    ]


def table(
    spark, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame from `rows` in at most three partitions, with `CONFLICTING_COLUMNS` added."""
    empty_df = spark.createDataFrame([], schema)
    df = (
        spark.createDataFrame(pa.table(dict(zip(empty_df.columns, zip(*rows)))), schema)
        if rows
        else empty_df.limit(0)
    )
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    ).coalesce(3)


def assert_matches_statement(query, spark, data_dir: str) -> None:
    """Assert that a query over `documents` matches DuckDB's result for the `.sql` file of the same name."""
    result = query(spark, data_dir)
    with duckdb.connect() as conn:
        conn.register("documents", read_corpus(spark, data_dir).toArrow())
        expected = conn.sql(build_statement(query.__name__))
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())
