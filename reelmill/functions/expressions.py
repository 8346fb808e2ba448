"""General helpers for building expressions."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, assert_true, from_json, lit, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once no matter how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def constant_array(values: Iterable, element_type: str = "string") -> Column:
    """Build an array literal from a single JSON string, avoiding the per-element JVM calls made by `lit`."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def holds(condition: Column, error_message: Column) -> Column:
    """Build a filter predicate that keeps every row but fails the job if any row violates `condition`.

    The assertion is used as a filter because a projected column could be pruned.
    """
    return assert_true(condition, error_message).isNull()
