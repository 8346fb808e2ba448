"""Parse semi-structured JSON into `map<string, variant>` records.

Unlike a struct or a map of strings, a map of variants distinguishes four cases: a missing key,
an explicit null, a list, and a string that only looks like a list.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    coalesce,
    concat,
    expr,
    from_json,
    get,
    is_variant_null,
    lit,
    map_contains_key,
    map_entries,
    map_from_arrays,
    map_from_entries,
    map_keys,
    map_values,
    parse_json,
    regexp_replace,
    schema_of_variant,
    size,
    substr,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
    zip_with,
)

from reelmill.functions.expressions import let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Types that `schema_of_variant` reports for a string and for an integer of any length.
_TEXT_TYPES_PATTERN = r"^(?:STRING|BIGINT|DECIMAL\((?:19|[23][0-9]),0\))$"

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_TAG = "s"

# Integers longer than 38 digits lose precision when stored in a variant.
_LONG_INTEGER_PATTERN = "-?[0-9]{39,}"


def _parse_strict(text: Column, dtype: str) -> Column:
    """Parse exactly one JSON object or array. Returns null for malformed input or trailing content.

    Spark's parser ignores anything after the first value, so this parses `[text, sentinel]` and checks that
    the sentinel is the second element. The sentinel is the input's own hash, so the input cannot contain it.
    """
    sentinel = xxhash64(text).cast("string")
    is_map = dtype.startswith("map")
    prefix, suffix = (',{"', '":0}]') if is_map else (',["', '"]]')
    wrapped = concat(lit("["), text, lit(prefix), sentinel, lit(suffix))
    parsed = from_json(wrapped, f"array<{dtype}>", _STRICT_JSON_OPTIONS)
    contains = map_contains_key if is_map else array_contains
    return let(parsed, lambda pair: when(contains(get(pair, 1), sentinel), pair[0]))


def _dedupe_map_keys(record: Column) -> Column:
    keys = map_keys(record)
    last_entries = F.filter(
        map_entries(record),
        lambda entry, i: ~array_contains(
            F.slice(keys, i + 2, size(keys)), entry["key"]
        ),
    )
    return when(size(array_distinct(keys)) == size(keys), record).otherwise(
        map_from_entries(last_entries)
    )


def _as_variant(value: Column, tagged: Column) -> Column:
    """Convert a stringified JSON value to a variant. `tagged` is the same value with `_TAG` prefixed to each string."""
    strings = F.filter(
        from_json(tagged, "array<string>"), lambda element: element.startswith(_TAG)
    )
    untagged = to_json(
        transform(strings, lambda element: substr(element, lit(len(_TAG) + 1)))
    )
    fallback = (
        when(value.isNull(), "null")
        .when(value.startswith("["), untagged)
        .otherwise("{}")
    )
    is_text = tagged.startswith(_TAG) | value.rlike(f"^{_LONG_INTEGER_PATTERN}$")
    return when(is_text, value.cast("variant")).otherwise(
        coalesce(try_parse_json(value), parse_json(fallback))
    )


def _parse_value_by_value(text: Column) -> Column:
    def parse_string_map(source: Column) -> Column:
        return let(_parse_strict(source, "map<string,string>"), _dedupe_map_keys)

    def to_variant_map(string_map: Column) -> Column:
        tagged = map_values(
            parse_string_map(regexp_replace(text, _STRING_PATTERN, f'"{_TAG}$1"'))
        )
        return map_from_arrays(
            map_keys(string_map), zip_with(map_values(string_map), tagged, _as_variant)
        )

    return let(parse_string_map(text), to_variant_map)


def parse_record(text: Column) -> Column:
    """Parse exactly one JSON object into a record, or return null. Duplicate keys keep their last value.

    Values that a variant cannot represent go through a fallback parse: an oversized integer becomes a string,
    and a value with duplicate keys in a nested object keeps only its JSON type and, for a list, its strings.
    """
    parsed = let(_parse_strict(text, "map<string,variant>"), _dedupe_map_keys)
    return coalesce(
        when(~text.rlike(rf":\s*{_LONG_INTEGER_PATTERN}"), parsed),
        _parse_value_by_value(text),
    )


def array_elements(text: Column) -> Column:
    """Parse exactly one JSON array into an array of strings, or return null."""
    return _parse_strict(text, "array<string>")


def object_flags(text: Column, elements: Column) -> Column:
    """Flag which of the elements returned by `array_elements(text)` are JSON objects.

    Parsed strings are unquoted, so one that starts with a brace looks like an object. The input is
    reparsed with that brace masked, but only when it contains such a string.
    """
    leading_brace_pattern = r'"(?:\{|\\u007[bB])'
    masked = from_json(
        regexp_replace(text, leading_brace_pattern, '"_'), "array<string>"
    )
    unambiguous = when(text.rlike(leading_brace_pattern), masked).otherwise(elements)
    return transform(unambiguous, lambda element: element.substr(1, 1).eqNullSafe("{"))


def first_present(record: Column, keys: Column) -> Column:
    """Return the value of the first key in `keys` that exists in the record, even if that value is JSON null."""
    return aggregate(
        keys, expr("CAST(NULL AS variant)"), lambda acc, key: coalesce(acc, record[key])
    )


def is_filled(value: Column) -> Column:
    """Return whether the value is present and not JSON null. Empty strings and lists count as present."""
    return value.isNotNull() & ~is_variant_null(value)


def value_kind(value: Column) -> Column:
    """Classify a variant as `null`, `list` or `scalar`."""
    is_list = schema_of_variant(value).startswith("ARRAY")
    return when(~is_filled(value), "null").when(is_list, "list").otherwise("scalar")


def string_value(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def to_cell(value: Column) -> Column:
    """Normalize a variant to `array<string>`.

    A list keeps its strings in order, a string or integer becomes a single-element array, and anything else is null.
    """
    strings = F.filter(
        value.try_cast("array<variant>"),
        lambda element: schema_of_variant(element) == "STRING",
    )
    return let(
        schema_of_variant(value),
        lambda dtype: when(dtype == "ARRAY<STRING>", value.try_cast("array<string>"))
        .when(dtype.rlike(_TEXT_TYPES_PATTERN), array(value.try_cast("string")))
        .when(dtype.startswith("ARRAY"), strings.cast("array<string>")),
    )
