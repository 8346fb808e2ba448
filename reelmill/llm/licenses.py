"""Detect license notices: retrieve templates by MinHash LSH over text windows, then verify by shingle containment.

Text windows overlap by half, and templates are indexed in chunks of half a window, so each chunk of a notice
is fully contained in some window. This gives a lower bound on their Jaccard similarity, and the number of bands
is derived from that bound and the accepted false negative rate. Texts are never shuffled: the templates are
broadcast, and only retrieved candidates are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from reelmill.functions.expressions import let
from reelmill.llm.columns import indexes, row_key, shingle_hashes, text_or_empty
from reelmill.llm.license_notices import NOTICES
from reelmill.operators.joins import join_lookup
from reelmill.workspace import create_report_df

SHINGLE_WORDS = 3
STRIDE = 8
WINDOW = 2 * STRIDE

# Limits the size of the broadcast index, which has about twenty rows per template word.
MAX_TEMPLATE_CHARS = 500_000

_MASK_BITS = 64


def bands_needed(
    min_shingles: int, containment: float, miss: float, band_rows: int = 1
) -> int:
    """Return the number of LSH bands needed for a false negative rate of at most `miss`.

    The bound holds for templates with at least `min_shingles` shingles. If a notice contains a fraction
    `containment` of its template's shingles, it contains at least that fraction of one of the template's chunks.
    """
    chunk_size = min(min_shingles, STRIDE // 2)
    similarity = containment * chunk_size / (WINDOW + (1 - containment) * chunk_size)
    return math.ceil(math.log(miss) / math.log1p(-(similarity**band_rows)))


def _shingles(text: Column) -> Column:
    """Return shingle hashes, ignoring case and punctuation. The single-element explode prevents re-evaluation."""
    tokens = regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)
    return explode(
        array(let(tokens, lambda words: shingle_hashes(words, SHINGLE_WORDS)))
    )


def _band_keys(shingles: Column, num_bands: int, band_rows: int) -> Column:
    def min_hash(band: Column, row: int) -> Column:
        return array_min(
            transform(
                shingles, lambda shingle: xxhash64(shingle, band * band_rows + row)
            )
        )

    return transform(
        indexes(lit(num_bands)),
        lambda band: xxhash64(*(min_hash(band, r) for r in range(band_rows))),
    )


def _build_templates(
    spark: SparkSession, notices: Sequence[tuple[str, str]]
) -> DataFrame:
    if not 0 < sum(len(text) for _, text in notices) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the notices must have between 1 and {MAX_TEMPLATE_CHARS} characters in all"
        )
    rows = [(template_id, *notice) for template_id, notice in enumerate(notices)]
    templates = create_report_df(
        spark, rows, "template bigint, license string, wording string"
    )
    return templates.select(
        "template", "license", _shingles(col("wording")).alias("wanted")
    )


def _build_band_index(
    templates: DataFrame, num_bands: int, band_rows: int
) -> DataFrame:
    """Split templates evenly into chunks of at most `STRIDE` shingles and index them by `band_key`.

    `mask` is a bitmask of the templates that have the key, with bit 0 representing template id `lowest`.
    """
    chunks = (
        templates.selectExpr(
            "*", "size(wanted) AS n", f"int(ceil(size(wanted) / {STRIDE})) AS parts"
        )
        .selectExpr("*", "explode(sequence(0, parts - 1)) AS part")
        .selectExpr(
            "*",
            "int(part * n DIV parts) AS first",
            "int((part + 1) * n DIV parts) AS next",
        )
        .selectExpr("template", "slice(wanted, first + 1, next - first) AS piece")
    )
    keys = explode(
        let(col("piece"), lambda chunk: _band_keys(chunk, num_bands, band_rows))
    )
    keyed = chunks.select(
        keys.alias("band_key"), "template", expr(f"int(template % {_MASK_BITS}) AS bit")
    )
    return keyed.groupBy("band_key", expr("template - bit AS lowest")).agg(
        expr("bit_or(shiftleft(1L, bit)) mask")
    )


def _build_windows(docs: DataFrame, known: set[int], context_size: int) -> DataFrame:
    """Return each `window` of shingles with its context (`stretch`), which starts at word `offset`.

    The context extends the window by `context_size` shingles on each side. Windows with no `known` shingle
    cannot share a MinHash value with a template, so they are skipped.
    """
    is_known = f"shingle IN ({', '.join(f'{shingle}L' for shingle in sorted(known))})"
    strides = expr(
        f"array_compact(transform(shingles, (shingle, at) -> if({is_known}, int(at DIV {STRIDE}), NULL)))"
    )
    window_indices = flatten(
        transform(strides, lambda stride: array(greatest(stride - 1, lit(0)), stride))
    )

    def build_window(window_index: Column) -> Column:
        start = window_index * STRIDE
        offset = greatest(start - context_size, lit(0))
        return struct(
            F.slice("shingles", start + 1, WINDOW).alias("window"),
            F.slice(
                "shingles", offset + 1, start - offset + WINDOW + context_size
            ).alias("stretch"),
            offset.alias("offset"),
            start.alias("start"),
        )

    shingled = docs.select(row_key().alias("key"), "text").select(
        "key", _shingles(text_or_empty()).alias("shingles")
    )
    return shingled.select(
        "key", inline(transform(array_distinct(window_indices), build_window))
    )


def _dedupe_candidates(band_matches: DataFrame) -> DataFrame:
    """Return one row per window and `template`, regardless of how many bands they collided in."""
    masks = band_matches.groupBy("key", "stretch", "offset", "start", "lowest").agg(
        bit_or("mask").alias("mask")
    )
    bits = f"explode(filter(sequence(0, {_MASK_BITS - 1}), at -> getbit(mask, at) = 1)) AS bit"
    return masks.selectExpr("*", bits).withColumn(
        "template", col("lowest") + col("bit")
    )


def _verify_candidates(candidates: DataFrame, containment: float) -> DataFrame:
    """Keep candidates that meet the `containment` threshold within one template length of their window."""
    template_length = size("wanted")
    context_start = greatest(col("start") - template_length, lit(0))
    context = F.slice(
        "stretch",
        context_start - col("offset") + 1,
        col("start") - context_start + WINDOW + template_length,
    )
    matched_shingles = array_intersect(context, "wanted")
    scored = candidates.select(
        "key",
        "license",
        (size(matched_shingles) / size(array_distinct("wanted"))).alias("containment"),
        (context_start + array_position(context, get(matched_shingles, 0)) - 1).alias(
            "word"
        ),
        template_length.alias("length"),
        matched_shingles.alias("found"),
    )
    return scored.filter(col("containment") >= containment)


def _drop_subsumed_matches(verified: DataFrame, max_template_length: int) -> DataFrame:
    """Drop matches whose shingles are a strict subset of those of a nearby match for another license.

    Nearby means within twice the other match's template length. Related licenses share most of their text, so
    one notice can match several of their templates. Matches are bucketed by position (`zone`) before comparison,
    which keeps the work linear for texts with many notices.
    """
    bucket_expr = f"word DIV {2 * max_template_length}"
    bucketed = verified.selectExpr(
        "*", f"explode(sequence({bucket_expr} - 1, {bucket_expr} + 1)) AS zone"
    )
    match = expr(
        f"struct(license, containment, word, length, found, {bucket_expr} AS home)"
    )
    buckets = bucketed.groupBy("key", "zone").agg(collect_set(match).alias("nearby"))
    is_subsumed = (
        "rival.license <> own.license AND abs(rival.word - own.word) <= 2 * rival.length"
        " AND size(rival.found) > size(own.found) AND size(array_except(own.found, rival.found)) = 0"
    )
    should_keep = f"own.home = zone AND NOT exists(nearby, rival -> {is_subsumed})"
    return buckets.selectExpr("key", f"inline(filter(nearby, own -> {should_keep}))")


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    containment: float = 0.85,
    miss: float = 1e-6,
    band_rows: int = 1,
) -> DataFrame:
    """Return each row's `doc_id`, its sorted `licenses` and the best match for each license (`matches`).

    `notices` are (license, text) pairs, with at least three words per text. A match has the `license`, the
    fraction of the notice's shingles found together (`containment`) and the zero-based `word` where they start.
    Ties go to the earliest position. The probability of missing a notice is at most `miss`. Matches subsumed by
    a nearby notice for another license are dropped, so a header is reported under its own version.

    Null and empty texts get empty lists. Duplicate rows and null ids are kept, empty input gives an
    empty result, and other columns are ignored.
    """
    templates = _build_templates(docs.sparkSession, notices)
    template_shingles = [row.wanted for row in templates.collect()]
    if not all(template_shingles):
        raise ValueError(f"every notice needs at least {SHINGLE_WORDS} words")
    num_bands = bands_needed(
        min(map(len, template_shingles)), containment, miss, band_rows
    )

    max_template_length = max(map(len, template_shingles))
    windows = _build_windows(docs, set().union(*template_shingles), max_template_length)
    banded = windows.select(
        "*", explode(_band_keys(col("window"), num_bands, band_rows)).alias("band_key")
    )
    band_matches = banded.join(
        broadcast(_build_band_index(templates, num_bands, band_rows)), "band_key"
    )
    candidates = _dedupe_candidates(band_matches).join(broadcast(templates), "template")
    verified = _drop_subsumed_matches(
        _verify_candidates(candidates, containment), max_template_length
    )

    best_matches = verified.groupBy("key", "license").agg(
        expr("max(struct(containment, -word AS earliness)) AS best")
    )
    match = expr("struct(license, best.containment, -best.earliness AS word)")
    doc_matches = best_matches.groupBy("key").agg(
        sort_array(collect_list(match)).alias("matches")
    )
    matches = coalesce("matches", array())
    all_docs = join_lookup(
        docs.select(row_key().alias("key")), doc_matches, "key", "left"
    )
    return all_docs.select(
        "key.doc_id", matches["license"].alias("licenses"), matches.alias("matches")
    )
