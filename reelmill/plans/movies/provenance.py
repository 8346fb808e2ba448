"""Value provenance and source agreement reports for the film table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelmill.operators.aggregates import value_counts
from reelmill.operators.ordering import with_rank
from reelmill.plans.movies.table import (
    FALLBACKS,
    load_cleaned_sources,
    get_required_scrape_columns,
    get_valid_matches,
)
from reelmill.plans.wiki.films import field_value
from reelmill.workspace import checkpoint


def trace_value_provenance(wiki: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return both source values, the final value and its origin for each published row and `FALLBACKS` column."""
    stack_args = ", ".join(
        f"'{column}', double({column}), {fallback}"
        for column, fallback in FALLBACKS.items()
    )
    unpivoted = get_valid_matches(wiki, catalog).selectExpr(
        "row_no",
        "id",
        f"stack({len(FALLBACKS)}, {stack_args}) AS (metric, catalog_value, wiki_value)",
    )
    return unpivoted.withColumn(
        "final_value", expr("if(catalog_value = 0, wiki_value, catalog_value)")
    ).selectExpr(
        "row_no",
        "metric",
        "id AS kaggle_id",
        "catalog_value",
        "wiki_value",
        "final_value",
        """CASE WHEN zeroifnull(final_value) = 0 THEN 'unknown'
                WHEN catalog_value = 0 THEN 'wiki'
                ELSE 'catalog' END AS origin""",
    )


def compute_source_agreement(provenance: DataFrame) -> DataFrame:
    """Compute source coverage per metric, plus the mean relative difference and correlation where both have a value."""
    both_filter = "FILTER (WHERE catalog_value > 0 AND wiki_value > 0)"
    has_variance = " AND ".join(
        f"min({column}) {both_filter} < max({column}) {both_filter}"
        for column in ("catalog_value", "wiki_value")
    )
    relative_diff = "try_divide(abs(catalog_value - wiki_value), greatest(catalog_value, wiki_value))"
    # Compute the correlation manually because Spark's `corr` raises an error on a constant column.
    covariance = f"covar_pop(catalog_value, wiki_value) {both_filter}"
    stddev_product = f"stddev_pop(catalog_value) {both_filter} * stddev_pop(wiki_value) {both_filter}"
    return provenance.groupBy("metric").agg(
        expr("count(*) AS pairs"),
        expr("count_if(catalog_value > 0) AS catalog_known"),
        expr("count_if(wiki_value > 0) AS wiki_known"),
        expr(f"count(*) {both_filter} AS both_known"),
        expr(f"avg({relative_diff}) {both_filter} AS mean_gap"),
        expr(
            f"if({has_variance}, try_divide({covariance}, {stddev_product}), NULL) AS correlation"
        ),
    )


def compute_language_frequencies(wiki: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank scraped `language_json` values by published row count. A list is one value, compared as JSON text."""
    counts = checkpoint(
        value_counts(get_valid_matches(wiki, catalog), "language_json", "films")
    )
    return with_rank(counts, "films", "place").select("language_json", "films", "place")


def fill_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each film's runtime, budget and revenue came from the catalog or the scrape."""
    return trace_value_provenance(
        *load_cleaned_sources(spark, data_dir, get_required_scrape_columns(FALLBACKS))
    )


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source completeness and agreement for runtime, budget and revenue."""
    return compute_source_agreement(fill_provenance(spark, data_dir))


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a frequency table of scraped languages for the published films."""
    sources = load_cleaned_sources(
        spark, data_dir, ["release_date"], language_json=field_value("Language")
    )
    return compute_language_frequencies(*sources)
