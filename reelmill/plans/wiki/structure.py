"""Profile the scrape's fields, their completeness and schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    concat,
    expr,
    lit,
    map_filter,
    map_keys,
    when,
)

from reelmill.functions.expressions import constant_array
from reelmill.functions.json_text import is_filled, to_cell, value_kind
from reelmill.operators.aggregates import dedupe_keep_first, is_dense
from reelmill.operators.records import (
    fold_keys_to_map,
    prune_sparse_columns,
    table_to_cells,
)
from reelmill.plans.wiki.fields import ALT_TITLE_KEYS
from reelmill.plans.wiki.films import film_records, normalize_records, title_id
from reelmill.sinks.folder import FolderStore
from reelmill.sources.scrape import parse_records, split_scrape_files
from reelmill.sources.tables import read_table
from reelmill.workspace import checkpoint, checkpoint_with_totals

# Fields added during cleaning. They override scraped fields with the same names.
DERIVED_FIELDS = ("imdb_id", "alt_titles")


def explode_normalized_fields(records: DataFrame) -> DataFrame:
    """Return one row per film record and field, after merging synonym keys."""
    exploded = normalize_records(film_records(records)).selectExpr(
        "record_no", "explode(rec) AS (field_name, value)"
    )
    value = col("value")
    return exploded.select(
        "record_no",
        "field_name",
        value_kind(value).alias("kind"),
        to_cell(value).alias("cell"),
    )


def alt_titles(records: DataFrame) -> DataFrame:
    """Return one row per film record and alternate-title key."""
    exploded = fold_keys_to_map(
        film_records(records), ALT_TITLE_KEYS, "alt_titles"
    ).selectExpr(
        "record_no",
        "explode(alt_titles) AS (title_key, titles)",
        "size(alt_titles) AS keys_in_record",
    )
    return exploded.withColumn("titles", to_cell(col("titles")))


def _with_derived_fields(records: DataFrame) -> DataFrame:
    """Normalize film records and add `imdb_id`, their keys (`field_names`) and populated fields (`filled_names`)."""
    derived = constant_array(DERIVED_FIELDS)
    filled_scraped = array_except(
        map_keys(map_filter("rec", lambda _, value: is_filled(value))), derived
    )
    filled_derived = array_compact(
        array(*(when(col(name).isNotNull(), name) for name in DERIVED_FIELDS))
    )
    films = normalize_records(film_records(records).withColumn("imdb_id", title_id()))
    return films.select(
        "record_no",
        "imdb_id",
        "rec",
        map_keys("rec").alias("field_names"),
        concat(filled_scraped, filled_derived).alias("filled_names"),
    )


def _compute_field_stats(
    films: DataFrame, deduped: DataFrame, row_count: int
) -> DataFrame:
    """Count nulls per field. Field names come from all film records, but only `deduped` records are counted."""
    derived = films.sparkSession.range(1, numPartitions=1).select(
        constant_array(DERIVED_FIELDS)
    )
    all_fields = (
        films.select("field_names")
        .union(derived)
        .selectExpr("explode(field_names) AS field_name", "0 AS filled")
    )
    grouped = all_fields.union(
        deduped.selectExpr("explode(filled_names)", "1")
    ).groupBy("field_name")
    total = lit(row_count).cast("bigint")
    null_count = total - F.sum("filled")
    return grouped.agg(
        total.alias("row_count"),
        null_count.alias("nulls"),
        is_dense(null_count, total).alias("kept"),
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Count nulls per field over each film's first record, and flag the fields that are dense enough to keep."""
    films = checkpoint(_with_derived_fields(records).drop("rec"))
    deduped, totals = checkpoint_with_totals(
        dedupe_keep_first(films.drop("field_names"), ["imdb_id"], ["record_no"])
    )
    return _compute_field_stats(films, deduped, totals["rows"])


def wide_table(records: DataFrame) -> DataFrame:
    """Return the first record of each film with one column per dense field."""
    films = _with_derived_fields(records).select("record_no", "imdb_id", "rec")
    return prune_sparse_columns(
        checkpoint(dedupe_keep_first(films, ["imdb_id"], ["record_no"])),
        skip=DERIVED_FIELDS,
    )


def compute_key_drift(base: DataFrame, daily: DataFrame) -> DataFrame:
    """Compare the number of records containing each raw key between the full scrape and the daily files."""
    combined = base.selectExpr("record_json", "true AS is_base").union(
        daily.selectExpr("record_json", "false")
    )
    # Append a null sentinel key to every record to get the totals without parsing the JSON twice.
    keys = parse_records(combined).selectExpr(
        "is_base", "explode(array_append(map_keys(rec), string(NULL))) AS raw_key"
    )
    counts, totals = checkpoint_with_totals(
        keys.groupBy("raw_key").agg(
            expr("count_if(is_base) AS base_records"),
            expr("count_if(NOT is_base) AS daily_records"),
        ),
        base=F.max("base_records"),
        daily=F.max("daily_records"),
    )
    return counts.filter("raw_key IS NOT NULL").selectExpr(
        "*",
        f"base_records / {totals['base'] or 1} AS base_share",
        f"daily_records / {totals['daily'] or 1} AS daily_share",
        "CASE WHEN base_records = 0 THEN 'new' WHEN daily_records = 0 THEN 'gone' ELSE 'both' END AS status",
    )


def wiki_records_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field of every film record under its canonical name."""
    return explode_normalized_fields(read_table(spark, data_dir, "wiki_records"))


def wiki_alt_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lookup table of the films' alternate and foreign titles."""
    return alt_titles(read_table(spark, data_dir, "wiki_records"))


def wiki_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null count of each scraped field, and which fields are too sparse to keep."""
    return profile_fields(read_table(spark, data_dir, "wiki_records"))


def wiki_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scrape with one column per dense field, and read it back in long format."""
    store = FolderStore.scratch(spark, "wide-table")
    with store.commit() as commit:
        commit.replace(
            "wide_films",
            wide_table(read_table(spark, data_dir, "wiki_records")),
            redefine=True,
        )
    return table_to_cells(store.read("wide_films"), ["record_no"])


def wiki_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which raw keys are new in or missing from the daily scrapes."""
    daily, _ = split_scrape_files(read_table(spark, data_dir, "wiki_files"))
    return compute_key_drift(read_table(spark, data_dir, "wiki_records"), daily)
