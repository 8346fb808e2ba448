"""Profile the catalog for missing values and duplicate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    length,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)

from reelmill.functions.expressions import constant_array
from reelmill.operators.columns import require_columns
from reelmill.plans.catalog.entries import ENTRY_COLUMNS, catalog_clean
from reelmill.schemas import CATALOG_COLUMNS
from reelmill.sources.tables import read_table


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Compute null, zero and distinct counts and the maximum length of each raw column in a single scan.

    Long values are replaced by their SHA-256 digest before the shuffle.
    """
    require_columns(raw_df.columns, CATALOG_COLUMNS, "the catalog")
    unpivoted = raw_df.unpivot(
        [], list(CATALOG_COLUMNS), "column_name", "value"
    ).withColumn("copies", lit(1))
    # Add a zero-count placeholder row per column, so that an empty catalog is profiled too.
    placeholders = raw_df.sparkSession.range(1, numPartitions=1).select(
        explode(constant_array(CATALOG_COLUMNS)), lit(""), lit(0)
    )
    hashed = unpivoted.union(placeholders).withColumns(
        {
            "length": length("value"),
            "value": expr("if(length(value) > 64, sha2(value, 256), value)"),
        }
    )
    value_counts = hashed.groupBy("column_name", "length", "value").agg(
        F.sum("copies").alias("copies")
    )
    return value_counts.groupBy("column_name").agg(
        expr("sum(copies) AS row_count"),
        expr("sum(if(value <> '', 0, copies)) AS nulls"),
        expr("sum(if(value IN ('0', '0.0'), copies, 0)) AS zeros"),
        expr("count_if(value <> '') AS distinct_values"),
        expr("max(length) AS max_length"),
    )


def find_duplicate_keys(entries: DataFrame) -> DataFrame:
    """Find duplicate catalog ids and IMDb ids, with the number of entries and distinct versions of each.

    Entries are compared by their SHA-256 digest, which keeps long overviews out of the shuffle.
    """
    digest = unhex(sha2(to_json(struct(*ENTRY_COLUMNS)), 256))
    keyed = entries.withColumn("version", digest).selectExpr(
        "row_no",
        "version",
        "stack(2, 'id', string(id), 'imdb_id', imdb_id) AS (key_name, key_value)",
    )
    versions = (
        keyed.filter("key_value IS NOT NULL")
        .groupBy("key_name", "key_value", "version")
        .agg(expr("count(*) AS entries"), expr("min(row_no) AS row_no"))
    )
    return (
        versions.groupBy("key_name", "key_value")
        .agg(
            expr("sum(entries) AS entries"),
            expr("count(*) AS versions"),
            expr("min(row_no) AS first_row_no"),
        )
        .filter("entries > 1")
    )


def catalog_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, zero and distinct counts and the maximum length of each raw catalog column."""
    return profile_columns(read_table(spark, data_dir, "film_catalog"))


def catalog_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ids, which cause join fan-out in the film table."""
    return find_duplicate_keys(catalog_clean(spark, data_dir))
