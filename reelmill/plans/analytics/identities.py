"""Cluster film ids and URLs that are connected through duplicates or incorrect links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from reelmill.functions.json_text import string_value
from reelmill.functions.text import empty_to_null
from reelmill.operators.graphs import connected_components
from reelmill.plans.catalog.entries import clean_catalog
from reelmill.plans.incremental.catalog import split_updates
from reelmill.plans.wiki.films import field_value, film_records, title_id
from reelmill.sources.tables import read_table


def build_id_crosswalk(
    wiki_records: DataFrame, raw_catalog: DataFrame, updates: DataFrame
) -> DataFrame:
    """Build an edge list linking catalog ids and page URLs to well-formed IMDb ids, across all sources."""
    valid_updates, _ = split_updates(updates)
    entries = (
        clean_catalog(raw_catalog)
        .select("id", "imdb_id")
        .union(valid_updates.select("id", "imdb_id"))
    )
    catalog_edges = entries.filter(col("imdb_id").rlike(r"\Att[0-9]{7,}\z")).selectExpr(
        "'kaggle:' || id", "'imdb:' || imdb_id"
    )
    url = empty_to_null(string_value(field_value("url")))
    wiki_edges = film_records(wiki_records).select(
        concat(lit("url:"), url), concat(lit("imdb:"), title_id())
    )
    return catalog_edges.union(wiki_edges).toDF("node", "other")


def film_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster catalog ids, IMDb ids and page URLs. Clusters with more than three members need review."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("wiki_records", "film_catalog", "catalog_updates")
    )
    return connected_components(build_id_crosswalk(*tables)).toDF(
        "node", "cluster_id", "cluster_size"
    )
