"""Read the daily files of all three sources and quarantine malformed input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, map_values, transform

from reelmill.functions.json_text import string_value, value_kind
from reelmill.operators.ordering import with_row_index
from reelmill.operators.quality import build_load_audit
from reelmill.sinks.folder import FolderStore
from reelmill.sinks.loads import sink_append
from reelmill.sources.catalog import split_catalog_files
from reelmill.sources.ratings import (
    check_rating_lines,
    is_loaded,
    is_rejected,
    split_rating_lines,
)
from reelmill.sources.scrape import parse_records, split_scrape_files
from reelmill.sources.tables import read_table

SCRAPE_QUARANTINE = "scrape_quarantine"
CATALOG_QUARANTINE = "catalog_quarantine"
RATINGS_QUARANTINE = "ratings_quarantine"


def read_scrape_files(scrape_files: DataFrame, quarantine: FolderStore) -> DataFrame:
    """Parse JSON array files into records numbered in delivery order, with key, null and list counts."""
    objects, rejects = split_scrape_files(scrape_files)
    sink_append(rejects, quarantine, SCRAPE_QUARANTINE)
    records = parse_records(
        with_row_index(objects, ["delivered_on", "file_name", "element_no"], "scan_no")
    )
    enriched = records.withColumns(
        {
            "kinds": transform(map_values("rec"), value_kind),
            "url": string_value(col("rec")["url"]),
        }
    )
    return enriched.selectExpr(
        "file_name",
        "element_no",
        "delivered_on",
        "scan_no",
        "size(kinds) AS key_count",
        "size(kinds) - size(array_remove(kinds, 'null')) AS null_count",
        "size(kinds) - size(array_remove(kinds, 'list')) AS list_count",
        "url",
        "record_json",
    )


def read_catalog_files(catalog_files: DataFrame, quarantine: FolderStore) -> DataFrame:
    """Parse catalog extracts into untyped rows and quarantine rejected files and records."""
    rows, rejects = split_catalog_files(catalog_files)
    sink_append(rejects, quarantine, CATALOG_QUARANTINE)
    return rows


def read_rating_lines(lines: DataFrame, quarantine: FolderStore) -> DataFrame:
    """Parse the lines of ratings files into votes and quarantine rejected lines."""
    votes, rejects = split_rating_lines(lines)
    sink_append(rejects, quarantine, RATINGS_QUARANTINE)
    return votes


def wiki_files_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of the daily scrape files, numbered in delivery order."""
    return read_scrape_files(
        read_table(spark, data_dir, "wiki_files"),
        FolderStore.scratch(spark, "quarantine"),
    )


def wiki_files_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected daily scrape files and array elements, each with a reason."""
    _, rejects = split_scrape_files(read_table(spark, data_dir, "wiki_files"))
    return rejects


def catalog_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the untyped rows of the daily catalog extracts."""
    return read_catalog_files(
        read_table(spark, data_dir, "catalog_files"),
        FolderStore.scratch(spark, "quarantine"),
    )


def catalog_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected daily catalog extracts and records, each with a reason."""
    _, rejects = split_catalog_files(read_table(spark, data_dir, "catalog_files"))
    return rejects


def ratings_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed votes from the daily ratings files."""
    return read_rating_lines(
        read_table(spark, data_dir, "rating_lines"),
        FolderStore.scratch(spark, "quarantine"),
    )


def ratings_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined lines of the daily ratings files, each with a reason."""
    quarantine = FolderStore.scratch(spark, "quarantine")
    read_rating_lines(read_table(spark, data_dir, "rating_lines"), quarantine)
    return quarantine.read(RATINGS_QUARANTINE)


def ratings_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded and rejected rows per daily ratings file, with the cumulative row range."""
    validated_lines = check_rating_lines(read_table(spark, data_dir, "rating_lines"))
    return build_load_audit(validated_lines, "file_name", is_loaded(), is_rejected())
