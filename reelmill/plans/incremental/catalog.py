"""Upsert updates into the typed catalog and build its change history."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, isnull, lit, struct, when

from reelmill.operators.aggregates import dedupe_keep_first, dedupe_keep_last
from reelmill.operators.ordering import (
    Running,
    sort_into_slices,
    with_running_aggregates,
)
from reelmill.plans.catalog.entries import (
    ENTRY_COLUMNS,
    clean_catalog,
    typed_columns,
    value_checks,
    with_typed_values,
)
from reelmill.sinks.folder import Commit, FolderStore
from reelmill.sinks.keyed import KeyedTable
from reelmill.sinks.loads import sink_truncate_reload
from reelmill.sources.replay import replay_batches
from reelmill.sources.tables import read_table
from reelmill.workspace import run_concurrently

UPDATE_QUARANTINE = "update_quarantine"

# A change in any of these starts a new version in the history.
TRACKED_COLUMNS = ("listed", "title", "budget", "revenue", "release_date", "popularity")


@cache
def _reject_reason() -> Column:
    cast_errors = [
        concat(lit(f"{name}: "), reason) for name, (_, reason) in value_checks().items()
    ]
    adult_flag_error = expr("if(adult IN ('False', 'True'), NULL, 'adult: not_flag')")
    return coalesce(
        adult_flag_error, *cast_errors, when(isnull("typed.id"), "id: missing")
    )


def split_updates(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split updates into valid typed rows and raw rejects with a reason. `listed` is false for adult films."""
    validated = with_typed_values(updates, "the update log").withColumn(
        "reason", _reject_reason()
    )
    valid_updates = validated.filter("reason IS NULL").select(
        *typed_columns(), "update_no", "changed_at", expr("adult = 'False' AS listed")
    )
    return valid_updates, validated.filter("reason IS NOT NULL").drop("typed")


def get_initial_versions(entries: DataFrame) -> DataFrame:
    """Return the first typed entry per id in the update schema, so that it sorts before any real update."""
    first_entries = dedupe_keep_first(
        entries.filter("id IS NOT NULL"), ["id"], ["row_no"]
    ).drop("row_no")
    return first_entries.selectExpr(
        "*",
        "bigint(NULL) AS update_no",
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "true AS listed",
    )


def build_initial_entries(raw_catalog: DataFrame) -> DataFrame:
    """Convert the raw catalog to the initial versions that updates are merged into."""
    return get_initial_versions(clean_catalog(raw_catalog))


def newest_entries(versions: DataFrame) -> DataFrame:
    """Return the latest version per id. Unlisted ids remain as tombstones, so a late, older update cannot restore them."""
    return dedupe_keep_last(versions, ["id"], ["changed_at", "update_no"])


def filter_listed_entries(entries: DataFrame) -> DataFrame:
    """Return the consumer-facing view of the merged catalog, excluding ids reclassified as adult."""
    return entries.filter("listed").selectExpr(*ENTRY_COLUMNS, "update_no")


CATALOG = KeyedTable("catalog", "id", newest_entries)


def merge_updates(commit: Commit, updates: DataFrame) -> None:
    """Merge a batch of updates into the stored catalog and quarantine the invalid ones."""
    valid_updates, rejects = split_updates(updates)
    run_concurrently(
        commit.spark,
        lambda: CATALOG.merge(commit, valid_updates),
        lambda: commit.append(UPDATE_QUARANTINE, rejects),
    )


def build_entry_history(raw_catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per version of each id, with its validity period."""
    initial = get_initial_versions(
        clean_catalog(raw_catalog).select("row_no", "id", *TRACKED_COLUMNS[1:])
    )
    valid_updates, _ = split_updates(updates)
    candidates = dedupe_keep_last(
        initial.union(valid_updates.select(*initial.columns)),
        ["id", "changed_at"],
        ["update_no"],
    )
    sorted_states = sort_into_slices(
        candidates.select(
            "id",
            col("changed_at").alias("valid_from"),
            struct(*TRACKED_COLUMNS).alias("state"),
        ),
        ["id", "valid_from"],
    )
    with_previous = with_running_aggregates(
        sorted_states, ["id"], previous=Running(F.max, struct("valid_from", "state"))
    )
    changes = with_previous.filter("NOT previous.state <=> state")
    versions = with_running_aggregates(
        changes,
        ["id"],
        earlier=Running(F.sum, lit(1)),
        valid_to=Running(F.min, col("valid_from"), ahead=True),
    )
    return versions.selectExpr(
        "id", "int(earlier + 1) AS version_no", "valid_from", "valid_to", "state.*"
    )


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update log into the catalog batch by batch and return the listed entries."""
    store = FolderStore.scratch(spark, "catalog")
    store.apply_once(
        "start",
        CATALOG.start,
        build_initial_entries(read_table(spark, data_dir, "film_catalog")),
    )
    for batch_id, updates in replay_batches(
        read_table(spark, data_dir, "catalog_updates"), col("update_no")
    ):
        store.apply_once(batch_id, merge_updates, updates)
    return filter_listed_entries(CATALOG.read(store.snapshot()))


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the catalog's change history, which would otherwise be lost on each full reload."""
    store = FolderStore.scratch(spark, "catalog-history")
    versions = build_entry_history(
        *(
            read_table(spark, data_dir, name)
            for name in ("film_catalog", "catalog_updates")
        )
    )
    sink_truncate_reload(versions, store, "catalog_history")
    return store.read("catalog_history")
