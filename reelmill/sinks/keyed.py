"""Upserts that read and rewrite only the shards affected by a batch."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from reelmill import files
from reelmill.operators.joins import join_lookup, measure
from reelmill.sinks.folder import Commit, Snapshot

SHARDS_SETTING = "spark.reelmill.shards"

_SHARD = "shard"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that upserts batches by key.

    `combine` reduces any set of the table's rows to their merged form, such as a sum or the latest row.
    Its result must be independent of batching, and it must not mix rows with different `key` values.

    Rows are hash-partitioned by key into shard folders. A new table gets `SHARDS_SETTING` shards, by default
    one per core. A merge writes only the combined batch as a delta, which readers combine with the existing
    rows for the same keys. Each shard is compacted independently once it exceeds `most_batches` batches.
    """

    name: str
    key: str
    combine: Callable[[DataFrame], DataFrame]
    most_batches: int = 16

    def start(self, commit: Commit, combined: DataFrame) -> int:
        """Overwrite the table with rows that are already combined."""
        return self._write(commit, combined, kept=[])

    def merge(self, commit: Commit, df: DataFrame, combined: bool = False) -> int:
        """Upsert a batch and return the number of rows written. Set `combined` if it is already combined."""
        shard_folders = self.piles(commit).values()
        if shards_to_compact := [
            folders for folders in shard_folders if len(folders) > self.most_batches
        ]:
            retained = [
                folder
                for folders in shard_folders
                if len(folders) <= self.most_batches
                for folder in folders
            ]
            self._write(commit, self._merged(commit, shards_to_compact), retained)
        existing_folders = [
            folder for folders in self.piles(commit).values() for folder in folders
        ]
        return self._write(
            commit, df if combined else self.combine(df), existing_folders
        )

    def changes(self, commit: Commit) -> DataFrame:
        """Read the combined batch upserted by this commit."""
        return commit.read_written(self.name).drop(_SHARD)

    def read(
        self, snapshot: Snapshot, only: DataFrame | Column | None = None
    ) -> DataFrame:
        """Read the merged table. `only` pre-filters it by a DataFrame of keys or a predicate on the key."""
        folders_by_shard = self.piles(snapshot)
        if only is None:
            return self._merged(snapshot, list(folders_by_shard.values()))
        if isinstance(only, Column):
            return self.combine(snapshot.read(self.name).filter(only))
        keys = measure(only.select(self.key))
        shards = (
            keys.table.select(self._shard(snapshot.tables[self.name].shards))
            .distinct()
            .collect()
        )
        df = snapshot.read_folders(
            self.name,
            [
                folder
                for (shard,) in shards
                for folder in folders_by_shard.get(shard, [])
            ],
        )
        return self.combine(
            join_lookup(df, keys, self.key, "left_semi").select(*df.columns)
        )

    def piles(self, snapshot: Snapshot) -> dict[int, list[str]]:
        """Return each shard's folders, oldest first."""
        folders_by_shard = defaultdict(list)
        for folder in (
            snapshot.tables[self.name].folders if self.name in snapshot.tables else []
        ):
            folders_by_shard[int(folder.rpartition("=")[2])].append(folder)
        return dict(folders_by_shard)

    def _shard(self, num_shards: int) -> Column:
        return pmod(xxhash64(col(self.key).cast("string")), lit(num_shards))

    def _merged(self, snapshot: Snapshot, shard_folders: list[list[str]]) -> DataFrame:
        """Read shards, combining only keys with deltas, or their whole shards if the keys are too many to broadcast."""
        unchanged_df = snapshot.read_folders(
            self.name, [folders[0] for folders in shard_folders if len(folders) == 1]
        )
        if all(len(folders) == 1 for folders in shard_folders):
            return unchanged_df
        base_df = snapshot.read_folders(
            self.name, [folders[0] for folders in shard_folders if len(folders) > 1]
        )
        delta_df = snapshot.read_folders(
            self.name, [folder for folders in shard_folders for folder in folders[1:]]
        )
        changed_keys = measure(delta_df.select(self.key).distinct())
        if changed_keys.fits_broadcast:
            unchanged_df = unchanged_df.unionByName(
                join_lookup(base_df, changed_keys, self.key, "left_anti")
            )
            base_df = join_lookup(base_df, changed_keys, self.key, "left_semi")
        return unchanged_df.unionByName(self.combine(delta_df.unionByName(base_df)))

    def _write(self, commit: Commit, df: DataFrame, kept: list[str]) -> int:
        """Write rows by shard, sorted by key for data skipping, and list the new folders after the `kept` ones."""
        spark = commit.spark
        entry = commit.tables.get(self.name)
        parallelism = spark.sparkContext.defaultParallelism
        num_shards = (
            entry.shards
            if entry
            else int(spark.conf.get(SHARDS_SETTING, str(parallelism)))
        )
        sharded_df = df.withColumn(_SHARD, self._shard(num_shards)).hint(
            "rebalance", _SHARD
        )
        row_count = commit.append(
            self.name,
            sharded_df.sortWithinPartitions(_SHARD, self.key),
            hidden_partition=_SHARD,
        )
        batch_folder = commit.last_written[self.name]
        new_folders = [
            f"{batch_folder}/{name}"
            for name in files.names(
                spark, f"{commit.root}/{self.name}/{batch_folder}/{_SHARD}=*"
            )
        ]
        commit.tables[self.name] = replace(
            commit.tables[self.name], appended=[*kept, *new_folders], shards=num_shards
        )
        return row_count
