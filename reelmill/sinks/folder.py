"""Commit writes to multiple Parquet tables atomically.

Spark's overwrite mode clears a table before the new rows are validated, and its append mode exposes
partial or duplicate batches. Each write therefore goes to a new folder, and a small manifest,
written last, lists the folders that make up each table:

    root/movies/<id>/part-*.parquet
    root/_manifests/000000002.json
    root/_batches/id-<batch id>/2

A job that fails before writing its manifest leaves the tables unchanged. Concurrency control is
optimistic: if two jobs try to create the same manifest version, the second fails.
"""

from __future__ import annotations

import json
import logging
import time
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from reelmill import files
from reelmill.errors import SchemaMismatchError
from reelmill.workspace import create_scratch_folder

log = logging.getLogger(__name__)

MERGED_FOLDERS = 32

_DIGITS = 9


def _get_compaction_level(folder: str) -> int:
    """Return the number of times a folder's rows have been compacted."""
    return int(folder.partition("-")[2] or 0)


@dataclass(frozen=True)
class TableFolders:
    """A table's manifest entry: its schema, the base folder from its last overwrite, and folders appended since.

    A keyed table also records its shard count in `shards` and lists its shard subfolders in `appended`.
    """

    schema: dict
    base: str | None = None
    appended: list[str] = field(default_factory=list)
    shards: int | None = None

    @property
    def folders(self) -> list[str]:
        return [self.base, *self.appended] if self.base else self.appended


class Snapshot:
    """A point-in-time view of a store's tables."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, TableFolders]):
        self.spark = spark
        self.root = root
        self.tables = tables

    def read(self, table: str) -> DataFrame:
        return self.read_folders(table, self._entry(table).folders)

    def read_appended(self, table: str) -> DataFrame:
        """Read the rows appended since the table was last overwritten."""
        return self.read_folders(table, self._entry(table).appended)

    def _entry(self, table: str) -> TableFolders:
        if table not in self.tables:
            raise LookupError(f"{self.root} has no table {table}")
        return self.tables[table]

    def read_folders(self, table: str, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._entry(table).schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{table}/{folder}" for folder in folders)
        )


class Commit(Snapshot):
    """An open transaction. Its writes are visible to its own reads before they are committed."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: dict[str, TableFolders],
        version: int = 1,
    ):
        super().__init__(spark, root, tables)
        self.version = version
        self.last_written: dict[str, str] = {}

    def replace(
        self, table: str, df: DataFrame, redefine: bool = False, **options
    ) -> int:
        """Overwrite the table with `df` and return the row count. The schema must match unless `redefine` is set."""
        if not redefine:
            self._check_definition(table, df)
        folder, row_count = self._write(table, df, options)
        self.tables[table] = TableFolders(df.schema.jsonValue(), folder)
        return row_count

    def append(
        self, table: str, df: DataFrame, hidden_partition: str | None = None, **options
    ) -> int:
        """Append `df` to the table, creating it if needed, and return the number of rows written.

        `hidden_partition` names a column that partitions the output but is excluded from the table schema.
        """
        data_df = df.drop(hidden_partition) if hidden_partition else df
        self._check_definition(table, data_df)
        folder, row_count = self._write(
            table, df, {"partitionBy": hidden_partition, **options}
        )
        entry = self.tables.setdefault(table, TableFolders(data_df.schema.jsonValue()))
        if row_count:
            existing_folders = (
                entry.appended
                if hidden_partition
                else self._compacted(table, entry.appended)
            )
            self.tables[table] = TableFolders(
                entry.schema, entry.base, [*existing_folders, folder]
            )
        return row_count

    def read_written(self, table: str) -> DataFrame:
        """Read the rows from this commit's most recent write to the table."""
        return self.read_folders(table, [self.last_written[table]])

    def _compacted(self, table: str, folders: list[str]) -> list[str]:
        """Compact every `MERGED_FOLDERS` same-level folders into one a level up, to limit folder count and rewrites."""
        while len(folders) >= MERGED_FOLDERS and _get_compaction_level(
            folders[-MERGED_FOLDERS]
        ) == _get_compaction_level(folders[-1]):
            compacted = f"{uuid.uuid4().hex}-{_get_compaction_level(folders[-1]) + 1}"
            self.read_folders(table, folders[-MERGED_FOLDERS:]).write.parquet(
                f"{self.root}/{table}/{compacted}"
            )
            folders = [*folders[:-MERGED_FOLDERS], compacted]
        return folders

    def _check_definition(self, table: str, df: DataFrame) -> None:
        if table in self.tables:
            expected = StructType.fromJson(self.tables[table].schema).simpleString()
            actual = df.schema.simpleString()
            if expected != actual:
                raise SchemaMismatchError(
                    f"{table} is defined as {expected}, but the new rows are {actual}"
                )

    def _write(self, table: str, df: DataFrame, options: dict) -> tuple[str, int]:
        folder = uuid.uuid4().hex
        observation = Observation()
        start_time = time.monotonic()
        observed_df = df.observe(observation, expr("count(*) AS rows"))
        observed_df.write.save(f"{self.root}/{table}/{folder}", "parquet", **options)
        self.last_written[table], row_count = folder, observation.get["rows"]
        log.info(
            "%s: wrote %d rows in %.2f s",
            table,
            row_count,
            time.monotonic() - start_time,
        )
        return folder, row_count


class FolderStore:
    """A transactional store of Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> FolderStore:
        """Create an empty temporary store that lasts for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, purpose))

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.root, self._tables(self._latest_version()))

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    def has_table(self, table: str) -> bool:
        return table in self.snapshot().tables

    def count(self, table: str) -> int:
        return self.read(table).count()

    def has_batch(self, batch_id: str) -> bool:
        """Return whether a batch with this id has been committed."""
        attempts = map(
            int, files.names(self.spark, f"{self._attempts(batch_id)}/[0-9]*")
        )
        return any(
            self._is_published(version) and self._manifest(version)["batch"] == batch_id
            for version in attempts
        )

    @contextmanager
    def commit(self, batch_id: str = "unnamed") -> Iterator[Commit]:
        """Atomically commit all writes in a `with` block on exit. Nothing is committed if the block raises."""
        latest_version = self._latest_version()
        commit = Commit(
            self.spark, self.root, self._tables(latest_version), latest_version + 1
        )
        yield commit
        manifest = {
            "batch": batch_id,
            "tables": {name: asdict(table) for name, table in commit.tables.items()},
        }
        with suppress(FileExistsError):
            files.write_text(
                self.spark, f"{self._attempts(batch_id)}/{commit.version}", ""
            )
        try:
            files.write_text(
                self.spark, self._manifest_path(commit.version), json.dumps(manifest)
            )
        except FileExistsError as exc:
            raise RuntimeError(
                f"another job wrote to {self.root} in the meantime"
            ) from exc

    def apply_once(
        self, batch_id: str, write_fn: Callable[..., object], *batch_dfs: DataFrame
    ) -> bool:
        """Run `write_fn(commit, *batch_dfs)` in one commit, skipping batch ids that are already committed."""
        if self.has_batch(batch_id):
            log.info("batch %s is stored already", batch_id)
            return False
        with self.commit(batch_id) as commit:
            write_fn(commit, *batch_dfs)
        return True

    def unused_folders(self) -> list[str]:
        """List folders orphaned by overwrites and failed runs. Deleting them is left to a retention policy."""
        tables = self.snapshot().tables
        return [
            f"{self.root}/{name}/{folder}"
            for name, table in tables.items()
            for folder in files.names(self.spark, f"{self.root}/{name}/*")
            if not any(referenced.startswith(folder) for referenced in table.folders)
        ]

    def _attempts(self, batch_id: str) -> str:
        """Return the folder holding a marker file for each version the batch has tried to commit."""
        return f"{self.root}/_batches/id-{quote(batch_id, safe='')}"

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:0{_DIGITS}}.json"

    def _is_published(self, version: int) -> bool:
        return files.exists(self.spark, self._manifest_path(version))

    def _latest_version(self) -> int:
        """Find the latest version by binary search. Versions are contiguous, so no directory listing is needed."""
        upper_bound = 1
        while self._is_published(upper_bound):
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect_left(
            candidates, True, key=lambda version: not self._is_published(version)
        )

    def _manifest(self, version: int) -> dict:
        return json.loads(files.read_text(self.spark, self._manifest_path(version)))

    def _tables(self, version: int) -> dict[str, TableFolders]:
        entries = self._manifest(version)["tables"] if version else {}
        return {name: TableFolders(**entry) for name, entry in entries.items()}
