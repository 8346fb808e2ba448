"""Report the progress of a load while its write tasks are running."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.05


class ProgressReport(NamedTuple):
    report_no: int
    row_from: int
    row_to: int
    elapsed_seconds: float


class LoadProgress:
    """Context manager that logs and records a progress report each time another `every` rows are written.

    Spark applies a task's accumulator updates once, on success, so reports never include unwritten rows.
    The final report is emitted only if the block exits without an error.
    """

    def __init__(self, spark: SparkSession, table: str, every: int):
        self.table, self.every = table, every
        self.reports: list[ProgressReport] = []
        self._written = spark.sparkContext.accumulator(0)
        self._started = time.monotonic()
        self._ended, self._watcher = threading.Event(), threading.Thread(
            target=self._watch, daemon=True
        )

    def counted(self, df: DataFrame) -> DataFrame:
        """Attach a row counter to `df`. The result must be written exactly once, with no intervening shuffle."""
        rows_written = self._written

        def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows_written.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema)

    @property
    def seconds(self) -> float:
        return time.monotonic() - self._started

    def __enter__(self) -> LoadProgress:
        self._watcher.start()
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_) -> None:
        self._ended.set()
        self._watcher.join()
        if exc_type is None:
            self._report_up_to(self._written.value)

    def _watch(self) -> None:
        while not self._ended.wait(_POLL_SECONDS):
            self._report_up_to((self._written.value - 1) // self.every * self.every)

    def _report_up_to(self, row_count: int) -> None:
        for row_from in range(len(self.reports) * self.every, row_count, self.every):
            report = ProgressReport(
                len(self.reports) + 1,
                row_from,
                min(row_from + self.every, row_count),
                self.seconds,
            )
            self.reports.append(report)
            log.info("%s: rows %d to %d written after %.2f s", self.table, *report[1:])
