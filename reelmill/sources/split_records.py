"""Read records that may contain embedded separators, in parallel, from files of any size.

Spark splits a file into blocks, and blocks into pieces at each separator. Whether a separator ends a record
depends on the preceding quotes and brackets. The first pass summarises each block for both possible start
states (inside or outside quotes), which determines the actual start state of every block. The second pass
assembles the pieces into records.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    count_if,
    expr,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill.workspace import stage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (file path, block start offset)
Block = tuple[str, int]

_FRAGMENT_SCHEMA = "piece bigint, starts boolean, ends boolean, is_first boolean, is_last boolean, record string"
_BATCH_ROWS = 2000

# A quote opens a quoted CSV field only at the start of the field; elsewhere it is a literal character.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_CLOSED_CSV = re.compile(f"{_CSV_FIELD}(?:,{_CSV_FIELD})*")
_JSON_ESCAPE = re.compile(r"\\.", re.DOTALL)


def _advance_csv(piece: str, quoted: bool) -> tuple[bool, int]:
    return (
        not _CLOSED_CSV.fullmatch('"' * quoted + piece) if '"' in piece else quoted
    ), 0


def _advance_json(piece: str, quoted: bool) -> tuple[bool, int]:
    parts = (_JSON_ESCAPE.sub("", piece) if "\\" in piece else piece).split('"')
    unquoted = "".join(parts[quoted::2])
    return quoted == len(parts) % 2, unquoted.count("[") + unquoted.count(
        "{"
    ) - unquoted.count("]") - unquoted.count("}")


class RecordSyntax(NamedTuple):
    """The rules for finding record boundaries in a file format.

    `advance` returns whether a piece ends inside quotes and its net change in bracket depth.
    Records end at nesting level `depth`.
    """

    separator: str
    advance: Callable[[str, bool], tuple[bool, int]]
    depth: int
    blanks: tuple[str, ...]


CSV_RECORDS = RecordSyntax("\n", _advance_csv, depth=0, blanks=("", "\r"))
JSON_ELEMENTS = RecordSyntax(",", _advance_json, depth=1, blanks=())


class _ParserState(NamedTuple):
    quoted: bool = False
    depth: int = 0
    begun: bool = False

    def after(self, piece: str, syntax: RecordSyntax) -> _ParserState:
        quoted, depth_delta = syntax.advance(piece, self.quoted)
        return _ParserState(
            quoted, self.depth + depth_delta, self.begun or piece not in syntax.blanks
        )

    def is_open(self, syntax: RecordSyntax) -> bool:
        return self.quoted or self.depth > syntax.depth


def _map_blocks(
    pieces_df: DataFrame,
    map_fn: Callable[[Block, Iterator[str]], Iterable],
    output_ddl: str,
) -> DataFrame:
    """Stream each block's pieces through `map_fn` without a shuffle, prefixing output rows with `file` and `block`."""
    schema = StructType.fromDDL(f"file string, block bigint, {output_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = groupby(
            chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches),
            itemgetter(0, 1),
        )
        results = (
            block + row
            for block, rows in blocks
            for row in map_fn(block, map(itemgetter(2), rows))
        )
        while chunk := list(islice(results, _BATCH_ROWS)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return pieces_df.mapInArrow(map_partition, schema)


def _compute_block_start_states(
    pieces_df: DataFrame, syntax: RecordSyntax
) -> dict[Block, _ParserState]:
    """Return each block's initial parser state, in file order. Collects two small rows per block to the driver."""

    def summarise_block(_: Block, pieces: Iterator[str]) -> list[tuple]:
        from_unquoted = _ParserState(quoted=False)
        from_quoted = _ParserState(quoted=True)
        for piece in pieces:
            from_unquoted = from_unquoted.after(piece, syntax)
            from_quoted = from_quoted.after(piece, syntax)
        return [(False, *from_unquoted), (True, *from_quoted)]

    summaries_df = _map_blocks(
        pieces_df,
        summarise_block,
        "entered_quoted boolean, quoted boolean, depth bigint, begun boolean",
    )
    start_states = {}
    for _, file_summaries in groupby(sorted(summaries_df.collect()), itemgetter(0)):
        state = _ParserState()
        for block, transitions in groupby(file_summaries, itemgetter(0, 1)):
            start_states[block], transition = state, list(transitions)[state.quoted]
            state = _ParserState(
                transition.quoted,
                state.depth + transition.depth,
                state.begun or transition.begun,
            )
    return start_states


def _assemble_records(
    pieces: Iterator[str],
    state: _ParserState,
    is_last_block: bool,
    syntax: RecordSyntax,
) -> Iterator[tuple]:
    """Yield a block's complete records and record fragments as `_FRAGMENT_SCHEMA` rows."""
    buffer, start_state = [], state
    for index, (piece, next_piece) in enumerate(pairwise(chain(pieces, [None]))):
        buffer.append(piece)
        state = state.after(piece, syntax)
        is_last = next_piece is None and is_last_block
        starts_record = not start_state.is_open(syntax)
        ends_record = is_last or not state.is_open(syntax)
        if ends_record or next_piece is None:
            record = syntax.separator.join(buffer)
            if not (starts_record and record in syntax.blanks):
                yield index + 1 - len(
                    buffer
                ), starts_record, ends_record, not start_state.begun, is_last, record
            buffer, start_state = [], state


def _merge_fragments(fragments_df: DataFrame, syntax: RecordSyntax) -> DataFrame:
    """Reassemble records that span block boundaries. Each block contributes at most two fragments."""
    record_number = count_if("starts").over(
        Window.partitionBy("file").orderBy("block", "piece")
    )
    sorted_fragments = sort_array(collect_list(struct("block", "piece", "record")))
    grouped_fragments = fragments_df.withColumn("number", record_number).groupBy(
        "file", "number"
    )
    return grouped_fragments.agg(
        F.min(struct("file", "block", "piece")).alias("place"),
        F.max("is_first").alias("is_first"),
        F.max("is_last").alias("is_last"),
        array_join(sorted_fragments["record"], syntax.separator).alias("record"),
    ).drop("file", "number")


def read_records(spark: SparkSession, path: str, syntax: RecordSyntax) -> DataFrame:
    """Read each `record` with a `place` that sorts in file order and per-file `is_first` and `is_last` flags.

    Blank records are skipped, and an unterminated record ends at the end of its file. The records and
    their order do not depend on how the files are split into blocks.
    """
    pieces_df = spark.read.text(path, lineSep=syntax.separator).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "make_valid_utf8(value) AS text",
    )
    start_states = _compute_block_start_states(pieces_df, syntax)
    last_blocks = set(dict(start_states.keys()).items())
    fragments_df = _map_blocks(
        pieces_df,
        lambda block, pieces: _assemble_records(
            pieces, start_states[block], block in last_blocks, syntax
        ),
        _FRAGMENT_SCHEMA,
    )
    columns = ["struct(file, block, piece) AS place", "is_first", "is_last", "record"]
    if not any(state.is_open(syntax) for state in start_states.values()):
        return fragments_df.selectExpr(*columns)
    fragments_df = stage(fragments_df)
    is_complete = expr("starts AND ends")
    return (
        fragments_df.where(is_complete)
        .selectExpr(*columns)
        .union(_merge_fragments(fragments_df.where(~is_complete), syntax))
    )
