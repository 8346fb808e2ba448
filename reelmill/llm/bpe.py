"""Byte-level BPE encoding and decoding, using a tree reduction for long texts.

Texts that fit in one chunk are encoded without a shuffle. Longer texts are split into fixed-size chunks
(the leaves), regardless of token boundaries, and encoded across executors. Sibling nodes are then merged
level by level, re-encoding an expanding window around each boundary (`Vocabulary.concatenate`).
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import reduce
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    sha2,
    shiftright,
    size,
    zeroifnull,
)

from reelmill.llm.batches import (
    concat_bytes,
    to_list_array,
    to_numpy_rows,
    slice_text_batches,
)
from reelmill.llm.columns import text_or_empty
from reelmill.llm.vocabulary import Vocabulary
from reelmill.operators.joins import join_lookup
from reelmill.workspace import stage_with_totals

DEFAULT_FILE = "byte_bpe_50k.json"

_DECODE_BATCH_ROWS = 256

# Larger batches benefit from a higher share of repeated words but use more memory.
_ENCODE_BATCH_BYTES = 6 * 1024 * 1024


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a tokenizer file, by default from `$TOKENIZER_DIR`. The vocabulary is sent to executors in task closures."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    return Vocabulary.from_json(file.read_text(encoding="utf-8"))


def _encode_rows(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the `text` column with its token `ids`."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _ENCODE_BATCH_BYTES):
            yield batch.drop_columns("text").append_column(
                "ids", vocabulary.encode_all(batch["text"])
            )
            pa.default_memory_pool().release_unused()

    return texts.mapInArrow(
        encode, f"{texts.drop('text').schema.toDDL()}, ids array<int>"
    )


def _merge_siblings(nodes: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Reduce each tree by one level, merging nodes 2n and 2n + 1 into parent node n."""

    def concatenate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            child_tokens = iter(to_numpy_rows(batch["halves"].flatten()))
            child_counts = batch["halves"].value_lengths().to_pylist()
            ids = to_list_array(
                [
                    reduce(vocabulary.concatenate, islice(child_tokens, count))
                    for count in child_counts
                ]
            )
            yield batch.drop_columns("halves").append_column("ids", ids)

    by_parent = nodes.groupBy("tree", shiftright("node", 1).alias("parent"))
    siblings = by_parent.agg(
        expr("sort_array(collect_list(struct(node, ids))).ids AS halves")
    )
    return siblings.toDF("tree", "node", "halves").mapInArrow(
        concatenate, "tree string, node int, ids array<int>"
    )


def _encode_trees(
    texts: DataFrame, vocabulary: Vocabulary, leaf_chars: int
) -> DataFrame:
    """Compute the token `ids` for each distinct `tree`.

    Shallower trees enter the reduction later, so all trees reach their root in the same iteration.
    """
    chunks = regexp_extract_all("text", lit(f"(?s).{{1,{leaf_chars}}}+"), 0)
    leaves = texts.select("tree", explode(array(chunks)).alias("cut"))
    leaves = leaves.select(
        "tree", size("cut").alias("leaves"), posexplode("cut").alias("node", "text")
    )
    encoded, metrics = stage_with_totals(
        _encode_rows(leaves.dropDuplicates(["tree", "node"]), vocabulary),
        most=zeroifnull(F.max("leaves")),
    )

    def get_leaves_at_depth(depth: int) -> DataFrame:
        return encoded.filter(
            col("leaves").between((1 << depth >> 1) + 1, 1 << depth)
        ).drop("leaves")

    max_depth = max(metrics["most"] - 1, 0).bit_length()
    nodes = get_leaves_at_depth(max_depth)
    for depth in reversed(range(max_depth)):
        nodes = _merge_siblings(nodes, vocabulary).unionByName(
            get_leaves_at_depth(depth)
        )
    return nodes.drop("node")


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, leaf_chars: int = 65_536
) -> DataFrame:
    """Tokenize each row's full `text`, returning `doc_id` and `ids`. The result is independent of `leaf_chars`.

    Null or empty text yields no tokens. Duplicate rows and null ids are preserved, empty input gives an
    empty result, and other columns are ignored.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    is_long = octet_length("text") > leaf_chars
    long_texts = texts.filter(is_long).withColumn("tree", sha2("text", 256))
    long_encoded = join_lookup(
        long_texts.drop("text"),
        _encode_trees(long_texts, vocabulary, leaf_chars),
        "tree",
    )
    return _encode_rows(texts.filter(~is_long), vocabulary).unionByName(
        long_encoded.drop("tree")
    )


def _slice_decode_batches(encodings: pa.ListArray) -> Iterator[pa.ListArray]:
    return (
        encodings.slice(start, _DECODE_BATCH_ROWS)
        for start in range(0, len(encodings), _DECODE_BATCH_ROWS)
    )


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids`, including special tokens, into a new or replaced `text` column. Null ids yield empty text."""

    @arrow_udf("string")
    def decode(encodings: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(vocabulary.decode(batch), pa.string())
                for batch in _slice_decode_batches(encodings)
            ]
        )

    return encoded.drop("text").withColumn("text", decode("ids"))


def ids_digest(ids: Column, vocabulary: Vocabulary) -> Column:
    """Return the SHA-256 hex digest of the comma-separated decimal token ids.

    A lookup table of decimal strings avoids formatting each id individually.
    """
    vocab_size = max([*vocabulary.ranks.values(), *vocabulary.special.values()]) + 1

    @arrow_udf("string")
    def digest(encodings: pa.Array) -> pa.Array:
        id_strings = pa.array(
            [b"%d," % token_id for token_id in range(vocab_size)], pa.large_binary()
        )
        digests = []
        for batch in _slice_decode_batches(encodings):
            data, offsets = concat_bytes(id_strings.take(batch.flatten()))
            ends = offsets[np.cumsum(batch.value_lengths().fill_null(0).to_numpy())]
            digests += [
                hashlib.sha256(data[start:end][:-1]).hexdigest()
                for start, end in pairwise([0, *ends])
            ]
        return pa.array(digests, pa.string())

    return digest(ids)
