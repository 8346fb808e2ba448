"""Mix sources to target weights with a low-discrepancy schedule.

1. Each source gets a target word count, which determines its number of fixed-size blocks.
2. Slot i of the schedule maps to the i-th van der Corput point. The sources' cumulative block counts split the
   unit interval into ranges, and a slot is assigned to the source whose range contains its point. Any
   contiguous section of the schedule therefore approximates the target proportions.
3. A source's documents are shuffled once per epoch, concatenated and split into blocks. Its n-th block is
   assigned to its n-th slot.

Only sizes and keys are sorted, using range partitioning, so neither source skew nor high cardinality overloads a task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    conv,
    count,
    create_map,
    explode,
    get,
    greatest,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    reverse,
    split,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from reelmill.llm.columns import (
    NOT_SPACE,
    SPACE,
    indexes,
    text_or_empty,
    with_text,
    words,
)
from reelmill.operators.columns import quoted
from reelmill.operators.joins import SizedTable, join_lookup, measure
from reelmill.operators.ordering import with_row_index, with_exclusive_prefix_sums
from reelmill.operators.partitioning import repartition_by
from reelmill.workspace import stage

Weights = Sequence[int] | Mapping[str, int]

_POINTS_PER_CHUNK = 1 << 16
_COPIES_PER_BATCH = 1000


def _content_key(docs: DataFrame) -> Column:
    """Build a key over all columns, so that rows with the same key are interchangeable."""
    metadata_json = to_json(
        struct(*(quoted(name) for name in docs.columns if name != "text"))
    )
    key = struct("doc_id", xxhash64("text"), xxhash64(metadata_json))
    return key.cast("struct<doc_id: bigint, text_hash: bigint, rest_hash: bigint>")


def _replicate_docs(doc_counts: DataFrame) -> DataFrame:
    """Repeat each `doc` `copies` times. Large counts are first split into even batches across tasks to avoid skew."""
    doc_counts = doc_counts.withColumn("lots", ceil(col("copies") / _COPIES_PER_BATCH))
    batches = doc_counts.filter("lots > 1").withColumn(
        "lot", explode(indexes(col("lots")))
    )
    repartitioned = repartition_by(batches, "key", "lot").selectExpr(
        "doc", "(copies + lot) DIV lots AS copies"
    )
    all_batches = (
        doc_counts.filter("lots = 1").select("doc", "copies").union(repartitioned)
    )
    return all_batches.select("doc", explode(indexes(col("copies")))).select("doc.*")


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing the sources in `docs`.

    `sizes` has one row per document and `sources` one per source. `uses` has one row per document and epoch,
    with the number of `words` sampled and their `start` offset in the concatenated blocks. `slots` maps each
    `block` to its `slot`.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: SizedTable
    uses: DataFrame
    slots: DataFrame
    block_words: int

    def schedule(self) -> DataFrame:
        """Return the document segments to read, each covering `n_words` words from `first_word`.

        `slot` and `place` define the read order. Word offsets are zero-based and slot numbers have gaps.
        Only the last block of a source can be partial.
        """
        size = self.block_words
        segments = self.uses.selectExpr(
            "*",
            f"explode(sequence(start DIV {size}, (start + words - 1) DIV {size})) block",
        )
        start = greatest("start", col("block") * size)
        end = least(col("start") + col("words"), (col("block") + 1) * size)
        return segments.join(self.slots, "block").select(
            "slot",
            (start % size).alias("place"),
            "origin.source",
            "key.doc_id",
            "epoch",
            (start - col("start")).alias("first_word"),
            (end - start).alias("n_words"),
            "row",
            "key",
        )

    def takings(self) -> DataFrame:
        """Return the number of words sampled from each input row.

        The columns are `doc_id`, `size`, the source's `source_size` and `target`, the words `taken`, and `source`.
        """
        sampled_words = (
            self.schedule().groupBy("row").agg(F.sum("n_words").alias("taken"))
        )
        doc_stats = join_lookup(
            self.sizes.join(sampled_words, "row", "left"), self.sources, "origin"
        )
        return doc_stats.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "origin.source",
        )

    def documents(self) -> DataFrame:
        """Return each input row as often as it is sampled, truncating each source's last document at its target."""
        sampled_words = (
            self.schedule()
            .groupBy("key", "row", "epoch")
            .agg(F.sum("n_words").alias("taken"))
        )
        cutoffs = sampled_words.join(
            self.sizes.select("row", "size"), "row"
        ).selectExpr("key", "int(nullif(taken, size)) AS cut")
        copy_counts = cutoffs.groupBy("key", "cut").agg(count("*").alias("copies"))
        text, cutoff = col("doc.text"), col("cut")
        truncated = array_join(
            F.slice(split(text, f"(?<={NOT_SPACE})(?={SPACE})"), 1, cutoff), ""
        )
        doc = col("doc").withField(
            "text", when(cutoff.isNull(), text).otherwise(truncated)
        )
        mixed = _replicate_docs(
            self._contents().join(copy_counts, "key").withColumn("doc", doc)
        )
        return with_text(mixed, col("text"))

    def whole_documents(self) -> DataFrame:
        """Return each input row, unchanged, as often as it is sampled.

        A source's last document is included or dropped, whichever is closer to the target; ties include it.
        A source therefore misses its target by at most half that document, and contributes nothing if the
        target is less than half its first document.
        """
        allocations = join_lookup(
            self.uses.join(self.sizes.select("row", "size"), "row"),
            self.sources,
            "origin",
        )
        sampled = allocations.filter(
            f"start - first_block * {self.block_words} + size / 2 <= target"
        )
        return _replicate_docs(
            self._contents().join(
                sampled.groupBy("key").agg(count("*").alias("copies")), "key"
            )
        )

    def _contents(self) -> DataFrame:
        """Return the deduplicated input rows as `doc` structs with their content `key`."""
        contents = self.docs.select(
            _content_key(self.docs).alias("key"), struct("*").alias("doc")
        )
        return contents.dropDuplicates(["key"])


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add each source's `weight` and its index, `number`, in code point order with nulls last."""
    source_name = col("origin.source")
    if isinstance(weights, Mapping):
        weight = try_element_at(
            create_map(*map(lit, chain.from_iterable(weights.items()))), source_name
        )
    else:
        weight = get(lit(list(weights)), (col("number") % len(weights)).cast("int"))
    return with_row_index(sources, [source_name.asc_nulls_last()], "number").withColumn(
        "weight", zeroifnull(weight)
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate the word budget by weight, redistributing any source's shortfall to the others (water-filling).

    Sources are exhausted in order of size / weight. Assuming the first k are exhausted gives a number of
    words per unit of weight for the rest, and the correct value is the maximum over all k.
    """
    size = col("source_size")
    weight = col("weight")
    total_words, total_weight = sources.agg(
        zeroifnull(F.sum(size)), zeroifnull(F.sum(weight))
    ).first()
    capacity = size * max_epochs
    cumulative = with_exclusive_prefix_sums(
        sources.filter(weight > 0),
        [size / weight],
        dry_words=capacity,
        dry_weight=weight,
    )
    (words_per_weight,) = cumulative.agg(
        F.max(
            (share * total_words - col("dry_words"))
            / (total_weight - col("dry_weight"))
        )
    ).first()
    return sources.withColumn(
        "target", least(capacity.cast("double"), weight * (words_per_weight or 0.0))
    )


def van_der_corput(slot: Column, bits: int) -> Column:
    """Return the slot's van der Corput point, in units of 2^-bits, by reversing its bits."""
    return conv(reverse(lpad(F.bin(slot), bits, "0")), 2, 10).cast("bigint")


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Assign a schedule `slot` to every `block`.

    The first 2^m points are exactly the multiples of 2^-m, so each source gets exactly as many slots as it
    has blocks. Blocks are numbered in source order, so ranking by source and slot gives the block number.
    """
    (num_blocks,) = sources.agg(zeroifnull(F.sum("blocks"))).first()
    bits = max(num_blocks - 1, 1).bit_length()
    points = (
        sources.sparkSession.range(1 << bits)
        .toDF("slot")
        .withColumn("point", van_der_corput(col("slot"), bits))
    )
    source_ranges = (
        sources.filter("blocks > 0")
        .selectExpr("number", "first_block AS low", "first_block + blocks - 1 AS high")
        .selectExpr(
            "*",
            f"explode(sequence(low DIV {_POINTS_PER_CHUNK}, high DIV {_POINTS_PER_CHUNK})) AS strip",
        )
    )
    candidates = join_lookup(
        points.selectExpr("*", f"point DIV {_POINTS_PER_CHUNK} AS strip"),
        measure(source_ranges),
        "strip",
    )
    slots = candidates.filter("point BETWEEN low AND high").select("number", "slot")
    return with_row_index(slots, ["number", "slot"], "block").drop("number")


def _allocate_documents(
    sizes: DataFrame, sources: SizedTable, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's shuffled epochs, starting at its first block, until its word quota is met."""
    doc_epochs = join_lookup(sizes.filter("size > 0"), sources, "origin").select(
        *sizes.columns, "number", explode(indexes(col("epochs"))).alias("epoch")
    )
    sort_keys = [
        "number",
        "epoch",
        xxhash64(lit(seed), "epoch", "key.doc_id", "key.text_hash"),
        "key",
        "row",
    ]
    cumulative = join_lookup(
        with_exclusive_prefix_sums(doc_epochs, sort_keys, before=col("size")).drop(
            "number"
        ),
        sources,
        "origin",
    )
    offset = col("before") - col("laid_before")
    return cumulative.filter(offset < col("quota")).select(
        "row",
        "key",
        "origin",
        "epoch",
        (col("first_block") * block_words + offset).alias("start"),
        least("size", col("quota") - offset).alias("words"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with a budget of `share` times the total word count of `docs` (`doc_id`, `text`, `source`).

    `weights` are integers: either a mapping by source name, with unlisted sources weighted 0, or a sequence
    cycled over the sources in code point order. Each source contributes its target rounded to a whole word,
    and no document is sampled more than `max_epochs` times. The plan is deterministic for the same rows and
    seed, regardless of row order or partitioning.

    Null sources are grouped into one source, ordered last. Null or empty texts have size 0 and are never sampled.
    Each row is a separate document, even if it is a duplicate or has a null id. Empty input gives an empty mix.
    Other columns, whatever their names, are only passed through by `MixPlan.documents`.
    """
    sizes = stage(
        docs.select(
            monotonically_increasing_id().alias("row"),
            _content_key(docs).alias("key"),
            # Wrap the source in a struct to make the join key null-safe.
            struct("source").alias("origin"),
            F.size(words(text_or_empty())).cast("bigint").alias("size"),
        )
    )
    weighted = _with_weights(
        sizes.groupBy("origin").agg(F.sum("size").alias("source_size")), weights
    )
    quotas = _with_targets(weighted, share, max_epochs).selectExpr(
        "*",
        "bigint(round(target)) AS quota",
        f"ceil(quota / {block_words}) AS blocks",
        "zeroifnull(ceil(try_divide(quota, source_size))) AS epochs",
    )
    total_epoch_words = col("epochs") * col("source_size")
    sources = measure(
        with_exclusive_prefix_sums(
            quotas, ["number"], first_block=col("blocks"), laid_before=total_epoch_words
        )
    )
    return MixPlan(
        docs,
        sizes,
        sources,
        _allocate_documents(sizes, sources, block_words, seed),
        _assign_slots(sources.table),
        block_words,
    )
