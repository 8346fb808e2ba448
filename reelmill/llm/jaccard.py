"""An exact Jaccard self-join on word shingles, using adaptive multi-match prefix filtering.

1. Group documents with identical shingle sets into classes and keep one representative per class.
2. Prune sets with so many unique shingles that their prefix contains no shared one.
3. Sort the shingles of the remaining sets by frequency and choose their prefixes (see `prefixes`).
4. Group sets into blocks by hub: the set with the highest mean shingle frequency among those with a given prefix
   token. Join each block with itself and its hub. Sets connected to a hub form one cluster (the `party` column),
   which may span several blocks.
5. Join clusters that share a prefix token, block by block.

Near duplicates of a text are therefore connected in linear time. Document pairs are materialized only within a
task, as a matrix over two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    transform,
    zeroifnull,
    zip_with,
)

from reelmill.llm.batches import to_numpy_rows
from reelmill.llm.columns import NOT_SPACE, row_key, text_or_empty
from reelmill.llm.prefixes import (
    Block,
    choose_prefix,
    label_components,
    find_similar_pairs,
)
from reelmill.llm.shingles import shared_shingle_bounds, with_set_digests, with_shingles
from reelmill.llm.staging import materialize_and_clean_shuffle
from reelmill.operators.columns import quoted
from reelmill.operators.graphs import connected_components
from reelmill.operators.joins import join_lookup, join_many_to_many, measure
from reelmill.operators.ordering import top_per_group
from reelmill.operators.partitioning import repartition_by
from reelmill.workspace import stage, stage_with_totals

Edges = tuple[np.ndarray, np.ndarray, np.ndarray]

_BLOCK_TOKENS = 250_000
_PROBE_TOKENS = 1_000_000


def _get_candidate_sets(
    texts: DataFrame, classes: DataFrame, total_shingles: int, width: int, percent: int
) -> DataFrame:
    """Return `set_id`, `size` and `shingles` for classes with enough shared shingles to reach the threshold."""
    owner = coalesce("key.doc_id", "key.text_hash")
    bounds = shared_shingle_bounds(
        texts.withColumn("owner", owner), width, total_shingles
    )
    with_bounds = join_lookup(classes.withColumn("owner", owner), bounds, "owner")
    candidates = materialize_and_clean_shuffle(
        with_bounds.filter(f"100 * shared >= {percent} * size").select(
            "key", "set_id", "size"
        )
    )
    candidate_texts = (
        join_lookup(texts, measure(candidates), "key")
        .drop("key")
        .dropDuplicates(["set_id"])
    )
    return materialize_and_clean_shuffle(with_shingles(candidate_texts, width))


def _with_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's shared `tokens`, rarest first, with its `prefix` length and required `matches`.

    `badge` is the blocking key: the first token that is about as frequent as the last prefix token. Near
    duplicates usually have the same one. `typicality` is the mean frequency of the set's shingles.
    """

    def choose_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            choices = []
            for size, frequencies in zip(
                batch["size"].to_pylist(), to_numpy_rows(batch["frequencies"])
            ):
                prefix, matches = choose_prefix(frequencies, size, percent)
                blocking_key_index = np.searchsorted(
                    frequencies, frequencies[prefix - 1] / 2, side="right"
                )
                choices.append(
                    (prefix, matches, int(blocking_key_index), frequencies.sum() / size)
                )
            fields = {
                "prefix": pa.int32(),
                "matches": pa.int32(),
                "badge": pa.int32(),
                "typicality": pa.float64(),
            }
            yield batch.drop_columns("frequencies").append_column(
                "choice", pa.array(choices, pa.struct(fields))
            )

    postings = sets.select("set_id", explode("shingles").alias("token"))
    frequencies = (
        postings.groupBy("token")
        .agg(count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    grouped = (
        join_lookup(postings, frequencies, "token")
        .repartition("set_id")
        .groupBy("set_id")
    )
    ordered = grouped.agg(
        expr("sort_array(collect_list(struct(frequency, token))) AS shared")
    )
    candidates = ordered.join(sets.select("set_id", "size"), "set_id").filter(
        f"100 * size(shared) >= {percent} * size"
    )
    token_lists = candidates.selectExpr(
        "set_id", "size", "shared.token AS tokens", "shared.frequency AS frequencies"
    )
    prefixes = token_lists.mapInArrow(
        choose_prefixes,
        "set_id bigint, size bigint, tokens array<bigint>, "
        "choice struct<prefix: int, matches: int, badge: int, typicality: double>",
    )
    return materialize_and_clean_shuffle(
        prefixes.select("set_id", "size", "tokens", "choice.*").withColumn(
            "badge", expr("tokens[badge]")
        )
    )


def _group_by_hub(sets: DataFrame, block_sets: int) -> DataFrame:
    """Group sets into size-bounded blocks of `members`, hub first. Hub replicas are flagged as `visitor`."""
    postings = sets.selectExpr(
        "explode(slice(tokens, 1, prefix)) AS badge", "typicality", "set_id"
    )
    postings = join_lookup(postings, sets.select("badge").distinct(), "badge")
    hubs = postings.groupBy("badge").agg(
        expr("max(struct(typicality, set_id)).set_id AS hub")
    )
    set_hubs = stage(join_lookup(sets.select("set_id", "size", "badge"), hubs, "badge"))
    num_blocks = expr(
        f"greatest(ceil(count(*) / {block_sets}), ceil(sum(size) / {_BLOCK_TOKENS})) AS parts"
    )
    assignments = join_lookup(
        set_hubs, set_hubs.groupBy("hub").agg(num_blocks), "hub"
    ).selectExpr(
        "hub",
        "pmod(xxhash64(set_id), parts) AS part",
        "stack(2, set_id, false, hub, true) AS (set_id, visitor)",
    )
    assignments = assignments.groupBy("hub", "part", "set_id").agg(
        F.min("visitor").alias("visitor")
    )
    member = "struct(set_id <> hub AS follower, set_id, set_id AS label, visitor, size, prefix, matches, tokens)"
    grouped = repartition_by(
        join_lookup(assignments, sets, "set_id"), "hub", "part"
    ).groupBy("hub", "part")
    return grouped.agg(sort_array(collect_list(expr(member))).alias("members"))


def _build_blocks(hub_blocks: DataFrame, percent: int) -> DataFrame:
    """Self-join each block and split its members by whether they are connected to the hub.

    Each row has the `block` id, its cluster id (`party`), its `members` and their total token count (`weight`).
    """

    def add_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = (Block.of(members.values) for members in batch["members"])
            labels = [
                block.label[
                    label_components(
                        len(block.label), *find_similar_pairs(block, block, percent)[:2]
                    )
                ]
                for block in blocks
            ]
            yield batch.append_column("labels", pa.array(labels, pa.list_(pa.int64())))

    labelled = hub_blocks.mapInArrow(
        add_labels, f"{hub_blocks.schema.toDDL()}, labels array<bigint>"
    )
    members = zip_with(
        "members", "labels", lambda member, root: member.withField("label", root)
    )
    split_members = F.filter(
        members,
        lambda member: ~member["visitor"]
        & ((member["label"] == col("hub")) == col("joined")),
    )
    splits = labelled.selectExpr(
        "*", "explode(array(true, false)) AS joined"
    ).withColumn("members", split_members)
    with_ids = splits.withColumn("block", monotonically_increasing_id()).filter(
        F.size("members") > 0
    )
    weight = "aggregate(members.size, 0L, (total, size) -> total + size) AS weight"
    return materialize_and_clean_shuffle(
        with_ids.selectExpr(
            "block", "if(joined, -1 - hub, block) AS party", "members", weight
        )
    )


def _find_candidate_block_pairs(blocks: DataFrame, percent: int) -> DataFrame:
    """Return pairs of blocks from different clusters that may contain similar sets.

    Each row has the build-side block (`host`), the probe-side block (`guest`) and the probe side's `weight`.

    The number of tokens remaining from two sets' first common token bounds the size of the set each can match.
    The smaller set's bound must be at least its own size. Texts whose common passage is just below the
    threshold fail this check, so they are never paired.
    """
    members = blocks.selectExpr("party", "inline(members)").withColumn(
        "shared", F.size("tokens")
    )
    postings = members.selectExpr(
        "*", "posexplode(slice(tokens, 1, prefix - matches + 1)) AS (place, token)"
    )
    max_match_size = expr(f"(shared - place) * {100 + percent}L DIV {percent} - size")
    bounds = [F.min("size").alias("smallest"), F.max(max_match_size).alias("largest")]
    token_bounds = stage(
        postings.groupBy("token", "party").agg(
            *bounds, bool_or(max_match_size >= col("size")).alias("roomy")
        )
    )
    other_bounds = token_bounds.drop("roomy").toDF(
        "token", "other", "other_smallest", "other_largest"
    )
    is_candidate = (
        "party <> other AND smallest <= other_largest AND other_smallest <= largest"
    )
    matched = join_many_to_many(
        token_bounds.filter("roomy"), other_bounds, ["token"]
    ).filter(is_candidate)
    cluster_pairs = matched.selectExpr(
        "least(party, other) AS party", "greatest(party, other) AS other"
    ).distinct()

    sides = blocks.selectExpr("party", "struct(weight, block) AS side")
    block_pairs = cluster_pairs.join(sides, "party").join(
        sides.toDF("other", "other_side"), "other"
    )
    ordered = block_pairs.selectExpr(
        "greatest(side, other_side) AS host", "least(side, other_side) AS guest"
    )
    return ordered.selectExpr(
        "host.block AS host", "guest.block AS guest", "guest.weight"
    )


def _compare_blocks(
    blocks: DataFrame,
    block_pairs: DataFrame,
    percent: int,
    batch_size: int,
    reduce_edges: Callable[..., Edges],
) -> DataFrame:
    """Return edges (`node`, `other`, `similarity`) between labels, probing with `batch_size` sets at a time."""

    def compare_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([("is_host", "descending")])
        build_block = Block.of(table["members"][0].values)
        probe_sets = table["members"].slice(1).combine_chunks().flatten()
        edges = []
        for start in range(0, len(probe_sets), batch_size):
            probe_block = Block.of(probe_sets.slice(start, batch_size))
            build_indices, probe_indices, similarity = find_similar_pairs(
                build_block, probe_block, percent
            )
            edges.append(
                reduce_edges(
                    build_block.label[build_indices],
                    probe_block.label[probe_indices],
                    similarity,
                )
            )
        return pa.table(
            [*map(np.concatenate, zip(*edges))], names=["node", "other", "similarity"]
        )

    block_pairs = stage(block_pairs)
    bucket_counts = block_pairs.groupBy("host").agg(
        expr(f"ceil(sum(weight) / {_PROBE_TOKENS}) AS sittings")
    )
    assignments = join_lookup(block_pairs, bucket_counts, "host").selectExpr(
        "host",
        "pmod(xxhash64(guest), sittings) AS sitting",
        "stack(2, guest, false, host, true) AS (block, is_host)",
    )
    partitioned = repartition_by(
        join_lookup(assignments.distinct(), blocks.select("block", "members"), "block"),
        "host",
        "sitting",
    )
    return partitioned.groupBy("host", "sitting").applyInArrow(
        compare_group, "node bigint, other bigint, similarity double"
    )


def _spanning_forest(one: np.ndarray, other: np.ndarray, _: np.ndarray) -> Edges:
    """Return a minimal set of edges with the same connected components. Their similarity is NaN."""
    nodes, endpoints = np.unique([one, other], return_inverse=True)
    roots = nodes[label_components(len(nodes), *endpoints.reshape(2, len(one)))]
    return (
        nodes[nodes != roots],
        roots[nodes != roots],
        np.full(np.count_nonzero(nodes != roots), np.nan),
    )


@dataclass(frozen=True)
class JaccardJoin:
    """A prepared Jaccard self-join. `members` has each document's `key`, `size` and the `set_id` of its class.

    `classes` maps each `set_id` to the `key` of its first document.
    """

    members: DataFrame
    classes: DataFrame
    blocks: DataFrame
    percent: int
    block_sets: int

    def membership(self) -> DataFrame:
        """Return each `doc_id` with its `representative`: the smallest id with the same set (null for empty sets)."""
        representatives = self.classes.selectExpr(
            "set_id", "key.doc_id AS representative"
        )
        return join_lookup(self.members, representatives, "set_id", "left").select(
            "key.doc_id", "representative"
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs of representatives: `doc_id`, the larger `other_id` and their `similarity`."""
        self_labelled = transform(
            "members", lambda member: member.withField("label", member["set_id"])
        )
        blocks = self.blocks.withColumns(
            {"party": col("block"), "members": self_labelled}
        )
        block_pairs = _find_candidate_block_pairs(blocks, self.percent).union(
            blocks.select("block", "block", "weight")
        )
        edges = _compare_blocks(
            blocks,
            block_pairs,
            self.percent,
            self.block_sets,
            lambda *edge_arrays: edge_arrays,
        )
        distinct_edges = edges.selectExpr(
            "least(node, other) AS node", "greatest(node, other) AS other", "similarity"
        ).distinct()
        ids = self.classes.select("set_id", "key.doc_id")
        doc_pairs = join_lookup(
            join_lookup(distinct_edges, ids.toDF("node", "one"), "node"),
            ids.toDF("other", "two"),
            "other",
        )
        return doc_pairs.selectExpr(
            "least(one, two) AS doc_id", "greatest(one, two) AS other_id", "similarity"
        )

    def leaders(self) -> DataFrame:
        """Return each `set_id` with its `leader`: the key of the first document in its connected component."""
        inter_block_edges = _compare_blocks(
            self.blocks,
            _find_candidate_block_pairs(self.blocks, self.percent),
            self.percent,
            self.block_sets,
            _spanning_forest,
        )
        intra_block_edges = self.blocks.selectExpr(
            "inline(arrays_zip(members.set_id, members.label))"
        )
        components = connected_components(
            inter_block_edges.drop("similarity").union(intra_block_edges)
        ).selectExpr("node AS set_id", "component")
        class_components = self.classes.join(components, "set_id", "left").withColumn(
            "component", coalesce("component", "set_id")
        )
        leader_keys = class_components.groupBy("component").agg(
            _first_key().alias("leader")
        )
        return join_lookup(class_components, leader_keys, "component").select(
            "set_id", "leader"
        )

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id`: the smallest id in the document's component, or its own."""
        return join_lookup(self.members, self.leaders(), "set_id", "left").selectExpr(
            "key.doc_id",
            "size AS n_shingles",
            "coalesce(leader.doc_id, key.doc_id) AS component_id",
        )


def _first_key() -> Column:
    return expr("min(struct(key.doc_id IS NULL AS unnamed, key)).key")


def jaccard_join(
    docs: DataFrame, percent: int = 75, width: int = 5, block_sets: int = 256
) -> JaccardJoin:
    """Match documents whose sets of `width`-word shingles have a Jaccard similarity of at least `percent`.

    A text shorter than `width` words is a single shingle. Null texts and texts without words match nothing. Each
    row is a document, so repeated rows count as duplicates. Null ids are matched normally but sort last. Empty
    input gives empty results, and other columns are ignored. `block_sets` never changes the result.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    texts = docs.select(row_key().alias("key"), "text")
    digests, totals = stage_with_totals(
        with_set_digests(texts, width), shingles=zeroifnull(F.sum("size"))
    )
    classes = (
        digests.filter("size > 0")
        .groupBy("digest", "size")
        .agg(_first_key().alias("key"))
    )
    classes = stage(classes.withColumn("set_id", monotonically_increasing_id()))
    members = join_lookup(
        digests, classes.select("digest", "set_id"), "digest", "left"
    ).drop("digest")

    sets = _with_prefixes(
        _get_candidate_sets(texts, classes, totals["shingles"], width, percent), percent
    )
    blocks = _build_blocks(_group_by_hub(sets, block_sets), percent)
    return JaccardJoin(
        members, classes.select("set_id", "key"), blocks, percent, block_sets
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates. Rows without words are always kept."""
    leaders = (
        jaccard_join(docs, percent, width)
        .leaders()
        .select(col("leader").alias("key"))
        .distinct()
    )
    tiebreaker = to_json(
        struct(*(quoted(name) for name in docs.columns if name != "text"))
    )
    rows = docs.select(
        row_key().alias("key"), tiebreaker.alias("others"), struct("*").alias("row")
    )
    deduplicated = (
        top_per_group(rows, ["key"], ["others"], 1)
        .join(leaders, "key", "left_semi")
        .select("row.*")
    )
    return deduplicated.union(docs.filter(~text_or_empty().rlike(NOT_SPACE)))
