"""Near-duplicate detection with an LSH forest (Bawa, Condie and Ganesan, "LSH Forest", 2005).

1. Documents are deduplicated by shingle set, so each group of exact duplicates is indexed once.
2. Each tree labels a document with a different slice of its MinHash signature and is stored as a sorted sequence of
   those labels. A *region* is a run of labels that share their first ``min_depth`` values. A small region is a single
   leaf. An oversized one is split into deeper leaves where adjacent labels have the shortest common prefix.
3. The documents in a leaf are compared on their full shingle sets in one task, which returns only a spanning forest.
4. A split region that still contains multiple components is resolved by comparing pairs of blocks. Members of its
   largest component need not be compared with each other, so a group of near duplicates takes linear work, and
   splitting loses no edges.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.expressions import exprs
from reelpulse.llm import shingles
from reelpulse.llm.frames import text_bytes, with_struct_fields
from reelpulse.llm.workers import (
    build_binary_array,
    flatten_binary_array,
    apply_arrow_udf,
    build_struct_array,
)
from reelpulse.operators.graphs import connected_components
from reelpulse.operators.joins import lookup_join
from reelpulse.sources.workspace import checkpoint, checkpoint_with_metrics, staged

# Split regions per document to compare in the first pass. This finds most matches; the block pass finds the rest.
_FIRST_CUT_REGIONS = 3
# Prune candidates before the block pass if a group has more than this many blocks outside its largest component.
_MIN_BLOCKS_TO_PRUNE = 4
_BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity threshold and LSH forest parameters for near-duplicate detection.

    Two documents match if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at least
    ``min_percent``. A pair with similarity s shares no region with probability (1 - s ** min_depth) ** trees, which
    is 5e-8 at s = 0.8 with the defaults. ``max_depth``, ``leaf_size`` and ``block_size`` only affect performance.
    """

    shingle_words: int = 5
    min_percent: int = 80
    trees: int = 32
    min_depth: int = 4
    max_depth: int = 10
    leaf_size: int = 64
    block_size: int = 1024


def find_duplicate_groups(
    documents: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``documents``.

    ``component_id`` is the minimum id in the connected component and identifies the document to keep. Texts that are
    null or contain no words never match. Rows with a null id never match either, and are kept with a null component.
    Rows that share an id are treated as copies of one document, and each gets an output row. Other columns are ignored.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), text_bytes("text").alias("text")
    )
    sketch_schema = "n_shingles LONG, fingerprint BINARY, signature BINARY"
    sketch = apply_arrow_udf(
        texts, partial(_compute_sketches, forest=forest), sketch_schema, F.col("text")
    )
    with staged(with_struct_fields(texts, sketch).drop("text")) as sketches, staged(
        _deduplicate_shingle_sets(sketches)
    ) as unique_sketches:
        components = _find_connected_components(unique_sketches, texts, forest)
        component_lookup = _with_component(
            unique_sketches.selectExpr("fingerprint", "doc_id AS node"), components
        )
        assignments = lookup_join(
            sketches, component_lookup, ["fingerprint"], "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "IF(doc_id IS NULL, NULL, coalesce(node, doc_id)) AS component_id",
        )
        return checkpoint(assignments).withColumn(
            "kept", F.expr("doc_id <=> component_id")
        )


def drop_near_duplicates(
    documents: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Return the rows that :func:`find_duplicate_groups` marks as kept, with all their columns."""
    duplicate_ids = (
        find_duplicate_groups(documents, forest).filter("NOT kept").select("doc_id")
    )
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_sketches(texts: pa.Array, forest: LSHForestConfig) -> pa.Array:
    shingle_sets = shingles.compute_shingle_sets(texts, forest.shingle_words)
    num_hashes = (forest.trees - 1) * forest.min_depth + forest.max_depth
    signatures = shingles.compute_minhash_signatures(shingle_sets, num_hashes)
    return build_struct_array(
        n_shingles=[len(shingle_set) for shingle_set in shingle_sets],
        fingerprint=[
            xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets
        ],
        signature=build_binary_array(
            signatures.view(np.uint8).ravel(),
            np.arange(len(shingle_sets) + 1) * 2 * num_hashes,
        ),
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    valid_df = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    return valid_df.groupBy("fingerprint").agg(
        *exprs("min(doc_id) AS doc_id", "any_value(signature) AS signature")
    )


def _find_connected_components(
    sketches: DataFrame, texts: DataFrame, forest: LSHForestConfig
) -> list[DataFrame]:
    """Return the component mappings from the leaf pass and the block pass, to be applied in that order."""
    with staged(_assign_leaves(sketches, forest)) as leaves, staged(
        _candidates(leaves, texts)
    ) as candidates:
        leaf_groups = candidates.selectExpr(
            "explode(anchors) AS meeting", "doc_id AS node", "text"
        )
        leaf_components = connected_components(_links(leaf_groups, forest))
        unresolved_df = checkpoint(
            _find_unresolved_regions(leaves, candidates, leaf_components, forest)
        )
        return [
            leaf_components,
            connected_components(
                _links(_build_block_pairs(unresolved_df, candidates, forest), forest)
            ),
        ]


def _with_component(df: DataFrame, components: list[DataFrame]) -> DataFrame:
    for mapping in components:
        df = lookup_join(df, mapping, ["node"], "left").withColumn(
            "node", F.coalesce("component", "node")
        )
        df = df.drop("component")
    return df


def _assign_leaves(sketches: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Assign documents to leaves, keyed by minimum id (``anchor``). ``region`` is set if it may have been split."""
    labels_sql = ", ".join(
        f"concat(X'{tree:04X}', substring(signature, {1 + 2 * tree * forest.min_depth}, {2 * forest.max_depth}))"
        for tree in range(forest.trees)
    )
    entries = sketches.selectExpr(f"explode(array({labels_sql})) AS label", "doc_id")
    sorted_df = entries.repartitionByRange("label", "doc_id").sortWithinPartitions(
        "label", "doc_id"
    )
    return sorted_df.mapInArrow(
        partial(_scan_sorted_labels, forest=forest),
        "doc_id LONG, anchor LONG, region BINARY",
    )


def _scan_sorted_labels(
    batches: Iterator[pa.RecordBatch], forest: LSHForestConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        labels = (
            flatten_binary_array(batch["label"])[0]
            .view(np.uint16)
            .reshape(len(ids), -1)
        )
        # Common prefix length with the previous label, excluding the first value, which is the tree index.
        depths = np.r_[
            -1,
            np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1)
            - 1,
        ]
        region_offsets = np.r_[np.flatnonzero(depths < forest.min_depth), len(ids)]
        is_split = np.diff(region_offsets) > forest.leaf_size
        region_splits = (
            _find_split_points(depths, *region_offsets[i : i + 2], forest.leaf_size)
            for i in np.flatnonzero(is_split)
        )
        split_points = np.fromiter(
            itertools.chain.from_iterable(region_splits), np.int64
        )
        # The first and last regions may continue in another batch.
        is_split[[0, -1]] = True
        in_split_region = np.repeat(is_split, np.diff(region_offsets))

        leaf_offsets = np.sort(np.r_[region_offsets, split_points])
        leaf_sizes = np.diff(leaf_offsets)
        anchors = np.repeat(np.minimum.reduceat(ids, leaf_offsets[:-1]), leaf_sizes)
        indices = np.flatnonzero(
            np.repeat(leaf_sizes > 1, leaf_sizes) | in_split_region
        )
        prefixes = pc.binary_slice(
            batch["label"].take(indices), 0, 2 + 2 * forest.min_depth
        ).cast(pa.binary())
        region_keys = pc.if_else(in_split_region[indices], prefixes, None)
        yield pa.record_batch(
            {"doc_id": ids[indices], "anchor": anchors[indices], "region": region_keys}
        )
        # Also add the document before each split to the next leaf, so that a region's adjacent leaves overlap.
        null_keys = pa.nulls(len(split_points), pa.binary())
        yield pa.record_batch(
            {
                "doc_id": ids[split_points - 1],
                "anchor": anchors[split_points],
                "region": null_keys,
            }
        )


def _find_split_points(
    depths: np.ndarray, start: int, end: int, leaf_size: int
) -> Iterator[int]:
    """Yield a region's split points, each at the shortest common prefix that keeps the leaf at least half full."""
    min_leaf_size = (leaf_size + 1) // 2
    while end - start > leaf_size:
        start += (
            min_leaf_size
            + depths[start + min_leaf_size : start + leaf_size + 1].argmin()
        )
        yield start


def _candidates(leaves: DataFrame, texts: DataFrame) -> DataFrame:
    """Return candidate documents with their texts. Leaves that share an anchor are merged and compared once."""
    unsplit_sql = "collect_set(anchor) FILTER (WHERE region IS NULL)"
    split_sql = "sort_array(collect_list(struct(region, anchor)) FILTER (WHERE region IS NOT NULL))"
    anchors = F.expr(
        f"array_union({unsplit_sql}, slice({split_sql}, 1, {_FIRST_CUT_REGIONS}).anchor) AS anchors"
    )
    joined_df = texts.join(leaves.groupBy("doc_id").agg(anchors), "doc_id")
    deduplicated_df = joined_df.groupBy("doc_id").agg(
        *exprs("min(text) AS text", "any_value(anchors) AS anchors")
    )
    return deduplicated_df.withColumn("bytes", F.octet_length("text"))


def _links(meetings: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return spanning-forest edges between the nodes of similar documents in each comparison group (``meeting``)."""

    def verify_candidates(group: pa.Table) -> pa.Table:
        nodes = group["node"].to_numpy()
        order = np.argsort(nodes)
        shingle_sets = shingles.compute_shingle_sets(
            group["text"].combine_chunks(), forest.shingle_words
        )
        root_indices = shingles.find_component_roots(
            [shingle_sets[index] for index in order], forest.min_percent
        )
        nodes, roots = nodes[order], nodes[order][root_indices]
        return pa.table({"node": nodes[nodes != roots], "other": roots[nodes != roots]})

    return meetings.groupBy("meeting").applyInArrow(
        verify_candidates, "node LONG, other LONG"
    )


def _find_unresolved_regions(
    leaves: DataFrame,
    candidates: DataFrame,
    components: DataFrame,
    forest: LSHForestConfig,
) -> DataFrame:
    """Return members of split regions with multiple components, grouped by the region's minimum id (``crowd``)."""
    weight_sql = f"greatest(bytes, {_BLOCK_BYTES // forest.block_size}) AS weight"
    assignments = _with_component(
        candidates.selectExpr("doc_id", "doc_id AS node", weight_sql), [components]
    )
    members = leaves.filter("region IS NOT NULL").join(assignments, "doc_id")
    regions = members.groupBy("region").agg(
        *exprs("min(doc_id) AS crowd", "min(node) < max(node) AS mixed")
    )
    return (
        lookup_join(members, regions.filter("mixed"), ["region"])
        .select("crowd", "doc_id", "node", "weight")
        .distinct()
    )


def _compute_block_layout(unresolved_df: DataFrame) -> DataFrame:
    """Return each unresolved group's ``largest`` component and the number of blocks ``inside`` and ``outside`` it."""
    weights = unresolved_df.groupBy("crowd", "node").agg(
        F.expr("sum(weight) AS weight")
    )
    totals = weights.groupBy("crowd").agg(
        *exprs("max(struct(weight, node)) AS top", "sum(weight) AS total")
    )
    return totals.filter("total > top.weight").selectExpr(
        "crowd",
        "top.node AS largest",
        f"ceil(top.weight / {_BLOCK_BYTES}) AS inside",
        f"ceil((total - top.weight) / {_BLOCK_BYTES}) AS outside",
    )


def _build_block_pairs(
    unresolved_df: DataFrame, candidates: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Pair each block outside a group's largest component with every other block in the group for comparison."""
    layout, metrics = checkpoint_with_metrics(
        _compute_block_layout(unresolved_df), "coalesce(max(outside), 0) AS outside"
    )
    if metrics["outside"] > _MIN_BLOCKS_TO_PRUNE:
        unresolved_df = checkpoint(
            unresolved_df.join(
                _filter_by_shingle_overlap(unresolved_df, candidates, forest),
                "doc_id",
                "left_semi",
            )
        )
        layout = _compute_block_layout(unresolved_df)
    block_sql = "IF(node = largest, outside + pmod(xxhash64(doc_id), inside), pmod(xxhash64(doc_id), outside))"
    paired_blocks_sql = "array_remove(sequence(0, IF(node = largest, outside, outside + inside) - 1), block)"
    return (
        lookup_join(unresolved_df, layout, ["crowd"])
        .withColumn("block", F.expr(block_sql))
        .join(candidates.select("doc_id", "text"), "doc_id")
        .withColumn("partner", F.explode(F.expr(paired_blocks_sql)))
        .selectExpr(
            "xxhash64(crowd, least(block, partner), greatest(block, partner)) AS meeting",
            "node",
            "text",
        )
    )


def _filter_by_shingle_overlap(
    unresolved_df: DataFrame, candidates: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Return the unresolved documents that share enough shingles with other components for a match to be possible.

    This excludes short pages generated from the same template, and large groups that only partially overlap.
    """

    def compute_shingle_lists(texts: pa.Array) -> pa.Array:
        shingle_sets = shingles.compute_shingle_sets(texts, forest.shingle_words)
        return pa.array(
            [shingle_set.view(np.int64) for shingle_set in shingle_sets],
            pa.list_(pa.int64()),
        )

    texts = candidates.join(unresolved_df.select("doc_id", "node").distinct(), "doc_id")
    doc_shingles = texts.withColumn(
        "members",
        apply_arrow_udf(texts, compute_shingle_lists, "ARRAY<LONG>", F.col("text")),
    ).selectExpr(
        "doc_id", "node", "bigint(size(members)) AS size", "explode(members) AS shingle"
    )
    shared_shingles = (
        doc_shingles.groupBy("shingle")
        .agg(F.expr("min(node) < max(node) AS mixed"))
        .filter("mixed")
    )
    overlap_counts = (
        lookup_join(doc_shingles, shared_shingles, ["shingle"])
        .groupBy("doc_id", "size")
        .count()
    )
    return overlap_counts.filter(f"100 * count >= {forest.min_percent} * size")
