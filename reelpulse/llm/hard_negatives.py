"""Exact hard negative mining for contrastive training.

A hard negative has a different label from its anchor and a high similarity score, but one clearly below that of a true
positive: a row that scores as high as the positive is more likely mislabelled than informative. Each anchor-positive
pair therefore defines a score window, whose top rows are retrieved from a forest of :mod:`reelpulse.llm.gnat` trees.

Rows are hash-partitioned into trees by id, so hot labels or vectors do not cause skew. There may be as many anchors as
indexed rows, so neither side is broadcast: each anchor group is cogrouped with each tree in a tile of bounded size.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.llm import gnat
from reelpulse.llm.workers import ship_package
from reelpulse.operators.ordering import first_per_group, top_per_group
from reelpulse.sources.workspace import checkpoint, checkpoint_with_metrics

# These sizes affect performance but not results. The first two are measured in vector components.
TREE_SIZE = 1 << 22
GROUP_SIZE = 1 << 20
_MIN_TREE_ROWS = 4096
_SEARCH_RESULT_SCHEMA = "anchor_id LONG, window_key LONG, vec_id LONG, score LONG"
# Approximate per-row overhead, measured in vector components.
_ROW_COST = 32


class MiningConfig(NamedTuple):
    """The number of ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``low`` and ``high`` times its positive's score, inclusive.
    """

    positives: int = 5
    negatives: int = 10
    low: Fraction = Fraction(30, 100)
    high: Fraction = Fraction(90, 100)


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Add or replace ``vector`` with ``floor(scale * embedding)``. Non-finite components become null."""
    quantise_sql = f"transform(embedding, x -> IF(abs(x) < double('inf'), floor({scale} * double(x)), NULL))"
    return embeddings.withColumn("vector", F.expr(quantise_sql))


def build_index(
    vectors: DataFrame, leaf_size: int = 512, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Index all rows of ``vec_id``, ``label`` and a ``vector`` of whole numbers, as one row per tree.

    The result can be stored and searched again. A row takes no part if its id, label, vector or a component is null.
    Of rows with one id, that of the least label and vector counts. Other columns are ignored.
    """
    spark = vectors.sparkSession
    valid_vectors = _filter_valid_vectors(vectors)
    ship_package(spark)
    num_rows, max_dim = valid_vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 0)"
    ).first()
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, num_rows // _MIN_TREE_ROWS
    )
    num_trees = max(
        num_rows * (max_dim + _ROW_COST) // tree_size + 1, target_parallelism
    )

    def build_partition_tree(key: tuple, rows: pa.Table) -> pa.Table:
        tree = gnat.build_tree(*_to_numpy_arrays(rows), leaf_size)
        return pa.table({"tree": [key[0].as_py()], "content": [tree.to_bytes()]})

    partitioned = _deduplicate_by_id(valid_vectors).withColumn(
        "tree", F.expr(f"pmod(xxhash64(vec_id), {num_trees})")
    )
    return checkpoint(
        partitioned.groupBy("tree").applyInArrow(
            build_partition_tree, "tree LONG, content BINARY"
        )
    )


def mine(
    anchors: DataFrame,
    index: DataFrame,
    config: MiningConfig = MiningConfig(),
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Return the hard negatives for each anchor-positive pair, with a 1-based ``rank`` and both scores.

    Anchors follow the same schema and rules as the input of :func:`build_index`. Rows are ranked by inner product with
    the anchor descending, then by id ascending. Positives are the top rows with the anchor's label, excluding the
    anchor itself. Negatives are the top rows with a different label in the positive's score window. If fewer rows
    qualify than requested, all are used. A score below zero has an empty window. Positives without any negative are
    omitted, and empty input produces empty output.
    """
    ship_package(anchors.sparkSession)
    valid_anchors, metrics = checkpoint_with_metrics(
        _deduplicate_by_id(_filter_valid_vectors(anchors)),
        "count(*) AS n",
        "max(size(vector)) AS width",
    )
    num_groups = metrics["n"] * ((metrics["width"] or 0) + _ROW_COST) // group_size + 1
    searcher = _TiledSearch(
        index, num_groups, index.agg(F.expr("coalesce(max(tree), 0) + 1")).first()[0]
    )

    unbounded_window = F.expr(
        f"array(struct(0L AS key, bigint({gnat.LOWEST}) AS low, {gnat.HIGHEST} AS high))"
    )
    neighbours = searcher.search(
        valid_anchors.withColumn("windows", unbounded_window),
        config.positives,
        same_label=True,
    )
    positives = checkpoint(
        neighbours.selectExpr(
            "anchor_id", "vec_id AS positive_id", "score AS positive_score"
        )
    )

    window_sql = f"positive_id AS key, {_share(config.low, 'ceil')} AS low, {_share(config.high, 'floor')} AS high"
    windows = positives.groupBy(F.expr("anchor_id AS vec_id")).agg(
        F.expr(f"collect_list(struct({window_sql})) AS windows")
    )
    negatives = searcher.search(
        valid_anchors.join(windows, "vec_id"), config.negatives, same_label=False
    ).selectExpr(
        "anchor_id",
        "window_key AS positive_id",
        "position AS rank",
        "vec_id AS negative_id",
        "score AS negative_score",
    )
    return negatives.join(positives, ["anchor_id", "positive_id"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


class _TiledSearch(NamedTuple):
    index: DataFrame
    groups: int
    trees: int

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows for each of the anchors' ``windows``, with their rank in ``position``."""

        def search_tile(anchor_table: pa.Table, tree_table: pa.Table) -> pa.Table:
            columns = np.zeros((4, 0), np.int64)
            if len(anchor_table) and len(tree_table):
                queries = gnat.Queries(*_to_numpy_arrays(anchor_table))
                window_lists = anchor_table["windows"].combine_chunks()
                keys, lower_bounds, upper_bounds = (
                    field.to_numpy() for field in window_lists.flatten().flatten()
                )
                windows = gnat.ScoreWindows(
                    pc.list_parent_indices(window_lists).to_numpy(),
                    lower_bounds,
                    upper_bounds,
                )
                tree = gnat.Tree.from_bytes(tree_table["content"][0].as_py())
                window_indices, ids, scores = gnat.TopKSearch(
                    tree, queries, windows, k, same_label
                ).run()
                columns = (
                    queries.ids[windows.owner[window_indices]],
                    keys[window_indices],
                    ids,
                    scores,
                )
            return pa.table(
                list(columns), ["anchor_id", "window_key", "vec_id", "score"]
            )

        replicated_anchors = anchors.selectExpr(
            "*",
            f"pmod(hash(vec_id), {self.groups}L) AS part",
            f"explode(sequence(0L, {self.trees - 1})) AS tree",
        )
        replicated_trees = self.index.selectExpr(
            "tree", "content", f"explode(sequence(0L, {self.groups - 1})) AS part"
        )
        candidates = (
            replicated_anchors.groupBy("part", "tree")
            .cogroup(replicated_trees.groupBy("part", "tree"))
            .applyInArrow(search_tile, _SEARCH_RESULT_SCHEMA)
        )
        return top_per_group(
            candidates, ["anchor_id", "window_key"], "score DESC, vec_id", k
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    if vectors.schema["vector"].dataType.elementType.typeName() not in (
        "byte",
        "short",
        "integer",
        "long",
    ):
        raise TypeError("The vectors must hold whole numbers; see quantised.")
    typed_vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "label", "CAST(vector AS ARRAY<LONG>) AS vector"
    )
    return typed_vectors.filter(
        "vec_id IS NOT NULL AND label IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Keep one row per id and hash labels to 64 bits, so anchors and indexed rows can use different label types."""
    return first_per_group(vectors, ["vec_id"], "label, vector").withColumn(
        "label", F.expr("xxhash64(string(label))")
    )


def _share(fraction: Fraction, rounding: str) -> str:
    """Build the SQL for ``fraction * positive_score``, rounded to an integer and clamped to avoid overflow."""
    fraction = Fraction(fraction).limit_denominator(10**5)
    scaled_sql = f"CAST(positive_score AS DECIMAL(19, 0)) * {fraction.numerator} / {fraction.denominator}"
    return f"bigint(least(greatest({rounding}({scaled_sql}), {gnat.LOWEST}), {gnat.HIGHEST}))"


def _to_numpy_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, labels and vectors as NumPy arrays, zero-padding vectors to the maximum length."""
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    matrix = np.zeros((len(rows), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        rows["vector"]
    ).to_numpy()
    return rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix
