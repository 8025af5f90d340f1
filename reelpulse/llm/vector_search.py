"""Exact top-k search with vector-approximation files (Weber, Schek and Blott, 1998).

The index is a table of blocks. Each block stores the exact vectors along with a quantized approximation: the cell
index of each component. A query scans the approximations to compute lower and upper distance bounds, prunes vectors
using the k-th upper bound, and reads exact vectors in ascending order of lower bound until the next bound exceeds the
k-th best distance.

The query set can be as large as the index, so neither side is broadcast. Query groups are cogrouped with index shards
into tiles of bounded size, and each tile emits at most k rows per query.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from reelpulse.llm.workers import ship_package
from reelpulse.sources.workspace import checkpoint_with_metrics

_QUERY_BATCH_SIZE = 256
# Bounds are widened by this tolerance, relative to operand magnitude. It far exceeds any rounding error.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Metric:
    """A search metric whose score is ``sign`` times a distance, where a smaller distance is better.

    ``bounds`` computes lower and upper distance bounds from the queries and the cells' centres and half-widths.
    """

    sign: int
    distances: Callable[[np.ndarray, np.ndarray], np.ndarray]
    bounds: Callable[
        [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
    ]


def _rowwise_dot_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Row by row; whole numbers stay exact, and stop at the ends of 64 bits rather than wrap around."""
    sums = (left * right).sum(axis=1)
    if sums.dtype.kind == "i":
        float_sums = (left.astype(float) * right).sum(axis=1)
        overflowed = np.abs(float_sums - sums) > 2.0**63
        sums[overflowed] = (
            np.where(float_sums[overflowed] > 0, 1, -1) * np.iinfo(np.int64).max
        )
    return sums


def _inner_product_bounds(
    queries: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    midpoint = -queries @ centres.T
    margin = np.abs(queries) @ radii.T
    return midpoint - margin, midpoint + margin


def _euclidean_bounds(
    queries: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sq_norms = (queries**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1)
    sq_distances = sq_norms - 2 * queries @ centres.T
    radius = np.linalg.norm(radii, axis=1)
    lower = np.sqrt((sq_distances - _TOLERANCE * sq_norms).clip(0))
    upper = np.sqrt(sq_distances + _TOLERANCE * sq_norms)
    return (lower - radius).clip(0) ** 2, (upper + radius) ** 2


INNER_PRODUCT = Metric(
    -1,
    lambda vectors, query: -_rowwise_dot_product(vectors, query),
    _inner_product_bounds,
)
SQUARED_DISTANCE = Metric(
    1,
    lambda vectors, query: _rowwise_dot_product(vectors - query, vectors - query),
    _euclidean_bounds,
)


def build_index(vectors: DataFrame, bits: int = 5, block_size: int = 4096) -> DataFrame:
    """Build an index over ``vec_id`` and ``vector`` without a shuffle. The result can be persisted and reused.

    Each block quantizes every dimension into ``2 ** bits`` equal-frequency cells, at most 256. Rows with a null id,
    a null vector, or a null or non-finite component are dropped. Other columns are ignored.
    """
    if not 0 <= bits <= 8:
        raise ValueError("A cell's number must fit one byte.")
    valid_df = _filter_valid_vectors(vectors)
    schema = f"""ids ARRAY<LONG>, lows ARRAY<DOUBLE>, highs ARRAY<DOUBLE>, cells BINARY,
        vectors {valid_df.schema["vector"].dataType.simpleString()}"""
    ship_package(vectors.sparkSession)
    return valid_df.mapInArrow(
        partial(_build_index_blocks, cells=1 << bits, block_size=block_size), schema
    )


def top_k(
    queries: DataFrame,
    index: DataFrame,
    k: int = 5,
    metric: Metric = INNER_PRODUCT,
    skip_own_id: bool = True,
    queries_per_tile: int = 16_384,
    blocks_per_tile: int = 4,
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries use the same columns and validity filter as :func:`build_index`. Ties go to the smaller id, duplicate rows
    count once, and shorter vectors are zero-padded. If both sides contain integer vectors, the scores are exact
    integers.
    """
    ship_package(queries.sparkSession)
    valid_queries, query_metrics = checkpoint_with_metrics(
        _filter_valid_vectors(queries).distinct(), "count(*) AS rows"
    )
    index_with_ids = index.withColumn("number", F.monotonically_increasing_id())
    blocks, block_metrics = checkpoint_with_metrics(index_with_ids, "count(*) AS rows")
    num_groups = query_metrics["rows"] // queries_per_tile + 1
    num_shards = block_metrics["rows"] // blocks_per_tile + 1
    valid_queries = valid_queries.selectExpr(
        "*",
        f"pmod(xxhash64(vec_id), {num_groups}) AS part",
        f"explode(sequence(0L, {num_shards - 1})) AS shard",
    )
    blocks = blocks.selectExpr(
        "*",
        f"explode(sequence(0L, {num_groups - 1})) AS part",
        f"pmod(xxhash64(number), {num_shards}) AS shard",
    )

    is_integral = _is_integral_array(valid_queries, "vector") and _is_integral_array(
        blocks, "vectors"
    )
    search = _TileSearch(
        k, metric, skip_own_id, np.int64 if is_integral else np.float64
    )
    tiles = valid_queries.groupBy("part", "shard").cogroup(
        blocks.groupBy("part", "shard")
    )
    candidates = tiles.applyInArrow(
        lambda left, right: search.run(left, right),
        f"query_id LONG, vec_id LONG, distance {'LONG' if is_integral else 'DOUBLE'}",
    )
    rank_sql = (
        "dense_rank() OVER (PARTITION BY query_id ORDER BY distance, vec_id) AS rank"
    )
    ranked = candidates.selectExpr(
        "query_id", rank_sql, "vec_id", f"{metric.sign} * distance AS score"
    )
    return ranked.filter(f"rank <= {k}").distinct()


def _is_integral_array(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType.elementType, IntegralType)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    element_type = "LONG" if _is_integral_array(vectors, "vector") else "DOUBLE"
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", f"CAST(vector AS ARRAY<{element_type}>) AS vector"
    )
    return typed_df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )


def _to_padded_matrix(vectors: pa.Array, min_width: int = 1) -> np.ndarray:
    """Stack vectors into a matrix, zero-padded to the longest vector or ``min_width``, whichever is larger."""
    lengths = pc.list_value_length(vectors).to_numpy()
    components = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), components.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    return matrix


def _build_index_blocks(
    batches: Iterator[pa.RecordBatch], cells: int, block_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), block_size):
            rows = batch.slice(start, block_size)
            vectors = _to_padded_matrix(rows["vector"])
            order = np.argsort(vectors, axis=0)
            sorted_values = np.take_along_axis(vectors, order, axis=0).astype(float)
            offsets = (
                np.linspace(0, len(rows), min(cells, len(rows)) + 1).round().astype(int)
            )
            cell_ids = np.empty(vectors.shape, np.uint8)
            np.put_along_axis(
                cell_ids,
                order,
                np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:, None],
                axis=0,
            )
            yield pa.record_batch(
                {
                    "ids": [rows["vec_id"].to_numpy()],
                    "lows": [sorted_values[offsets[:-1]].ravel()],
                    "highs": [sorted_values[offsets[1:] - 1].ravel()],
                    "cells": [cell_ids.tobytes()],
                    "vectors": [vectors.ravel()],
                }
            )


class _IndexBlock:
    """A decoded index row with each vector's cell centre and half-width, zero-padded to ``width`` dimensions."""

    def __init__(self, row: pa.StructScalar, width: int):
        self.ids = row["ids"].values.to_numpy()
        cells = np.frombuffer(row["cells"].as_buffer(), np.uint8).reshape(
            len(self.ids), -1
        )
        lows, highs, vectors = (
            row[name].values.to_numpy().reshape(-1, cells.shape[1])
            for name in ("lows", "highs", "vectors")
        )
        lows = np.take_along_axis(lows, cells, axis=0)
        highs = np.take_along_axis(highs, cells, axis=0)
        radii = (highs - lows) / 2 + _TOLERANCE * (np.abs(lows) + np.abs(highs))
        padding = (0, 0), (0, width - cells.shape[1])
        self.centres = np.pad((lows + highs) / 2, padding)
        self.radii = np.pad(radii, padding)
        self.vectors = np.pad(vectors, padding)


@dataclass(frozen=True)
class _TileSearch:
    k: int
    metric: Metric
    skip_own_id: bool
    distance_type: type

    def run(self, queries: pa.Table, blocks: pa.Table) -> pa.Table:
        block_rows = list(blocks.to_struct_array()) if len(blocks) else []
        width = max(
            (len(row["vectors"]) // len(row["ids"]) for row in block_rows), default=1
        )
        query_ids = queries["vec_id"].to_numpy()
        vectors = _to_padded_matrix(queries["vector"].combine_chunks(), width)
        neighbours = [[] for _ in query_ids]
        for block in (_IndexBlock(row, vectors.shape[1]) for row in block_rows):
            for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
                batch = vectors[start : start + _QUERY_BATCH_SIZE].astype(float)
                for i, (lower, upper) in enumerate(
                    zip(*self.metric.bounds(batch, block.centres, block.radii)), start
                ):
                    candidates = self._candidates(query_ids[i], block, lower, upper)
                    neighbours[i] = self._refine(
                        vectors[i], block, candidates, lower, neighbours[i]
                    )
        return pa.table(
            {
                "query_id": np.repeat(
                    query_ids, [len(matches) for matches in neighbours]
                ),
                "vec_id": np.array(
                    [vec_id for matches in neighbours for _, vec_id in matches],
                    np.int64,
                ),
                "distance": np.array(
                    [distance for matches in neighbours for distance, _ in matches],
                    self.distance_type,
                ),
            }
        )

    def _candidates(
        self, query_id: int, block: _IndexBlock, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        """Return the row indices not pruned by the upper bounds of k other vectors, in ascending order of lower bound."""
        threshold = np.inf
        if len(upper) > self.k:
            top_indices = np.argpartition(upper, self.k)[: self.k + 1]
            if len(set(block.ids[top_indices].tolist())) > self.k:
                threshold = upper[top_indices[-1]]
        candidates = np.flatnonzero(lower <= threshold)
        if self.skip_own_id:
            candidates = candidates[block.ids[candidates] != query_id]
        return candidates[np.argsort(lower[candidates])]

    def _refine(
        self,
        query: np.ndarray,
        block: _IndexBlock,
        candidates: np.ndarray,
        lower: np.ndarray,
        neighbours: list,
    ) -> list:
        """Compute exact distances in growing batches until no candidate can enter the top-k (distance, id) pairs."""
        offset = 0
        while offset < len(candidates) and (
            len(neighbours) < self.k or lower[candidates[offset]] <= neighbours[-1][0]
        ):
            batch = candidates[offset : offset + offset // 2 + self.k]
            distances = self.metric.distances(block.vectors[batch], query)
            neighbours = sorted(
                {*neighbours, *zip(distances.tolist(), block.ids[batch].tolist())}
            )[: self.k]
            offset += len(batch)
        return neighbours
