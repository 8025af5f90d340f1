"""Connected components of undirected graphs, given as edge lists with ``node`` and ``other`` columns.

Each iteration is checkpointed to the shared folder, so the plan does not grow and a lost
executor costs at most one iteration. Only counts are collected to the driver.
"""

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.operators.joins import lookup_join
from reelpulse.sources.workspace import checkpoint, checkpoint_with_metrics, staged

STEPS_BY_ID = 2

# Once contraction leaves at most this many edges, finish in a single task: further steps would be pure overhead.
RESIDUE_EDGES = 100_000


def connected_components(links: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the minimum node id in its connected ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each node merges into the neighbour with the smallest hash, reseeded at each step.
    Each step removes a constant fraction of the nodes, even on a chain, until only a small residual
    graph remains. The first steps use the minimum id instead, which collapses stars and cliques immediately.
    """
    merges = []
    edges, edge_count = _deduplicate_edges(links)
    with ExitStack() as stack:
        while edge_count > (RESIDUE_EDGES if merges else 0):
            representatives = stack.enter_context(
                staged(_select_representatives(edges, step=len(merges)))
            )
            merges.append(representatives)
            edges, edge_count = _deduplicate_edges(
                _relabel_and_reverse_edges(
                    _relabel_and_reverse_edges(
                        edges.filter("node < other"), representatives
                    ),
                    representatives,
                )
            )
        return checkpoint(_resolve_components(merges, edges, edge_count))


def compute_spanning_edges(links: DataFrame) -> DataFrame:
    """Link each node to the minimum node of its partition-local component, preserving connectivity without a shuffle.

    A task flushes its edges once it buffers more nodes than the last step of :func:`connected_components` can have.
    """
    max_nodes = max(RESIDUE_EDGES, 100_000)

    def build_spanning_forest(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            table = pa.Table.from_batches([*buffered, batch])
            nodes, endpoints = np.unique(
                np.concatenate([table["node"], table["other"]]), return_inverse=True
            )
            (src, dst), roots = endpoints.reshape(2, -1), np.arange(len(nodes))
            while (roots[src] != roots[dst]).any():
                np.minimum.at(
                    roots,
                    np.maximum(roots[src], roots[dst]),
                    np.minimum(roots[src], roots[dst]),
                )
                while (roots != roots[roots]).any():
                    roots = roots[roots]
            buffered = [
                pa.record_batch({"node": nodes, "other": nodes[roots]}, batch.schema)
            ]
            if len(nodes) > max_nodes:
                yield buffered.pop()
        yield from buffered

    edges = links.select("node", "other")
    return edges.mapInArrow(build_spanning_forest, edges.schema)


def _resolve_components(
    merges: list[DataFrame], edges: DataFrame, edge_count: int
) -> DataFrame:
    """Resolve each node's component through the ``merges`` and the ``edge_count`` remaining edges."""
    merged_by_id_only = len(merges) <= STEPS_BY_ID
    if edge_count:
        merges.append(
            compute_spanning_edges(edges.repartition(1)).withColumnRenamed(
                "other", "leader"
            )
        )
    roots = merges.pop() if merges else edges.selectExpr("node", "other AS leader")
    for representatives in reversed(merges):
        root_lookup = roots.selectExpr("node AS leader", "leader AS root")
        roots = lookup_join(
            representatives, root_lookup, ["leader"], "left"
        ).selectExpr("node", "coalesce(root, leader) AS leader")
    if merged_by_id_only:
        return roots.withColumnRenamed("leader", "component")
    component_ids = roots.groupBy("leader").agg(F.expr("min(node) AS component"))
    return lookup_join(roots, component_ids, ["leader"]).select("node", "component")


def _deduplicate_edges(links: DataFrame) -> tuple[DataFrame, int]:
    bidirectional_expr = (
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    edges = links.filter("node != other").selectExpr(bidirectional_expr).distinct()
    edges, metrics = checkpoint_with_metrics(edges, "count(*) AS edges")
    return edges, metrics["edges"]


def _select_representatives(edges: DataFrame, step: int) -> DataFrame:
    """Select each node's representative from among itself and its neighbours."""

    def build_sort_key(node: str) -> str:
        hash_expr = f"xxhash64({step}, {node})" if step >= STEPS_BY_ID else "0"
        return f"struct({hash_expr} AS draw, {node} AS id)"

    return edges.groupBy("node").agg(
        F.expr(
            f"least(min({build_sort_key('other')}), {build_sort_key('node')}).id AS leader"
        )
    )


def _relabel_and_reverse_edges(
    edges: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Replace each edge's ``node`` endpoint with its representative and reverse the edge."""
    return lookup_join(edges, representatives, ["node"]).selectExpr(
        "other AS node", "leader AS other"
    )
