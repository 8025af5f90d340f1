"""Geometric near-neighbour access tree (GNAT; Brin, 1995) for exact top-k inner product search within a score window.

Vectors are augmented with one extra dimension so that they lie on a sphere, where the distance to a query decreases as
the inner product increases. A score window then maps to an annulus around the query. Each node is partitioned by the
hyperplanes between its split points, and stores the minimum and maximum distance from every split point to each child
subtree. A subtree is pruned unless all those ranges can intersect the annulus, whose outer radius shrinks as the
results improve.

Distances are used only to guide traversal, with a tolerance for rounding error. Exact integer scores are computed in
the leaves.
"""

import io
from typing import NamedTuple

import numpy as np

LOWEST, HIGHEST = -(2**63), 2**63 - 1

# Vectors that have not been separated by this depth stay in one oversized leaf.
_MAX_DEPTH = 12
_SCORES_PER_BATCH = 1 << 20
# Widen each annulus by this fraction of the maximum possible distance, which far exceeds any rounding error.
_PRUNING_TOLERANCE = 1e-5


class Tree(NamedTuple):
    """Array-backed GNAT. The rows of each node are contiguous; the remaining arrays hold one entry per node.

    ``rows`` and ``children`` hold each node's half-open index ranges, and ``split`` the row index of its split point.
    ``near[j, i]`` and ``far[j, i]`` bound the distances from the rows of node ``j`` to its i-th sibling's split point.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    rows: np.ndarray
    children: np.ndarray
    split: np.ndarray
    near: np.ndarray
    far: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialise the tree to NumPy's ``.npz`` format, downcasting vectors to the smallest signed dtype that fits."""
        dtype_bound = min(
            int(self.vectors.min(initial=-1)), -int(self.vectors.max(initial=0)) - 1
        )
        buffer = io.BytesIO()
        np.savez(
            buffer,
            **self._replace(
                vectors=self.vectors.astype(np.min_scalar_type(dtype_bound))
            )._asdict()
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "Tree":
        """Deserialise a tree written by :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(content)))


class ScoreWindows(NamedTuple):
    """Inclusive score ranges ``[low, high]`` to search. ``owner`` is the index of each window's query."""

    owner: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Queries(NamedTuple):
    """A batch of query vectors. A query never matches the row with its own id."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def build_tree(
    ids: np.ndarray,
    labels: np.ndarray,
    vectors: np.ndarray,
    leaf_size: int = 512,
    degree: int = 16,
) -> Tree:
    """Build a tree from at least one row. Nodes have up to ``degree`` children, fewer as they near ``leaf_size``."""
    squared_norms = (vectors.astype(float) ** 2).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    order = np.argsort(ids)
    nodes = [(0, len(ids), 0, 0, np.zeros((2, degree)))]
    children = []
    for start, stop, depth, *_ in nodes:
        rows = order[start:stop].copy()
        first_child = len(nodes)
        if (
            len(rows) > leaf_size
            and depth < _MAX_DEPTH
            and (vectors[rows] != vectors[rows[0]]).any()
        ):
            splits, distances = _select_split_points(
                points[rows], min(degree, 2 * len(rows) // leaf_size)
            )
            nearest_split = distances.argmin(axis=0)
            nonempty_splits = np.unique(nearest_split)
            for child in nonempty_splits:
                members = np.flatnonzero(nearest_split == child)
                member_distances = distances[np.ix_(nonempty_splits, members)]
                ranges = np.zeros((2, degree))
                ranges[:, : len(nonempty_splits)] = member_distances.min(
                    axis=1
                ), member_distances.max(axis=1)
                order[start : start + len(members)] = rows[members]
                nodes.append(
                    (
                        start,
                        start + len(members),
                        depth + 1,
                        rows[splits[child]],
                        ranges,
                    )
                )
                start += len(members)
        children.append((first_child, len(nodes)))
    starts, stops, _, splits, ranges = map(np.array, zip(*nodes))
    index_arrays = (
        np.column_stack([starts, stops]),
        np.array(children),
        np.argsort(order)[splits],
    )
    return Tree(
        ids[order],
        labels[order],
        vectors[order],
        *index_arrays,
        ranges[:, 0],
        ranges[:, 1]
    )


def _select_split_points(
    points: np.ndarray, num_splits: int
) -> tuple[list[int], np.ndarray]:
    """Run farthest-first traversal on a sphere; return the split indices and their distances to all points."""
    splits, distances = [0], []
    for _ in range(num_splits):
        inner_products = points @ points[splits[-1]]
        distances.append(
            np.sqrt(2 * (inner_products[splits[-1]] - inner_products).clip(0))
        )
        splits.append(int(np.min(distances, axis=0).argmax()))
    return splits[:-1], np.array(distances)


class TopKSearch:
    """Search one tree for the top ``k`` rows per window, among rows with the query's label or with any other label.

    Results are ordered by score descending, then id ascending. Scores are clamped to the int64 range, and shorter
    vectors are treated as zero-padded. All windows traverse the tree as one batch. ``scored`` counts the exact score
    comparisons.
    """

    def __init__(
        self,
        tree: Tree,
        queries: Queries,
        windows: ScoreWindows,
        k: int,
        same_label: bool,
    ):
        self.tree = tree
        self.queries = queries
        self.windows = windows
        self.k = k
        self.same_label = same_label
        self.width = min(tree.vectors.shape[1], queries.vectors.shape[1])
        self.asked, self.stored = (
            source.vectors.astype(float) for source in (queries, tree)
        )
        query_norms = np.linalg.norm(self.asked, axis=1)
        radius = np.linalg.norm(self.stored, axis=1).max()
        self.doubles_are_exact = query_norms * radius < 2.0**52
        self.squares = (query_norms**2 + radius**2)[windows.owner]
        self.slack = _PRUNING_TOLERANCE * (query_norms + radius)[windows.owner]

        all_windows = np.arange(len(windows.owner))
        self.scores, self.ids = np.zeros((2, len(all_windows), k), np.int64)
        self.counts = np.zeros(len(all_windows), int)
        self.scored = 0
        # Threshold for entering the top k: initially the window's lower bound, then its k-th result.
        self.bar = windows.low.copy()
        self.bar_id = np.full(len(all_windows), HIGHEST)
        self.inner = self._distance(all_windows, windows.high) - self.slack
        self.inner[windows.high == HIGHEST] = 0
        self.outer = self._outer_radius(all_windows)

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the window index, row id and score of each result."""
        label_in_tree = np.isin(self.queries.labels, self.tree.labels)
        has_candidates = (
            label_in_tree
            if self.same_label
            else ~label_in_tree | (self.tree.labels != self.tree.labels[0]).any()
        )
        self._visit(
            0,
            np.flatnonzero(
                has_candidates[self.windows.owner]
                & (self.windows.low <= self.windows.high)
            ),
        )
        result_mask = np.arange(self.k) < self.counts[:, None]
        return (
            np.nonzero(result_mask)[0],
            self.ids[result_mask],
            self.scores[result_mask],
        )

    def _distance(self, windows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt((self.squares[windows] - 2.0 * scores).clip(0))

    def _outer_radius(self, windows: np.ndarray) -> np.ndarray:
        thresholds = self.bar[windows]
        return np.where(
            thresholds == LOWEST,
            np.inf,
            self._distance(windows, thresholds) + self.slack[windows],
        )

    def _visit(self, node: int, windows: np.ndarray) -> None:
        if not len(windows):
            return
        children = np.arange(*self.tree.children[node])
        if not len(children):
            (start, stop), batch_size = (
                self.tree.rows[node],
                _SCORES_PER_BATCH // len(windows) + 1,
            )
            for batch_start in range(start, stop, batch_size):
                self._scan(
                    slice(batch_start, min(batch_start + batch_size, stop)), windows
                )
            return

        split_vectors = self.stored[self.tree.split[children], : self.width]
        split_distances = self._distance(
            windows,
            split_vectors @ self.asked[self.windows.owner[windows], : self.width].T,
        )
        lower_bound = (split_distances - split_distances.min(axis=0)) / 2
        upper_bound = np.inf
        for distance, near, far in zip(
            split_distances, self.tree.near[children].T, self.tree.far[children].T
        ):
            lower_bound = np.maximum(
                lower_bound,
                np.maximum(near[:, None] - distance, distance - far[:, None]),
            )
            upper_bound = np.minimum(upper_bound, distance + far[:, None])
        is_candidate = upper_bound >= self.inner[windows]
        # Windows with fewer than k results visit their most promising child first, to tighten the outer radius early.
        best_child = children[
            np.where(is_candidate, split_distances, np.inf).argmin(axis=0)
        ]
        visit_first = (children[:, None] == best_child) & (
            self.counts[windows] < self.k
        )
        for visit_mask in (is_candidate & visit_first, is_candidate & ~visit_first):
            for i, child in enumerate(children):
                self._visit(
                    child,
                    windows[visit_mask[i] & (lower_bound[i] <= self.outer[windows])],
                )

    def _scan(self, rows: slice, windows: np.ndarray) -> None:
        query_indices, inverse_indices = np.unique(
            self.windows.owner[windows], return_inverse=True
        )
        scores = self._exact_scores(query_indices, rows)[inverse_indices]
        ids = self.tree.ids[rows]
        self.scored += scores.size
        is_eligible = (
            self.queries.labels[query_indices, None] == self.tree.labels[rows]
        ) == self.same_label
        is_eligible &= self.queries.ids[query_indices, None] != ids
        in_range = (scores >= self.bar[windows, None]) & (
            scores <= self.windows.high[windows, None]
        )
        window_offsets, row_offsets = np.nonzero(
            in_range & is_eligible[inverse_indices]
        )
        windows = windows[window_offsets]
        ids = ids[row_offsets]
        scores = scores[window_offsets, row_offsets]
        passes_threshold = (scores > self.bar[windows]) | (ids <= self.bar_id[windows])
        if passes_threshold.any():
            self._admit(
                windows[passes_threshold],
                ids[passes_threshold],
                scores[passes_threshold],
            )

    def _exact_scores(self, query_indices: np.ndarray, rows: slice) -> np.ndarray:
        fits_double = self.doubles_are_exact[query_indices]
        scores = (
            (self.asked[query_indices, : self.width] * fits_double[:, None])
            @ self.stored[rows, : self.width].T
        ).astype(int)
        if not fits_double.all():
            large_queries = self.queries.vectors[
                query_indices[~fits_double], : self.width
            ].astype(object)
            scores[~fits_double] = (
                large_queries @ self.tree.vectors[rows, : self.width].astype(object).T
            ).clip(LOWEST, HIGHEST)
        return scores

    def _admit(self, windows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        updated_windows = np.unique(windows)
        window_offsets, ranks = np.nonzero(
            np.arange(self.k) < self.counts[updated_windows, None]
        )
        existing = updated_windows[window_offsets], ranks
        windows = np.r_[windows, existing[0]]
        ids = np.r_[ids, self.ids[existing]]
        scores = np.r_[scores, self.scores[existing]]
        order = np.lexsort((ids, ~scores, windows))
        ranks = np.arange(len(order)) - np.searchsorted(windows[order], windows[order])
        order = order[ranks < self.k]
        ranks = ranks[ranks < self.k]
        self.ids[windows[order], ranks], self.scores[windows[order], ranks] = (
            ids[order],
            scores[order],
        )
        self.counts[updated_windows] = np.unique(windows[order], return_counts=True)[1]
        full_windows = updated_windows[self.counts[updated_windows] == self.k]
        self.bar[full_windows], self.bar_id[full_windows] = (
            self.scores[full_windows, -1],
            self.ids[full_windows, -1],
        )
        self.outer[full_windows] = self._outer_radius(full_windows)
