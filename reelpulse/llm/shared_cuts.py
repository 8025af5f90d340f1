"""Divide-and-conquer alignment of two tokenizations of the same bytes.

A *shared boundary* is a byte offset at which a token ends on both sides. Within an interval between two shared
boundaries, the end offsets of side A are probed from the midpoint outwards, and each is looked up in side B by binary
search. The first match splits the interval, and both halves are processed recursively. An interval with no shared
boundary is a leaf and forms one token group.

The recursion is breadth-first, so each level is vectorized over all intervals of all texts.
"""

from typing import NamedTuple

import numpy as np

from reelpulse.llm.workers import sizes_to_offsets

# Bit flags for which token ends at a link: side A's, side B's, or both, which also ends the group.
A_ENDS, B_ENDS, GROUP_ENDS = 1, 2, 3


class AlignmentPaths(NamedTuple):
    """Ordered links for a batch of texts, with one flag per link in ``steps``. Text ``t`` starts at ``bounds[t]``.

    A link pairs an A token with a B token whose bytes overlap it. The next link advances each side whose token ended.
    """

    steps: np.ndarray
    bounds: np.ndarray

    def tokens(self, side: int) -> np.ndarray:
        """Return each link's batch-wide token index on the given side, ``A_ENDS`` or ``B_ENDS``."""
        return sizes_to_offsets(self.steps & side > 0)[:-1]


def find_shared_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, a_bounds: np.ndarray
) -> np.ndarray:
    """Return the byte offsets of all shared boundaries, unsorted.

    The texts are concatenated. Each side's token end offsets must be strictly increasing, and the side A tokens of
    text ``t`` start at index ``a_bounds[t]``.
    """
    # An interval covers the side A tokens whose end offsets lie strictly inside it.
    low, high = a_bounds[:-1], a_bounds[1:] - 1
    boundary_indices = [high[low <= high]]
    while len(low):
        low, high = low[low < high], high[low < high]
        split = _find_boundary_near_midpoint(a_ends, b_ends, low, high)
        has_split = split >= 0
        low = low[has_split]
        split = split[has_split]
        high = high[has_split]
        boundary_indices.append(split)
        low = np.column_stack([low, split + 1]).ravel()
        high = np.column_stack([split, high]).ravel()
    return a_ends[np.concatenate(boundary_indices)]


def trace_alignment_paths(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    shared_boundaries: np.ndarray,
    text_bounds: np.ndarray,
) -> AlignmentPaths:
    """Build the links for texts starting at byte offsets ``text_bounds``. Token ends never coincide inside a group."""
    end_flags = np.zeros(text_bounds[-1] + 1, np.uint8)
    end_flags[a_ends], end_flags[b_ends], end_flags[shared_boundaries] = (
        A_ENDS,
        B_ENDS,
        GROUP_ENDS,
    )
    offsets = np.flatnonzero(end_flags > 0)
    return AlignmentPaths(
        end_flags[offsets], np.searchsorted(offsets, text_bounds, "right")
    )


def _find_boundary_near_midpoint(
    a_ends: np.ndarray, b_ends: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the index of the A token nearest each interval's midpoint that ends on a shared boundary, or -1.

    The search window doubles each iteration, so even long intervals with no shared boundary need few iterations.
    """
    boundary_indices = np.full(len(low), -1)
    midpoints = (low + high) // 2
    pending, num_probed = np.arange(len(low)), 0
    while len(pending):
        probes = np.arange(num_probed, 2 * num_probed + 1)
        deltas = (probes + 1) // 2 * np.where(probes % 2, -1, 1)
        token_indices = (midpoints[pending, None] + deltas).clip(
            low[pending, None], high[pending, None] - 1
        )
        ends = a_ends[token_indices]
        is_shared = b_ends[np.searchsorted(b_ends, ends)] == ends
        has_match = is_shared.any(axis=1)
        boundary_indices[pending[has_match]] = token_indices[
            has_match, is_shared[has_match].argmax(axis=1)
        ]
        num_probed += len(probes)
        pending = pending[~has_match]
        pending = pending[high[pending] - low[pending] > num_probed]
    return boundary_indices
