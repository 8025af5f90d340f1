"""Suffix arrays and longest common prefix (LCP) arrays for batches of sequences."""

import numpy as np


def build_suffix_array(
    symbols: np.ndarray, sequence_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, grouped by sequence, and each suffix's LCP length with the preceding suffix.

    The sequences are concatenated, and ``sequence_ids`` labels them in ascending order. Each must end in a sentinel
    that occurs nowhere else in it. Uses prefix doubling (Manber and Myers, 1993) and sorts only the groups that are
    still tied (Larsson and Sadakane, 2007), so typical prose needs just three short passes.
    """
    suffix_array = np.arange(len(symbols))
    ranks = np.empty(len(symbols), np.int32)
    tied = suffix_array.copy()
    sort_keys = sequence_ids << 32 | symbols
    ranks_by_level = []
    num_tied_levels = np.zeros(len(symbols), np.uint8)
    while len(tied):
        sort_order = np.argsort(sort_keys)
        suffix_array[tied] = suffix_array[tied][sort_order]
        is_group_start = np.r_[True, np.diff(sort_keys[sort_order]) != 0, True]
        ranks[suffix_array[tied]] = np.maximum.accumulate(
            np.where(is_group_start[:-1], tied, 0)
        )
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        ranks_by_level.append(ranks.copy())
        num_tied_levels[tied] += 1
        starts = suffix_array[tied]
        sort_keys = (
            ranks[starts].astype(np.int64) << 32
            | ranks[starts + (1 << len(ranks_by_level) - 1)]
        )

    # Equal ranks at level k mean 2 ** k matching symbols, so LCP lengths can be computed one bit at a time.
    lcp = np.zeros(len(symbols), np.int64)
    while ranks_by_level:
        ranks = ranks_by_level.pop()
        indices = np.flatnonzero(num_tied_levels[1:] > len(ranks_by_level)) + 1
        is_match = (
            ranks[suffix_array[indices] + lcp[indices]]
            == ranks[suffix_array[indices - 1] + lcp[indices]]
        )
        lcp[indices[is_match]] += 1 << len(ranks_by_level)
    return suffix_array, lcp


def find_longest_repeats(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the length of the longest substring starting at each position that repeats within the same sequence.

    Sequence ``s`` is ``symbols[offsets[s]:offsets[s + 1]]``. The length is the depth of the innermost
    LCP interval containing the position's suffix.
    """
    terminated = np.insert(symbols + 1, offsets[1:], 0)
    suffix_array, lcp = build_suffix_array(
        terminated, np.repeat(np.arange(len(offsets) - 1), np.diff(offsets) + 1)
    )
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.r_[lcp[1:], 0])
    return repeat_lengths[terminated > 0]
