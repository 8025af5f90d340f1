"""Word shingle sets, MinHash signatures, and exact Jaccard similarity within small groups."""

import numpy as np
import pyarrow as pa
import xxhash

from reelpulse.llm.words import Words
from reelpulse.llm.workers import sizes_to_offsets, iter_slices

# Odd 64-bit and 32-bit hash multipliers derived from the golden ratio.
_MIX_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_32 = np.uint32(0x9E3779B9)

_MATRIX_CELLS = 1 << 22


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words, ASCII-lowercased, as sorted 64-bit hashes.

    A shorter text yields a single shingle of all its words, and a text with no words yields an empty set.
    """
    return [
        shingles
        for batch_slice in iter_slices(texts)
        for shingles in _compute_shingle_batch(texts[batch_slice], shingle_size)
    ]


def _compute_shingle_batch(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    words = Words(texts, fold_case=True)
    padded = np.insert(words.hashes, np.repeat(words.firsts[1:], shingle_size - 1), 0)
    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        hashes = hashes * _MIX_64 + padded[offset : offset + len(hashes)]
    starts = words.firsts[:-1] + np.arange(len(texts)) * (shingle_size - 1)
    sizes = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    return [
        _distinct(hashes[start : start + size])
        for start, size in zip(starts.tolist(), sizes.tolist())
    ]


def compute_minhash_signatures(
    shingle_sets: list[np.ndarray], num_hashes: int
) -> np.ndarray:
    """Return one row of ``num_hashes`` 16-bit MinHash values per set. Empty sets get all zeros."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    shingles = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(np.uint32)
    permuted = np.empty_like(shingles)
    min_hashes = np.empty((num_hashes, len(starts)), np.uint32)
    for hash_index in range(num_hashes):
        np.multiply(
            shingles,
            np.uint32(xxhash.xxh32_intdigest(b"", hash_index) | 1),
            out=permuted,
        )
        np.minimum.reduceat(permuted, starts, out=min_hashes[hash_index])
    signatures = np.zeros((len(shingle_sets), num_hashes), np.uint16)
    signatures[sizes > 0] = (min_hashes.T * _MIX_32) >> np.uint32(16)
    return signatures


def compute_intersection_sizes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. The diagonal counts only shingles shared with another set."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    set_ids = np.repeat(
        np.arange(len(shingle_sets)), [len(shingle_set) for shingle_set in shingle_sets]
    )[order]
    is_duplicate = np.concatenate([[False], np.diff(shingles[order]) == 0, [False]])
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1
    set_ids = set_ids[is_shared]

    intersection_sizes = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    num_columns = columns.max(initial=-1) + 1
    chunk_size = max(1, _MATRIX_CELLS // len(shingle_sets))
    for start in range(0, num_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(shingle_sets), min(chunk_size, num_columns - start)), np.float32
        )
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int32)
    return intersection_sizes


def find_component_roots(
    shingle_sets: list[np.ndarray], min_percent: int
) -> np.ndarray:
    """Return the lowest index in each set's connected component. Edges need Jaccard similarity >= ``min_percent``."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    adjacency = (100 + min_percent) * compute_intersection_sizes(
        shingle_sets
    ) >= min_percent * (sizes[:, None] + sizes)
    roots = np.arange(len(shingle_sets))
    unvisited = np.ones(len(shingle_sets), bool)
    for root in range(len(shingle_sets)):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _distinct(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    is_first = np.ones(len(sorted_hashes), bool)
    np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_first[1:])
    return sorted_hashes[is_first]
