"""Deep-shallow suffix sorting within a single task.

Multikey quicksort orders the suffixes by their first few bytes. Remaining ties share a long common
prefix, which would cost quicksort one pass per word. They are resolved with blind tries, which skip
the common bytes and branch only where two suffixes differ. Both steps are vectorized across groups.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lakerefine.llm.arrays import lengths_to_offsets, concat_ranges

WORD_BYTES = 8


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    group_offsets: np.ndarray,
    depth: int,
    shallow_depth: int = 16,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes.

    ``group_offsets`` splits ``starts`` into groups that are sorted independently. Returns the sort
    order, as indices into ``starts``, and the offsets that delimit runs of equal suffixes in it.
    """
    order = np.arange(len(starts))
    is_boundary = np.zeros(len(starts) + 1, bool)
    is_boundary[group_offsets] = True
    if len(starts):
        prefix_bytes = min(shallow_depth, depth - 1) // WORD_BYTES * WORD_BYTES
        _multikey_quicksort(data, starts, order, is_boundary, prefix_bytes)
        tails = sliding_window_view(data[prefix_bytes:], depth - prefix_bytes)
        _blind_trie_sort(tails, starts, order, is_boundary)
    return order, np.flatnonzero(is_boundary)


def _multikey_quicksort(
    data: np.ndarray,
    starts: np.ndarray,
    order: np.ndarray,
    is_boundary: np.ndarray,
    max_depth: int,
) -> None:
    """Three-way partition each range on a pivot word. Only ties advance to the next word."""
    if not max_depth:
        return
    words = np.ndarray(len(data) - WORD_BYTES + 1, ">u8", data, strides=(1,))
    bounds = np.flatnonzero(is_boundary)
    range_starts, sizes = bounds[:-1], np.diff(bounds)
    depths = np.zeros_like(range_starts)
    rng = np.random.default_rng(0)
    while (is_unsorted := (sizes > 1) & (depths < max_depth)).any():
        range_starts = range_starts[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
        indices = concat_ranges(range_starts, sizes)
        suffix_ids = order[indices]
        keys = words[starts[suffix_ids] + np.repeat(depths, sizes)].astype(np.uint64)
        pivots = np.repeat(
            keys[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)], sizes
        )
        partition_ids = (
            np.repeat(3 * np.arange(len(sizes)), sizes)
            + (keys >= pivots)
            + (keys > pivots)
        )
        order[indices] = suffix_ids[np.argsort(partition_ids, kind="stable")]

        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        range_starts = (
            range_starts[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + [0, WORD_BYTES, 0]).ravel()
        is_boundary[range_starts] = True


def _blind_trie_sort(
    tails: np.ndarray, starts: np.ndarray, order: np.ndarray, is_boundary: np.ndarray
) -> None:
    """Sort each tied range by building a blind trie level by level, keeping its leaves in order.

    Each node stores only the position at which its suffixes first differ, and has one child per
    distinct byte at that position. A node with no mismatch is a leaf of equal suffixes.
    """
    width = tails.shape[1]
    bounds = np.flatnonzero(is_boundary)
    range_starts, sizes = bounds[:-1], np.diff(bounds)
    while (is_tied := sizes > 1).any():
        range_starts = range_starts[is_tied]
        sizes = sizes[is_tied]
        indices = concat_ranges(range_starts, sizes)
        node_offsets = lengths_to_offsets(sizes)[:-1]
        suffixes = starts[order[indices]]
        is_mismatch = tails[suffixes] != tails[np.repeat(suffixes[node_offsets], sizes)]
        first_mismatch = is_mismatch.argmax(axis=1)
        first_mismatch[~is_mismatch[np.arange(len(indices)), first_mismatch]] = width
        branch_positions = np.repeat(
            np.minimum.reduceat(first_mismatch, node_offsets), sizes
        )

        is_branching = branch_positions < width
        indices = indices[is_branching]
        node_ids = np.repeat(range_starts, sizes)[is_branching]
        child_keys = (
            node_ids * 256
            + tails[suffixes[is_branching], branch_positions[is_branching]]
        )
        child_order = np.argsort(child_keys, kind="stable")
        order[indices] = order[indices[child_order]]
        child_offsets = np.flatnonzero(
            np.diff(child_keys[child_order], prepend=-1, append=-1)
        )
        range_starts = indices[child_offsets[:-1]]
        sizes = np.diff(child_offsets)
        is_boundary[range_starts] = True
