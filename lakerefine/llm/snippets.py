"""Split texts into snippets so that identical byte windows fall in snippets with the same anchor.

A window's anchor is its minimizer: the minimum hash of its n-grams. It depends only on the window's
content, and adjacent windows usually share it, so a snippet stores a run of windows in little more
space than a single window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lakerefine.llm.arrays import mix64, concat_ranges

MAX_WINDOWS = 32
CHUNK_BYTES = 2**16


@dataclass(frozen=True)
class WindowRuns:
    """Runs of consecutive windows, each with a start offset, a window count and an anchor."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def __getitem__(self, index: np.ndarray) -> WindowRuns:
        return WindowRuns(self.starts[index], self.windows[index], self.anchors[index])

    @staticmethod
    def concat(parts: list[WindowRuns]) -> WindowRuns:
        return WindowRuns(
            np.concatenate([np.zeros(0, np.int64), *(part.starts for part in parts)]),
            np.concatenate([np.zeros(0, np.int64), *(part.windows for part in parts)]),
            np.concatenate([np.zeros(0, np.uint64), *(part.anchors for part in parts)]),
        )


def anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> WindowRuns:
    """Return runs that cover each window exactly once, excluding windows that cross a text boundary."""
    gram_size = max(window_size - MAX_WINDOWS + 2, (2 * window_size + 4) // 5)
    splits = np.sort(np.concatenate([offsets, offsets - window_size + 1]))
    parts = []
    for start in range(0, len(data) - window_size + 1, CHUNK_BYTES):
        chunk = data[start : start + CHUNK_BYTES + window_size - 1]
        minimizers = _sliding_minimum(
            _gram_hashes(chunk, gram_size), window_size - gram_size + 1
        )
        is_boundary = np.ones(len(minimizers) + 1, bool)
        np.not_equal(minimizers[1:], minimizers[:-1], out=is_boundary[1:-1])
        is_boundary[
            splits[slice(*np.searchsorted(splits, [start, start + len(minimizers)]))]
            - start
        ] = True
        bounds = np.flatnonzero(is_boundary)
        parts.append(
            WindowRuns(
                bounds[:-1] + start, np.diff(bounds), mix64(minimizers[bounds[:-1]])
            )
        )
    runs = WindowRuns.concat(parts)
    text_ends = np.repeat(offsets[1:], np.diff(np.searchsorted(runs.starts, offsets)))
    return _split_long_runs(runs[runs.starts + window_size <= text_ends], MAX_WINDOWS)


def single_windows(data: np.ndarray, runs: WindowRuns, window_size: int) -> WindowRuns:
    """Expand runs into individual windows, each anchored by the hash of all its bytes."""
    starts = concat_ranges(runs.starts, runs.windows)
    hashes = np.zeros(len(starts), np.uint64)
    for position in range(window_size if len(starts) else 0):
        hashes = (hashes + data[starts + position]) * np.uint64(0x9E3779B97F4A7C15)
    return WindowRuns(starts, np.ones_like(starts), mix64(hashes))


def record_width(window_size: int) -> int:
    return window_size + MAX_WINDOWS


def snippet_records(data: np.ndarray, runs: WindowRuns, window_size: int) -> np.ndarray:
    """Encode each run as a fixed-width record: its zero-padded bytes, then its window count."""
    width = record_width(window_size)
    records = sliding_window_view(np.pad(data, (0, width)), width)[runs.starts]
    byte_masks = (
        np.arange(width)
        < np.arange(window_size - 1, window_size + MAX_WINDOWS)[:, None]
    )
    records *= byte_masks[runs.windows]
    records[:, -1] = runs.windows
    return records


def _gram_hashes(chunk: np.ndarray, gram_size: int) -> np.ndarray:
    count = len(chunk) - gram_size + 1
    words = np.ndarray(len(chunk), "<u8", np.pad(chunk, (0, 7)), strides=(1,))
    words = words << np.uint64(8 * max(8 - gram_size, 0))
    hashes = np.zeros(count, np.uint64)
    for position in (*range(0, gram_size - 8, 8), max(gram_size - 8, 0)):
        hashes ^= words[position : position + count]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 29
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _split_long_runs(runs: WindowRuns, limit: int) -> WindowRuns:
    """Split runs longer than ``limit`` windows, since periodic text keeps one anchor indefinitely."""
    n_parts = -(-runs.windows // limit)
    expanded = runs[np.repeat(np.arange(len(n_parts)), n_parts)]
    offsets = concat_ranges(np.zeros_like(n_parts), n_parts) * limit
    return WindowRuns(
        expanded.starts + offsets,
        np.minimum(expanded.windows - offsets, limit),
        expanded.anchors,
    )
