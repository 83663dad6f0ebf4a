"""Content-defined anchors, used as partition keys to co-locate identical windows across shards.

A window has ``span`` equal-length substrings, and its anchor is the minimum of their hashes, as
in winnowing (Schleimer, Wilkerson and Aiken, 2003). Identical windows have the same anchor, and
adjacent windows usually share one, so a text splits into *runs* of about ``span / 2`` windows.
"""

from __future__ import annotations

import numpy as np

from reelmood.llm.arrays import (
    GOLDEN_GAMMA,
    parent_indices,
    concat_ranges,
    run_start_mask,
    runs,
    mix64,
)


def window_start_mask(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of start positions where a window of ``length`` bytes fits within its text."""
    sizes = np.diff(offsets)
    n_windows = np.maximum(sizes - length + 1, 0)
    repeat_counts = np.column_stack([n_windows, sizes - n_windows]).ravel()
    return np.repeat(np.tile([True, False], len(sizes)), repeat_counts)


def compute_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, span: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group windows into runs and return their starts, sizes (at most ``span``) and anchors."""
    anchors = _sliding_minimum(_substring_hashes(data, length - span + 1), span)
    is_window = window_start_mask(offsets, length)[: len(anchors)]
    is_run_start = run_start_mask(anchors, is_window)
    is_run_start[offsets[offsets < len(anchors)]] = True
    starts, sizes = runs(is_run_start)
    n_chunks = -(-sizes // span) * is_window[starts]
    run_idx = parent_indices(n_chunks)
    chunk_offsets = concat_ranges(0, n_chunks) * span
    starts = starts[run_idx] + chunk_offsets
    return (
        starts,
        np.minimum(sizes[run_idx] - chunk_offsets, span),
        anchors[starts].view(np.int64),
    )


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial rolling hash of every ``width``-byte substring using prefix sums."""
    n_hashes = max(0, len(data) - width + 1)
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * np.full(len(data), GOLDEN_GAMMA).cumprod(), out=sums[1:])
    return mix64(
        (sums[width:] - sums[:n_hashes]) * np.full(n_hashes, inverse).cumprod()
    )


def _sliding_minimum(values: np.ndarray, span: int) -> np.ndarray:
    window_size = 1
    while window_size < span:
        step = min(window_size, span - window_size)
        values = np.minimum(values[:-step], values[step:])
        window_size += step
    return values
