"""Build per-shard suffix arrays and merge sorted suffixes across shards."""

from __future__ import annotations

import numpy as np

from reelmood.llm.arrays import run_start_mask

# Two ranks and a position, 21 bits each, are packed into one 64-bit sort key.
_RANK_BITS = 21
MAX_SHARD_BYTES = (1 << _RANK_BITS) - 1

_COMPARISON_BATCH_SIZE = 1 << 18


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return suffix positions in lexicographic order, using Larsson-Sadakane prefix doubling.

    Suffixes are first grouped by their leading symbols. Each pass sorts only the groups that still
    have ties, by the rank of the suffix ``depth`` bytes ahead, which doubles the sorted depth.
    A suffix's rank is its group's start index plus one; rank 0 marks the end of the data.
    """
    n = len(data)
    if n > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES:,} bytes")
    keys, depth = _pack_leading_symbols(data)
    suffix_array = np.empty(n, np.int64)
    ranks = np.zeros(n + 1, np.int64)
    indices = suffixes = np.arange(n)
    while len(indices):
        packed = np.sort(keys << _RANK_BITS | suffixes)
        suffixes = packed & MAX_SHARD_BYTES
        is_group_start = run_start_mask(packed >> _RANK_BITS)
        group_ranks = np.maximum.accumulate((indices + 1) * is_group_start)
        suffix_array[indices], ranks[suffixes] = suffixes, group_ranks
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        indices = indices[unsorted]
        suffixes = suffixes[unsorted]
        keys = (
            group_ranks[unsorted] << _RANK_BITS | ranks[np.minimum(suffixes + depth, n)]
        )
        depth *= 2
    return suffix_array


def _pack_leading_symbols(data: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack each suffix's prefix into a key two ranks wide; return the keys and prefix length."""
    codes = np.cumsum(np.bincount(data, minlength=256) > 0)
    bits_per_symbol = max(1, int(codes[-1]).bit_length())
    depth = 2 * _RANK_BITS // bits_per_symbol
    symbols = np.append(codes[data], np.zeros(depth, np.int64))
    keys = np.zeros(len(data), np.int64)
    for offset in range(depth):
        keys <<= bits_per_symbol
        keys |= symbols[offset : offset + len(data)]
    return keys, depth


def build_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor (Kasai).

    Suffixes are processed in text order. When a suffix and its predecessor both continue the
    previous pair, their LCP is the previous LCP minus one. Only the remaining (irreducible) pairs
    are compared directly.
    """
    n = len(data)
    predecessor = np.empty(n, np.int64)
    predecessor[suffix_array] = np.append(n, suffix_array[:-1])[:n]
    is_reducible = np.zeros(n, bool)
    is_reducible[1:] = predecessor[1:] == predecessor[:-1] + 1
    is_reducible[1:] &= data[:-1] == data.take(predecessor[:-1], mode="clip")
    to_compare = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(n, np.int64)
    match_ends[to_compare] = to_compare + _match_lengths(
        data, to_compare, predecessor[to_compare]
    )
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def _match_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each pair of suffixes, comparing eight bytes at a time."""
    n = len(data)
    uint64_view = np.ndarray(n + 1, "<u8", data.tobytes() + bytes(8), strides=(1,))
    max_lengths = n - np.maximum(left, right)
    lengths = _equal_low_bytes(uint64_view[left] ^ uint64_view[right])
    pairs, n_words = np.flatnonzero(lengths == 8), 1
    while len(pairs):
        offsets = lengths[pairs, None] + 8 * np.arange(n_words)
        diffs = uint64_view[np.minimum(left[pairs, None] + offsets, n)]
        diffs ^= uint64_view[np.minimum(right[pairs, None] + offsets, n)]
        word_index = (diffs != 0).argmax(axis=1)
        diff = diffs[np.arange(len(pairs)), word_index]
        lengths[pairs] += np.where(
            diff, 8 * word_index + _equal_low_bytes(diff), 8 * n_words
        )
        pairs = pairs[(diff == 0) & (lengths[pairs] < max_lengths[pairs])]
        n_words = min(2 * n_words, 1 + _COMPARISON_BATCH_SIZE // (1 + len(pairs)))
    return np.minimum(lengths, max_lengths)


def _equal_low_bytes(diffs: np.ndarray) -> np.ndarray:
    trailing_zero_mask = (diffs - np.uint64(1)) & ~diffs
    return (np.bitwise_count(trailing_zero_mask) >> 3).astype(np.int64)


def find_equal_windows(
    suffix_array: np.ndarray, matches_previous: np.ndarray, is_window: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of each pair of consecutive equal windows in the suffix array.

    ``matches_previous`` marks the entries that share a full window with the previous entry.
    ``is_window`` is false where the document ends before a full window; those suffixes never match.
    """
    indices = np.flatnonzero(matches_previous | np.append(matches_previous[1:], False))
    valid = is_window[suffix_array[indices]]
    groups = np.cumsum(~matches_previous[indices])[valid]
    starts = suffix_array[indices][valid]
    same_group = groups[:-1] == groups[1:]
    return starts[:-1][same_group], starts[1:][same_group]


def merge_runs(
    data: np.ndarray,
    starts: np.ndarray,
    groups: np.ndarray,
    run_numbers: np.ndarray,
    length: int,
) -> np.ndarray:
    """Merge each group's sorted runs and return a mask of the windows found in multiple runs.

    Window ``i`` is ``data[starts[i]:][:length]``. Windows must be sorted by group, then run number
    (zero-based per group), then content. Runs are merged pairwise: binary search finds each odd-run
    window's insertion point in the even run, along with its duplicate if there is one.
    """
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    is_duplicate = np.zeros(len(starts), bool)
    last_run = np.zeros(groups[-1] + 1, np.int64)
    last_run[groups] = run_numbers

    def build_sort_keys(indices: np.ndarray, level: int) -> np.ndarray:
        # Prefix each key with its pair id so that a single search covers all pairs of runs.
        pair_ids = groups[indices] << 32 | run_numbers[indices] >> (level + 1)
        prefix = pair_ids.astype(">i8").view(np.uint8).reshape(-1, 8)
        return (
            np.hstack([prefix, windows[starts[indices]]]).view(f"S{8 + length}").ravel()
        )

    merged, level = np.arange(len(starts)), 0
    while len(merged := merged[last_run[groups[merged]] >> level > 0]):
        is_odd = (run_numbers[merged] >> level & 1).astype(bool)
        even, odd = merged[~is_odd], merged[is_odd]
        even_keys = build_sort_keys(even, level)
        odd_keys = build_sort_keys(odd, level)
        positions = np.searchsorted(even_keys, odd_keys, "left")
        matched = np.searchsorted(even_keys, odd_keys, "right") > positions
        is_duplicate[odd[matched]] = is_duplicate[even[positions[matched]]] = True
        merged, level = np.insert(even, positions[~matched], odd[~matched]), level + 1
    return is_duplicate
