"""Array helpers for the work inside a task.

Many short sequences are held as one flat array and their *offsets*: sequence ``i`` is
``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For each element of the flat array, the number of its sequence."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ..., start + size - 1`` for each pair, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each element differs, in any of the columns, from the one before it."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def runs(heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and size of each run, given where runs begin."""
    starts = np.flatnonzero(heads)
    return starts, np.diff(starts, append=len(heads))


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one mix of 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def flatten_binary_array(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of strings or binaries that hold no nulls."""
    wide = values.cast(pa.large_binary())
    if isinstance(wide, pa.ChunkedArray):
        wide = wide.combine_chunks()
    if not len(wide):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = wide.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each sequence's memory as one binary value."""
    byte_offsets = np.asarray(offsets, np.int64) * flat.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_list_array(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The elements and offsets of lists of numbers that hold no nulls."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.flatten().to_numpy(), sizes_to_offsets(
        values.value_lengths().to_numpy()
    )


def to_list_array(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def iter_chunk_bounds(offsets: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive sequences that hold ``budget`` elements at most, or of a longer one."""
    first = 0
    while first < len(offsets) - 1:
        end = max(
            first + 1,
            int(np.searchsorted(offsets, offsets[first] + budget, "right")) - 1,
        )
        yield first, end
        first = end


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with ``n_bytes`` of ``column`` at most, or with one longer row."""
    for batch in batches:
        for first, end in iter_chunk_bounds(
            flatten_binary_array(batch[column])[1], n_bytes
        ):
            yield batch.slice(first, end - first)
    # The Python worker outlives the task, and the next one may need the memory outside Arrow.
    pa.default_memory_pool().release_unused()


def to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each sequence of non-negative numbers as a binary value, seven bits to a byte."""
    sizes = np.ones(len(values), np.int8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    places = sizes_to_offsets(sizes)
    packed = np.empty(places[-1], np.uint8)
    rest, place = values, places[:-1]
    while len(rest):
        more = rest > 127
        packed[place] = rest.astype(np.uint8) | (more.view(np.uint8) << 7)
        rest, place = rest[more] >> 7, place[more] + 1
    return to_binary_array(packed, places[offsets])


def from_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The numbers of all values that ``to_varints`` made, end to end."""
    packed, _ = flatten_binary_array(column)
    last = np.flatnonzero(packed < 128)
    values = packed[last].astype(np.int64)
    sizes = np.diff(last, prepend=-1)
    for back in range(1, sizes.max(initial=1)):
        longer = np.flatnonzero(sizes > back)
        values[longer] = values[longer] << 7 | packed[last[longer] - back] & 127
    return values
