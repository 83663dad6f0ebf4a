"""Pack pieces into sequences using the minimum bin slack heuristic (Gupta and Ho, 1999).

Each sequence starts with the longest remaining piece. A bitset-based subset-sum over the available
lengths then selects the pieces that best fill the remaining capacity, and those are removed from
the pool.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.llm.staging import (
    hint_shuffle_join,
    store_with_row_ids,
    unpack_row,
    pack_row,
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    key_columns: Sequence[str] = ("doc_id", "piece"),
    pool_pieces: int = 50_000,
) -> DataFrame:
    """Pack pieces by ``length``, adding ``sequence_id`` and ``offset`` (contiguous from 0).

    Pieces are hash-partitioned into pools of about ``pool_pieces``, so each pool reflects the
    corpus's length distribution. One task packs each pool using only the lengths. A hash of
    ``key_columns`` breaks ties between pieces of equal length. Every row, including duplicates, is
    assigned exactly once. Existing ``sequence_id`` and ``offset`` columns are overwritten. Raises
    ``ValueError`` if any length is null or outside 1 to ``capacity``.
    """
    indexed_pieces = store_with_row_ids(
        pieces.select(
            pack_row(),
            F.col("length").cast("bigint").alias("length"),
            F.xxhash64(*key_columns).alias("lot"),
        ),
        "number",
    )
    n_pieces, n_valid = indexed_pieces.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid:,} pieces are not 1 to {capacity} tokens long"
        )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("lot", "ascending"), ("number", "ascending")])
        sequences, offsets = place(pool["length"].to_numpy(), capacity)
        sequence_ids = (pool["pool"].to_numpy() << 32) + sequences
        return pa.table(
            {"number": pool["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    n_pools = max(1, -(-n_pieces // pool_pieces))
    assignments = (
        indexed_pieces.select("number", "length", "lot")
        .withColumn("pool", F.pmod(F.xxhash64("lot", "number"), n_pools))
        .groupBy("pool")
        .applyInArrow(pack_pool, "number bigint, sequence_id bigint, offset bigint")
    )
    packed = indexed_pieces.join(hint_shuffle_join(assignments), "number")
    return unpack_row(packed, sequence_id=F.col("sequence_id"), offset=F.col("offset"))


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    piece = F.struct("offset", F.col(id_column).alias("doc_id"), "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 0-based sequence index and offset within it for each piece in a pool."""
    sort_order = np.argsort(lengths, kind="stable")
    distinct_lengths, starts, counts = np.unique(
        lengths[sort_order], return_index=True, return_counts=True
    )
    next_piece = dict(zip(distinct_lengths.tolist(), starts.tolist()))
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    n_sequences = 0
    for pattern, repeats in _iter_packing_patterns(
        dict(zip(distinct_lengths.tolist(), counts.tolist())), capacity
    ):
        offset = 0
        for length in pattern:
            piece_indices = sort_order[
                next_piece[length] : next_piece[length] + repeats
            ]
            sequences[piece_indices], offsets[piece_indices] = (
                n_sequences + np.arange(repeats),
                offset,
            )
            next_piece[length] += repeats
            offset += length
        n_sequences += repeats
    return sequences, offsets


def _iter_packing_patterns(
    length_counts: dict[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield each minimum-slack pattern of lengths and how many repeats ``length_counts`` allows."""
    available_lengths = sorted(length_counts)
    while available_lengths:
        longest = available_lengths[-1]
        length_counts[longest] -= 1
        pattern = [
            longest,
            *solve_subset_sum(available_lengths, length_counts, capacity - longest),
        ]
        length_counts[longest] += 1
        pattern_counts = Counter(pattern)
        repeats = min(
            length_counts[length] // count for length, count in pattern_counts.items()
        )
        for length, count in pattern_counts.items():
            length_counts[length] -= count * repeats
            if not length_counts[length]:
                available_lengths.remove(length)
        yield pattern, repeats


def solve_subset_sum(
    available_lengths: Sequence[int], length_counts: Mapping[int, int], capacity: int
) -> list[int]:
    """Return the lengths from ``length_counts`` with the largest sum not exceeding ``capacity``.

    ``available_lengths`` must be sorted ascending. Bit s of ``reachable_sums`` is set if some
    subset sums to s. Longer pieces are tried first and the search stops at an exact fit, which
    saves short pieces for gaps that only they can fill.
    """
    reachable_sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for index in reversed(range(bisect_right(available_lengths, capacity))):
        length = available_lengths[index]
        for _ in range(min(length_counts[length], capacity // length)):
            steps.append((length, reachable_sums))
            reachable_sums |= (reachable_sums << length) & capacity_mask
        if reachable_sums >> capacity:
            break
    subset = []
    total = reachable_sums.bit_length() - 1
    for length, previous_sums in reversed(steps):
        if not (previous_sums >> total) & 1:
            subset.append(length)
            total -= length
    return subset[::-1]
