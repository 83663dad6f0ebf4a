"""A size-capped Bloom filter that lets a scan skip hashes that are definitely not in a table."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cap the filter at 32 MiB. A larger table only sends more false positives to the downstream join.
_MOST_CELLS = 1 << 22
_CELLS_PER_HASH = 4
# Each hash sets three bits in one 64-bit cell, selected by the 6-bit fields at these bit offsets.
_BIT_CHOICES = (40, 46, 52)


def broadcast_bloom_filter(hashes: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter from a single column of well-mixed 64-bit hashes."""
    n_cells = min(_MOST_CELLS, 1 << (_CELLS_PER_HASH * hashes.count()).bit_length())
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _BIT_CHOICES
    )
    cell_masks = (
        hashes.toDF("hash")
        .groupBy(F.col("hash").bitwiseAND(n_cells - 1).alias("cell"))
        .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_cells, np.int64)
    bloom_filter[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(bloom_filter)


def probe_bloom_filter(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the signed hashes that the filter might contain."""
    cells = bloom_filter[hashes & (len(bloom_filter) - 1)]
    indices = np.flatnonzero(cells)
    for shift in _BIT_CHOICES:
        indices = indices[(cells[indices] >> (hashes[indices] >> shift & 63)) & 1 == 1]
    return indices
