"""Shingle sets and their min-max hash bands (Ji and others, 2013).

Two sets agree in their minimum under a random permutation with a probability equal to their
Jaccard similarity, and likewise in their maximum. Keeping both halves the permutations needed, and
as the two are negatively correlated the estimate varies a little less.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from reelmood.llm.arrays import sizes_to_offsets, concat_ranges, run_start_mask, mix64
from reelmood.llm.words import WHITE_SPACE, Words, extend_hashes

_MAX_BAND_WIDTH = 8
_BAND_AGREEMENT = 0.25


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts are linked if their sets of ``shingle_words`` words reach this Jaccard ``threshold``.

    The bands are chosen so that a pair right on the threshold shares none with a probability of at
    most ``miss_rate``. For a more similar pair it is far smaller.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "Expected shingle_words >= 1, 0 < threshold <= 1, 0 < miss_rate < 1"
            )

    @property
    def band_width(self) -> int:
        widths = range(1, _MAX_BAND_WIDTH + 1)
        return max(
            (w for w in widths if self.threshold**w >= _BAND_AGREEMENT), default=1
        )

    @property
    def n_permutations(self) -> int:
        """Each ``band_width`` permutations give two bands: one of minima and one of maxima."""
        band_misses = max(1 - self.threshold**self.band_width, self.miss_rate)
        return self.band_width * math.ceil(math.log(self.miss_rate, band_misses) / 2)

    def reached(self, common, total):
        """Whether ``common / total`` reaches the threshold, exactly. Takes arrays or columns."""
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        return common * threshold.denominator >= total * threshold.numerator


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes, ascending. A shorter text is one shingle."""
    words = Words.split(texts, WHITE_SPACE)
    widths = np.minimum(words.counts, width)
    sizes = np.where(widths, words.counts - widths + 1, 0)
    offsets = sizes_to_offsets(sizes)
    shingles = np.empty(offsets[-1], np.uint64)
    hashes = word_hashes = words.hashes()
    for taken in range(1, width + 1):
        if taken > 1:
            hashes = extend_hashes(hashes[:-1], word_hashes[taken - 1 :])
        text = np.flatnonzero(widths == taken)
        positions = concat_ranges(words.offsets[text], sizes[text])
        shingles[concat_ranges(offsets[text], sizes[text])] = hashes[positions]
    for first, end in zip(offsets[:-1], offsets[1:]):
        shingles[first:end].sort()
    distinct = run_start_mask(shingles)
    distinct[offsets[:-1][sizes > 0]] = True
    return shingles[distinct], sizes_to_offsets(distinct)[offsets]


def compute_signatures(
    shingles: np.ndarray, starts: np.ndarray, n_permutations: int
) -> np.ndarray:
    """A column for each set, none of them empty: its minima, and below them its maxima."""
    values = shingles.astype(np.uint32)
    seeds = mix64(np.arange(1, n_permutations + 1, dtype=np.uint64))
    factors = seeds.astype(np.uint32) | 1
    addends = (seeds >> 32).astype(np.uint32)
    extremes = np.empty((2, n_permutations, len(starts)), np.uint32)
    permuted = np.empty_like(values)
    for factor, addend, minima, maxima in zip(factors, addends, *extremes):
        np.multiply(values, factor, out=permuted)
        permuted += addend
        np.minimum.reduceat(permuted, starts, out=minima)
        np.maximum.reduceat(permuted, starts, out=maxima)
    return extremes.reshape(2 * n_permutations, len(starts))


def compute_band_keys(
    shingles: np.ndarray, starts: np.ndarray, similarity: SimilaritySettings
) -> np.ndarray:
    """A row for each set, none of them empty: one key for each band of its signature."""
    values = compute_signatures(shingles, starts, similarity.n_permutations)
    width = similarity.band_width
    keys = np.arange(len(values) // width, dtype=np.uint64)[:, None]
    for row in range(width):
        keys = extend_hashes(keys, values[row::width])
    return keys.T.view(np.int64)
