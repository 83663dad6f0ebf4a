"""Split batches of texts into ASCII-lowercased words and compute their 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reelmood.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_binary_array,
    sizes_to_offsets,
    concat_ranges,
    mix64,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_SPACE = ord(" ")


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; ``offsets`` delimits the words of each text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes) -> Words:
        text_bytes, byte_offsets = flatten_binary_array(texts)
        byte_map = bytes(
            _SPACE if byte in separators else byte for byte in range(256)
        ).lower()
        # A leading space separates each text from the last; end padding allows eight-byte reads.
        data = (
            np.insert(text_bytes, byte_offsets[:-1], _SPACE)
            .tobytes()
            .translate(byte_map)
            + b" " * 8
        )
        in_word = np.frombuffer(data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = boundaries[0::2], boundaries[1::2]
        offsets = np.searchsorted(starts, byte_offsets + np.arange(len(byte_offsets)))
        return cls(data, starts, ends, offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Hash each word by summing the ``mix64`` hashes of its eight-byte chunks."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        n_chunks = (lengths + 7) >> 3
        chunk_offsets = concat_ranges(0, n_chunks) << 3
        remaining = np.repeat(lengths, n_chunks) - chunk_offsets
        chunks = uint64_view[np.repeat(self.starts, n_chunks) + chunk_offsets]
        chunks <<= (np.maximum(8 - remaining, 0) << 3).view(np.uint64)
        chunks += remaining.view(np.uint64) * GOLDEN_GAMMA
        return np.add.reduceat(mix64(chunks), sizes_to_offsets(n_chunks)[:-1])

    def spelled(self, start: int, end: int) -> list[bytes]:
        """Return the words at indices ``start`` to ``end - 1`` as byte strings."""
        return self.data[self.starts[start] : self.ends[end - 1]].split()


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash by one word."""
    return mix64(prefix_hashes * GOLDEN_GAMMA + word_hashes)


def shingle_hashes(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Hash every full window of ``shingle_size`` consecutive words."""
    hashes = word_hashes
    for offset in range(1, shingle_size):
        hashes = extend_hashes(hashes[:-1], word_hashes[offset:])
    return hashes
