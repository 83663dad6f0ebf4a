"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelmood.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    split_batches_by_bytes,
)
from reelmood.llm.staging import text_or_empty

ID_TYPE = "<u4"

_BATCH_BYTES = 4 << 20
_REMEMBERED_WORDS = 600_000
_WORDS_PER_CALL = 500
_WORD_MARKER = "~"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | Path,
    piece_tokens: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it every ``piece_tokens`` tokens.

    Returns the id column, ``piece`` (zero-based), ``start`` (token offset within the document),
    ``length`` and ``ids`` (little-endian uint32). A null or empty text yields one piece containing
    only ``end_id``. Each row is a separate document, even if its id is null or duplicated. Other
    columns are ignored.

    Set ``by_word`` for a tokenizer that splits on whitespace and discards it. The ids are the same,
    but each task caches them by word to avoid re-encoding.
    """
    if piece_tokens < 1:
        raise ValueError("A piece must hold at least one token")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            encoder = encoder or (_CachingWordEncoder if by_word else _TextEncoder)(
                tokenizer_bc.value
            )
            ids, offsets = encoder.encode(batch["text"])
            n_tokens = np.diff(offsets) + 1
            n_pieces = -(-n_tokens // piece_tokens)
            doc_indices = parent_indices(n_pieces)
            piece_indices = concat_ranges(0, n_pieces)
            lengths = np.minimum(
                n_tokens[doc_indices] - piece_indices * piece_tokens, piece_tokens
            )
            yield pa.record_batch(
                {
                    "id": batch["id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * piece_tokens,
                    "length": lengths,
                    "ids": to_binary_array(
                        np.insert(ids, offsets[1:], end_id), sizes_to_offsets(lengths)
                    ),
                }
            )

    texts = docs.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.make_valid_utf8(text_or_empty(text_column)).alias("text"),
    )
    pieces = texts.mapInArrow(
        tokenize_partition,
        "id bigint, piece int, start bigint, length bigint, ids binary",
    )
    return pieces.withColumnRenamed("id", id_column)


class _TextEncoder:
    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids, sizes = self._each(texts.to_pylist())
        return ids, sizes_to_offsets(sizes)

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text per call: larger batches use threads that oversubscribe the task's cores.
        encode = self._tokenizer.encode_batch_fast
        ids = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), np.fromiter(
            map(len, ids), np.int64
        )


class _CachingWordEncoder(_TextEncoder):
    """An encoder that caches token ids by word and clears the cache when it exceeds its limit."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._marker, _ = self._each([_WORD_MARKER])
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        cache_indices = self._entries(words.dictionary)[words.indices.to_numpy()]
        sizes = self._sizes[cache_indices]
        ids = self._ids[
            concat_ranges(sizes_to_offsets(self._sizes)[cache_indices], sizes)
        ]
        return (
            ids,
            sizes_to_offsets(sizes)[
                sizes_to_offsets(word_lists.value_lengths().to_numpy())
            ],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids, self._sizes = np.zeros(0, ID_TYPE), np.zeros(0, np.int64)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and adding any cache misses."""
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget()
        words = words.cast(pa.string())
        cache_indices = np.array(pc.index_in(words, self._words).fill_null(-1))
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        parts = [(self._ids, self._sizes)]
        pending = iter(new_words.to_pylist())
        while batch := list(islice(pending, _WORDS_PER_CALL)):
            parts.append(self._together(batch))
        self._ids, self._sizes = map(np.concatenate, zip(*parts))
        self._words = pa.concat_arrays([self._words, new_words])
        return cache_indices

    def _together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as one marker-delimited text, or individually if the marker is ambiguous."""
        ids, _ = self._each([f" {_WORD_MARKER} ".join([*words, ""])])
        is_marker = np.isin(ids, self._marker)
        if len(self._marker) != 1 or is_marker.sum() != len(words):
            return self._each(words)
        return ids[~is_marker], np.diff(np.flatnonzero(is_marker), prepend=-1) - 1
