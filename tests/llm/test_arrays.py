"""Tests for the array helpers and word hashing shared by the operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmood.llm.arrays import (
    from_varints,
    sizes_to_offsets,
    split_batches_by_bytes,
    to_varints,
)
from reelmood.llm.words import WHITE_SPACE, Words
from tests.llm.corpus import tokenize_words


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1))))
def test_varints_round_trip(sequences):
    flat = np.array([value for values in sequences for value in values], np.int64)
    encoded = to_varints(
        flat,
        sizes_to_offsets(np.array([len(values) for values in sequences], np.int64)),
    )
    assert [
        from_varints(encoded[i : i + 1]).tolist() for i in range(len(encoded))
    ] == sequences


@settings(deadline=None)
@given(st.lists(st.text("aAé\0 \n", max_size=40)))
def test_hashes_match_iff_words_are_equal(texts):
    words = Words.split(pa.array(["cut off", *texts])[1:], WHITE_SPACE)
    assert words.counts.tolist() == [len(tokenize_words(text)) for text in texts]
    tokens = [word for text in texts for word in tokenize_words(text)]
    hashes = words.hashes().tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_split_batches_by_bytes_keeps_all_rows_intact():
    batch = pa.record_batch({"text": ["aa", "", "bb", "much too long", "c"]})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in split_batches_by_bytes([batch, batch[:0]], "text", 4)
    ]
    assert chunks == [["aa", "", "bb"], ["much too long"], ["c"]]
