"""Tests for token pieces against direct tokenization, and packing against exhaustive search."""

import os
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelmood.llm import tokenizing
from reelmood.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_pieces,
    place,
)
from reelmood.llm.tokenizing import ID_TYPE, tokenize_into_pieces
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, generate_text
from tests.made_up import frame

EDGE_CASE_TEXTS = [
    "It's ~ 12 ~~ a~b",
    "ΟΔΟΣ e\u0301 \u0301x",
    "a<|endoftext|>b\x1c\x85c\u2003d",
    "! " * 63,
]


def get_tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_full_text_tokenization(spark, name, by_word):
    rows = [*enumerate(EDGE_CASE_TEXTS), *make_edge_case_rows()]
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    expected = [
        (doc_id, start // 64, start, len(piece), piece.tobytes())
        for doc_id, text in rows
        for token_ids in [
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        ]
        for start in range(0, len(token_ids), 64)
        for piece in [np.array(token_ids[start : start + 64], ID_TYPE)]
    ]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), get_tokenizer_path(name), 64, by_word=by_word
    )
    assert collect_sorted_rows(pieces_df) == sort_rows(expected)


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 50)
    tokenizer_json = get_tokenizer_path("word_bpe_49k.json").read_text("utf-8")
    word_encoder = tokenizing._CachingWordEncoder(tokenizer_json)
    text_encoder = tokenizing._TextEncoder(tokenizer_json)
    for seed in range(6):
        texts = pa.array([generate_text(seed, 30), generate_text(0, 10)])
        assert (
            word_encoder.encode(texts)[0].tolist()
            == text_encoder.encode(texts)[0].tolist()
        )


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_subset_sum_maximizes_total_within_capacity(lengths, capacity):
    subset = solve_subset_sum(sorted(set(lengths)), Counter(lengths), capacity)
    sums = (
        sum(candidate)
        for n in range(len(lengths) + 1)
        for candidate in combinations(lengths, n)
    )
    assert sum(subset) == max(total for total in sums if total <= capacity)
    assert Counter(subset) <= Counter(lengths)


def test_packs_into_two_sequences_where_best_fit_decreasing_needs_three():
    sequence_ids, _ = place(np.array([5, 4, 4, 3, 2, 2]), 10)
    assert set(sequence_ids) == {0, 1}


def test_sequences_are_contiguous_nearly_full_and_preserve_pieces(spark):
    rows = [(n, generate_text(n, n % 37)) for n in range(600)] + [
        (1, "a repeated row")
    ] * 200
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), get_tokenizer_path("word_bpe_49k.json"), 64
    )
    packed_df = pack_pieces(pieces_df, 64, pool_pieces=400)
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    packed_rows = collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length", "ids"
    )
    for sequence_id, offset, length, token_ids in packed_rows:
        assert sequences[sequence_id][4 * offset : 4 * (offset + length)] == token_ids
    assert collect_sorted_rows(packed_df, *pieces_df.columns) == collect_sorted_rows(
        pieces_df
    )
    assert max(map(len, sequences.values())) == 4 * 64
    assert len(sequences) <= 1.02 * sum(length for _, _, length, _ in packed_rows) / 64


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 to 10"):
        pack_pieces(
            frame(spark, [(1, 0, length)], "doc_id int, piece int, length int"), 10
        )
