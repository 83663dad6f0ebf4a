"""Tests for suffix arrays and repeated passage removal against brute-force window counts."""

import os
import re
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmood.llm import repeats
from reelmood.llm.anchors import compute_anchored_runs
from reelmood.llm.repeats import RepeatSettings, find_repeats, remove_repeats
from reelmood.llm.suffix_array import build_lcp_array, merge_runs, build_suffix_array
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, generate_text

small_alphabet_bytes = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 30])
).map(b"".join)


@settings(deadline=None, max_examples=200)
@given(st.binary() | small_alphabet_bytes)
def test_suffix_and_lcp_arrays_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffixes = [text[start:] for start in suffix_array]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(data, suffix_array).tolist() == expected_lcp


@settings(deadline=None)
@given(small_alphabet_bytes, st.integers(1, 8))
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(text, span):
    bounds = np.array([0, len(text) // 3, len(text)])
    runs = zip(*compute_anchored_runs(np.frombuffer(text, np.uint8), bounds, 8, span))
    anchors = [
        (run_start + i, anchor) for run_start, size, anchor in runs for i in range(size)
    ]
    expected_starts = [*range(0, bounds[1] - 7), *range(bounds[1], len(text) - 7)]
    assert [start for start, _ in anchors] == expected_starts
    windows = {(text[start : start + 8], anchor) for start, anchor in anchors}
    assert len(windows) == len(dict(windows))


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sets(st.integers(0, 6), min_size=1), min_size=1), min_size=1)
)
def test_merge_runs_flags_duplicate_windows_within_group(groups):
    windows = [
        (value, group_id, run_id)
        for group_id, runs in enumerate(groups)
        for run_id, run in enumerate(runs)
        for value in sorted(run)
    ]
    is_repeated = merge_runs(
        np.arange(7, dtype=np.uint8), *np.array(windows).T, length=1
    )
    counts = Counter(window[:2] for window in windows)
    assert is_repeated.tolist() == [counts[window[:2]] > 1 for window in windows]


def brute_force_repeats(rows, min_bytes):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[i : i + min_bytes] for t in texts for i in range(len(t) - min_bytes + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1):
            if counts[text[start : start + min_bytes]] > 1:
                repeat_mask[start : start + min_bytes] = b"x" * min_bytes
        retained_segments = [
            text[slice(*run.span())] for run in re.finditer(b"\0+", repeat_mask)
        ]
        yield doc_id, [
            run.span() for run in re.finditer(b"x+", repeat_mask)
        ], retained_segments


def assert_matches_brute_force(spark, rows, settings):
    repeats_df = find_repeats(documents(spark, rows), settings)
    expected = brute_force_repeats(rows, settings.min_bytes)
    assert collect_sorted_rows(repeats_df, "doc_id", "removed", "kept") == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    "settings", [RepeatSettings(), RepeatSettings(40, shard_bytes=500)]
)
def test_finds_repeats_within_and_across_shards(spark, settings):
    passage = generate_text(1, 200, "abcdef")
    at_threshold = passage[: settings.min_bytes]
    below_threshold = passage[-settings.min_bytes + 1 :]
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4{below_threshold}5",
        f"6{below_threshold}7",
        at_threshold[:20],
        at_threshold[20:],
        "ab" * 900,
        "z" * settings.min_bytes,
        "y" * (settings.min_bytes + 1),
        f"{generate_text(2, 90)} {generate_text(3, 300)} {generate_text(2, 90)}",
        generate_text(906, 60_000)[230_000:240_000],
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *make_edge_case_rows()], settings
    )


def test_splitting_runs_of_frequent_passage_preserves_results(spark, monkeypatch):
    partial_spy = Mock(wraps=repeats.partial)
    monkeypatch.setattr(repeats, "partial", partial_spy)
    rows = [
        (
            n,
            f"{generate_text(n, 8)} {generate_text(0, 9)} {generate_text(n // 2 + 500, 8)}",
        )
        for n in range(1, 120)
    ]
    assert_matches_brute_force(
        spark, rows, RepeatSettings(30, shard_bytes=200, runs_per_anchor=3)
    )
    assert any(
        call.args[0] is repeats._split_runs for call in partial_spy.call_args_list
    )


def test_removal_preserves_utf8_boundaries_other_columns_and_unaffected_rows(spark):
    shared = "a passage that is shared"
    rows = [
        (1, f"one é{shared}é end"),
        (2, f"two ©{shared}è end"),
        (3, shared),
        (4, None),
        (5, ""),
    ]
    docs_df = documents(spark, rows)
    cleaned_df = remove_repeats(docs_df, RepeatSettings(20))
    assert (
        cleaned_df.columns == docs_df.columns
        and get_physical_plan(cleaned_df).count("ArrowEvalPython") == 1
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "kept") == [
        (1, "one  end", "mine"),
        (2, "two  end", "mine"),
        (4, None, "mine"),
        (5, "", "mine"),
    ]
