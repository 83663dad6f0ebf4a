"""Tests for benchmark contamination detection against a brute-force sliding-window reference."""

import math
import re

import pytest

from reelmood.llm import bloom
from reelmood.llm.decontamination import (
    ContainmentSettings,
    drop_contaminated,
    find_contamination,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    tokenize_words,
)
from tests.made_up import frame

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
QUESTION_WORDS = generate_text(1, 25).split()
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION_WORDS)),
    (9, " ".join(QUESTION_WORDS[5:15])),
    (9, "Two words"),
    (3, "solo"),
    (3, "solo"),
    (4, "la " * 12),
    (5, None),
    (6, "?!"),
    (None, "an item without an id"),
    (7, generate_text(906, 60_000)[-200:]),
]
TEXTS = [
    " ".join(QUESTION_WORDS),
    "before " + ", ".join(QUESTION_WORDS[3:13]).replace("a", "A") + " after",
    " ".join(QUESTION_WORDS[:9]),
    " ".join(QUESTION_WORDS[9:18]),
    " ".join([*QUESTION_WORDS[:9], "changed", *QUESTION_WORDS[10:19]]),
    " ".join(reversed(QUESTION_WORDS)),
    "two_words solo, and solos: two",
    "words " + "la " * 30,
    "la " * 9,
    "An item without an id!",
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return add_conflicting_columns(frame(spark, items, "item_id bigint, text string"))


def contains(candidate, window, containment):
    width = containment.shingle_words
    shingle_starts = range(max(1, len(window) - width + 1))
    n_matches = sum(
        candidate[i : i + width] == window[i : i + width] for i in shingle_starts
    )
    return n_matches >= math.ceil(containment.share * len(shingle_starts))


def brute_force_contamination(rows, containment):
    size = containment.window_words
    items = [
        (item_id, words)
        for item_id, text in BENCHMARK_ITEMS
        if (words := tokenize_words(text, WORD_PATTERN))
    ]
    windows = [
        (item_id, tokens[i : i + size])
        for item_id, tokens in items
        for i in range(max(1, len(tokens) - size + 1))
    ]
    for doc_id, text in rows:
        words, item_ids = tokenize_words(text, WORD_PATTERN), set()
        match_mask = bytearray(len(words))
        for item_id, window in windows:
            window_vocabulary = set(window)
            for start in range(len(words) - len(window) + 1):
                candidate = words[start : start + len(window)]
                if not window_vocabulary.isdisjoint(candidate) and contains(
                    candidate, window, containment
                ):
                    match_mask[start : start + len(window)] = b"x" * len(window)
                    item_ids.add(item_id)
        spans = [run.span() for run in re.finditer(b"x+", match_mask)]
        yield doc_id, len(words), spans, match_mask.count(b"x"), sorted(
            item_ids - {None}
        )


@pytest.mark.parametrize(
    "containment", [ContainmentSettings(), ContainmentSettings(8, 2, share=0.5)]
)
def test_find_contamination_matches_brute_force(spark, containment):
    rows = [*enumerate(TEXTS), *make_edge_case_rows()]
    result = find_contamination(documents(spark, rows), benchmark(spark), containment)
    assert collect_sorted_rows(result) == sort_rows(
        brute_force_contamination(rows, containment)
    )


def test_saturated_bloom_filter_does_not_affect_results(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(bloom, "_MOST_CELLS", 1)
    docs = documents(
        spark, [*enumerate(TEXTS), (0, "clean"), (None, "solo"), (None, None)]
    )
    clean_docs = drop_contaminated(docs, benchmark(spark))
    assert clean_docs.columns == docs.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(clean_docs, "doc_id")] == [
        None,
        0,
        2,
        3,
        4,
        5,
        8,
    ]


def test_empty_benchmark_produces_no_matches(spark):
    result = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert collect_sorted_rows(result) == [(1, 2, [], 0, [])]
