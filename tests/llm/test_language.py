"""Tests for cross parsing against substring search, and language identification on held-out texts."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmood.llm.arrays import sizes_to_offsets
from reelmood.llm.language import fit_languages, identify_languages, filter_by_language
from reelmood.llm.suffix_automaton import LANE_BYTES, Lanes, build_automaton
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.made_up import frame

# Synthetic languages. The first two differ only in letter frequency.
ALPHABETS = {"aa": "aaaaabbbcdeé", "ee": "abcdddeeeeeé", "ru": "абвгд"}


def count_phrases(text, training_text):
    count = 0
    for lane in (
        text[start : start + LANE_BYTES] for start in range(0, len(text), LANE_BYTES)
    ):
        while lane:
            match_length = max(
                n for n in range(len(training_text) + 1) if lane[:n] in training_text
            )
            lane, count = lane[max(1, match_length) :], count + 1
    return count


@settings(deadline=None)
@given(st.text("abé"), st.lists(st.text("abcé"), max_size=4), st.integers(1, 80))
def test_phrase_counts_match_greedy_substring_search(training_text, texts, n_repeats):
    texts = [text.encode() * n_repeats for text in texts]
    sizes = np.array([len(text) for text in texts], np.int64)
    lanes = Lanes(np.frombuffer(b"".join(texts), np.uint8), sizes_to_offsets(sizes))
    actual = lanes.count_phrases(build_automaton(training_text.encode()))
    assert actual.tolist() == [
        count_phrases(text, training_text.encode()) for text in texts
    ]


def make_labelled_df(spark, rows):
    return add_conflicting_columns(frame(spark, rows, "lang string, text string"))


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"aa": 900, "ee": 30, "ru": 3}
    rows = [
        (lang, generate_text(n, 50, ALPHABETS[lang]))
        for lang in ALPHABETS
        for n in range(doc_counts[lang])
    ]
    invalid_rows = [(None, "no label"), ("xx", None), ("xx", "123")]
    return fit_languages(
        make_labelled_df(spark, rows + invalid_rows + [("tiny", "ab")] * 500)
    )


def test_identifies_held_out_texts_despite_class_imbalance(spark, model):
    seeds = range(5000, 5060)
    rows = [
        (lang, generate_text(seed, 25, ALPHABETS[lang]).upper())
        for lang in ALPHABETS
        for seed in seeds
    ]
    predictions_df = identify_languages(make_labelled_df(spark, rows), model)
    assert "Exchange" not in get_physical_plan(predictions_df)
    assert model.languages == ["aa", "ee", "ru", "tiny"]
    assert predictions_df.filter(
        "lang = lang_pred AND score > 0.5"
    ).count() >= 0.98 * len(rows)


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 2000, ALPHABETS['aa'])} {generate_text(2, 60_000, ALPHABETS['ru'])}"
    predictions_df = identify_languages(documents(spark, [(1, text)]), model)
    assert collect_sorted_rows(predictions_df, "lang_pred") == [("ru",)]


def test_handles_edge_case_rows(spark, model):
    predictions = identify_languages(
        documents(spark, [*make_edge_case_rows(), (1, "1 + ½ = ?")]), model
    ).collect()
    assert len(predictions) == len(make_edge_case_rows()) + 1
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == (0 < row.score <= 1) == has_letter


def test_filter_keeps_only_requested_languages(spark, model):
    texts = [
        generate_text(1, 20, ALPHABETS["aa"]),
        generate_text(2, 20, ALPHABETS["ru"]),
        "42",
        None,
    ]
    docs_df = documents(spark, list(enumerate(texts, 1)))
    assert collect_sorted_rows(filter_by_language(docs_df, model), "doc_id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(
        filter_by_language(docs_df, model, languages=["ru"]), "doc_id"
    ) == [(2,)]


def test_ties_resolve_to_first_language_and_untrained_model_predicts_und(spark):
    docs_df = documents(spark, [(1, "same"), (2, "42")])
    tied_model = fit_languages(make_labelled_df(spark, [("b", "same"), ("a", "same")]))
    predictions_df = identify_languages(docs_df, tied_model)
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [
        ("a", 0.5),
        ("und", 0),
    ]
    untrained_model = fit_languages(make_labelled_df(spark, []))
    assert (
        collect_sorted_rows(identify_languages(docs_df, untrained_model), "lang_pred")
        == [("und",)] * 2
    )
    assert collect_sorted_rows(
        filter_by_language(docs_df, untrained_model), "doc_id"
    ) == [(1,)]
