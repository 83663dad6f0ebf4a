"""Tests for the sharded backoff automaton against the smoothing formula on raw n-gram counts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelmood.llm.ngram_scoring import score_documents
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    tokenize_words,
)

END = " "


def compute_reference_scores(rows, is_training_doc, weights):
    tokenized_docs = [(END, *tokenize_words(text), END) for _, text in rows]
    counts = Counter(
        tokens[max(0, end - order) : end]
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
        if is_training_doc(doc_id)
        for end in range(2, len(tokens) + 1)
        for order in range(1, min(end, len(weights) + 1) + 1)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    n_tokens = sum(unigram_counts)
    for (doc_id, _), tokens in zip(rows, tokenized_docs):
        base_score = score = 0.0
        for end in range(2, len(tokens) + 1):
            p = (counts[tokens[end - 1 : end]] + 1) / (
                n_tokens + len(unigram_counts) + 1
            )
            base_score += math.log10(p)
            for order, weight in enumerate(weights[: end - 1], 2):
                ngram = tokens[end - order : end]
                p = (counts[ngram] + weight * p) / (counts[ngram[:-1]] + weight)
            score += math.log10(p)
        n_known = sum(counts[(token,)] > 0 for token in tokens[1:])
        yield doc_id, not is_training_doc(doc_id), len(
            tokens
        ) - 1, n_known, n_tokens, base_score, score


def about(row):
    return *row[:-2], pytest.approx(row[-2], rel=1e-9), pytest.approx(row[-1], rel=1e-9)


@pytest.mark.parametrize("weights", [(), (5.0, 2.0), (9.0, 3.0, 0.5)], ids=len)
def test_sharded_model_scores_match_reference(spark, weights):
    rows = [
        (n, generate_text(n, n * 7, "aB")) for n in range(60)
    ] + make_edge_case_rows()
    size_options = {"block_bytes": 3000, "shard_ngrams": 9000}
    scores_df = score_documents(
        documents(spark, rows), F.col("doc_id") % 4 != 0, weights, **size_options
    )
    expected = compute_reference_scores(
        rows, lambda doc_id: bool(doc_id and doc_id % 4), weights
    )
    assert collect_sorted_rows(scores_df) == [about(row) for row in sort_rows(expected)]


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(0)
    slots = [
        ["the", "a"],
        ["cat", "dog"],
        ["saw", "heard"],
        ["some", "no"],
        ["fish", "mice"],
    ]
    texts = [[rng.choice(slot) for slot in slots * 8] for _ in range(201)]
    texts.append(rng.sample(texts[-1], len(texts[-1])))
    docs_df = documents(spark, [(n, " ".join(words)) for n, words in enumerate(texts)])
    scores_df = score_documents(docs_df, F.col("doc_id") < 200).filter("held_out")
    (_, base_score, score), (_, shuffled_base_score, shuffled_score) = (
        collect_sorted_rows(scores_df, "doc_id", "base_score", "score")
    )
    assert shuffled_score < base_score < score and base_score == pytest.approx(
        shuffled_base_score
    )


def test_empty_training_set_gives_no_known_tokens(spark):
    scores_df = score_documents(documents(spark, [(1, "a b")]), F.lit(False))
    assert collect_sorted_rows(scores_df) == [(1, True, 3, 0, 0, 0.0, 0.0)]
