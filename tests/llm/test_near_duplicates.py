"""Tests for min-max hashing and near-duplicate grouping against an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from reelmood.llm.components import connected_components
from reelmood.llm.min_max_hash import SimilaritySettings, compute_signatures
from reelmood.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    tokenize_words,
)
from tests.made_up import frame


def find_connected_components(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        for node in (merged := components[a] | components[b]):
            components[node] = merged
    return components


def brute_force_near_duplicates(rows, settings):
    width = settings.shingle_words
    threshold = Fraction(str(settings.threshold))
    tokenized_docs = [tuple(tokenize_words(text)) for _, text in rows]
    shingle_sets = [
        {w[i : i + width] for i in range(max(1, len(w) - width + 1)) if w}
        for w in tokenized_docs
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and overlap >= threshold * (len(left) + len(right) - overlap)
    ]
    for (doc_id, _), shingles, component in zip(
        rows, shingle_sets, find_connected_components(len(rows), edges)
    ):
        min_doc_id = min(
            (rows[node][0] for node in component if rows[node][0] is not None),
            default=None,
        )
        yield doc_id, len(shingles), min_doc_id, min_doc_id == doc_id


def assert_matches_brute_force(spark, rows, settings, **options):
    groups_df = find_near_duplicate_groups(documents(spark, rows), settings, **options)
    assert collect_sorted_rows(groups_df) == sort_rows(
        brute_force_near_duplicates(rows, settings)
    )


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_grouping_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    vocabulary = [f"w{n}" for n in range(200)]
    threshold_cases = [vocabulary[:22], vocabulary[:19], vocabulary[4:22]]
    transitive_cases = [vocabulary[start : start + 40] for start in range(50, 110, 3)]
    texts = [" ".join(words) for words in threshold_cases + transitive_cases]
    texts += ["Two words", "two\tWORDS ", "words two", "É", "é", generate_text(901, 40)]
    ids = random.Random(0).sample(range(1000), len(texts))
    assert_matches_brute_force(
        spark, [*zip(ids, texts), *make_edge_case_rows()], SimilaritySettings(3, 0.85)
    )


def test_finds_all_matches_in_skewed_buckets(spark):
    original = generate_text(1, 200)
    variants = [apply_random_edits(original, 2 + seed % 5, seed) for seed in range(40)]
    edited_variants = [
        apply_random_edits(text, 1, 100 + seed)
        for seed, text in enumerate(variants[::2])
    ]
    shared_prefix_texts = [
        f"{generate_text(2, 100)} {generate_text(10 + n, 4 + 3 * n)}" for n in range(20)
    ]
    rows = list(
        enumerate(
            variants
            + edited_variants
            + shared_prefix_texts
            + [generate_text(3, 50)] * 40
        )
    )
    assert_matches_brute_force(spark, rows, SimilaritySettings(), block_shingles=3000)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    rows = [
        (7, text),
        (5, apply_random_edits(text, 1, 0)),
        (5, apply_random_edits(text, 1, 0)),
        (None, text),
        (7, "other"),
    ]
    docs_df = documents(spark, [*rows, (8, None), (9, None)])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        rows[1],
        (7, "other"),
        (8, None),
        (9, None),
    ]


def test_signatures_give_unbiased_jaccard_estimate():
    rng, estimates = np.random.default_rng(0), []
    for _ in range(2000):
        union = rng.integers(0, 2**64, 6, np.uint64)
        left, right = compute_signatures(
            np.append(union[:4], union[1:]), np.array([0, 4]), 32
        ).T
        estimates.append(np.mean(left == right))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.005)
    assert np.var(estimates) < 0.5 * 0.5 / 64


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(100, 200))]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    roots = [
        (node, min(component))
        for node, component in enumerate(find_connected_components(300, edges))
    ]
    components_df = connected_components(frame(spark, edges, "a bigint, b bigint"))
    assert collect_sorted_rows(components_df) == [
        (node, root) for node, root in roots if node != root
    ]
