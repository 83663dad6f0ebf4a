"""Test model evaluation queries against a pure-Python naive Bayes retrained for each case."""

import math
from collections import Counter, defaultdict
from itertools import product
from statistics import mean

import pytest
from pytest import approx

from reelmood.queries import classifier, evaluation
from reelmood.sources.tables import read_table
from tests.brute_force import ReferenceNaiveBayes, bag, mark_negation, stem, tokenize
from tests.compare import collect_sorted_rows

BOOLEAN_VALUES = (False, True)


@pytest.fixture(scope="module")
def reviews(spark, awkward_dir):
    return read_table(spark, awkward_dir, "reviews").collect()


@pytest.fixture(scope="module")
def train(reviews):
    return get_labelled_titles(review for review in reviews if review.review_id % 5)


@pytest.fixture(scope="module")
def test(reviews):
    return get_labelled_titles(
        review for review in reviews if review.review_id % 5 == 0
    )


@pytest.fixture
def result(spark, awkward_dir):
    return lambda query: collect_sorted_rows(query(spark, awkward_dir))


def get_labelled_titles(reviews):
    return [(review.label, review.title) for review in reviews]


def count_document_frequencies(examples):
    return Counter(term for _, text in examples for term in bag(text))


def test_cross_validation(result, reviews):
    models = [
        ReferenceNaiveBayes(
            get_labelled_titles(r for r in reviews if r.review_id % 5 != fold)
        )
        for fold in range(5)
    ]
    pairs = [(r.label, models[r.review_id % 5].predict(r.title)) for r in reviews]
    label_counts, prediction_counts = map(Counter, zip(*pairs))
    assert result(evaluation.cross_validated_confusion) == [
        (label, predicted, n, n / label_counts[label], n / prediction_counts[predicted])
        for (label, predicted), n in sorted(Counter(pairs).items())
    ]


def test_leave_one_movie_out_accuracy(result, reviews):
    assert result(evaluation.leave_movie_out_accuracy) == [
        (
            movie_id,
            *model.tested(
                get_labelled_titles(r for r in reviews if r.movie_id == movie_id)
            ),
        )
        for movie_id in sorted({review.movie_id for review in reviews})
        for model in [
            ReferenceNaiveBayes(
                get_labelled_titles(r for r in reviews if r.movie_id != movie_id)
            )
        ]
    ]


def test_auc(result, train, test):
    model = ReferenceNaiveBayes(train)
    margins = defaultdict(list)
    for label, text in test:
        margins[label].append(round(model.scores(text)[3] - model.scores(text)[1], 6))
    bad_margins, good_margins = margins[1], margins[3]
    auc = mean((g > b) + (g == b) / 2 for g, b in product(good_margins, bad_margins))
    accuracy = mean([g > 0 for g in good_margins] + [b <= 0 for b in bad_margins])
    assert result(evaluation.good_bad_auc) == [
        (len(bad_margins), len(good_margins), approx(auc), approx(accuracy))
    ]


def test_calibration(result, train, test):
    model = ReferenceNaiveBayes(train)
    bins = defaultdict(list)
    for label, text in test:
        confidence = model.probabilities(text)[model.predict(text)]
        bins[min(9, int(round(confidence, 9) * 10))].append((confidence, (label, text)))
    assert result(evaluation.confidence_calibration) == [
        (bin_index, n, n_correct, approx(mean(confidences)), accuracy)
        for bin_index in sorted(bins)
        for confidences, examples in [zip(*bins[bin_index])]
        for n, n_correct, accuracy in [model.tested(examples)]
    ]


def test_smoothing(result, train, test):
    rows = [
        (s, *ReferenceNaiveBayes(train, smoothing=s).tested(test))
        for s in (0.01, 0.1, 0.5, 1, 2, 5)
    ]
    best = max(rows, key=lambda row: row[2])
    assert result(evaluation.tune_smoothing) == [(*row, row is best) for row in rows]


def test_min_document_frequency_thresholds(result, train, test):
    doc_freq = count_document_frequencies(train)
    expected = []
    for ratio in (0, 0.0001, 0.001, 0.01, 0.05):
        vocabulary = {term for term in doc_freq if doc_freq[term] > ratio * len(train)}
        model = ReferenceNaiveBayes(
            train, lambda text: Counter(t for t in tokenize(text) if t in vocabulary)
        )
        expected.append((ratio, len(vocabulary), *model.tested(test)))
    assert result(evaluation.tune_df_cut) == expected


def test_learning_curve(result, reviews, test):
    expected = []
    for size in (1, 2, 4, 8, 16):
        train_subset = get_labelled_titles(
            r for r in reviews if r.review_id % 5 and r.review_id // 5 % 16 < size
        )
        expected.append(
            (
                size,
                len(train_subset),
                len(ReferenceNaiveBayes(train_subset).vocabulary),
                *ReferenceNaiveBayes(train_subset).tested(test),
            )
        )
    assert result(evaluation.learning_curve) == expected


def test_term_weightings(result, train, test):
    doc_freq = count_document_frequencies(train)
    n_docs = len(train)
    tf_schemes = {
        "augmented": lambda count, max_count: 0.5 + 0.5 * count / max_count,
        "binary": lambda count, max_count: 1,
        "raw": lambda count, max_count: count,
    }
    idf_schemes = {
        "all": {term: math.log10(n_docs / doc_freq[term]) for term in doc_freq},
        "frequent": {
            term: math.log10(n_docs / doc_freq[term]) * (doc_freq[term] > n_docs * 0.05)
            for term in doc_freq
        },
        "none": dict.fromkeys(doc_freq, 1),
    }

    def evaluate_weighting(tf, idf):
        def compute_weights(text):
            counts = bag(text)
            return {
                t: tf(counts[t], max(counts.values())) * idf.get(t, 0) for t in counts
            }

        return ReferenceNaiveBayes(train, compute_weights).tested(test)

    assert result(evaluation.compare_term_weightings) == [
        (tf, idf, *evaluate_weighting(tf_schemes[tf], idf_schemes[idf]))
        for tf, idf in product(tf_schemes, idf_schemes)
    ]


def test_token_rules(result, train, test):
    def evaluate_rules(drop_empty, negation, stemming):
        def count_terms(text):
            tokens = [token for token in tokenize(text) if token or not drop_empty]
            parts = (
                t.rpartition("_")
                for t in (mark_negation(tokens) if negation else tokens)
            )
            return Counter(
                prefix + sep + (stem(word) if stemming else word)
                for prefix, sep, word in parts
            )

        model = ReferenceNaiveBayes(train, count_terms)
        return len(model.vocabulary), *model.tested(test)

    assert result(evaluation.compare_token_rules) == [
        (*rules, *evaluate_rules(*rules)) for rules in product(BOOLEAN_VALUES, repeat=3)
    ]


def test_training_inputs(result, reviews):
    feature_extractors = {
        "body": lambda review: bag(review.body),
        "both": lambda review: bag(review.title) + bag(review.body),
        "title": lambda review: bag(review.title),
    }
    held_out = [(r.label, r) for r in reviews if r.label and r.review_id % 5 == 0]
    expected = []
    for source, include_unrated in product(feature_extractors, BOOLEAN_VALUES):
        examples = [
            (r.label, r)
            for r in reviews
            if r.review_id % 5 and (include_unrated or r.label)
        ]
        model = ReferenceNaiveBayes(examples, feature_extractors[source])
        expected.append(
            (source, include_unrated, len(model.vocabulary), *model.tested(held_out))
        )
    assert result(evaluation.compare_training_inputs) == expected


def test_transfer_to_posts(spark, awkward_dir, result, reviews):
    labelled_posts = (
        read_table(spark, awkward_dir, "labelled_posts")
        .dropna(subset="label")
        .collect()
    )
    train_posts = [
        (post.label, post.text) for post in labelled_posts if post.example_id % 5
    ]
    held_out = [
        (post.label, post.text) for post in labelled_posts if post.example_id % 5 == 0
    ]
    train_sets = {
        "both": get_labelled_titles(reviews) + train_posts,
        "posts": train_posts,
        "reviews": get_labelled_titles(reviews),
    }
    assert result(evaluation.post_transfer_accuracy) == [
        (name, len(examples), *ReferenceNaiveBayes(examples).tested(held_out))
        for name, examples in train_sets.items()
    ]


def test_domain_adaptation_to_posts(spark, awkward_dir, result, reviews):
    posts = dict(
        collect_sorted_rows(read_table(spark, awkward_dir, "posts"), "post_id", "text")
    )
    rated_examples = get_labelled_titles(review for review in reviews if review.label)
    model = ReferenceNaiveBayes(
        rated_examples + [(1, text, 0) for text in posts.values()]
    )
    for _ in range(3):
        soft_labelled_posts = [
            (c, t, p) for t in posts.values() for c, p in model.probabilities(t).items()
        ]
        model = ReferenceNaiveBayes(rated_examples + soft_labelled_posts)
    assert result(classifier.adapt_model_to_posts) == [
        (
            post_id,
            model.predict(text),
            approx(model.probabilities(text)[model.predict(text)]),
        )
        for post_id, text in posts.items()
    ]
