"""Compare training configurations by held-out accuracy.

Each experiment computes training term counts once, defines a ``ModelSpec`` per variant, and scores
all variants in a single pass over the test set. Each result has one row per variant.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmood.functions.morphology import stem
from reelmood.functions.ratings import UNRATED
from reelmood.model.counts import ModelSpec
from reelmood.model.evaluation import N_FOLDS, TrainTestSplit, accuracy
from reelmood.model.family import ModelFamily
from reelmood.model.rules import DEFAULT_TOKEN_RULES, TokenRules
from reelmood.model.tally import class_labels, tally, aggregate_weighted_counts
from reelmood.model.weighting import ALL_WEIGHTINGS
from reelmood.operators.terms import (
    FREQUENT_SHARE,
    is_frequent_sql,
    explode_term_counts,
    tf_weight_exprs,
)
from reelmood.plans.small import literal_structs

SMOOTHINGS = (0.01, 0.1, 0.5, 1.0, 2.0, 5.0)
MIN_DF_RATIOS = (0.0, 0.0001, 0.001, 0.01, FREQUENT_SHARE)
TRAINING_SIXTEENTHS = (1, 2, 4, 8, 16)

_OFF_ON = (False, True)


def compare(
    variants: Mapping[tuple, ModelSpec],
    param_schema: str,
    counts: DataFrame,
    labels: Sequence[float],
    features: DataFrame,
    sizes: Sequence[str] = (),
) -> DataFrame:
    """Train every variant on term counts and evaluate it on features with a ``label`` column.

    Each variant's key holds its values for the columns in the DDL string ``param_schema``. Use
    ``sizes`` to also include each model's ``n_train`` or ``vocab_size``.
    """
    family = ModelFamily(counts, labels, list(variants.values()))
    param_names = [column.split()[0] for column in param_schema.split(",")]
    variant_records = [
        dict(
            zip(param_names, key),
            n_train=round(summary.n_docs),
            vocab_size=summary.vocab_size,
        )
        for key, summary in zip(variants, family.summaries)
    ]
    variant_structs = literal_structs(
        variant_records, f"{param_schema}, n_train bigint, vocab_size bigint"
    )
    correct_counts_sql = ", ".join(
        f"count_if(predictions[{i}] = label)" for i in range(len(variants))
    )
    return (
        family.predict(features)
        .selectExpr("count(*) AS n_test", f"array({correct_counts_sql}) AS hits")
        .select("*", F.posexplode(variant_structs).alias("place", "variant"))
        .selectExpr("variant.*", "n_test", "hits[place] AS n_correct")
        .select(*param_names, *sizes, "n_test", "n_correct", accuracy("n_test"))
    )


def tune_smoothing(
    reviews: TrainTestSplit, values: Sequence[float] = SMOOTHINGS
) -> DataFrame:
    """Compare accuracy by smoothing. ``is_best`` marks the best value, the smallest if tied."""
    result = compare(
        {(value,): ModelSpec(smoothing=value) for value in values},
        "smoothing double",
        tally(reviews.train, "title"),
        class_labels(reviews.train),
        _extract_features(reviews.test),
    )
    rank_window = Window.partitionBy("n_test").orderBy(F.desc("n_correct"), "smoothing")
    return result.withColumn("is_best", F.row_number().over(rank_window) == 1)


def tune_min_df(
    reviews: TrainTestSplit, ratios: Sequence[float] = MIN_DF_RATIOS
) -> DataFrame:
    """Compare accuracy keeping only terms above each document frequency ratio in training titles."""
    n_docs = reviews.train.count()
    return compare(
        {
            (r,): _filtered_model_spec(
                f"term IS NULL OR {is_frequent_sql('df', n_docs, r)}"
            )
            for r in ratios
        },
        "min_df_ratio double",
        aggregate_weighted_counts(reviews.train, "title", n=F.col("tf")),
        class_labels(reviews.train),
        _extract_features(reviews.test),
        sizes=["vocab_size"],
    )


def learning_curve(
    reviews: TrainTestSplit, sixteenths: Sequence[int] = TRAINING_SIXTEENTHS
) -> DataFrame:
    """Compare accuracy across nested training subsets, sized in sixteenths of the full set."""
    bucketed = reviews.train.selectExpr(
        "*", f"pmod(review_id, {16 * N_FOLDS}) div {N_FOLDS} AS part"
    )
    return compare(
        {(size,): _filtered_model_spec(f"part < {size}") for size in sixteenths},
        "sixteenths int",
        tally(bucketed, "title", by=["part"]),
        class_labels(reviews.train),
        _extract_features(reviews.test),
        sizes=["n_train", "vocab_size"],
    )


def compare_term_weightings(reviews: TrainTestSplit) -> DataFrame:
    """Compare accuracy per TF scheme with no IDF, IDF on all terms, or on frequent terms only."""
    n_docs = reviews.train.count()
    variants = {
        astuple(weighting): weighting.recipe(n_docs) for weighting in ALL_WEIGHTINGS
    }
    test_term_counts = explode_term_counts(
        reviews.test.select("review_id", "label", "title"), "title"
    )
    return compare(
        variants,
        "tf_kind string, idf_kind string",
        aggregate_weighted_counts(reviews.train, "title", **tf_weight_exprs()),
        class_labels(reviews.train),
        test_term_counts.withColumns(tf_weight_exprs()).drop("tf", "max_tf"),
    )


def compare_token_rules(reviews: TrainTestSplit) -> DataFrame:
    """Compare accuracy with and without empty token removal, negation marking and stemming."""
    flag_columns = {
        options: f"in_form_{i}" for i, options in enumerate(product(_OFF_ON, _OFF_ON))
    }

    def expand_token_variants(
        extract_terms: Callable[[TokenRules], DataFrame],
    ) -> DataFrame:
        """Emit every term under each combination of negation marking and stemming."""
        without_negation, with_negation = (
            extract_terms(TokenRules(negation=enabled)).withColumn(
                "negation", F.lit(enabled)
            )
            for enabled in _OFF_ON
        )
        expanded = without_negation.union(with_negation).withColumn(
            "stemming", F.explode(F.lit(list(_OFF_ON)))
        )
        term = F.when(F.col("stemming"), stem("term")).otherwise(F.col("term"))
        flags = {
            name: F.expr(f"int(negation = {negation} AND stemming = {stemming})")
            for (negation, stemming), name in flag_columns.items()
        }
        return expanded.withColumns({"term": term, **flags}).drop(
            "negation", "stemming"
        )

    # Empty tokens dropped in training are out of vocabulary, so scoring already ignores them.
    variants = {
        (drop_empty, *options): _filtered_model_spec(
            f"{flag} = 1 AND NOT ({drop_empty} AND term <=> '')", flag
        )
        for drop_empty in _OFF_ON
        for options, flag in flag_columns.items()
    }
    return compare(
        variants,
        "drop_empty boolean, negation boolean, stemming boolean",
        expand_token_variants(lambda rules: tally(reviews.train, "title", rules=rules)),
        class_labels(reviews.train),
        expand_token_variants(
            lambda rules: _extract_features(reviews.test, rules=rules)
        ),
        sizes=["vocab_size"],
    )


def compare_training_inputs(reviews: TrainTestSplit) -> DataFrame:
    """Compare accuracy on rated reviews using titles, bodies or both.

    Each text source is trained with and without an unrated class.
    """

    def union_text_sources(extract_terms: Callable[[str], DataFrame]) -> DataFrame:
        titles = extract_terms("title").selectExpr(
            "*", "1 AS in_title", "0 AS in_body", "1 AS in_both"
        )
        return titles.union(extract_terms("body").selectExpr("*", "0", "1", "1"))

    # Each source includes document counts; "both" uses only the titles' to avoid double counting.
    source_filters = {
        "title": "in_title = 1",
        "body": "in_body = 1",
        "both": "(in_title = 1 OR term IS NOT NULL)",
    }
    variants = {
        (source, keep_unrated): _filtered_model_spec(
            f"{condition} AND ({keep_unrated} OR label != {UNRATED})", f"in_{source}"
        )
        for source, condition in source_filters.items()
        for keep_unrated in _OFF_ON
    }
    rated_reviews = reviews.test.filter(F.col("label") != UNRATED)
    return compare(
        variants,
        "text_source string, keep_unrated boolean",
        union_text_sources(lambda text_column: tally(reviews.train, text_column)),
        class_labels(reviews.train),
        union_text_sources(
            lambda text_column: _extract_features(rated_reviews, text_column)
        ),
        sizes=["vocab_size"],
    )


def post_transfer_accuracy(
    reviews: DataFrame, labelled_posts: TrainTestSplit
) -> DataFrame:
    """Compare accuracy on hand-labelled posts after training on reviews, other posts, or both."""
    examples = reviews.selectExpr("label", "title AS text", "false AS is_post").union(
        labelled_posts.train.selectExpr("label", "text", "true")
    )
    return compare(
        {
            ("reviews",): _filtered_model_spec("NOT is_post"),
            ("posts",): _filtered_model_spec("is_post"),
            ("both",): ModelSpec(),
        },
        "trained_on string",
        tally(examples, "text", by=["is_post"]),
        class_labels(examples),
        DEFAULT_TOKEN_RULES.features(
            labelled_posts.test.select("example_id", "label", "text"), "text"
        ),
        sizes=["n_train"],
    )


def _filtered_model_spec(condition: str, weight_column: str | None = None) -> ModelSpec:
    """Build a spec that trains only on term count rows matching a SQL condition."""
    return ModelSpec(count=f"if({condition}, n, NULL)", weight=weight_column)


def _extract_features(
    reviews: DataFrame,
    text_column: str = "title",
    rules: TokenRules = DEFAULT_TOKEN_RULES,
) -> DataFrame:
    return rules.features(
        reviews.select("review_id", "label", text_column), text_column
    )
