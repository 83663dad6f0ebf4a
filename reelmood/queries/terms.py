"""Queries on tokens, term statistics and feature vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmood.operators import sketches, terms, vectors
from reelmood.plans.lookup import checkpoint_with_size
from reelmood.queries.inputs import read_raw_posts, read_reviews_with_bodies
from reelmood.sources.tables import read_table


def tokenize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized text, tokens and distinct terms of each review title."""
    return terms.tokenize_documents(_read_titles(spark, data_dir), "title")


def mark_negation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each title, marking negated words as separate terms."""
    return terms.tokenize_with_negation(_read_titles(spark, data_dir), "title")


def stem_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each term in review titles and bodies to its stem, with term and stem counts."""
    return terms.build_stem_table(
        read_reviews_with_bodies(spark, data_dir), "title", "body"
    )


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequencies per title, which the model uses as raw features."""
    return terms.compute_term_frequency(_read_titles(spark, data_dir), "title")


def term_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from each term to the reviews whose titles contain it."""
    return terms.build_inverted_index(_read_titles(spark, data_dir), "title")


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles that contain each term."""
    return terms.compute_document_frequency(_read_titles(spark, data_dir), "title")


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training corpus's document, token and vocabulary counts and frequency cutoff."""
    return terms.corpus_stats(_read_titles(spark, data_dir), "title")


def idf_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inverse document frequency for terms that occur in more than 5% of titles."""
    return terms.build_idf_table(_read_titles(spark, data_dir), "title")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights per title using raw, binary and augmented term frequency."""
    return terms.compute_tfidf_weights(_read_titles(spark, data_dir), "title")


def movie_key_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ten most distinctive terms from each movie's review bodies."""
    return terms.extract_key_terms(
        read_reviews_with_bodies(spark, data_dir), "movie_id", "body"
    )


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous IDs to title terms for use as feature vector indices."""
    return vectors.vocabulary(_read_titles(spark, data_dir), "title").rows


def vectorize_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each phrase as a sparse count vector over the title vocabulary."""
    vocab = vectors.vocabulary(_read_titles(spark, data_dir), "title")
    return vectors.vectorize(read_table(spark, data_dir, "phrases"), "text", vocab)


def labeled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a model-agnostic training set of review labels and sparse title count vectors."""
    reviews = read_table(spark, data_dir, "reviews")
    examples = reviews.selectExpr("review_id", "double(label) AS label", "title")
    return vectors.vectorize(examples, "title", vectors.vocabulary(reviews, "title"))


def unknown_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms in each phrase that are missing from the title vocabulary."""
    vocab = checkpoint_with_size(
        vectors.get_distinct_terms(_read_titles(spark, data_dir), "title")
    )
    return vectors.unknown_terms(read_table(spark, data_dir, "phrases"), "text", vocab)


def post_vocabulary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms in posts that are missing from the title vocabulary, with usage counts."""
    return vectors.find_out_of_vocabulary_terms(
        read_raw_posts(spark, data_dir),
        vocab=checkpoint_with_size(
            vectors.get_distinct_terms(_read_titles(spark, data_dir), "title")
        ),
        body_terms=vectors.get_distinct_terms(
            read_reviews_with_bodies(spark, data_dir), "body"
        ),
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size of review bodies, per class and overall."""
    vocab_sizes = sketches.vocabulary_size_by_class(
        read_reviews_with_bodies(spark, data_dir), "body"
    )
    return vocab_sizes.withColumnRenamed("n_docs", "n_reviews")


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate document frequency and IDF for terms in more than 5% of review bodies."""
    return sketches.frequent_terms(read_reviews_with_bodies(spark, data_dir), "body")


def _read_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews").select("review_id", "title")
