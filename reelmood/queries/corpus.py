"""Queries on corpus files and corpus composition."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from reelmood.jobs.corpus import merge_runs, read_merged_reviews, ingest_examples
from reelmood.operators import corpus
from reelmood.operators.pages import extract_movie_links
from reelmood.plans.lineage import new_scratch_path
from reelmood.sources.corpus_files import read_lines, write_reviews
from reelmood.sources.corpus_format import parse_reviews
from reelmood.sources.tables import read_table


def write_corpus_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reviews as a timestamped corpus file and return its lines."""
    reviews = read_table(spark, data_dir, "reviews")
    path = write_reviews(
        reviews, new_scratch_path(spark, "export"), datetime.now(timezone.utc)
    )
    review_id_expr = "bigint(substring_index(raw_line, ';', 1)) AS review_id"
    return read_lines(spark, path).selectExpr(review_id_expr, "raw_line")


def training_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each corpus line's id, title and label with the plain delimiter split used in training."""
    lines = read_table(spark, data_dir, "corpus_lines")
    return ingest_examples(lines, new_scratch_path(spark, "examples"))


def assign_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to the valid lines across all corpus files."""
    reviews = parse_reviews(read_table(spark, data_dir, "corpus_lines")).accepted
    return corpus.assign_review_ids(reviews)


def merge_corpus_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the runs into a table in two batches and return each page's latest reviews."""
    table_dir = new_scratch_path(spark, "merged")
    merge_runs(read_table(spark, data_dir, "corpus_lines"), table_dir, n_deliveries=2)
    return read_merged_reviews(spark, table_dir)


def validate_corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each corpus file's data quality issues, for review before training."""
    return corpus.build_file_quality_report(read_table(spark, data_dir, "corpus_lines"))


def rating_class_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of stored labels by star rating and flag mismatches."""
    return corpus.audit_rating_labels(read_table(spark, data_dir, "reviews"))


def class_mix_by_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review class distribution per title search, to check the corpus's class balance."""
    links = extract_movie_links(read_table(spark, data_dir, "listing_pages"))
    return corpus.class_distribution_by_search(
        links, read_table(spark, data_dir, "reviews")
    )
