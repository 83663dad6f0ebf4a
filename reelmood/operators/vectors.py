"""Vocabulary building, sparse count vectors and out-of-vocabulary terms."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmood.functions.text import tokenize
from reelmood.operators.terms import explode_term_counts, build_inverted_index
from reelmood.plans.lookup import SizedDataFrame, skew_safe_join
from reelmood.plans.numbering import number_rows

_MAX_VECTOR_SIZE = 2**31 - 1


def get_distinct_terms(docs: DataFrame, text: str) -> DataFrame:
    """Return every distinct ``term`` in a text column."""
    return docs.select(F.explode(tokenize(text)).alias("term")).distinct()


def vocabulary(docs: DataFrame, text: str) -> SizedDataFrame:
    """Assign a dense ``term_id`` in term order to every distinct ``term``, however rare."""
    return number_rows(get_distinct_terms(docs, text), ["term"], "term_id")


def vectorize(docs: DataFrame, text: str, vocab: SizedDataFrame) -> DataFrame:
    """Replace the text column with a sparse vector of raw counts, dropping terms not in ``vocab``.

    The vector consists of ``vector_size`` and the parallel arrays ``terms``, ``counts`` and
    ``term_ids``, sorted by term. The other columns of ``docs`` form the document key, and no
    document is dropped.
    """
    if vocab.n_rows > _MAX_VECTOR_SIZE:
        raise ValueError(
            f"{vocab.n_rows:,} terms are too many for 32-bit vector indices"
        )
    key_cols = [column for column in docs.columns if column != text]
    entry_sql = "if(term_id IS NULL, NULL, struct(term, double(tf) AS tf, int(term_id) AS term_id))"
    return (
        skew_safe_join(explode_term_counts(docs, text), vocab, ["term"], "left")
        .groupBy(*key_cols)
        .agg(F.expr(f"sort_array(collect_list({entry_sql})) AS entries"))
        .select(
            *key_cols,
            F.lit(vocab.n_rows).alias("vector_size"),
            F.expr("entries.term AS terms"),
            F.expr("entries.tf AS counts"),
            F.expr("entries.term_id AS term_ids"),
        )
    )


def to_ml_vector() -> Column:
    """Convert a row of ``vectorize`` output to a sparse vector for Spark ML estimators."""
    vector_struct = F.expr(
        "(0 AS type, vector_size AS size, term_ids AS indices, counts AS values)"
    )
    # A struct cannot be cast to a vector, so round-trip through JSON, which stays inside the JVM.
    vector_json = F.to_json(F.struct(vector_struct.alias("features")))
    return F.from_json(vector_json, StructType().add("features", VectorUDT()))[
        "features"
    ]


def unknown_terms(docs: DataFrame, text: str, vocab: SizedDataFrame) -> DataFrame:
    """Return one row per document and distinct ``term`` that is not in ``vocab``."""
    key_cols = [column for column in docs.columns if column != text]
    return skew_safe_join(
        build_inverted_index(docs, text), vocab, ["term"], "anti"
    ).select(*key_cols, "term")


def find_out_of_vocabulary_terms(
    posts: DataFrame, vocab: SizedDataFrame, body_terms: DataFrame
) -> DataFrame:
    """Return the post terms missing from ``vocab``, with occurrence, post and author counts.

    ``in_bodies`` flags the terms in ``body_terms``, which would be in the vocabulary if training
    also used review bodies.
    """
    tokens = posts.dropDuplicates(["post_id"]).select(
        "post_id", "author_id", F.explode(tokenize("text")).alias("term")
    )
    oov_terms = (
        skew_safe_join(tokens, vocab, ["term"], "anti")
        .groupBy("post_id", "author_id", "term")
        .agg(F.count("*").alias("tf"))
        .groupBy("term")
        .agg(
            F.sum("tf").alias("occurrences"),
            F.count("*").alias("n_posts"),
            F.count_distinct("author_id").alias("n_authors"),
        )
    )
    body_term_flags = body_terms.withColumn("in_bodies", F.lit(True))
    return oov_terms.join(body_term_flags, "term", "left").fillna({"in_bodies": False})
