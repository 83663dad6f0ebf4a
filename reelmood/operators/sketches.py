"""Single-pass approximate aggregations that keep shuffles small at any input size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmood.functions.calendar import utc_day
from reelmood.functions.text import tokenize
from reelmood.operators.terms import FREQUENT_SHARE, idf_sql
from reelmood.plans.lineage import materialize_with

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
_HLL_PRECISION = 15
# Quantiles have a rank error of at most 1/2000 of the row count.
_QUANTILE_ACCURACY = 2000


def vocabulary_size_by_class(docs: DataFrame, text: str) -> DataFrame:
    """Count documents and tokens and estimate the vocabulary size, per ``label`` and overall."""
    by_class = (
        docs.select("label", F.posexplode_outer(tokenize(text)).alias("pos", "term"))
        .groupBy(F.expr("string(label) AS class_name"))
        .agg(
            F.expr("count_if(coalesce(pos, 0) = 0) AS n_docs"),
            F.count("term").alias("n_tokens"),
            # Hash the terms first, because the sketch would ignore the empty token.
            _distinct_sketch(F.expr("if(term IS NULL, NULL, xxhash64(term))")).alias(
                "sketch"
            ),
        )
    )
    overall = by_class.selectExpr(
        "'all'", "sum(n_docs)", "sum(n_tokens)", "hll_union_agg(sketch)"
    )
    estimate = F.hll_sketch_estimate("sketch")
    return (
        by_class.union(overall)
        .withColumn("vocab_estimate", estimate)
        .drop("sketch")
        .fillna(0)
    )


def frequent_terms(
    docs: DataFrame, text: str, share: float = FREQUENT_SHARE, error: float = 0.005
) -> DataFrame:
    """Return the terms in more than ``share`` of the documents, with estimated df and IDF.

    Each batch emits only the terms in more than ``error`` of its documents, so the long tail of
    rare terms is never shuffled and df is underestimated by at most ``error * n_docs``. There are
    no false negatives, but terms within ``error`` below the threshold may be included.
    """

    # Nested so that it is serialized by value and executors do not need this package.
    def count_common_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.value_counts(batch.column("terms").flatten())
            common_terms = counts.filter(
                pc.greater(counts.field("counts"), error * batch.num_rows)
            )
            partial_counts = pa.RecordBatch.from_arrays(
                common_terms.flatten(), ["term", "n"]
            )
            yield partial_counts
            yield pa.RecordBatch.from_pylist(
                [{"term": None, "n": batch.num_rows}], partial_counts.schema
            )

    counts, metrics = materialize_with(
        docs.select(F.array_distinct(tokenize(text)).alias("terms"))
        .mapInArrow(count_common_terms, "term string, n bigint")
        .groupBy("term")
        .agg(F.sum("n").alias("df_estimate")),
        n_docs="coalesce(sum(if(term IS NULL, df_estimate, 0)), 0)",
    )
    n_docs = metrics["n_docs"]
    return counts.filter(
        F.isnotnull("term") & (F.col("df_estimate") > (share - error) * n_docs)
    ).select(
        "term",
        F.lit(n_docs).cast("bigint").alias("n_docs"),
        "df_estimate",
        F.expr(idf_sql("df_estimate", n_docs)).alias("idf_estimate"),
    )


def estimate_daily_audience(mentions: DataFrame) -> DataFrame:
    """Count mentions and estimate daily and cumulative distinct authors, by movie and UTC day."""
    daily_sketches = (
        mentions.filter("created_at IS NOT NULL AND author_id IS NOT NULL")
        .groupBy("movie_id", utc_day("created_at").alias("post_day"))
        .agg(
            F.count("*").alias("n_posts"),
            _distinct_sketch("author_id").alias("authors"),
        )
    )
    cumulative_sketch = F.hll_union_agg("authors").over(
        Window.partitionBy("movie_id").orderBy("post_day")
    )
    return daily_sketches.select(
        "movie_id",
        "post_day",
        "n_posts",
        F.hll_sketch_estimate("authors").alias("authors_day"),
        F.hll_sketch_estimate(cumulative_sketch).alias("authors_so_far"),
    )


def polarity_quantiles(
    mentions: DataFrame, polarity: Column, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Return each movie's mention count and approximate polarity percentiles (``p10``, etc.)."""
    quantiles = F.percentile_approx(
        polarity, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        mentions.groupBy("movie_id")
        .agg(F.count("*").alias("n_posts"), quantiles.alias("quantiles"))
        .selectExpr(
            "movie_id",
            "n_posts",
            *(f"quantiles[{i}] AS p{p}" for i, p in enumerate(percentiles)),
        )
    )


def _distinct_sketch(values: Column | str) -> Column:
    return F.hll_sketch_agg(values, _HLL_PRECISION)
