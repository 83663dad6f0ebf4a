"""Sum term values per document. This is the only large join in scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.model.rules import TEXT_PASSTHROUGH_COLUMN
from reelmood.plans.lineage import materialize_with
from reelmood.plans.lookup import SizedDataFrame, broadcast_limit, skew_safe_join

_MAX_COMMON_TERM_LENGTH = 32


def measure_term_table(
    df: DataFrame, n_terms: int, term_bytes: int, n_values: int
) -> SizedDataFrame:
    """Estimate a term table's size from its total term bytes and ``n_values`` numbers per row."""
    return SizedDataFrame(
        df, n_terms, n_terms * _fixed_row_bytes(n_values) + term_bytes
    )


def text_detail_aggregates(features: DataFrame, known: str) -> list[Column]:
    """Return aggregates for the source text and its ``unknown_terms``, if the text is present."""
    if TEXT_PASSTHROUGH_COLUMN not in features.columns:
        return []
    unknown_terms_expr = (
        f"sort_array(collect_set(if({known} IS NULL, term, NULL))) AS unknown_terms"
    )
    return [
        F.max(TEXT_PASSTHROUGH_COLUMN).alias(TEXT_PASSTHROUGH_COLUMN),
        F.expr(unknown_terms_expr),
    ]


@dataclass(frozen=True)
class TermValues:
    """A lookup table with one row per ``term`` and numeric values in ``columns``.

    The ``occurrences`` column holds each term's frequency and sums to ``n_occurrences``.
    ``weights`` optionally maps a value column to the feature column that multiplies it.
    Columns in ``derived`` are not stored; they are SQL expressions over table and document columns.
    """

    table: SizedDataFrame
    columns: Sequence[str]
    n_occurrences: float
    weights: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)

    def sum_by_document(self, features: DataFrame) -> DataFrame:
        """Sum each value column per document over its known terms, giving null if it has none.

        ``features`` has one row per ``term`` of a document. All columns except the term, weights
        and passthrough text form the document key, so they should be few and narrow.
        """
        non_key_columns = {"term", TEXT_PASSTHROUGH_COLUMN, *self.weights.values()}
        key_columns = [
            column for column in features.columns if column not in non_key_columns
        ]
        if not key_columns:
            raise ValueError("Texts need an id column beside them")
        if not self.columns:
            text_aggs = text_detail_aggregates(features, known="NULL")
            return (
                features.groupBy(*key_columns)
                .agg(F.count("*").alias("_n"), *text_aggs)
                .drop("_n")
            )
        if not self.table.fits_broadcast:
            return self._sum_common_terms_first(features, key_columns)
        by_document = skew_safe_join(features, self.table, ["term"], "left").groupBy(
            *key_columns
        )
        return by_document.agg(
            *self._sums(), *text_detail_aggregates(features, self.columns[0])
        )

    def _sum_common_terms_first(
        self, features: DataFrame, key_columns: list[str]
    ) -> DataFrame:
        """Broadcast common terms and shuffle the rest, for tables too large to broadcast in full.

        Most tokens are common words, so they are aggregated map-side and never shuffled.
        """
        common_terms = self._common_terms().withColumn("is_common", F.lit(True))
        weight_aggs = [
            F.sum(weight).alias(weight) for weight in sorted(set(self.weights.values()))
        ]
        text_aggs = text_detail_aggregates(features, self.columns[0])
        passthrough_columns = [
            *key_columns,
            "term",
            *([TEXT_PASSTHROUGH_COLUMN] if text_aggs else []),
        ]
        preaggregated, size_metrics = materialize_with(
            features.join(F.broadcast(common_terms), "term", "left")
            .groupBy(*key_columns, F.expr("if(is_common, NULL, term) AS term"))
            .agg(
                F.count("*").alias("_repeats"),
                *weight_aggs,
                *self._sums(),
                *text_aggs[:1],
            ),
            n_terms="count(term)",
            term_bytes="coalesce(sum(octet_length(string(term))), 0)",
        )
        common_sums = preaggregated.filter("term IS NULL").select(
            *passthrough_columns, *self.columns
        )
        rare_features = preaggregated.filter("term IS NOT NULL").drop(*self.columns)
        rare_terms = measure_term_table(
            rare_features.select("term").distinct(),
            **size_metrics,
            n_values=self._n_values,
        )
        rare_sums = skew_safe_join(
            rare_features, self._narrowed_to(rare_terms), ["term"], "left"
        ).select(
            *passthrough_columns,
            *(F.expr(self._weighted(c, "_repeats")).alias(c) for c in self.columns),
        )
        sum_aggs = (F.expr(f"sum({column}) AS {column}") for column in self.columns)
        return (
            common_sums.union(rare_sums)
            .groupBy(*key_columns)
            .agg(*sum_aggs, *text_aggs)
        )

    def _narrowed_to(self, terms: SizedDataFrame) -> SizedDataFrame:
        """Filter the table to ``terms`` only if they can be broadcast, as in a micro-batch."""
        if not terms.fits_broadcast:
            return self.table
        return terms.derive(skew_safe_join(self.table.rows, terms, ["term"], "semi"))

    def _sums(self) -> list[Column]:
        return [F.expr(f"sum({self._weighted(c, '1')}) AS {c}") for c in self.columns]

    def _weighted(self, column: str, default_weight: str) -> str:
        return f"{self.weights.get(column, default_weight)} * {self.derived.get(column, column)}"

    @property
    def _n_values(self) -> int:
        return len({*self.table.rows.columns} - {"term", "occurrences"})

    def _common_terms(self) -> DataFrame:
        """Return frequent terms that are guaranteed to fit within the broadcast limit.

        Fewer than k terms can each account for more than 1/k of all occurrences.
        """
        df = self.table.rows
        max_rows = broadcast_limit(df.sparkSession) // (
            _fixed_row_bytes(self._n_values) + _MAX_COMMON_TERM_LENGTH
        )
        return df.filter(
            (F.col("occurrences") * max_rows > self.n_occurrences)
            & F.expr(f"octet_length(string(term)) <= {_MAX_COMMON_TERM_LENGTH}")
        )


def _fixed_row_bytes(n_values: int) -> int:
    """Estimate the bytes per row in a hash table, excluding the term string."""
    return 48 + 8 * n_values
