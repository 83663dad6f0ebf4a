"""Tokenization rules. They are stored with the model so that scoring always matches training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.functions.morphology import mark_negation, stem
from reelmood.functions.text import tokenize

TEXT_PASSTHROUGH_COLUMN = "_text"


@dataclass(frozen=True)
class TokenRules:
    """Optional preprocessing steps, applied after tokenization in field order.

    Setting ``hash_slots`` enables feature hashing: each term is its token's hash bucket index. The
    model then stores no words, and its vocabulary is bounded by the number of buckets.
    """

    drop_empty: bool = False
    negation: bool = False
    stemming: bool = False
    hash_slots: int | None = None

    def tokens(self, *text_columns: str) -> Column:
        """Tokenize each text column separately and concatenate the results."""
        token_arrays = [tokenize(column) for column in text_columns]
        if self.drop_empty:
            token_arrays = [F.array_remove(tokens, "") for tokens in token_arrays]
        if self.negation:
            token_arrays = [mark_negation(tokens) for tokens in token_arrays]
        return token_arrays[0] if len(token_arrays) == 1 else F.concat(*token_arrays)

    def term(self, token: Column) -> Column:
        """Convert a token to a term by stemming and hashing, if enabled. Nulls are preserved."""
        if self.stemming:
            token = stem(token)
        if self.hash_slots:
            token = F.when(
                token.isNotNull(), F.pmod(F.xxhash64(token), self.hash_slots)
            )
        return token

    def terms(self, *text_columns: str) -> Column:
        """Tokenize the text columns and convert each token to a term."""
        tokens = self.tokens(*text_columns)
        return (
            F.transform(tokens, self.term)
            if self.stemming or self.hash_slots
            else tokens
        )

    def to_terms(self, tokens: DataFrame) -> DataFrame:
        """Convert the tokens in the ``term`` column to terms."""
        return tokens.withColumn("term", self.term(F.col("term")))

    def features(
        self, docs: DataFrame, *text_columns: str, carry_text: bool = False
    ) -> DataFrame:
        """Explode ``docs`` into one row per token, with ``term`` and the non-text columns.

        A document without tokens yields one row with a null term. With ``carry_text``, the first
        text column is passed through on each document's first row, so reports need not reread it.
        """
        other_columns = [
            column for column in docs.columns if column not in text_columns
        ]
        if not carry_text:
            tokens = F.explode_outer(self.tokens(*text_columns)).alias("term")
            return self.to_terms(docs.select(*other_columns, tokens))
        exploded = docs.select(
            "*", F.posexplode_outer(self.tokens(*text_columns)).alias("_pos", "term")
        )
        return self.to_terms(
            exploded.select(
                *other_columns, "term", text_on_first_row(text_columns[0], "_pos")
            )
        )


def text_on_first_row(text_column: str, position_column: str) -> Column:
    return F.when(F.zeroifnull(position_column) == 0, F.col(text_column)).alias(
        TEXT_PASSTHROUGH_COLUMN
    )


DEFAULT_TOKEN_RULES = TokenRules()
