"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A suffix automaton greedily parses each text, in one left-to-right pass, into the longest phrases
that occur in a language's training text. Each phrase costs the bits needed to encode an offset into
that text, which avoids a bias towards languages with more training data. The language with the
lowest total cost is predicted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.llm.arrays import iter_chunk_bounds, flatten_binary_array
from reelmood.llm.staging import text_or_empty, unpack_row, pack_row
from reelmood.llm.suffix_automaton import Lanes, build_automaton
from reelmood.plans.lookup import skew_safe_join, checkpoint_with_size
from reelmood.plans.numbering import top_places

UNDETERMINED = "und"

_EXCERPT_BYTES = 256
_BATCH_BYTES = 4 << 20
_SAMPLING_BUCKETS = 1 << 40


@dataclass(frozen=True)
class LanguageModel:
    """The automaton arcs and per-phrase cost in bits for each language."""

    languages: Sequence[str]
    automata: Sequence[np.ndarray]
    phrase_bits: Sequence[float]


def fit_languages(
    labelled_docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    rows_per_language: int = 256,
    max_total_rows: int = 8192,
) -> LanguageModel:
    """Build one automaton per label from a bounded sample of the labelled rows.

    Rows are sampled by text hash. Each language gets a 256-byte excerpt from each of up to
    ``rows_per_language`` distinct texts, or fewer if the total would exceed ``max_total_rows``.
    An automaton uses at most 36 bytes per byte of text, which bounds the model size. Rows with a
    null label or no letters are ignored.
    """
    examples = labelled_docs.filter(
        F.col(label_column).isNotNull() & _has_letter(text_column)
    ).select(
        F.col(label_column).cast("string").alias("language"),
        F.col(text_column).cast("binary").alias("data"),
        F.pmod(F.xxhash64(text_column), _SAMPLING_BUCKETS).alias("lot"),
    )
    language_counts = checkpoint_with_size(
        examples.groupBy("language").agg(F.approx_count_distinct("lot").alias("n"))
    )
    sample_size = max(
        1, min(rows_per_language, max_total_rows // max(1, language_counts.n_rows))
    )
    offset = F.pmod("lot", F.greatest(F.length("data") - _EXCERPT_BYTES + 1, F.lit(1)))
    sample = (
        skew_safe_join(examples, language_counts, ["language"])
        .filter(F.col("lot") / _SAMPLING_BUCKETS < (2 * sample_size + 32) / F.col("n"))
        .select(
            "language",
            "lot",
            F.substring("data", offset + 1, _EXCERPT_BYTES).alias("data"),
        )
        .distinct()
    )
    automata = (
        top_places(sample, ["language"], ["lot", "data"], sample_size)
        .groupBy("language")
        .applyInArrow(
            _build_language_automaton,
            "language string, arcs binary, phrase_bits double",
        )
    )
    rows = sorted(automata.collect())
    return LanguageModel(
        [row.language for row in rows],
        [np.frombuffer(row.arcs, np.int32).reshape(-1, 3) for row in rows],
        [row.phrase_bits for row in rows],
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language, ``lang_pred``, and its probability under the model, ``score``.

    Texts are parsed in full without a shuffle. The result is ``und`` with a score of 0 if the text
    is null or has no letters, or if the model has no languages. Ties go to the language that sorts
    first. Rows are processed independently, so duplicates and ids have no effect. Existing
    ``lang_pred`` and ``score`` columns are replaced.
    """
    predictions = docs.select(
        pack_row(), _predict_language(docs, model, text_column).alias("guess")
    )
    return unpack_row(
        predictions, lang_pred=F.col("guess.language"), score=F.col("guess.score")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. A model with no languages cannot
    classify text, so it only drops rows without letters.
    """
    if not model.languages:
        return docs.filter(_has_letter(text_column))
    prediction = _predict_language(docs, model, text_column)
    allowed_languages = list(model.languages if languages is None else languages)
    return docs.filter(
        prediction["language"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _has_letter(text_column: str) -> Column:
    return text_or_empty(text_column).rlike(r"\p{L}")


def _normalize(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM]+", " ")


def _build_language_automaton(sample: pa.Table) -> pa.Table:
    excerpts = [
        data.as_py().decode(errors="ignore") for data in sample.sort_by("place")["data"]
    ]
    text = "\n".join(_normalize(pa.array(excerpts)).to_pylist()).encode()
    return pa.table(
        {
            "language": sample["language"][:1],
            "arcs": [build_automaton(text).tobytes()],
            # A phrase costs at least one literal byte, even if the training text is very short.
            "phrase_bits": [np.log2(max(len(text), 256))],
        }
    )


def _predict_language(
    docs: DataFrame, model: LanguageModel, text_column: str
) -> Column:
    automata = docs.sparkSession.sparkContext.broadcast(list(model.automata))
    labels = [*model.languages, UNDETERMINED]
    phrase_bits = np.array(model.phrase_bits)

    @F.arrow_udf("language string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        label_indices = np.full(len(texts), len(labels) - 1)
        scores = np.zeros(len(texts))
        for start, end in (
            iter_chunk_bounds(flatten_binary_array(texts)[1], _BATCH_BYTES)
            if len(phrase_bits)
            else ()
        ):
            row_indices = start + np.flatnonzero(
                pc.match_substring_regex(texts[start:end], r"\pL")
            )
            lanes = Lanes(*flatten_binary_array(_normalize(texts.take(row_indices))))
            phrase_counts = np.column_stack(
                [lanes.count_phrases(arcs) for arcs in automata.value]
            )
            costs = phrase_counts * phrase_bits
            label_indices[row_indices] = costs.argmin(axis=1)
            scores[row_indices] = 1 / np.exp2(
                costs.min(axis=1, keepdims=True) - costs
            ).sum(axis=1)
        fields = {"language": pa.array(labels).take(label_indices), "score": scores}
        return pa.record_batch(fields).to_struct_array()

    return identify(F.make_valid_utf8(text_or_empty(text_column)))
