"""Detect benchmark contamination in a corpus with a prefix-filtered set join.

A *window* is ``window_words`` consecutive words of a benchmark item, or the whole item if it is
shorter. It is represented as a set of word shingles with their offsets. A document span can only
match a window if it contains a shingle from the window's *prefix*: its ``k + 1`` rarest shingles,
where ``k`` is the number allowed to be missing.

1. Scan the corpus to count the benchmark's shingles and rank them by frequency.
2. Scan it again to emit each occurrence of a prefix shingle with its surrounding words.
3. Join the occurrences to the prefixes, check that the window fits within the document bounds, and
   verify containment against the actual words.

Document texts are never shuffled, and the benchmark stays distributed, so it can be any size.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmood.llm.arrays import parent_indices, concat_ranges, split_batches_by_bytes
from reelmood.llm.bloom import broadcast_bloom_filter, probe_bloom_filter
from reelmood.llm.staging import (
    ROW_KEY_TYPE,
    select_keyed_texts,
    row_key,
    hint_shuffle_join,
    store,
    text_or_empty,
    tidy,
    unpack_row,
    pack_row,
)
from reelmood.llm.words import ASCII_NON_ALPHANUMERIC, Words, shingle_hashes
from reelmood.plans.lookup import skew_safe_join, checkpoint_with_size

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BATCH_BYTES = 1 << 19
_PROBE_SCHEMA = f"key {ROW_KEY_TYPE}, n_words bigint, shingle bigint, position bigint, context binary"


@dataclass(frozen=True)
class ContainmentSettings:
    """Settings for matching benchmark windows against documents.

    ``share`` is the minimum fraction of a window's shingles that must match at their offsets. A
    share of 1 requires an exact word match, regardless of ``shingle_words``.
    """

    window_words: int = 10
    shingle_words: int = 3
    share: float = 1.0

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.window_words or not 0 < self.share <= 1:
            raise ValueError(
                "Expected 1 <= shingle_words <= window_words and 0 < share <= 1"
            )

    def n_shingles(self, n_words: Column) -> Column:
        return F.greatest(n_words - self.shingle_words + 1, F.lit(1))

    def n_needed(self, n_words: Column) -> Column:
        return F.ceil(
            self.n_shingles(n_words) * F.lit(self.share).cast("decimal(7, 6)")
        )


@tidy
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: ContainmentSettings = ContainmentSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Match each document against a benchmark with ``item_id`` and ``text`` columns.

    Returns one row per input row: the id column, ``n_words``, ``spans`` (merged ``(start, end)``
    ranges of matched words), ``n_hit`` (the number of words in those spans) and ``item_ids``.

    A-Z are lower-cased, and non-alphanumeric ASCII characters delimit words. A null text has no
    words. Null and duplicate document ids are preserved. Item ids are deduplicated, and an item
    with a null id produces hits but is not listed. Other columns are ignored.
    """
    windows = _build_benchmark_windows(benchmark, containment)
    word_counts, hits = _find_occurrences(
        select_keyed_texts(docs, id_column, text_column), windows, containment
    )
    matched_items = (
        store(hits.select("key", "passage").distinct())
        .join(hint_shuffle_join(windows), "passage")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    hit_summary = store(
        _merge_hit_spans(hits).join(hint_shuffle_join(matched_items), "key")
    )
    return word_counts.join(hint_shuffle_join(hit_summary), "key", "left").select(
        F.col("key.id").alias(id_column),
        "n_words",
        F.coalesce("spans", F.array()).alias("spans"),
        F.zeroifnull("n_hit").alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: ContainmentSettings = ContainmentSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, preserving all columns."""
    contaminated_keys = _find_contaminated_keys(
        select_keyed_texts(docs, id_column, text_column), benchmark, containment
    )
    keyed_docs = docs.select(pack_row(), row_key(id_column, text_column).alias("key"))
    return unpack_row(
        skew_safe_join(
            keyed_docs, checkpoint_with_size(contaminated_keys), ["key"], "anti"
        )
    )


@tidy
def _find_contaminated_keys(
    texts: DataFrame, benchmark: DataFrame, containment: ContainmentSettings
) -> DataFrame:
    _, hits = _find_occurrences(
        texts, _build_benchmark_windows(benchmark, containment), containment
    )
    return hits.select("key").distinct()


def _build_benchmark_windows(
    benchmark: DataFrame, containment: ContainmentSettings
) -> DataFrame:
    """Return each item's distinct sliding windows as ``item_id`` and a space-joined ``passage``."""
    lowercased = F.translate(
        text_or_empty("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(lowercased, F.lit(_WORD), 0)
    items = benchmark.select("item_id", words.alias("words")).filter(
        F.size("words") > 0
    )
    width = containment.window_words
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    passages = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, width), " ")
    )
    return store(
        items.select("item_id", F.explode(passages).alias("passage")).distinct()
    )


def _find_occurrences(
    texts: DataFrame, windows: DataFrame, containment: ContainmentSettings
) -> tuple[DataFrame, DataFrame]:
    """Return per-row word counts (``key, n_words``) and hits (``key, passage, start, end``)."""
    shingles = store(
        _shingle_windows(windows.select("passage").distinct(), containment)
    )
    widths = shingles.agg(F.collect_set("width")).first()[0]
    prefixes = store(
        _select_prefix_shingles(
            shingles, _count_shingles_in_corpus(texts, shingles, widths), containment
        )
    )
    context_size = containment.window_words - containment.shingle_words
    probes = store(_build_probes(texts, prefixes, widths, context_size))

    start = F.col("position") - F.col("offset")
    end = start + F.col("length")
    context_offset = F.least(F.col("position"), F.lit(context_size)) - F.col("offset")
    candidate = F.slice(
        F.split(F.col("context").cast("string"), " "),
        context_offset + 1,
        F.col("length"),
    )
    in_bounds = (
        (F.col("length") <= F.col("n_words")) & (start >= 0) & (end <= F.col("n_words"))
    )
    hits = (
        probes.join(hint_shuffle_join(prefixes), "shingle")
        .filter(
            F.when(
                in_bounds,
                _meets_containment_threshold(
                    candidate, F.split("passage", " "), containment
                ),
            )
        )
        .select("key", "passage", start.alias("start"), end.alias("end"))
    )
    return probes.filter("shingle IS NULL").select("key", "n_words"), store(hits)


def _shingle_windows(
    passages: DataFrame, containment: ContainmentSettings
) -> DataFrame:
    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "passage", _BATCH_BYTES):
            words = Words.split(batch["passage"], ASCII_NON_ALPHANUMERIC)
            word_hashes = words.hashes()
            widths = np.minimum(words.counts, containment.shingle_words)
            for width in np.unique(widths):
                shingle_counts = np.where(widths == width, words.counts - width + 1, 0)
                window_idx = parent_indices(shingle_counts)
                offsets = concat_ranges(0, shingle_counts)
                hashes = shingle_hashes(word_hashes, width)[
                    words.offsets[window_idx] + offsets
                ]
                yield pa.record_batch(
                    {
                        "passage": batch["passage"].take(window_idx),
                        "length": words.counts[window_idx],
                        "width": widths[window_idx],
                        "offset": offsets,
                        "shingle": hashes.view(np.int64),
                    }
                )

    schema = (
        "passage string, length bigint, width bigint, offset bigint, shingle bigint"
    )
    return passages.mapInArrow(emit_shingles, schema)


def _count_shingles_in_corpus(
    texts: DataFrame, shingles: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return the corpus frequency ``n`` of each benchmark ``shingle``."""
    bloom_filter = broadcast_bloom_filter(shingles.select("shingle"))

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            words = Words.split(batch["text"], ASCII_NON_ALPHANUMERIC)
            for _, hashes, _, _ in _iter_candidate_shingles(
                words, widths, bloom_filter.value
            ):
                yield pa.record_batch(
                    list(np.unique(hashes, return_counts=True)), ["shingle", "n"]
                )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle bigint, n bigint"
    )
    return store(partial_counts.groupBy("shingle").agg(F.sum("n").alias("n")))


def _select_prefix_shingles(
    shingles: DataFrame, counts: DataFrame, containment: ContainmentSettings
) -> DataFrame:
    frequency_window = Window.partitionBy("passage").orderBy(
        F.zeroifnull("n"), "shingle", "offset"
    )
    max_missing = containment.n_shingles(F.col("length")) - containment.n_needed(
        F.col("length")
    )
    return (
        shingles.join(hint_shuffle_join(counts), "shingle", "left")
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter((F.col("rank") <= max_missing + 1) & (F.col("n") > 0))
        .select("shingle", "passage", "length", "offset")
    )


def _build_probes(
    texts: DataFrame, prefixes: DataFrame, widths: Sequence[int], context_size: int
) -> DataFrame:
    """Emit candidate prefix shingles with up to ``context_size`` words on each side.

    Also emits one row per text with a null shingle, to carry its word count.
    """
    bloom_filter = broadcast_bloom_filter(prefixes.select("shingle"))

    def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            words = Words.split(batch["text"], ASCII_NON_ALPHANUMERIC)
            null_ints = pa.nulls(len(batch), pa.int64())
            null_contexts = pa.nulls(len(batch), pa.binary())
            null_columns = {
                "shingle": null_ints,
                "position": null_ints,
                "context": null_contexts,
            }
            yield pa.record_batch(
                {"key": batch["key"], "n_words": words.counts} | null_columns
            )
            for width, hashes, text_idx, word_idx in _iter_candidate_shingles(
                words, widths, bloom_filter.value
            ):
                starts = np.maximum(word_idx - context_size, words.offsets[text_idx])
                ends = np.minimum(
                    word_idx + width + context_size, words.offsets[text_idx + 1]
                )
                contexts = [
                    b" ".join(words.spelled(*bounds)) for bounds in zip(starts, ends)
                ]
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(text_idx),
                        "n_words": words.counts[text_idx],
                        "shingle": hashes,
                        "position": word_idx - words.offsets[text_idx],
                        "context": pa.array(contexts, pa.binary()),
                    }
                )

    return texts.mapInArrow(emit_probes, _PROBE_SCHEMA)


def _iter_candidate_shingles(
    words: Words, widths: Sequence[int], bloom_filter: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the shingles of each width that pass the Bloom filter.

    Each tuple holds the width, shingle hashes, text indices and starting word indices.
    """
    word_hashes = words.hashes()
    for width in widths:
        hashes = shingle_hashes(word_hashes, width).view(np.int64)
        word_idx = probe_bloom_filter(bloom_filter, hashes)
        text_idx = np.searchsorted(words.offsets, word_idx, "right") - 1
        in_bounds = word_idx + width <= words.offsets[text_idx + 1]
        yield width, hashes[word_idx[in_bounds]], text_idx[in_bounds], word_idx[
            in_bounds
        ]


def _meets_containment_threshold(
    candidate: Column, window: Column, containment: ContainmentSettings
) -> Column:
    """Check whether two equal-length word arrays share enough shingles at the same offsets."""
    width = containment.shingle_words
    n_words = F.size(window)
    matches = F.filter(
        F.sequence(F.lit(1), containment.n_shingles(n_words)),
        lambda start: F.slice(candidate, start, width) == F.slice(window, start, width),
    )
    return (candidate == window) | (F.size(matches) >= containment.n_needed(n_words))


def _merge_hit_spans(hits: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent hits per ``key`` into ``spans`` covering ``n_hit`` words."""
    key_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hits.select("key", "start", "end")
        .distinct()
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("after_gap").over(key_window))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        )
    )
