"""Exact substring deduplication using suffix arrays.

A *window* is ``min_bytes`` consecutive bytes of one document. If the same window occurs at any
other position, all of its bytes are removed.

1. Split the corpus into shards as it is read. Build a suffix array and a longest common prefix
   (LCP) array for each shard to find the duplicate windows within it.
2. Merging every pair of shards would be quadratic, so split each suffix array into short sorted
   *runs* by anchor (see ``anchors``). Equal windows have equal anchors, so only runs with a repeated
   anchor are shuffled, and each shard only needs to contribute one copy of a window.
3. Partition the runs by anchor and merge them by binary search. Identical runs are deduplicated,
   and skewed anchors with many distinct runs are first split using finer anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.llm import suffix_array as suffixes
from reelmood.llm.anchors import compute_anchored_runs, window_start_mask
from reelmood.llm.arrays import (
    to_binary_array,
    iter_chunk_bounds,
    flatten_binary_array,
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    runs,
    split_batches_by_bytes,
)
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

# A run's sort order is stored as one byte per window.
_WIDEST_SPAN = 256
_SPAN_SHRINK = 4
_MERGE_BYTES = 16 << 20

# Windows ``first`` to ``first + size - 1`` of the document ``key``.
_WINDOWS = f"key {ROW_KEY_TYPE}, first bigint, size bigint"
_RUN = f"{_WINDOWS}, anchor bigint, data binary, order binary"
_SPANS = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class RepeatSettings:
    """Deduplication settings. Only ``min_bytes`` affects the result; the others limit work per task."""

    min_bytes: int = 400
    shard_bytes: int = 1 << 18
    runs_per_anchor: int = 256

    def __post_init__(self):
        if not 1 <= self.min_bytes <= self.shard_bytes <= suffixes.MAX_SHARD_BYTES:
            raise ValueError(
                f"Expected 1 <= min_bytes <= shard_bytes <= {suffixes.MAX_SHARD_BYTES}"
            )

    @property
    def span(self) -> int:
        return max(1, min(_WIDEST_SPAN, 2 * self.min_bytes // 3))


def find_repeats(
    docs: DataFrame,
    settings: RepeatSettings = RepeatSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``removed``, the maximal repeated byte spans, and ``kept``, the bytes between them.

    ``removed`` is an array of ``(start, end)`` and ``kept`` an array of binaries, both in text
    order. All occurrences of a repeat are removed, including overlapping ones within a document, and
    matches never cross document boundaries. Null text is treated as empty. Each row is a separate
    document, even with a null or duplicate id, so duplicate rows count as repeats. Existing
    ``removed`` and ``kept`` columns are overwritten.
    """
    split_udf = F.arrow_udf(
        _split_texts_by_spans, f"removed {_SPANS}, kept array<binary>"
    )
    docs_with_spans = _with_spans(docs, settings, id_column, text_column)
    split_docs = docs_with_spans.select("row", split_udf("data", "spans").alias("cut"))
    return unpack_row(split_docs, removed=F.col("cut.removed"), kept=F.col("cut.kept"))


def remove_repeats(
    docs: DataFrame,
    settings: RepeatSettings = RepeatSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from the text, keeping the same columns.

    Characters partially covered by a span are removed, and rows left with only whitespace are
    dropped. Texts without repeats, including null and empty ones, are unchanged.
    """
    # Mark as nondeterministic so Spark does not run it twice, in separate Python workers, for the
    # filter and the projection.
    remove_udf = F.arrow_udf(_remove_spans, "string").asNondeterministic()
    remaining = remove_udf(F.nvl2("spans", "data", F.lit(None)), "spans")
    deduped = _with_spans(docs, settings, id_column, text_column).select(
        "row", remaining.alias("rest")
    )
    filtered = deduped.filter(F.col("rest").isNull() | F.col("rest").rlike(r"\S"))
    return unpack_row(
        filtered, **{text_column: F.coalesce("rest", f"row.{text_column}")}
    )


def _with_spans(
    docs: DataFrame, settings: RepeatSettings, id_column: str, text_column: str
) -> DataFrame:
    """Return each ``row`` with its text bytes as ``data`` and its repeated ``spans`` (null if none)."""
    spans = _find_repeated_spans(
        select_keyed_texts(docs, id_column, text_column), settings
    )
    keyed_docs = docs.select(pack_row(), row_key(id_column, text_column).alias("key"))
    data = text_or_empty(f"row.{text_column}").cast("binary")
    return keyed_docs.join(hint_shuffle_join(spans), "key", "left").select(
        "row", data.alias("data"), "spans"
    )


@tidy
def _find_repeated_spans(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return the sorted, possibly overlapping ``spans`` for each ``key`` that has repeats."""
    segments = _split_into_segments(texts, settings)
    indexed = store(
        segments.join(
            hint_shuffle_join(_find_candidate_runs(segments, settings)),
            ["key", "base"],
            "left",
        )
        .mapInArrow(partial(_index_shards, settings), _RUN)
        .withColumn("digest", _digest())
    )
    within_shards = indexed.filter("anchor IS NULL").select("key", "first", "size")
    across_shards = _merge_shards(indexed.filter("anchor IS NOT NULL"), settings)
    end = F.col("first") + F.col("size") + settings.min_bytes - 1
    span = F.struct(F.col("first").alias("start"), end.alias("end"))
    spans = F.sort_array(F.collect_set(span)).alias("spans")
    return within_shards.unionByName(across_shards).groupBy("key").agg(spans)


def _split_into_segments(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Split texts into segments that fit a shard, overlapping so each window is in exactly one."""
    step = settings.shard_bytes - settings.min_bytes + 1
    last_window_start = F.octet_length("text").cast("bigint") - settings.min_bytes
    base_offsets = F.sequence(F.lit(0).cast("bigint"), last_window_start, F.lit(step))
    data = F.substring("text", F.col("base") + 1, settings.shard_bytes)
    return (
        texts.filter(last_window_start >= 0)
        .select(
            "key", F.col("text").cast("binary"), F.explode(base_offsets).alias("base")
        )
        .select("key", "base", data.alias("data"))
    )


def _find_candidate_runs(segments: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return each segment's ``runs`` that share an anchor with another run in the corpus."""

    def compute_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "data", settings.shard_bytes):
            data, offsets = flatten_binary_array(batch["data"])
            starts, sizes, anchors = compute_anchored_runs(
                data, offsets, settings.min_bytes, settings.span
            )
            row_ids = np.searchsorted(offsets, starts, "right") - 1
            key_columns = {
                "key": batch["key"].take(row_ids),
                "base": batch["base"].take(row_ids),
            }
            run_columns = {
                "skip": starts - offsets[row_ids],
                "size": sizes,
                "anchor": anchors,
            }
            yield pa.record_batch(key_columns | run_columns)

    schema = f"key {ROW_KEY_TYPE}, base bigint, skip bigint, size bigint, anchor bigint"
    all_runs = store(segments.mapInArrow(compute_runs, schema))
    repeated_anchors = store(
        all_runs.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return store(
        all_runs.join(hint_shuffle_join(repeated_anchors), "anchor", "semi")
        .groupBy("key", "base")
        .agg(F.collect_set(F.struct("skip", "size", "anchor")).alias("runs"))
    )


def _index_shards(
    settings: RepeatSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's sorted runs, then its within-shard repeats as rows with a null anchor."""
    length = settings.min_bytes
    for shard in split_batches_by_bytes(batches, "data", settings.shard_bytes):
        data, offsets = flatten_binary_array(shard["data"])
        order = suffixes.build_suffix_array(data)
        shares_prefix = suffixes.build_lcp_array(data, order) >= length
        earlier, later = suffixes.find_equal_windows(
            order, shares_prefix, window_start_mask(offsets, length)
        )
        segments = _TextSegments(shard["key"], shard["base"].to_numpy(), data, offsets)

        candidate_runs = shard["runs"].flatten()
        segment_starts = np.repeat(
            offsets[:-1], shard["runs"].value_lengths().fill_null(0)
        )
        run_offsets, sizes, anchors = (
            field.to_numpy() for field in candidate_runs.flatten()
        )
        trimmed = _trim_duplicate_windows(
            later, len(data), segment_starts + run_offsets, sizes, anchors
        )
        run_batch = segments.sorted_runs(order, *trimmed, length)
        yield run_batch

        repeats = segments.windows(
            *_find_consecutive_ranges(np.union1d(earlier, later), offsets)
        )
        null_columns = {
            field.name: pa.nulls(len(repeats["key"]), field.type)
            for field in run_batch.schema
        }
        yield pa.record_batch(null_columns | repeats)


def _trim_duplicate_windows(
    duplicates: np.ndarray,
    n_bytes: int,
    starts: np.ndarray,
    sizes: np.ndarray,
    anchors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trim windows from both ends of each run if an equal window in the shard represents them."""
    unique_positions = np.delete(np.arange(n_bytes), duplicates)
    low, high = np.searchsorted(unique_positions, [starts, starts + sizes])
    nonempty = low < high
    starts = unique_positions[low[nonempty]]
    last_positions = unique_positions[high[nonempty] - 1]
    return starts, last_positions - starts + 1, anchors[nonempty]


def _merge_shards(candidate_runs: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return the windows that occur in more than one candidate run, as ``key, first, size``."""
    candidate_runs = _split_skewed_anchors(candidate_runs, settings)
    distinct_runs = candidate_runs.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"),
        F.first("data").alias("data"),
        F.first("order").alias("order"),
    )
    merged = store(
        distinct_runs.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_merge_anchors, settings.min_bytes),
            "anchor bigint, digest binary, repeats array<struct<skip: bigint, size: bigint>>",
        )
    )
    return (
        candidate_runs.join(hint_shuffle_join(merged), ["anchor", "digest"])
        .select("key", "first", F.inline("repeats"))
        .select("key", (F.col("first") + F.col("skip")).alias("first"), "size")
    )


def _split_skewed_anchors(
    pending_runs: DataFrame, settings: RepeatSettings
) -> DataFrame:
    """Split runs until no anchor has too many distinct runs, preserving the windows they cover.

    A passage that appears in many documents with different surrounding text causes skew on its
    anchors. Those runs are split again using anchors of longer substrings. At a span of one, the
    anchor is the hash of the whole window, so it cannot have many distinct runs.
    """
    balanced_runs, span = [], settings.span
    while span > 1:
        run_counts = (
            pending_runs.select("anchor", "digest").distinct().groupBy("anchor").count()
        )
        skewed_anchors = store(
            run_counts.filter(F.col("count") > settings.runs_per_anchor).select(
                "anchor"
            )
        )
        if skewed_anchors.isEmpty():
            break
        span = max(1, span // _SPAN_SHRINK)
        balanced_runs.append(pending_runs.join(skewed_anchors, "anchor", "anti"))
        pending_runs = store(
            pending_runs.join(skewed_anchors, "anchor", "semi")
            .mapInArrow(partial(_split_runs, settings, span), _RUN)
            .withColumn("digest", _digest())
        )
    return reduce(DataFrame.unionByName, balanced_runs, pending_runs)


def _split_runs(
    settings: RepeatSettings, span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "data", settings.shard_bytes):
        data, offsets = flatten_binary_array(batch["data"])
        order = (
            np.repeat(offsets[:-1], batch["size"])
            + flatten_binary_array(batch["order"])[0]
        )
        segments = _TextSegments(batch["key"], batch["first"].to_numpy(), data, offsets)
        finer_runs = compute_anchored_runs(data, offsets, settings.min_bytes, span)
        yield segments.sorted_runs(order, *finer_runs, settings.min_bytes)


def _merge_anchors(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated windows of each distinct run that has any. Input must be sorted by anchor."""
    for batch in _rebatch_by_anchor(batches, max(1, _MERGE_BYTES // (length + 64))):
        data, offsets = flatten_binary_array(batch["data"])
        order, order_offsets = flatten_binary_array(batch["order"])
        run_ids = parent_indices(np.diff(order_offsets))
        _, n_runs = runs(run_start_mask(batch["anchor"].to_numpy()))
        window_starts = offsets[run_ids] + order
        groups = parent_indices(n_runs)[run_ids]
        run_numbers = concat_ranges(0, n_runs)[run_ids]
        is_repeated = suffixes.merge_runs(
            data, window_starts, groups, run_numbers, length
        )
        is_repeated |= batch["copies"].to_numpy()[run_ids] > 1

        range_starts, sizes = _find_consecutive_ranges(
            np.sort(window_starts[is_repeated]), offsets
        )
        row_ids = np.searchsorted(offsets, range_starts, "right") - 1
        unique_row_ids, n_ranges = np.unique(row_ids, return_counts=True)
        ranges = pa.StructArray.from_arrays(
            [range_starts - offsets[row_ids], sizes], ["skip", "size"]
        )
        matched_runs = batch.select(["anchor", "digest"]).take(unique_row_ids)
        yield matched_runs.append_column(
            "repeats", to_list_array(ranges, sizes_to_offsets(n_ranges))
        )


def _rebatch_by_anchor(
    batches: Iterator[pa.RecordBatch], n_windows: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about ``n_windows`` windows, keeping each anchor's runs in a single batch."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        bounds = np.flatnonzero(run_start_mask(batch["anchor"].to_numpy()))
        for start, end in iter_chunk_bounds(
            flatten_binary_array(batch["order"])[1][bounds], n_windows
        ):
            yield batch.slice(bounds[start], bounds[end] - bounds[start])
        carryover = [batch.slice(last_start) for last_start in bounds[-1:]]
    yield from carryover


@dataclass(frozen=True)
class _TextSegments:
    """Concatenated document segments. Segment ``i`` starts at byte ``bases[i]`` of ``keys[i]``."""

    keys: pa.Array
    bases: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def windows(self, starts: np.ndarray, sizes: np.ndarray) -> dict:
        segment_ids = np.searchsorted(self.offsets, starts, "right") - 1
        doc_offsets = self.bases[segment_ids] + starts - self.offsets[segment_ids]
        return {"key": self.keys.take(segment_ids), "first": doc_offsets, "size": sizes}

    def sorted_runs(
        self,
        order: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        anchors: np.ndarray,
        length: int,
    ) -> pa.RecordBatch:
        """Return the given runs with their bytes and their entries from the suffix array ``order``."""
        run_id_by_position = np.full(len(self.data), -1, np.int32)
        run_id_by_position[concat_ranges(starts, sizes)] = parent_indices(sizes)
        run_id_by_rank = run_id_by_position[order]
        ranks = np.flatnonzero(run_id_by_rank >= 0)
        ranks_by_run = (
            np.sort(run_id_by_rank[ranks].astype(np.int64) << 32 | ranks) & 0xFFFFFFFF
        )
        local_order = (order[ranks_by_run] - np.repeat(starts, sizes)).astype(np.uint8)
        n_bytes = sizes + length - 1
        run_columns = {
            "anchor": anchors,
            "data": to_binary_array(
                self.data[concat_ranges(starts, n_bytes)], sizes_to_offsets(n_bytes)
            ),
            "order": to_binary_array(local_order, sizes_to_offsets(sizes)),
        }
        return pa.record_batch(self.windows(starts, sizes) | run_columns)


def _find_consecutive_ranges(
    positions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each range of consecutive positions within a single text."""
    text_ids = np.searchsorted(offsets, positions, "right")
    start_indices, sizes = runs(
        run_start_mask(positions - np.arange(len(positions)), text_ids)
    )
    return positions[start_indices], sizes


def _digest() -> Column:
    return F.unhex(F.substring(F.sha2("data", 256), 1, 32))


def _split_by_spans(
    data: bytes, sorted_spans: list[dict]
) -> tuple[list[dict], list[bytes]]:
    """Merge overlapping or adjacent spans and return them with the remaining byte chunks."""
    merged = []
    for span in sorted_spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    bounds = [0, *(bound for span in merged for bound in span.values()), len(data)]
    return merged, [
        data[start:end] for start, end in zip(bounds[::2], bounds[1::2]) if start < end
    ]


def _split_texts_by_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    splits = [
        _split_by_spans(text.as_py(), text_spans.as_py() or [])
        for text, text_spans in zip(texts, spans)
    ]
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    fields = {"removed": pa.list_(span_type), "kept": pa.list_(pa.binary())}
    return pa.array(splits, pa.struct(fields))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def clean_text(text: pa.Scalar, text_spans: pa.Scalar) -> str:
        _, chunks = _split_by_spans(text.as_py(), text_spans.as_py())
        return "".join(chunk.decode(errors="ignore") for chunk in chunks)

    cleaned = [
        clean_text(text, text_spans) if text_spans.is_valid else None
        for text, text_spans in zip(texts, spans)
    ]
    return pa.array(cleaned, pa.string())
