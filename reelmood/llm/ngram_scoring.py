"""Score a corpus with an unpruned backoff automaton built from its own n-grams.

The model grows with the corpus, so no task loads it in full. The corpus is split into bounded-size
blocks. Each block sends its distinct n-grams and local counts to shards partitioned by n-gram hash,
so even a frequent word produces only one entry per block. The shards return corpus-wide counts,
from which each block builds only the states and arcs reachable from its texts.

Words and n-grams are identified by 63-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    flatten_binary_array,
    from_varints,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    split_batches_by_bytes,
    to_varints,
)
from reelmood.llm.backoff_automaton import END, BackoffAutomaton, NGrams
from reelmood.llm.staging import store, store_with_row_ids, text_or_empty, tidy
from reelmood.llm.words import WHITE_SPACE, Words, shingle_hashes

_BLOCK_SCHEMA = (
    "ids array<bigint>, training array<boolean>, sizes array<bigint>, vocabulary binary, "
    "tokens binary, n_tokens bigint, n_training bigint"
)
_COUNT_REQUEST_SCHEMA = "shard bigint, block bigint, ngrams binary, counts binary"
_COUNT_RESPONSE_SCHEMA = "shard bigint, block bigint, counts binary, n_seen bigint"
_SCORES_SCHEMA = (
    "id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


@tidy
def score_documents(
    docs: DataFrame,
    is_training: Column,
    prior_weights: Sequence[float] = (1000.0, 30.0),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 4 << 20,
    shard_ngrams: int = 1 << 20,
) -> DataFrame:
    """Train an n-gram model on rows where ``is_training`` is true, then score every row.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended.
    ``prior_weights`` gives the smoothing weight for each order starting with bigrams, so the
    default is a trigram model. ``block_bytes`` and ``shard_ngrams`` only limit the work per task.

    Returns the id column, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and two log10 probabilities: ``base_score`` from the unigram model and
    ``score`` from the full model. A null or empty text contains only the end token. Each row is a
    separate document, even if its id is duplicated or null. Rows where ``is_training`` is null are
    held out. If there are no training rows, all scores are 0. Other columns are ignored.
    """
    if min(prior_weights, default=1) <= 0:
        raise ValueError("Prior weights must be positive")
    texts = docs.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.coalesce(is_training, F.lit(False)).alias("training"),
        text_or_empty(text_column).alias("text"),
    )
    blocks = store_with_row_ids(
        texts.mapInArrow(partial(_encode_blocks, block_bytes), _BLOCK_SCHEMA), "block"
    )
    n_tokens, n_training_tokens = (
        blocks.agg(F.sum("n_tokens"), F.sum("n_training")).fillna(0).first()
    )
    n_shards = 1 + n_tokens // shard_ngrams
    responses = [
        store(
            blocks.mapInArrow(
                partial(_build_count_requests, order, n_shards), _COUNT_REQUEST_SCHEMA
            )
            .groupBy("shard")
            .applyInArrow(_aggregate_shard_counts, _COUNT_RESPONSE_SCHEMA)
        ).withColumn("order", F.lit(order))
        for order in range(1, len(prior_weights) + 2)
    ]
    vocabulary_size = responses[0].agg(F.sum("n_seen")).first()[0] or 0
    weights = [vocabulary_size + 1.0, *prior_weights]
    return (
        blocks.groupBy("block")
        .cogroup(reduce(DataFrame.union, responses).groupBy("block"))
        .applyInArrow(
            lambda block, counts: _score_block(
                block, counts, weights, n_training_tokens
            ),
            _SCORES_SCHEMA,
        )
        .withColumnRenamed("id", id_column)
    )


@dataclass(frozen=True)
class _TokenBlock:
    """Tokenised texts with lengths ``sizes``. Each token indexes a hash in ``vocabulary``."""

    training: np.ndarray
    sizes: np.ndarray
    vocabulary: np.ndarray
    tokens: np.ndarray

    @classmethod
    def decode(cls, row: pa.RecordBatch | pa.Table) -> _TokenBlock:
        return cls(
            np.array(row["training"][0].values),
            np.array(row["sizes"][0].values),
            flatten_binary_array(row["vocabulary"])[0].view(np.uint64),
            from_varints(row["tokens"]),
        )

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's end position and hash, with the lowest hash bit reserved for a flag.

        An n-gram may start at the end token preceding its text, but no earlier.
        """
        hashes = shingle_hashes(self.vocabulary[np.append(END, self.tokens)], order)
        positions = np.flatnonzero(concat_ranges(0, self.sizes) >= order - 2)
        return positions, hashes[positions + 2 - order] & ~np.uint64(1)


def _encode_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", block_bytes):
        words = Words.split(batch["text"], WHITE_SPACE)
        # Ids follow first occurrence, so frequent words get small ids and short varints.
        encoded = pa.array(words.hashes()).dictionary_encode()
        vocabulary = np.append(GOLDEN_GAMMA, encoded.dictionary.to_numpy())
        tokens = np.insert(encoded.indices.to_numpy() + 1, words.offsets[1:], END)
        sizes = words.counts + 1
        batch_offsets = [0, len(batch)]
        yield pa.record_batch(
            {
                "ids": to_list_array(batch["id"], batch_offsets),
                "training": to_list_array(batch["training"], batch_offsets),
                "sizes": to_list_array(sizes, batch_offsets),
                "vocabulary": to_binary_array(vocabulary, [0, len(vocabulary)]),
                "tokens": to_varints(tokens, [0, len(tokens)]),
                "n_tokens": [len(tokens)],
                "n_training": [sizes[np.array(batch["training"])].sum()],
            }
        )


def _build_count_requests(
    order: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's sorted, distinct n-grams and their training counts, one row per shard."""
    for row in (
        batch.slice(index, 1) for batch in batches for index in range(len(batch))
    ):
        block = _TokenBlock.decode(row)
        positions, hashes = block.ngrams(order)
        flagged_hashes = np.sort(
            hashes | np.repeat(block.training, block.sizes)[positions]
        )
        ngram_starts = np.flatnonzero(run_start_mask(flagged_hashes >> 1))
        ngrams = flagged_hashes[ngram_starts] & ~np.uint64(1)
        counts = np.add.reduceat(flagged_hashes.view(np.int64) & 1, ngram_starts)
        shards = ((ngrams >> 32) * np.uint64(n_shards) >> 32).view(np.int64)
        shard_starts = np.flatnonzero(run_start_mask(shards))
        offsets = np.append(shard_starts, len(ngrams))
        yield pa.record_batch(
            {
                "shard": shards[shard_starts],
                "block": pa.repeat(row["block"][0], len(shard_starts)),
                "ngrams": to_binary_array(ngrams, offsets),
                "counts": to_varints(counts, offsets),
            }
        )


def _aggregate_shard_counts(questions: pa.Table) -> pa.Table:
    """Return corpus-wide counts per request. ``n_seen`` sums to the distinct training n-grams."""
    data, byte_offsets = flatten_binary_array(questions["ngrams"])
    _, ngram_ids = np.unique(data.view(np.uint64), return_inverse=True)
    totals = np.bincount(ngram_ids, from_varints(questions["counts"])).astype(np.int64)
    n_seen = np.zeros(len(questions), np.int64)
    n_seen[0] = np.count_nonzero(totals)
    return pa.table(
        {
            "shard": questions["shard"],
            "block": questions["block"],
            "counts": to_varints(totals[ngram_ids], byte_offsets // 8),
            "n_seen": n_seen,
        }
    )


def _iter_ngram_counts(
    block: _TokenBlock, responses: pa.Table, n_orders: int
) -> Iterator[NGrams]:
    # Entry i + 1 is the id of the lower-order n-gram ending at position i. Entry 0 is for the end
    # token preceding the first text.
    lower_order_ids = np.zeros(len(block.tokens) + 1, np.int64)
    for order in range(1, n_orders + 1):
        counts = from_varints(
            responses.filter(pc.field("order") == order).sort_by("shard")["counts"]
        )
        positions, hashes = block.ngrams(order)
        _, ngram_ids = np.unique(hashes, return_inverse=True)
        position_by_id = np.empty(len(counts), np.int64)
        position_by_id[ngram_ids] = positions
        yield NGrams(
            block.tokens[position_by_id],
            lower_order_ids[position_by_id],
            lower_order_ids[position_by_id + 1],
            counts,
        )
        lower_order_ids[positions + 1] = ngram_ids
        lower_order_ids[0] = lower_order_ids[-1]


def _score_block(
    row: pa.Table, responses: pa.Table, weights: Sequence[float], n_training_tokens: int
) -> pa.Table:
    block = _TokenBlock.decode(row)
    ngrams_by_order = list(_iter_ngram_counts(block, responses, len(weights)))
    scores = BackoffAutomaton(ngrams_by_order, weights, n_training_tokens).traverse(
        block.tokens
    )
    unigram_counts = np.zeros(len(block.vocabulary), np.int64)
    unigram_counts[ngrams_by_order[0].last_tokens] = ngrams_by_order[0].counts
    base_scores = np.log10((unigram_counts + 1) / (n_training_tokens + weights[0]))
    starts = sizes_to_offsets(block.sizes)[:-1]
    return pa.table(
        {
            "id": row["ids"][0].values,
            "held_out": ~block.training,
            "n_tokens": block.sizes,
            "n_known": np.add.reduceat(
                unigram_counts[block.tokens] > 0, starts, dtype=np.int64
            ),
            "train_tokens": np.full(len(starts), n_training_tokens),
            "base_score": np.add.reduceat(base_scores[block.tokens], starts),
            "score": np.add.reduceat(scores, starts),
        }
    )
