"""Groups of near duplicates: min-max hash bands propose links, and full sets confirm them.

1. Documents with equal shingle sets become one *node*, however many they are.
2. The smallest node of each band bucket is its *pivot*, and the other nodes of all its buckets are
   its *circle*. Comparing each with the pivot alone takes linear work and joins nearly all groups.
3. Where a circle still spans several groups, the members outside its largest group are compared
   with all the others, in tiles of bounded size that return only the links that join two groups.

So every two nodes that share a band are either compared or known to be connected already, and
neither buckets nor partners are capped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.llm.arrays import (
    flatten_list_array,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    split_batches_by_bytes,
)
from reelmood.llm.components import connected_components
from reelmood.llm.min_max_hash import (
    SimilaritySettings,
    compute_band_keys,
    compute_shingle_sets,
)
from reelmood.llm.staging import (
    ROW_KEY_TYPE,
    select_keyed_texts,
    row_key,
    hint_shuffle_join,
    store,
    store_with_row_ids,
    tidy,
    unpack_row,
    pack_row,
)

# Small enough to keep a batch's shingles in the CPU cache across all permutations.
_BATCH_BYTES = 1 << 19
_BLOCK_SHINGLES = 1 << 18
# Fixed overhead added to each member's shingle count, to bound the number of members per block.
_MEMBER_WEIGHT = 256


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = _BLOCK_SHINGLES,
) -> DataFrame:
    """Return the id column, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true when
    it equals the row's id. Words are split on ASCII whitespace. Texts that are null or contain no
    words never match. Each row is a separate document, even if its id is duplicated or null; a
    group with only null ids has a null ``component_id``. Other columns are ignored.
    """
    grouped = _assign_duplicate_groups(
        select_keyed_texts(docs, id_column, text_column), similarity, block_shingles
    )
    return grouped.select(
        F.col("key.id").alias(id_column),
        "n_shingles",
        F.col("first_key.id").alias("component_id"),
        F.col("key.id").eqNullSafe(F.col("first_key.id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest id.

    All columns are preserved. Rows with the same id and text are also deduplicated.
    """
    grouped = _assign_duplicate_groups(
        select_keyed_texts(docs, id_column, text_column), similarity, _BLOCK_SHINGLES
    )
    duplicate_keys = store(grouped.filter("key != first_key").select("key").distinct())
    rows = docs.select(pack_row(), row_key(id_column, text_column).alias("key"))
    return unpack_row(
        rows.dropDuplicates(["key"]).join(
            hint_shuffle_join(duplicate_keys), "key", "anti"
        )
    )


@tidy
def _assign_duplicate_groups(
    texts: DataFrame, similarity: SimilaritySettings, block_shingles: int
) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, and its group's minimum as ``first_key``."""
    signatures = store(
        texts.mapInArrow(
            partial(_compute_batch_signatures, similarity),
            f"key {ROW_KEY_TYPE}, n_shingles bigint, digest binary, bands array<bigint>",
        )
    )
    nodes = store_with_row_ids(
        signatures.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min("key").alias("key"), F.first("bands").alias("bands")),
        "node",
    )
    candidates = _find_candidate_groups(nodes)
    shingle_sets = _compute_candidate_shingles(candidates, nodes, texts, similarity)
    roots = connected_components(
        _find_pivot_edges(candidates, shingle_sets, similarity)
    )
    members = _with_roots(candidates, roots)
    extra_edges = _find_edges_within_groups(
        members, shingle_sets, similarity, block_shingles
    )
    if not extra_edges.isEmpty():
        roots = connected_components(extra_edges.union(roots))

    nodes_with_roots = store(_with_roots(nodes.select("node", "digest", "key"), roots))
    first_keys = store(
        nodes_with_roots.groupBy("root").agg(F.min("key").alias("first_key"))
    )
    keys_by_digest = store(
        nodes_with_roots.join(hint_shuffle_join(first_keys), "root").select(
            "digest", "first_key"
        )
    )
    return signatures.join(hint_shuffle_join(keys_by_digest), "digest", "left").select(
        "key", "n_shingles", F.coalesce("first_key", "key").alias("first_key")
    )


def _compute_batch_signatures(
    similarity: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        shingles, offsets = compute_shingle_sets(
            batch["text"], similarity.shingle_words
        )
        sizes = np.diff(offsets)
        digests = [
            hashlib.sha256(shingle_set).digest()[:16]
            for shingle_set in np.split(shingles, offsets[1:-1])
        ]
        bands = compute_band_keys(shingles, offsets[:-1][sizes > 0], similarity)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "bands": to_list_array(
                    bands.ravel(), sizes_to_offsets((sizes > 0) * bands.shape[1])
                ),
            }
        )


def _find_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return ``pivot, node, n_shingles`` for nodes that share a band bucket with a smaller node."""
    node_bands = nodes.select("node", "n_shingles", F.explode("bands").alias("band"))
    pivots = store(
        node_bands.groupBy("band")
        .agg(F.min("node").alias("pivot"), F.count("*").alias("n_nodes"))
        .filter("n_nodes > 1")
        .drop("n_nodes")
    )
    members = node_bands.join(hint_shuffle_join(pivots), "band").filter(
        F.col("node") != F.col("pivot")
    )
    return store(members.select("pivot", "node", "n_shingles").distinct())


def _compute_candidate_shingles(
    candidates: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Compute the full ``shingles`` set only for nodes that appear in a candidate pair."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            hashes, offsets = compute_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            shingles = to_list_array(hashes.view(np.int64), offsets)
            yield pa.record_batch({"node": batch["node"], "shingles": shingles})

    candidate_nodes = candidates.select(
        F.explode(F.array("pivot", "node")).alias("node")
    ).distinct()
    candidate_keys = nodes.select("node", "key").join(
        hint_shuffle_join(candidate_nodes), "node"
    )
    candidate_texts = (
        texts.dropDuplicates(["key"])
        .join(hint_shuffle_join(candidate_keys), "key")
        .select("node", "text")
    )
    return store(
        candidate_texts.mapInArrow(
            shingle_batches, "node bigint, shingles array<bigint>"
        )
    )


def _with_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    joined = members.join(hint_shuffle_join(roots), "node", "left")
    return joined.withColumn("root", F.coalesce("root", "node"))


def _find_pivot_edges(
    candidates: DataFrame, shingle_sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    pivot_sets = shingle_sets.select(
        F.col("node").alias("pivot"), F.col("shingles").alias("others")
    )
    pairs = candidates.join(hint_shuffle_join(shingle_sets), "node").join(
        hint_shuffle_join(pivot_sets), "pivot"
    )
    intersection_size = F.size(F.array_intersect("shingles", "others")).cast("bigint")
    # Materialise before filtering: as a join condition, the intersection would be computed twice.
    sizes = store(
        pairs.select(
            F.col("pivot").alias("a"),
            F.col("node").alias("b"),
            intersection_size.alias("common"),
            (F.col("n_shingles") + F.size("others")).alias("both"),
        )
    )
    return sizes.filter(
        similarity.reached(sizes.common, sizes.both - sizes.common)
    ).select("a", "b")


def _find_edges_within_groups(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilaritySettings,
    block_shingles: int,
) -> DataFrame:
    """Return edges ``(a, b)`` between the roots of similar members that are not yet connected."""
    members = _filter_multi_component_groups(store(members))
    large_groups = members.filter(F.col("weight") > block_shingles)
    if not large_groups.isEmpty():
        unmatchable = _find_unmatchable_nodes(
            shingle_sets.join(hint_shuffle_join(large_groups), "node", "semi"),
            similarity,
        )
        matchable = large_groups.join(hint_shuffle_join(unmatchable), "node", "anti")
        remaining = members.filter(F.col("weight") <= block_shingles).unionByName(
            matchable
        )
        members = _filter_multi_component_groups(
            store(remaining.drop("weight", "main"))
        )

    # The first blocks hold the minor components and are compared with every block. Blocks of the
    # main component are compared only with those first blocks.
    n_minor_blocks = F.ceil((F.col("weight") - F.col("main.weight")) / block_shingles)
    n_main_blocks = F.ceil(F.col("main.weight") / block_shingles)
    is_main = F.col("root") == F.col("main.root")
    node_hash = F.xxhash64("node")
    block = F.when(
        is_main, n_minor_blocks + F.pmod(node_hash, n_main_blocks)
    ).otherwise(F.pmod(node_hash, n_minor_blocks))
    n_paired_blocks = F.when(is_main, n_minor_blocks).otherwise(
        n_minor_blocks + n_main_blocks
    )
    replicated = members.join(hint_shuffle_join(shingle_sets), "node").select(
        "pivot",
        "root",
        "shingles",
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)).alias("met"),
    )
    tiles = replicated.withColumns(
        {"low": F.least("block", "met"), "high": F.greatest("block", "met")}
    )
    return store(
        tiles.groupBy("pivot", "low", "high").applyInArrow(
            lambda tile: _build_spanning_forest(tile, similarity), "a bigint, b bigint"
        )
    )


def _filter_multi_component_groups(members: DataFrame) -> DataFrame:
    """Keep members of multi-component groups, adding group ``weight`` and ``main`` component."""
    component_weights = members.groupBy("pivot", "root").agg(
        F.sum(F.col("n_shingles") + _MEMBER_WEIGHT).alias("weight")
    )
    group_weights = component_weights.groupBy("pivot").agg(
        F.sum("weight").alias("weight"), F.max(F.struct("weight", "root")).alias("main")
    )
    return store(
        members.join(
            hint_shuffle_join(store(group_weights.filter("weight > main.weight"))),
            "pivot",
        )
    )


def _find_unmatchable_nodes(
    shingle_sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return nodes with too many unshared shingles to reach the similarity threshold.

    This prunes the large candidate groups caused by boilerplate text in linear time.
    """
    shingles = shingle_sets.select(
        "node", F.size("shingles").alias("n"), F.explode("shingles").alias("s")
    )
    shingle_frequencies = shingles.groupBy("s").agg(
        F.count("*").alias("n_holders"),
        F.min("node").alias("node"),
        F.min("n").alias("n"),
    )
    unshared_counts = (
        shingle_frequencies.filter("n_holders = 1").groupBy("node", "n").count()
    )
    n_shingles = F.col("n").cast("bigint")
    return unshared_counts.filter(
        ~similarity.reached(n_shingles - F.col("count"), n_shingles)
    ).select("node")


def _build_spanning_forest(tile: pa.Table, similarity: SimilaritySettings) -> pa.Table:
    """Compare a tile's two blocks and return a spanning forest over the matching components."""
    shingles, offsets = flatten_list_array(tile["shingles"])
    distinct_shingles, shingles = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    blocks = tile["block"].to_numpy()
    roots = tile["root"].to_numpy().copy()
    right_rows = np.flatnonzero(blocks == tile["high"][0].as_py())
    right_shingles = shingles[concat_ranges(offsets[right_rows], sizes[right_rows])]
    right_starts = sizes_to_offsets(sizes[right_rows])[:-1]
    edges = []
    for left_row in np.flatnonzero(blocks == tile["low"][0].as_py()):
        is_disconnected = roots[right_rows] != roots[left_row]
        if not is_disconnected.any():
            continue
        in_left_set = np.zeros(len(distinct_shingles), bool)
        in_left_set[shingles[offsets[left_row] : offsets[left_row + 1]]] = True
        intersection_sizes = np.add.reduceat(
            in_left_set[right_shingles], right_starts, dtype=np.int64
        )
        is_similar = similarity.reached(
            intersection_sizes, sizes[right_rows] + sizes[left_row] - intersection_sizes
        )
        matched_roots = np.unique(roots[right_rows[is_disconnected & is_similar]])
        edges += [(roots[left_row], root) for root in matched_roots]
        roots[np.isin(roots, matched_roots)] = roots[left_row]
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})
