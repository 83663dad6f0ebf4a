"""Tests for jump consistent hashing and slot assignment within shards."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmood.llm.sharding import (
    assign_shards,
    jump_hash,
    find_shard_moves,
    write_shards,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows


def compute_reference_shard(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1)), st.integers(1, 2**31 - 1))
def test_vectorized_jump_hash_matches_scalar_reference(keys, n_shards):
    actual = jump_hash(np.array(keys, np.uint64), n_shards)
    assert actual.tolist() == [compute_reference_shard(key, n_shards) for key in keys]


def test_adding_shard_moves_proportional_share_of_keys_to_new_shard_only(spark):
    moves_df = find_shard_moves(spark.range(41_000), "id", 40, 41)
    ((new_shard, n_moved),) = collect_sorted_rows(moves_df.groupBy("new_shard").count())
    assert new_shard == 40 and 880 < n_moved < 1120


def test_slots_are_contiguous_and_sorted_by_key_with_hot_key(spark):
    rows = (
        [(n, "") for n in range(600)]
        + [(7, "a repeated row")] * 300
        + make_edge_case_rows()
    )
    sharded_df = assign_shards(documents(spark, rows), "doc_id", 5)
    ids_by_shard = defaultdict(list)
    for shard, slot, doc_id, passthrough_value in collect_sorted_rows(
        sharded_df, "shard", "slot", "doc_id", "key"
    ):
        assert (slot, passthrough_value) == (len(ids_by_shard[shard]), "mine")
        ids_by_shard[shard].append(-np.inf if doc_id is None else doc_id)
    assert all(ids == sorted(ids) for ids in ids_by_shard.values())
    assert sum(map(len, ids_by_shard.values())) == len(rows)
    assert sum(len(set(ids)) for ids in ids_by_shard.values()) == len(dict(rows))


def test_manifest_covers_all_rows_in_slot_order(spark, tmp_path):
    rows = (
        [(n, f"text {n}") for n in range(200)]
        + [(7, "a repeated row")] * 100
        + make_edge_case_rows()
    )
    assert write_shards(documents(spark, []), "doc_id", 3, tmp_path).collect() == []
    manifest_df = write_shards(
        documents(spark, rows), "doc_id", 3, tmp_path, rows_per_file=40
    )
    actual = []
    for shard, filename, first_slot, n_rows, n_bytes in collect_sorted_rows(
        manifest_df
    ):
        path = tmp_path / "shards" / f"shard={shard}" / filename
        columns = pq.read_table(path).to_pydict()
        assert columns["slot"] == list(range(first_slot, first_slot + n_rows))
        assert n_rows <= 40 and n_bytes == path.stat().st_size
        actual += zip(columns["doc_id"], columns["text"])
    assert sort_rows(actual) == sort_rows(rows)
