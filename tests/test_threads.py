"""Tests for resolving each reply to its nearest ancestor that mentions a movie."""

import random
from unittest.mock import Mock

from reelmood.operators import threads
from reelmood.plans.lookup import checkpoint_with_size
from tests.compare import collect_sorted_rows
from tests.made_up import frame


def find_anchor_by_traversal(post_id, parents, anchor_ids):
    path = [post_id]
    while path[-1] not in anchor_ids:
        parent_id = parents.get(path[-1])
        if parent_id is None or parent_id in path:
            return None
        path.append(parent_id)
    return post_id, path[-1], len(path) - 1


def test_random_threads_with_cycles_and_missing_parents(spark, no_broadcasts):
    rng = random.Random(0)
    parents = {n: rng.choice([0, None, *[rng.randrange(420)] * 30]) for n in range(400)}
    parents |= {500: 501, 501: 502, 502: 500, 503: 500, 504: 504}
    anchor_ids = set(rng.sample(range(400), 25))
    posts_df = frame(spark, [*parents.items()] * 2, "post_id bigint, reply_to bigint")
    result_df = threads.find_nearest_anchors(
        posts_df,
        checkpoint_with_size(posts_df.filter(posts_df.post_id.isin(anchor_ids))),
    )
    expected = (
        find_anchor_by_traversal(post_id, parents, anchor_ids)
        for post_id in parents.keys() - anchor_ids
    )
    assert collect_sorted_rows(result_df) == sorted(filter(None, expected))


def test_long_thread_resolves_in_logarithmic_iterations(spark, monkeypatch):
    materialize_spy = Mock(wraps=threads.materialize_with)
    monkeypatch.setattr(threads, "materialize_with", materialize_spy)
    chain_df = spark.range(1001).selectExpr("id AS post_id", "id - 1 AS reply_to")
    result_df = threads.find_nearest_anchors(
        chain_df, checkpoint_with_size(chain_df.filter("post_id = 0"))
    )
    assert collect_sorted_rows(result_df) == [(n, 0, n) for n in range(1, 1001)]
    assert materialize_spy.call_count == 11
