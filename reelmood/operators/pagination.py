"""Breadth-first traversal of pagination links from each movie's first page, in crawler order.

Visit order is sequential, and when pages link only to their neighbours the traversal depth equals
the movie's page count. Each movie's link graph is therefore measured first. Graphs within a fixed
size limit are traversed in parallel, each inside a single task.

Larger graphs are traversed iteratively. Each iteration uses joins to expand the frontier by one
level, regardless of its width. Before that, a task traverses as many prefetched pages near the
frontier as the limit allows, so long chains need one iteration per prefetched range instead of one
per page. An iteration reads only the *zones* (offset ranges) that its frontier overlaps, for both
the pages and the previous visits.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.functions.markup import FIRST_PAGE
from reelmood.operators.pages import PAGE_KEY
from reelmood.plans.lineage import materialize, materialize_with, materialize_to_table
from reelmood.plans.lookup import (
    SizedDataFrame,
    skew_safe_join,
    checkpoint_with_size,
    estimated_bytes_sql,
)
from reelmood.plans.numbering import number_rows, add_exclusive_prefix_sum

# Maximum number of pages plus links that a task may hold for one movie (about 50 MB).
LARGEST_WALK_IN_A_TASK = 500_000

_PAGE_SIZE = "size(links) + 1"
# Offsets are 32-bit, so there are at most 4,096 zones.
_ZONE = "shiftright(page_offset, 20)"
_STRETCHES_IN_A_TASK = 16_384
_MOST_UNMERGED_PASSES = 16


def traverse_pages(
    movies: DataFrame, pages: DataFrame, largest_in_a_task: int = LARGEST_WALK_IN_A_TASK
) -> DataFrame:
    """Return the pages reachable from the first page of each movie in ``movies``.

    ``pages`` has one row per stored page, with a ``links`` array of target offsets. The result
    has ``visit_no``, the position in the movie's BFS order; ``depth``, the shortest distance from
    the first page; and ``is_stored``. Pages that are not stored are visited but have no links.
    """
    movies, pages = movies.select("movie_id").distinct(), pages.select(
        *PAGE_KEY, "links"
    )
    sizes = pages.groupBy("movie_id").agg(F.expr(f"sum({_PAGE_SIZE}) AS size"))
    large_movies = checkpoint_with_size(
        sizes.filter(F.col("size") > largest_in_a_task).select("movie_id")
    )
    if not large_movies.n_rows:
        return _traverse_in_tasks(movies, pages)
    movies = materialize(movies)
    small_inputs = (
        skew_safe_join(df, large_movies, ["movie_id"], "anti") for df in (movies, pages)
    )
    large_inputs = (
        skew_safe_join(df, large_movies, ["movie_id"], "semi") for df in (movies, pages)
    )
    return _traverse_in_tasks(*small_inputs).unionByName(
        _traverse_iteratively(*large_inputs, largest_in_a_task)
    )


def _traverse_in_tasks(movies: DataFrame, pages: DataFrame) -> DataFrame:
    graphs = pages.groupBy("movie_id").agg(
        F.expr("collect_list((page_offset, links)) AS stored")
    )
    bfs_inputs = movies.join(graphs.hint("merge"), "movie_id", "left").selectExpr(
        "*",
        f"array({FIRST_PAGE}) AS start",
        f"array({FIRST_PAGE}) AS queued",
        "0 AS depth",
    )
    return _run_bfs(bfs_inputs)


@dataclass(frozen=True)
class _ZonedPages:
    """Materialized rows keyed by page, with the set of zones that contain those pages."""

    table: SizedDataFrame
    zones: frozenset[int]

    @classmethod
    def store(cls, df: DataFrame) -> _ZonedPages:
        zones_sql = f"concat_ws(' ', collect_set(string({_ZONE})))"
        aggregates = {
            "zones": zones_sql,
            "n_rows": "count(*)",
            "n_bytes": estimated_bytes_sql(df),
        }
        checkpointed, metrics = materialize_with(df, **aggregates)
        zones = frozenset(map(int, metrics.pop("zones").split()))
        return cls(SizedDataFrame(checkpointed, **metrics), zones)

    def zones_of(self, pages: DataFrame) -> DataFrame:
        return pages.filter(F.col("zone").isin(*self.zones)).drop("zone")

    def among(self, df: DataFrame) -> DataFrame:
        return skew_safe_join(df, self.table, PAGE_KEY, "semi")

    def visits(self, history: list[_ZonedPages]) -> DataFrame:
        """Return the visits to these pages recorded by the iterations in ``history``."""
        overlapping = (
            batch.table.rows for batch in history if batch.zones & self.zones
        )
        return self.among(
            reduce(DataFrame.union, overlapping, history[0].table.rows.limit(0))
        )


def _traverse_iteratively(
    movies: DataFrame, pages: DataFrame, largest_in_a_task: int
) -> DataFrame:
    """Run a distributed BFS. Frontier rows have the page key, ``depth`` and in-level ``rank``."""
    chunk_size = max(1, largest_in_a_task // _STRETCHES_IN_A_TASK)
    with_prefix_sum = add_exclusive_prefix_sum(
        pages, ["page_offset"], F.expr(_PAGE_SIZE), "before", ["movie_id"]
    )
    bucket_exprs = (f"before div {chunk_size} AS stretch", f"{_ZONE} AS zone")
    pages = materialize_to_table(
        with_prefix_sum.selectExpr(*PAGE_KEY, "links", *bucket_exprs),
        partition_by="zone",
    )
    frontier = _ZonedPages.store(
        movies.selectExpr(
            "movie_id", f"{FIRST_PAGE} AS page_offset", "0 AS depth", "0L AS rank"
        )
    )
    history, n_compacted = [
        _ZonedPages(frontier.table.derive(frontier.table.rows.limit(0)), frozenset())
    ], 0
    while frontier.table.n_rows:
        prefetched = _prefetch_nearby_pages(
            frontier, pages, largest_in_a_task // chunk_size
        )
        latest_visits = (
            _traverse_prefetched_pages(frontier, prefetched.rows, pages, history)
            if prefetched.n_rows
            else frontier
        )
        history.append(latest_visits)
        if len(history) - n_compacted > _MOST_UNMERGED_PASSES:
            uncompacted = reduce(
                DataFrame.union, (batch.table.rows for batch in history[n_compacted:])
            )
            history[n_compacted:] = [
                _ZonedPages.store(uncompacted.repartition(*PAGE_KEY))
            ]
            n_compacted += 1
        frontier = _expand_frontier(latest_visits, pages, history)
    visited = reduce(DataFrame.union, (batch.table.rows for batch in history))
    numbered = add_exclusive_prefix_sum(
        visited, ["depth", "rank"], F.lit(1), "visit_no", ["movie_id"]
    )
    return numbered.join(pages, list(PAGE_KEY), "left").selectExpr(
        *PAGE_KEY,
        "int(visit_no) AS visit_no",
        "depth",
        "stretch IS NOT NULL AS is_stored",
    )


def _expand_frontier(
    latest_visits: _ZonedPages, pages: DataFrame, history: list[_ZonedPages]
) -> _ZonedPages:
    """Return the unvisited pages linked from ``latest_visits``, ranked by first incoming link."""
    neighbours = _ZonedPages.store(
        skew_safe_join(latest_visits.zones_of(pages), latest_visits.table, PAGE_KEY)
        .selectExpr(
            "movie_id", "depth", "rank", "posexplode(links) AS (pos, page_offset)"
        )
        .groupBy(*PAGE_KEY)
        .agg(
            F.expr("min(depth) + 1 AS depth"), F.expr("min((rank, pos)) AS first_link")
        )
    )
    unvisited = neighbours.table.rows.join(
        neighbours.visits(history), list(PAGE_KEY), "anti"
    )
    ranked = number_rows(unvisited, ["first_link"], "rank")
    return _ZonedPages(ranked.derive(ranked.rows.drop("first_link")), neighbours.zones)


def _prefetch_nearby_pages(
    frontier: _ZonedPages, pages: DataFrame, max_chunks: int
) -> SizedDataFrame:
    """Prefetch up to ``max_chunks`` page chunks per movie, split evenly across the frontier.

    Pagination links mostly point forward, so seven eighths of each range is read-ahead.
    """
    zone_pages = frontier.zones_of(pages)
    chunk_key = ["movie_id", "stretch"]
    frontier_chunks = frontier.among(zone_pages).select(chunk_key).distinct()
    quotas = frontier_chunks.groupBy("movie_id").agg(
        F.expr(f"{max_chunks} div count(*) AS share")
    )
    chunks_to_fetch = (
        frontier_chunks.join(quotas.filter("share > 0"), "movie_id")
        .selectExpr("movie_id", "stretch - share div 8 AS first", "share")
        .selectExpr(
            "movie_id", "explode(sequence(first, first + share - 1)) AS stretch"
        )
    )
    return checkpoint_with_size(
        skew_safe_join(
            zone_pages, checkpoint_with_size(chunks_to_fetch), chunk_key, "semi"
        ).drop("stretch")
    )


def _traverse_prefetched_pages(
    frontier: _ZonedPages,
    prefetched: DataFrame,
    pages: DataFrame,
    history: list[_ZonedPages],
) -> _ZonedPages:
    """Return the frontier plus the later BFS levels computable from ``prefetched`` pages alone."""
    endpoints_sql = "explode(array_append(links, page_offset)) AS page_offset"
    nodes = _ZonedPages.store(
        prefetched.selectExpr("movie_id", endpoints_sql).distinct()
    )
    subgraph = (
        nodes.table.rows.join(prefetched, list(PAGE_KEY), "left")
        .join(nodes.among(nodes.zones_of(pages).drop("links")), list(PAGE_KEY), "left")
        .join(nodes.visits([*history, frontier]), list(PAGE_KEY), "left")
    )
    bfs_inputs = subgraph.groupBy("movie_id").agg(
        F.expr(
            "collect_list((page_offset, links)) FILTER (WHERE stretch IS NOT NULL) AS stored"
        ),
        F.expr(
            "sort_array(collect_list(if(depth >= 0, (rank, depth, page_offset), NULL))) AS old"
        ),
        F.max("depth").alias("depth"),
    )
    start_sql = "filter(old, page -> page.depth = depth).page_offset AS start"
    visits = _run_bfs(
        bfs_inputs.selectExpr("*", start_sql, "old.page_offset AS queued")
    )
    new_visits = skew_safe_join(visits, frontier.table, PAGE_KEY, "anti").selectExpr(
        *PAGE_KEY, "depth", "bigint(visit_no)"
    )
    return _ZonedPages.store(frontier.table.rows.union(new_visits))


def _run_bfs(bfs_inputs: DataFrame) -> DataFrame:
    """Run a BFS per movie row from the ``start`` frontier at ``depth``, skipping ``queued`` pages.

    ``stored`` is an adjacency list of ``(page_offset, links)``. Null links mean the page was not
    prefetched, and the search stops after the level that reaches such a page.
    """

    # Nested so that they are serialized by value and executors do not need this package.
    def encode_keys(lists: pa.Array, offsets: pa.Array) -> np.ndarray:
        """Pack each (row index, page offset) pair into a single integer key."""
        row_indices = np.repeat(
            np.arange(len(lists)), lists.value_lengths().fill_null(0)
        )
        return row_indices << 32 | offsets.to_numpy().view(np.uint32)

    def traverse(queue: list[int], link_starts, link_ends, targets, hops) -> list[int]:
        for head, page in enumerate(queue):
            if link_starts[page] < 0:
                return queue[:head] + [
                    pending for pending in queue[head:] if hops[pending] == hops[page]
                ]
            for target in targets[link_starts[page] : link_ends[page]]:
                if hops[target] < 0:
                    hops[target] = hops[page] + 1
                    queue.append(target)
        return queue

    def traverse_batch(stored: pa.Array, start: pa.Array, queued: pa.Array) -> pa.Array:
        # Assign dense IDs to all pages in the batch and store their links as slices of one array.
        offsets, links = stored.flatten().flatten()
        n_links = links.value_lengths().fill_null(0).to_numpy()
        page_keys = encode_keys(stored, offsets)
        link_rows = np.repeat(page_keys >> 32, n_links)
        link_keys = link_rows << 32 | links.flatten().to_numpy().view(np.uint32)
        keys = [
            page_keys,
            link_keys,
            *(encode_keys(lists, lists.flatten()) for lists in (start, queued)),
        ]
        unique_keys, dense_ids = np.unique(np.concatenate(keys), return_inverse=True)
        page_ids, targets, start_ids, queued_ids = np.split(
            dense_ids, np.cumsum([*map(len, keys[:-1])])
        )

        link_starts, link_ends, is_stored = np.zeros((3, len(unique_keys)), np.int64)
        link_ends[page_ids], is_stored[page_ids] = np.cumsum(n_links), True
        link_starts[page_ids] = np.where(
            links.is_null(), -1, link_ends[page_ids] - n_links
        )
        hops = np.full(len(unique_keys), -1, np.int32)
        hops[queued_ids] = 0
        graph = [memoryview(array) for array in (link_starts, link_ends, targets, hops)]
        frontiers = np.split(start_ids, np.cumsum(start.value_lengths())[:-1])
        visit_orders = [
            np.array(traverse(frontier.tolist(), *graph), np.int64)
            for frontier in frontiers
        ]

        visited_ids = np.concatenate(visit_orders)
        visits = pa.StructArray.from_arrays(
            [
                unique_keys[visited_ids].astype(np.int32),
                hops[visited_ids],
                is_stored[visited_ids] > 0,
            ],
            ["page_offset", "hops", "is_stored"],
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, visit_orders)], dtype=np.int32), visits
        )

    return_type = "array<struct<page_offset:int,hops:int,is_stored:boolean>>"
    visits = F.arrow_udf(traverse_batch, return_type)("stored", "start", "queued")
    return bfs_inputs.select(
        "*", F.posexplode(visits).alias("visit_no", "visit")
    ).selectExpr(
        "movie_id",
        "visit.page_offset",
        "visit_no",
        "depth + visit.hops depth",
        "visit.is_stored",
    )
