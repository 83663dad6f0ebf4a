"""Approximate nearest neighbour search with an inverted multi-index.

Each vector is assigned to one cell (see ``codebooks``). A query probes cells, nearest first, until
it has enough candidates, which are then reranked by exact distance. Cells are partitioned into
bounded-size blocks, with large cells split across several. Each task reranks one block of entries
against one block of queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.llm.arrays import (
    flatten_list_array,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
)
from reelmood.llm.codebooks import Codebooks, euclidean_distances
from reelmood.llm.staging import hint_shuffle_join, store, tidy
from reelmood.plans.numbering import top_places
from reelmood.sources.folders import Folder

_ENTRIES_PER_CELL = 8
# With two codebooks this allows about a million cells, whose offsets take 8 MiB.
_MAX_CODEBOOK_SIZE = 1024

_ENTRY_SCHEMA = "id bigint, vector array<double>, cell bigint"
_PROBE_SCHEMA = "id bigint, vector array<double>, block bigint, cells array<bigint>"
_NEIGHBOUR_SCHEMA = "query_id bigint, id bigint, cell bigint, distance double"


def select_valid_vectors(
    df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Return the ``id`` and double-precision ``vector`` of each row that is valid for search.

    Drops rows with a null id, and vectors that are null, empty, all zeros, contain a null or
    non-finite element, or differ from the most common dimension. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. Other columns are ignored.
    """
    vectors = df.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    ).filter(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) "
        "AND exists(vector, x -> x != 0)"
    )
    dimension_counts = vectors.groupBy(F.size("vector").alias("n")).count()
    most_common = dimension_counts.orderBy(F.desc("count"), "n").first()
    vectors = vectors.filter(F.size("vector") == (most_common.n if most_common else 0))
    return store(vectors.groupBy("id").agg(F.min("vector").alias("vector")))


@dataclass(frozen=True)
class MultiIndex:
    """An index of materialised ``entries`` (id, vector, cell, block) and per-cell offsets."""

    entries: DataFrame
    codebooks: Codebooks
    cell_offsets: Broadcast
    block_rows: int

    @classmethod
    def build(
        cls, vectors: DataFrame, sample_rows: int = 32_768, block_rows: int = 4096
    ) -> MultiIndex:
        """Index ``select_valid_vectors`` output, fitting codebooks on at most ``sample_rows``."""
        sample = _sample_vectors(vectors, sample_rows)
        points = _to_matrix(sample) if len(sample) else np.zeros((1, 2))
        codebook_size = min(
            math.isqrt(vectors.count() // _ENTRIES_PER_CELL),
            _MAX_CODEBOOK_SIZE,
            len(points),
        )
        codebooks = Codebooks.fit(points, max(1, codebook_size))

        def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "cell", pa.array(codebooks.cells(_to_matrix(batch)))
                )

        entries = store(vectors.mapInArrow(quantise, _ENTRY_SCHEMA))
        cell_counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(codebooks.size**2, np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        offsets = vectors.sparkSession.sparkContext.broadcast(
            sizes_to_offsets(cell_sizes)
        )

        @F.arrow_udf("bigint")
        def assign_block(ids: pa.Array, cells: pa.Array) -> pa.Array:
            start = offsets.value[cells.to_numpy()]
            end = offsets.value[cells.to_numpy() + 1]
            id_hashes = mix64(ids.to_numpy().view(np.uint64)).view(np.int64)
            return pa.array((start + id_hashes % (end - start)) // block_rows)

        entries_with_blocks = store(
            entries.withColumn("block", assign_block("id", "cell"))
        )
        return cls(entries_with_blocks, codebooks, offsets, block_rows)

    def save(self, folder: str) -> None:
        """Save the index for later jobs, atomically replacing any existing index in ``folder``."""
        spark = self.entries.sparkSession
        offsets = self.cell_offsets.value
        centroids = np.hstack([self.codebooks.first, self.codebooks.second]).ravel()
        layout = {
            "centroids": to_list_array(centroids, [0, len(centroids)]),
            "cell_offsets": to_list_array(offsets, [0, len(offsets)]),
            "block_rows": [self.block_rows],
        }
        with Folder(spark, folder).replacing("index") as path:
            self.entries.write.parquet(f"{path}/entries")
            spark.createDataFrame(pa.table(layout)).write.parquet(f"{path}/layout")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> MultiIndex:
        """Load an index written by ``save``. Only codebooks and cell offsets are read eagerly."""
        path = Folder(spark, folder).path_of("index")
        layout = spark.read.parquet(f"{path}/layout").toArrow()
        offsets = np.array(layout["cell_offsets"][0].values)
        n_centroids = math.isqrt(len(offsets) - 1)
        centroids = np.array(layout["centroids"][0].values).reshape(n_centroids, -1)
        return cls(
            spark.read.parquet(f"{path}/entries"),
            Codebooks(*np.hsplit(centroids, [centroids.shape[1] // 2])),
            spark.sparkContext.broadcast(offsets),
            layout["block_rows"][0].as_py(),
        )

    @tidy
    def search(self, queries: DataFrame, k: int, n_candidates: int) -> DataFrame:
        """Find each query's ``k`` nearest neighbours among at least ``n_candidates`` entries.

        Searches all entries if the index has fewer. ``queries`` must come from
        ``select_valid_vectors``. The entry with the same id as the query is excluded. Returns
        ``query_id``, ``rank`` (1-based), ``id`` and ``distance``; ties go to the smaller id.
        """
        n_groups = 1 + queries.count() // self.block_rows
        probes = store(
            self._visits(queries, max(n_candidates, k + 1)).withColumn(
                "query_group", F.pmod(F.xxhash64("id"), n_groups)
            )
        )
        tile_keys = ["block", "query_group"]
        entries = self.entries.join(
            hint_shuffle_join(store(probes.select(tile_keys).distinct())), "block"
        )

        def rerank(block_probes: pa.Table, block: pa.Table) -> pa.Table:
            block = block.sort_by("cell")
            cells = block["cell"].to_numpy()
            candidates = (
                _find_cell_rows(cells, probed_cells.values)
                for probed_cells in block_probes["cells"]
            )
            return _find_nearest_rows(block_probes, block, candidates, k)

        neighbours = (
            probes.groupBy(tile_keys)
            .cogroup(entries.groupBy(tile_keys))
            .applyInArrow(rerank, _NEIGHBOUR_SCHEMA)
        )
        return _rank_neighbours(neighbours, k).select(
            "query_id", "rank", "id", "distance"
        )

    def candidates_for_recall(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.98,
        sample_queries: int = 128,
    ) -> int:
        """Estimate how many candidates a search must rerank to reach the target ``recall``.

        Evaluates at most ``sample_queries`` queries against a brute-force scan of all entries.
        """
        sample = _sample_vectors(queries, sample_queries)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                all_candidates = [np.arange(len(batch))] * len(sample)
                yield from _find_nearest_rows(
                    sample, batch, all_candidates, k
                ).to_batches()

        ground_truth = _rank_neighbours(
            self.entries.mapInArrow(scan, _NEIGHBOUR_SCHEMA), k
        ).toArrow()
        true_query_ids = ground_truth["query_id"].to_numpy()
        true_cells = ground_truth["cell"].to_numpy()
        cell_sizes = np.diff(self.cell_offsets.value)
        required_counts = []
        for query_id, query in zip(sample["id"].to_numpy(), _to_matrix(sample)):
            distances = self.codebooks.cell_distances(query)
            for cell in true_cells[true_query_ids == query_id]:
                required_counts.append(
                    cell_sizes[distances <= distances[cell]].sum()
                    - cell_sizes[cell]
                    + 1
                )
        return (
            int(np.quantile(required_counts, recall, method="higher"))
            if required_counts
            else k
        )

    def _visits(self, queries: DataFrame, n_candidates: int) -> DataFrame:
        """Return the ``cells`` to probe for each query and ``block``."""
        codebooks = self.codebooks
        cell_offsets = self.cell_offsets
        block_rows = self.block_rows

        def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            offsets = cell_offsets.value
            cell_sizes = np.diff(offsets).tolist()
            for batch in batches:
                for row, query in enumerate(_to_matrix(batch)):
                    cells = np.sort(
                        [
                            *_select_probe_cells(
                                codebooks.traverse(query), cell_sizes, n_candidates
                            )
                        ]
                    )
                    first_blocks = offsets[cells] // block_rows
                    n_blocks = (offsets[cells + 1] - 1) // block_rows - first_blocks + 1
                    blocks = concat_ranges(first_blocks, n_blocks)
                    cells = np.repeat(cells, n_blocks)
                    starts = np.flatnonzero(run_start_mask(blocks))
                    query_rows = batch.take(np.full(len(starts), row))
                    probe_columns = [
                        blocks[starts],
                        to_list_array(cells, np.append(starts, len(cells))),
                    ]
                    names = ["id", "vector", "block", "cells"]
                    yield pa.record_batch([*query_rows.columns, *probe_columns], names)

        has_entries = F.lit(bool(cell_offsets.value[-1]))
        return (
            queries.filter(has_entries)
            .select("id", "vector")
            .mapInArrow(build_probes, _PROBE_SCHEMA)
        )


def _sample_vectors(vectors: DataFrame, n_rows: int) -> pa.Table:
    """Sample up to ``n_rows`` by id hash. Tasks send only about twice that many rows in total."""
    modulus = max(1, vectors.count() // (2 * n_rows + 32))
    sampled = vectors.filter(F.pmod(F.xxhash64("id"), modulus) == 0)
    return sampled.orderBy(F.xxhash64("id")).limit(n_rows).toArrow()


def _select_probe_cells(
    cells: Iterator[int], cell_sizes: list[int], n_entries: int
) -> Iterator[int]:
    """Yield non-empty cells in order until their total size reaches ``n_entries``."""
    for cell in cells:
        if cell_sizes[cell]:
            yield cell
            n_entries -= cell_sizes[cell]
            if n_entries <= 0:
                return


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    values, _ = flatten_list_array(rows["vector"])
    return values.reshape(len(rows), -1 if len(rows) else 1)


def _find_cell_rows(sorted_cells: np.ndarray, probed_cells: pa.Array) -> np.ndarray:
    starts = np.searchsorted(sorted_cells, probed_cells, "left")
    return concat_ranges(
        starts, np.searchsorted(sorted_cells, probed_cells, "right") - starts
    )


def _find_nearest_rows(
    queries: pa.Table,
    entries: pa.Table | pa.RecordBatch,
    candidates: Iterable[np.ndarray],
    k: int,
) -> pa.Table:
    """Return each query's ``k`` nearest neighbours among its candidate rows in ``entries``."""
    ids = entries["id"].to_numpy()
    vectors = _to_matrix(entries)
    query_ids = queries["id"].to_numpy()
    nearest_rows = [np.zeros(0, np.int64)]
    nearest_distances = [np.zeros(0)]
    for query_id, query, rows in zip(query_ids, _to_matrix(queries), candidates):
        rows = rows[ids[rows] != query_id]
        distances = euclidean_distances(vectors[rows], query)
        shortlist = np.flatnonzero(
            distances <= (np.partition(distances, k)[k] if len(rows) > k else np.inf)
        )
        top_k = shortlist[np.lexsort((ids[rows[shortlist]], distances[shortlist]))[:k]]
        nearest_rows.append(rows[top_k])
        nearest_distances.append(distances[top_k])
    rows = np.concatenate(nearest_rows)
    n_neighbours = np.fromiter(map(len, nearest_rows[1:]), np.int64)
    return pa.table(
        {
            "query_id": np.repeat(query_ids, n_neighbours),
            "id": ids[rows],
            "cell": entries["cell"].to_numpy()[rows],
            "distance": np.concatenate(nearest_distances),
        }
    )


def _rank_neighbours(neighbours: DataFrame, k: int) -> DataFrame:
    return top_places(
        neighbours, ["query_id"], ["distance", "id"], k
    ).withColumnRenamed("place", "rank")
