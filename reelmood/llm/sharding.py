"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count; no hash ring or lookup table is needed.
Growing from n to n + 1 shards moves about 1 / (n + 1) of the rows, all into the new shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.llm.staging import store_with_row_ids, unpack_row, pack_row
from reelmood.plans.numbering import add_exclusive_prefix_sum
from reelmood.sources.folders import Folder

# The multiplier of the linear congruential generator that defines the hash.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Compute the shard of each unsigned 64-bit key in about ln(n_shards) jumps."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    states = keys
    while len(active_indices):
        states = states * _LCG_MULTIPLIER + np.uint64(1)
        targets = (shards[active_indices] + 1.0) * (
            2.0**31 / ((states >> np.uint64(33)) + 1.0)
        )
        in_range = targets < n_shards
        active_indices = active_indices[in_range]
        states = states[in_range]
        shards[active_indices] = targets[in_range]
    return shards


def shard_of(key: Column | str, n_shards: int) -> Column:
    """Return the zero-based shard for a key of any type. Nulls are hashed like any other key."""
    if n_shards < 1:
        raise ValueError("There must be at least one shard")

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), n_shards))

    return jump_hash_udf(F.xxhash64(key))


def assign_shards(df: DataFrame, key: str, n_shards: int) -> DataFrame:
    """Add ``shard`` and ``slot``, a gapless, zero-based row number within the shard in key order.

    No rows are dropped. Rows with equal keys, including nulls, share a shard and get consecutive
    slots. Existing ``shard`` and ``slot`` columns are overwritten. Slots are computed over range
    partitions, so neither a shard nor a hot key has to fit in one task.
    """
    sharded = store_with_row_ids(
        df.select(
            pack_row(), F.col(key).alias("key"), shard_of(key, n_shards).alias("shard")
        ),
        "arrival",
    )
    numbered = add_exclusive_prefix_sum(
        sharded, ["key", "arrival"], F.lit(1), "slot", within=["shard"]
    )
    return unpack_row(numbered, shard=F.col("shard"), slot=F.col("slot"))


def write_shards(
    df: DataFrame,
    key: str,
    n_shards: int,
    output_dir: str,
    rows_per_file: int = 100_000,
) -> DataFrame:
    """Write the output of ``assign_shards`` as Parquet under ``shards/shard=<n>``; return a manifest.

    The ``manifest`` table lists each file's ``shard``, ``file``, ``first_slot``, ``n_rows`` and
    ``n_bytes``. A file holds consecutive slots in order, so a loader can resume at any slot. Each
    range partition writes its own files, so many tasks can write one shard without another shuffle.
    Writing to the same directory overwrites both the shards and the manifest. Empty shards have no
    files.
    """
    spark = df.sparkSession
    output = Folder(spark, output_dir)
    sharded = assign_shards(df, key, n_shards)
    with output.replacing("shards") as path:
        writer = sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        )
        writer.option("maxRecordsPerFile", rows_per_file).parquet(path)
    written = spark.read.schema("slot bigint, shard int").parquet(
        output.path_of("shards")
    )
    manifest = written.groupBy("shard", F.col("_metadata.file_name").alias("file")).agg(
        F.min("slot").alias("first_slot"),
        F.count("*").alias("n_rows"),
        F.max("_metadata.file_size").alias("n_bytes"),
    )
    return output.write_table("manifest", manifest)


def find_shard_moves(
    df: DataFrame, key: str, n_shards: int, new_n_shards: int
) -> DataFrame:
    """Return the rows that move when the shard count changes, with ``shard`` and ``new_shard``."""
    assignments = df.select(
        pack_row(),
        shard_of(key, n_shards).alias("old"),
        shard_of(key, new_n_shards).alias("new"),
    )
    return unpack_row(
        assignments.filter("old != new"), shard=F.col("old"), new_shard=F.col("new")
    )
