"""Deduplicate posts from a feed that can redeliver them out of order and arbitrarily late."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(
    posts: DataFrame, key_columns: Sequence[str] = ("post_id",)
) -> DataFrame:
    """Keep the first row per key. State is on disk and never expires, so any delay is handled."""
    return posts.filter(_is_first_in_batch(key_columns)).dropDuplicates(
        list(key_columns)
    )


def _is_first_in_batch(key_columns: Sequence[str]) -> Column:
    """Flag the first row per key in each Arrow batch. Only the key columns are sent to Python.

    Streaming ``dropDuplicates`` does no map-side deduplication, so without this filter a heavily
    duplicated post would skew the shuffle toward a single task.
    """
    key_names = list(key_columns)

    # Nested so that it is pickled by value and executors do not need this package installed.
    def is_first(keys: pa.Array) -> pa.Array:
        table = pa.Table.from_struct_array(keys).append_column(
            "row", [np.arange(len(keys))]
        )
        first_indices = table.group_by(key_names, use_threads=False).aggregate(
            [("row", "min")]
        )["row_min"]
        return pa.array(np.bincount(first_indices, minlength=len(keys)) > 0)

    return F.arrow_udf(is_first, "boolean").asNondeterministic()(F.struct(*key_columns))
