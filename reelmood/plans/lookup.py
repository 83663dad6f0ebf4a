"""Joins between a large, skewed table and a lookup table of unknown size.

The lookup table is measured first and broadcast if it is small enough. Otherwise both sides are
shuffled into partitions of bounded size, and hot keys are salted across many of them. Hot keys are
detected by sampling, which affects only the partitioning and never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType

from reelmood.plans.lineage import materialize_with
from reelmood.plans.pieces import plan_salting

BROADCAST_LIMIT_KEY = "spark.reelmood.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 16
_SKEW_SAMPLE_FRACTION = 0.01


@dataclass(frozen=True)
class SizedDataFrame:
    """A materialized DataFrame with an upper bound on its row count and an estimated memory size."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= broadcast_limit(self.rows.sparkSession)

    def derive(self, df: DataFrame) -> SizedDataFrame:
        """Reuse this size estimate for ``df``, which must have no more rows and a similar width."""
        return SizedDataFrame(df, self.n_rows, self.n_bytes)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the library's maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_LIMIT)))


def estimated_bytes_sql(df: DataFrame) -> str:
    """Return a SQL aggregate that estimates the size of ``df`` in a hash table, in bytes."""
    fields = df.schema.fields
    variable_sizes = [
        f"coalesce(octet_length(string(`{field.name}`)), 0) + 8"
        for field in fields
        if isinstance(field.dataType, StringType)
        or not isinstance(field.dataType, AtomicType)
    ]
    fixed_size = f"{_ROW_OVERHEAD_BYTES + 8 * len(fields)}L"
    return f"coalesce(sum({' + '.join([fixed_size, *variable_sizes])}), 0)"


def checkpoint_with_size(df: DataFrame) -> SizedDataFrame:
    """Checkpoint ``df`` and measure its size in the same pass."""
    checkpointed, metrics = materialize_with(
        df, n_rows="count(*)", n_bytes=estimated_bytes_sql(df)
    )
    return SizedDataFrame(checkpointed, **metrics)


def skew_safe_join(
    facts: DataFrame, lookup: SizedDataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``lookup``, handling skewed join keys in ``facts``.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. The join keys must have the same types on
    both sides, and the lookup table should have few rows per key.
    """
    on = list(on)
    if lookup.fits_broadcast:
        return facts.join(F.broadcast(lookup.rows), on, how)
    if facts.isStreaming:
        return facts.join(lookup.rows.hint("merge"), on, how)
    salting_plan = plan_salting(
        facts, on, F.lit(1), _SKEW_SAMPLE_FRACTION, besides=lookup.n_rows
    )
    salted_facts = salting_plan.dealt(facts)
    replicated_lookup = salting_plan.copied(lookup.rows)
    return salted_facts.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt", "_n_salts"
    )
