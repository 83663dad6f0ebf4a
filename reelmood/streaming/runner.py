"""Run batch operators on a stream with exactly-once semantics.

On restart, Spark replays the unfinished micro-batch with the same batch ID. To keep writes
idempotent, each sink commits that ID with its rows and skips batches it has already committed.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmood.plans.lineage import cached
from reelmood.session import SHUFFLE_PARTITIONS_KEY, is_local, temporary_settings
from reelmood.sources.folders import Folder
from reelmood.sources.versioned import CombineFn, VersionedTable

# Defaults for unset session configs. Deduplication state outgrows memory, so it is kept on disk.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def make_sum_combiner(*key_columns: str) -> CombineFn:
    """Return a combiner that groups by ``key_columns`` and sums all other columns."""

    def sum_by_key(totals: DataFrame) -> DataFrame:
        sums = (
            F.sum(column).alias(column)
            for column in totals.columns
            if column not in key_columns
        )
        return totals.groupBy(*key_columns).agg(*sums)

    return sum_by_key


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and all of its outputs in ``output_dir``.

    Set ``keep_versions`` before starting the job to vacuum superseded table versions.
    """

    keep_versions: int | None = None

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output = Folder(spark, output_dir)
        self._tables: dict[str, VersionedTable] = {}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, such as filtering and deduplication."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` or else with ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self._process_once)
            .option("checkpointLocation", self.output.path_of("_checkpoint"))
            .trigger(**trigger)
        )
        with temporary_settings(self.spark, self._unset_state_settings()):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all currently available input, stop, and return ``result()``."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def table(self, name: str) -> VersionedTable:
        if name not in self._tables:
            path = self.output.path_of(name)
            self._tables[name] = VersionedTable(self.spark, path, self.keep_versions)
        return self._tables[name]

    def is_behind(self, table_name: str, batch_id: int) -> bool:
        """Return True if this batch has not yet been committed to the table."""
        version = self.table(table_name).current()
        return version is None or version.properties["batch_id"] < batch_id

    def upsert(
        self, table_name: str, updates: DataFrame, combine_fn: CombineFn, batch_id: int
    ) -> None:
        """Idempotently merge a batch's updates into the table; see ``VersionedTable.merge``."""
        if self.is_behind(table_name, batch_id):
            self.table(table_name).merge(updates, combine_fn, batch_id=batch_id)

    def append_files(self, name: str, writer: DataFrameWriter, batch_id: int) -> None:
        """Write a batch to the partition ``<name>/batch=<id>``, unless it is already complete."""
        partition_dir = f"{name}/batch={batch_id}"
        if not self.output.is_complete(partition_dir):
            with self.output.replacing(partition_dir) as path:
                writer.save(path)

    def _unset_state_settings(self) -> dict[str, str]:
        defaults = dict(_STATE_STORE_SETTINGS)
        if is_local(self.spark):
            # Each partition opens a state store; the default of 200 is too many for one machine.
            defaults[SHUFFLE_PARTITIONS_KEY] = str(
                self.spark.sparkContext.defaultParallelism
            )
        return {
            key: defaults[key]
            for key in defaults
            if self.spark.conf.get(key, None) is None
        }

    def _process_once(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables AQE for stateful streams, but the batch queries benefit from it.
        aqe_settings = {"spark.sql.adaptive.enabled": "true"}
        # Fully materialize the batch first: streaming state must be updated exactly once,
        # whether the sinks then read the rows several times or, on a replay, not at all.
        with cached(batch_df), temporary_settings(batch_df.sparkSession, aqe_settings):
            self.process(batch_df, batch_id)
