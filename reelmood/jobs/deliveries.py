"""Exactly-once ingestion of corpus files into a versioned table.

Each batch's file names are written to a small manifest table, which takes effect only when the
batch's rows are committed. Redelivering a file or restarting a job therefore creates no duplicates.
Files must be fully written before they become visible.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.plans.lineage import materialize_with
from reelmood.sources.corpus_files import Corpus
from reelmood.sources.corpus_format import ValidationResult
from reelmood.sources.folders import Folder
from reelmood.sources.versioned import VersionedTable

# Maximum files per batch. Larger backlogs are split into more batches.
FILES_PER_DELIVERY = 1000


@dataclass(frozen=True)
class IngestBatch:
    """Lines from a batch of new files. Commit them with the property ``delivery=number``."""

    number: int
    lines: DataFrame
    folder: Folder

    def accept(self, parsed: ValidationResult) -> DataFrame:
        """Return valid rows and quarantine the rest, overwriting output from a failed attempt."""
        accepted, rejected = parsed.computed_once()
        self.folder.write_table(f"quarantine/delivery={self.number}", rejected)
        return accepted


def iter_pending_batches(
    corpus: Corpus | DataFrame, table_dir: str, n_deliveries: int
) -> Iterator[IngestBatch]:
    """Yield unprocessed files, oldest first, in ``n_deliveries`` batches if the file count allows.

    More batches mean less work is lost on interruption. A table that does not exist yet always gets
    a batch, even an empty one, so that it can be read afterwards.
    """
    corpus = Corpus.of(corpus)
    spark = corpus.files.sparkSession
    folder = Folder(spark, table_dir)
    version = VersionedTable(spark, table_dir).current()
    n_committed = version.properties.get("delivery", 0) if version else 0
    names = corpus.files.select("file_name").distinct()
    if n_committed:
        names = names.join(
            _read_ingested_files(spark, folder, n_committed), "file_name", "anti"
        )
    new_files, metrics = materialize_with(names, n_files="count(*)")

    size = min(max(1, math.ceil(metrics["n_files"] / n_deliveries)), FILES_PER_DELIVERY)
    n_batches = max(math.ceil(metrics["n_files"] / size), 0 if version else 1)
    pending = new_files
    for batch_id in range(n_committed + 1, n_committed + n_batches + 1):
        manifest = folder.write_table(
            f"files/delivery={batch_id}", pending.sort("file_name").limit(size)
        )
        batch_files = [name for (name,) in manifest.collect()]
        yield IngestBatch(batch_id, corpus.lines_of(batch_files), folder)
        pending = new_files.filter(F.col("file_name") > max(batch_files, default=""))


def _read_ingested_files(
    spark: SparkSession, folder: Folder, n_deliveries: int
) -> DataFrame:
    manifests = spark.read.schema("file_name string, delivery int").parquet(
        folder.path_of("files")
    )
    return manifests.filter(F.col("delivery") <= n_deliveries)
