"""A versioned Parquet table that supports concurrent reads during writes.

Each version is a small JSON manifest listing the table's data files. The manifest is written last,
so an interrupted job leaves the previous version current. Data files are immutable. Only one
writer at a time is supported.

Upserts are merge-on-read: each writes only its changes as a new *segment*, and readers combine the
segments. Similarly sized segments are compacted, which keeps the segment count low and write
amplification logarithmic.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmood.plans.small import empty_dataframe
from reelmood.sources.folders import Folder

# Deduplicates or aggregates rows. Applying it to subsets first must not change the final result.
CombineFn = Callable[[DataFrame], DataFrame]

# A segment skips compaction while its size exceeds this multiple of all newer segments combined.
_COMPACTION_SIZE_RATIO = 2


class TableUnavailable(Exception):
    """The table was never committed, or some of its data files are missing or truncated."""


@dataclass(frozen=True)
class TableVersion:
    number: int
    schema: dict[str, Any]
    file_sizes: dict[str, int]
    properties: dict[str, Any]

    @property
    def segments(self) -> dict[str, int]:
        """The size in bytes of each segment directory, newest first."""
        sizes = Counter()
        for file in sorted(self.file_sizes, reverse=True):
            sizes[posixpath.dirname(file)] += self.file_sizes[file]
        return sizes


class VersionedTable:
    """A table whose readers see the latest committed version. Commits can include ``properties``.

    Nothing is deleted unless ``keep_versions`` is set. If it is, this instance deletes the segments
    it wrote itself once none of the latest ``keep_versions`` versions references them.
    """

    def __init__(
        self, spark: SparkSession, path: str, keep_versions: int | None = None
    ):
        if keep_versions is not None and keep_versions < 1:
            raise ValueError("At least the current version must be kept")
        self._folder = Folder(spark, path)
        self._keep_versions = keep_versions
        self._last_seen = 0
        self._last_use_of_own: dict[str, int] = {}

    def current(self) -> TableVersion | None:
        # Version numbers are consecutive, so the directory only needs to be listed the first time.
        if not self._last_seen:
            manifests = self._folder.listing("versions")
            self._last_seen = max(
                (int(name.removesuffix(".json")) for name in manifests), default=0
            )
        while self._folder.has(_manifest_path(self._last_seen + 1)):
            self._last_seen += 1
        if not self._last_seen:
            return None
        return TableVersion(
            **json.loads(self._folder.read_text(_manifest_path(self._last_seen)))
        )

    def verified(self) -> TableVersion:
        """Return the current version after checking its files exist with their recorded sizes."""
        version = self.current()
        if version is None:
            raise TableUnavailable(f"Nothing has been committed to {self._folder.path}")
        actual_sizes = {}
        for segment_dir in {posixpath.dirname(file) for file in version.file_sizes}:
            actual_sizes.update(self._files_in(segment_dir))
        for file, expected_size in version.file_sizes.items():
            if actual_sizes.get(file) != expected_size:
                raise TableUnavailable(
                    f"{self._folder.path_of(file)} is missing or incomplete"
                )
        return version

    def read(
        self, combine_fn: CombineFn | None = None, version: TableVersion | None = None
    ) -> DataFrame:
        """Read the table. If it is written with ``merge``, the same ``combine_fn`` is required."""
        version = version or self.verified()
        df = self._scan(version, version.file_sizes)
        return combine_fn(df) if combine_fn and len(version.segments) > 1 else df

    def superseded_files(self) -> list[str]:
        """List obsolete data files, safe to delete once readers of older versions have finished."""
        version = self.verified()
        # A segment numbered above the current version may belong to an in-progress write.
        files = {
            file
            for name in self._folder.listing("data")
            if int(name.partition("-")[0]) <= version.number
            for file in self._files_in(f"data/{name}")
        }
        return [
            self._folder.path_of(file)
            for file in sorted(files - version.file_sizes.keys())
        ]

    def replace(self, df: DataFrame, **properties: Any) -> None:
        """Overwrite the table with ``df`` in a new version."""
        self._commit(self.current(), {}, df, properties)

    def append(self, df: DataFrame, **properties: Any) -> None:
        """Append ``df`` to the table in a new version."""
        self.merge(df, lambda union_df: union_df.hint("rebalance"), **properties)

    def merge(
        self, changes: DataFrame, combine_fn: CombineFn, **properties: Any
    ) -> None:
        """Upsert ``changes`` in a new version, using ``combine_fn`` to merge with existing rows."""
        version = self.current()
        files_to_compact = _select_files_to_compact(version) if version else set()
        if files_to_compact:
            changes = changes.unionByName(self._scan(version, files_to_compact))
        file_sizes = version.file_sizes if version else {}
        retained_files = {
            file: size
            for file, size in file_sizes.items()
            if file not in files_to_compact
        }
        self._commit(version, retained_files, combine_fn(changes), properties)

    def _commit(
        self,
        previous_version: TableVersion | None,
        retained_files: dict[str, int],
        df: DataFrame,
        properties: dict[str, Any],
    ) -> None:
        version_number = previous_version.number + 1 if previous_version else 1
        segment_dir = f"data/{version_number:010d}-{uuid.uuid4().hex}"
        df.write.parquet(self._folder.path_of(segment_dir))
        file_sizes = {**retained_files, **self._files_in(segment_dir)}
        version = TableVersion(
            version_number, df.schema.jsonValue(), file_sizes, properties
        )
        self._folder.create_text(
            _manifest_path(version_number), json.dumps(asdict(version))
        )
        if self._keep_versions:
            self._last_use_of_own[segment_dir] = version_number
            self._remove_own_superseded(version)

    def _remove_own_superseded(self, version: TableVersion) -> None:
        for segment_dir, last_used_version in list(self._last_use_of_own.items()):
            if segment_dir in version.segments:
                self._last_use_of_own[segment_dir] = version.number
            elif last_used_version <= version.number - self._keep_versions:
                self._folder.remove(segment_dir)
                del self._last_use_of_own[segment_dir]

    def _files_in(self, segment_dir: str) -> dict[str, int]:
        return {
            f"{segment_dir}/{name}": size
            for name, size in self._folder.listing(segment_dir).items()
        }

    def _scan(self, version: TableVersion, files: Iterable[str]) -> DataFrame:
        spark = self._folder.spark
        schema = StructType.fromJson(version.schema)
        paths = [self._folder.path_of(file) for file in sorted(files)]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(spark, schema)
        )


def _select_files_to_compact(version: TableVersion) -> set[str]:
    """Return the files of the oldest segment within the compaction ratio and of all newer ones."""
    segments = version.segments
    newer_bytes = 0
    n_to_compact = 0
    for n_segments, segment_bytes in enumerate(segments.values(), 1):
        if segment_bytes <= _COMPACTION_SIZE_RATIO * newer_bytes:
            n_to_compact = n_segments
        newer_bytes += segment_bytes
    segments_to_compact = set(list(segments)[:n_to_compact])
    return {
        file
        for file in version.file_sizes
        if posixpath.dirname(file) in segments_to_compact
    }


def _manifest_path(version_number: int) -> str:
    return f"versions/{version_number:010d}.json"
