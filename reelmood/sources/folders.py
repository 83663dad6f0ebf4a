"""Atomic publishing of output directories on any file system that Spark supports.

Output is written under ``_staging`` and renamed into place. Overwritten data is moved to
``_replaced`` rather than deleted. Spark's readers ignore both directories.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelmood.session import temporary_settings

_STAGING_DIR = "_staging"
_BACKUP_DIR = "_replaced"


class Folder:
    """A directory on a Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._to_hadoop = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_hadoop(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, so it resolves the same on every node."""
        return self._files.makeQualified(self._entry("")).toUri().toASCIIString()

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}" if name else self.path

    def has(self, name: str = "") -> bool:
        return self._files.exists(self._entry(name))

    def is_complete(self, name: str) -> bool:
        """Return whether the directory ``name`` has Spark's ``_SUCCESS`` marker."""
        return self.has(f"{name}/_SUCCESS")

    def is_file(self, name: str = "") -> bool:
        return self._files.isFile(self._entry(name))

    def file_sizes(self, most: int) -> list[int]:
        """Recursively list file sizes under this path, stopping after ``most`` files."""
        files = self._files.listFiles(self._entry(""), True)
        sizes = []
        while len(sizes) < most and files.hasNext():
            sizes.append(files.next().getLen())
        return sizes

    def listing(self, name: str = "") -> dict[str, int]:
        """Map each entry visible to Spark's readers to its size. Directories have size 0."""
        if not self.has(name):
            return {}
        statuses = {
            s.getPath().getName(): s for s in self._files.listStatus(self._entry(name))
        }
        return {
            entry: status.getLen() if status.isFile() else 0
            for entry, status in statuses.items()
            if not entry.startswith(("_", "."))
        }

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
        staging_file = self._unused(_STAGING_DIR)
        stream = self._files.create(self._entry(staging_file), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self._move(staging_file, name)

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Use only on paths the caller named and wrote in this run."""
        self._files.delete(self._entry(name), True)

    @contextmanager
    def replacing(self, name: str) -> Iterator[str]:
        """Yield a staging path and publish it as ``name`` if the block succeeds."""
        staging_dir = self._unused(_STAGING_DIR)
        yield self.path_of(staging_dir)
        self._swap_in(staging_dir, name, self._unused(_BACKUP_DIR))

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the Parquet table ``name`` with ``df`` and return the written table."""
        with self.replacing(name) as path:
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(self.path_of(name))

    def write_lines(self, name: str, lines: DataFrame) -> str:
        """Write one string column as UTF-8 text to the directory ``name`` and return its path."""
        with self.replacing(name) as path:
            lines.write.text(path)
        return self.path_of(name)

    @contextmanager
    def dividing(
        self, name: str, df: DataFrame, flag_col: str, file_format: str
    ) -> Iterator[DataFrame]:
        """Stage ``df`` partitioned by ``flag_col`` in one pass; yield the rows where it is false.

        If the block succeeds, the rows where it is true are published as ``name``.
        """
        staging_dir = self._unused(_STAGING_DIR)
        # Keep one writer open per partition value so tasks do not have to sort by the flag.
        with temporary_settings(
            self.spark, {"spark.sql.maxConcurrentOutputFileWriters": "3"}
        ):
            df.write.format(file_format).partitionBy(flag_col).save(
                self.path_of(staging_dir)
            )
        accepted_dir, rejected_dir = (
            f"{staging_dir}/{flag_col}={value}" for value in ("true", "false")
        )
        self._files.mkdirs(self._entry(rejected_dir))
        yield self.spark.read.schema(df.drop(flag_col).schema).load(
            self.path_of(rejected_dir), file_format
        )
        self._move(f"{staging_dir}/_SUCCESS", f"{accepted_dir}/_SUCCESS")
        self._swap_in(accepted_dir, name, self._unused(_BACKUP_DIR))

    def write_partitions(
        self, name: str, df: DataFrame, partition_col: str
    ) -> DataFrame:
        """Overwrite only the partitions of ``name`` present in ``df`` and return the full table."""
        staging_dir = self._unused(_STAGING_DIR)
        backup_dir = self._unused(_BACKUP_DIR)
        df.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(
            self.path_of(staging_dir)
        )
        if self.has(name):
            for partition in self.listing(staging_dir):
                self._swap_in(
                    f"{staging_dir}/{partition}", f"{name}/{partition}", backup_dir
                )
        else:
            self._move(staging_dir, name)
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path_of(name))
            .select(df.columns)
        )

    def _swap_in(self, staging_dir: str, name: str, backup_dir: str) -> None:
        if self.has(name):
            self._move(name, f"{backup_dir}/{name}")
        self._move(staging_dir, name)

    def _move(self, source: str, target: str) -> None:
        destination = self._entry(target)
        if self._files.exists(destination):
            raise FileExistsError(self.path_of(target))
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._entry(source), destination):
            raise OSError(
                f"Could not move {self.path_of(source)} to {self.path_of(target)}"
            )

    def _entry(self, name: str):
        return self._to_hadoop(self.path_of(name))

    @staticmethod
    def _unused(parent: str) -> str:
        return f"{parent}/{uuid.uuid4().hex}"
