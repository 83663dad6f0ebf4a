"""Read and write indexed WARC archives.

Each task writes its pages to ``.warc.gz`` files and returns the file, offset, length, URL and
digest of every record. This index is a Parquet table, and committing it publishes the archive.
Each task attempt uses unique file names, so files from failed attempts are never referenced.

To read, filter the index like any other table. The selected records are sorted by file and offset,
and nearby records are coalesced into a single byte-range read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime, timezone
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelmood.llm.arrays import split_batches_by_bytes
from reelmood.llm.staging import hint_shuffle_join, store, text_or_empty
from reelmood.llm.warc_format import (
    build_warcinfo_record,
    build_page_record,
    parse_record,
)
from reelmood.plans.lookup import skew_safe_join, checkpoint_with_size
from reelmood.sources.folders import Folder

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_BATCH_BYTES = 4 << 20
_BYTES_PER_TASK = 64 << 20


def write_archive(
    pages: DataFrame,
    archive_path: str,
    date: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 128 << 20,
) -> DataFrame:
    """Write one WARC record per ``page_id, url, html`` row and return the archive's index.

    ``archive_path`` must be accessible from all executors through PyArrow. Writing to it again
    overwrites the index. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with
    the smallest id is a response and the others are revisits of it. Rows that tie on that id are
    all responses; a row with a null id is a revisit if any duplicate has an id. Null html is
    written as an empty payload and a null URL as ``about:blank``. Other columns are ignored.
    """
    payload = text_or_empty("html").cast("binary")
    records = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        F.sha2(payload, 256).alias("payload_digest"),
        payload.alias("payload"),
    )
    originals = checkpoint_with_size(
        records.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n_pages"))
        .where("n_pages > 1")
        .drop("n_pages")
    )
    refers_to = F.when(
        ~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")
    )
    output_df = skew_safe_join(records, originals, ["payload_digest"], "left").select(
        *records.columns, refers_to.alias("refers_to")
    )
    timestamp = (date or datetime.now(timezone.utc)).astimezone(timezone.utc)
    archive = Folder(pages.sparkSession, archive_path)
    write = partial(
        _write_files, archive.uri, f"{timestamp:%Y-%m-%dT%H:%M:%SZ}", file_bytes
    )
    return archive.write_table(
        "index", output_df.mapInArrow(write, from_arrow_schema(INDEX_SCHEMA))
    )


def read_index(spark: SparkSession, archive_path: str) -> DataFrame:
    path = Folder(spark, archive_path).path_of("index")
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(path)


def read_records(
    index_df: DataFrame,
    archive_path: str,
    largest_gap: int = 64 << 10,
    largest_read: int = 4 << 20,
) -> DataFrame:
    """Read the WARC record for each row of ``index_df``. Revisits have a null ``payload``.

    Records at most ``largest_gap`` bytes apart are coalesced into reads of up to ``largest_read``
    bytes. The read fails if a record is corrupt or does not match its index entry.
    """
    spark = index_df.sparkSession
    entries = index_df.select("file", "offset", "length", "payload_digest")
    n_bytes = entries.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_bytes // _BYTES_PER_TASK
    )
    read = partial(
        _read_ranges, Folder(spark, archive_path).uri, largest_gap, largest_read
    )
    return (
        entries.repartitionByRange(n_partitions, "file", "offset")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read, from_arrow_schema(RECORD_SCHEMA))
    )


def read_pages(index_df: DataFrame, archive_path: str) -> DataFrame:
    """Return ``page_id, url, html`` for each row of ``index_df``, resolving revisits."""
    digests = index_df.select("payload_digest").distinct()
    responses = (
        read_index(index_df.sparkSession, archive_path)
        .where("refers_to IS NULL")
        .dropDuplicates(["payload_digest"])
        .join(digests, "payload_digest")
    )
    payloads = store(
        read_records(store(responses), archive_path).select("payload_digest", "payload")
    )
    return index_df.join(hint_shuffle_join(payloads), "payload_digest").select(
        "page_id", "url", F.col("payload").cast("string").alias("html")
    )


def coalesce_ranges(
    entries: Iterable[Mapping], largest_gap: int, largest_read: int
) -> Iterator[list[Mapping]]:
    """Group index entries, already sorted by file and offset, into single byte-range reads."""
    group: list[Mapping] = []
    for entry in entries:
        if group and (
            entry["file"] != group[0]["file"]
            or entry["offset"] - _end_offset(group[-1]) > largest_gap
            or _end_offset(entry) - group[0]["offset"] > largest_read
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert Hadoop's ``s3a`` and ``s3n`` URI schemes to the ``s3`` scheme PyArrow expects."""
    return re.sub(r"^s3[an]:", "s3:", hadoop_uri)


def _end_offset(entry: Mapping) -> int:
    return entry["offset"] + entry["length"]


def _get_filesystem(uri: str) -> fs.FileSystem:
    filesystem, path = fs.FileSystem.from_uri(to_arrow_uri(uri))
    return fs.SubTreeFileSystem(path, filesystem)


def _write_files(
    uri: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem = _get_filesystem(uri)
    batches = split_batches_by_bytes(batches, "payload", _BATCH_BYTES)
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    for first_page in pages:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        entries = []
        filesystem.create_dir("records")
        with filesystem.open_output_stream(
            f"records/{file_name}", None, _BATCH_BYTES
        ) as stream:
            offset = stream.write(build_warcinfo_record(file_name, date))
            for page in chain([first_page], pages):
                length = stream.write(build_page_record(page, date))
                del page["payload"]
                entries.append(
                    page | {"file": file_name, "offset": offset, "length": length}
                )
                offset += length
                if offset >= file_bytes:
                    break
        yield pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)


def _read_ranges(
    uri: str, largest_gap: int, largest_read: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem = _get_filesystem(uri)
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for group in coalesce_ranges(entries, largest_gap, largest_read):
        file_name, start = group[0]["file"], group[0]["offset"]
        with filesystem.open_input_file(f"records/{file_name}") as source:
            data = source.read_at(_end_offset(group[-1]) - start, start)
        records = [
            parse_record(data[entry["offset"] - start : _end_offset(entry) - start])
            for entry in group
        ]
        if any(
            a["payload_digest"] != b["payload_digest"] for a, b in zip(records, group)
        ):
            raise ValueError(
                f"{file_name} does not hold the records that the index names"
            )
        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
