"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from reelmood.sources.folders import Folder

SCHEMAS = {
    "title_catalog": (
        "movie_id string, movie_name string, title_type string, release_year int, "
        "num_votes bigint, user_rating double"
    ),
    "listing_pages": (
        "listing_id bigint, search_no int, url string, fetched_at timestamp, html string"
    ),
    "review_pages": (
        "fetch_id bigint, movie_id string, page_offset int, url string, fetched_at timestamp, "
        "html string"
    ),
    "pages": "page_id bigint, url string, html string",
    "corpus_lines": "file_name string, line_no bigint, raw_line string",
    "reviews": (
        "review_id bigint, movie_id string, url string, rating int, label int, title string, "
        "body string"
    ),
    "phrases": "phrase_id bigint, text string",
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, quality int",
    "posts": (
        "post_id bigint, author_id bigint, created_at timestamp, received_at timestamp, "
        "reply_to bigint, lang string, text string"
    ),
    "labelled_posts": "example_id bigint, text string, label int",
    "premieres": (
        "premiere_id bigint, movie_id string, country string, premiere_date date, "
        "hashtags array<string>"
    ),
    "hashtag_edits": (
        "edit_id bigint, movie_id string, hashtag string, is_tracked boolean, edited_at timestamp"
    ),
}

# Below this many bytes per core, a table may have too few row groups to use all cores.
_TARGET_BYTES_PER_CORE = 32 * 1024 * 1024
_MIN_BYTES_PER_TASK = 256 * 1024
_BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_repartitioned(
    spark: SparkSession, data_dir: str, name: str, partition_key: str
) -> DataFrame:
    """Read an input table, repartitioning it if small to parallelize expensive per-row work.

    The shuffle is skipped if the table already has enough files or bytes to use all cores.
    """
    df = read_table(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    sizes = Folder(spark, table_path(data_dir, name)).file_sizes(most=n_cores)
    if len(sizes) < n_cores and sum(sizes) < n_cores * _TARGET_BYTES_PER_CORE:
        return df.repartition(
            min(n_cores, 1 + sum(sizes) // _MIN_BYTES_PER_TASK), partition_key
        )
    return df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files.

    A backlog is processed in micro-batches sized to the cluster, or capped at ``files_per_batch``
    files if set.
    """
    path = table_path(data_dir, name)
    if Folder(spark, path).is_file():
        # The file stream source requires a directory or a glob, so pass a single file as a glob.
        parent, file_name = posixpath.split(path)
        path = f"{parent}/{{{file_name}}}"
    # By default, Spark would skip a late-arriving file with a week-old modification time.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)
