"""Read and write corpus files. Each crawler run is one file or one directory of part files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.plans.numbering import add_exclusive_prefix_sum
from reelmood.sources.corpus_format import FIELDS, format_reviews, parse_reviews
from reelmood.sources.folders import Folder

QUARANTINE_DIR = "_quarantine"

_RUN_FILE_NAME_FORMAT = "comments-%Y%m%d-%H%M.csv"
_RUN_DATE_PATTERN = r"^comments-([0-9]{4})([0-9]{2})([0-9]{2})-[0-9]{4}\.csv\z"


def format_run_file_name(run_time: datetime) -> str:
    """Return the corpus file name for the run that started at ``run_time``."""
    return run_time.strftime(_RUN_FILE_NAME_FORMAT)


def parse_run_date(file_name: Column | str) -> Column:
    """Parse the run date from a corpus file name, returning null if it is missing or invalid."""
    iso_date = F.regexp_replace(
        F.regexp_extract(file_name, _RUN_DATE_PATTERN, 0), _RUN_DATE_PATTERN, "$1-$2-$3"
    )
    return iso_date.try_cast("date")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus file or directory as one row per line, with ``file_name`` and ``raw_line``.

    Filtering on ``file_name`` prunes the other files from the scan.
    """
    return _scan(spark, path).select("file_name", "raw_line")


def read_numbered_lines(
    spark: SparkSession, path: str, file_names: Sequence[str] | None = None
) -> DataFrame:
    """Read lines as in ``read_lines``, adding a 1-based ``line_no`` per file. Requires a sort."""
    lines = _scan(spark, path).filter(
        "true" if file_names is None else F.col("file_name").isin(file_names)
    )
    lines = lines.withColumn("in_block", F.monotonically_increasing_id())
    order_cols = ["part", "block_start", "in_block"]
    numbered_df = add_exclusive_prefix_sum(
        lines, order_cols, F.lit(1), "n_before", within=["file_name"]
    )
    return numbered_df.selectExpr("file_name", "n_before + 1 AS line_no", "raw_line")


@dataclass(frozen=True)
class Corpus:
    """A listing of corpus files by ``file_name``, with a function to read selected files' lines."""

    files: DataFrame
    lines_of: Callable[[list[str]], DataFrame]

    @classmethod
    def of(cls, source: Corpus | DataFrame) -> Corpus:
        """Wrap a DataFrame of lines in a ``Corpus``, or return an existing ``Corpus`` unchanged."""
        if isinstance(source, Corpus):
            return source
        return cls(
            source,
            lambda file_names: source.filter(F.col("file_name").isin(file_names)),
        )

    @classmethod
    def in_folder(
        cls, spark: SparkSession, path: str, numbered: bool = False
    ) -> Corpus:
        """Build a corpus from the files currently in ``path``. Files are opened only on demand."""

        def read_files(file_names: list[str]) -> DataFrame:
            if numbered:
                return read_numbered_lines(spark, path, file_names)
            return read_lines(spark, path).filter(F.col("file_name").isin(file_names))

        listing = spark.read.load(str(path), "binaryFile", recursiveFileLookup=True)
        files = listing.select(_source_file_name()).coalesce(
            spark.sparkContext.defaultParallelism
        )
        return cls(files, read_files)


def write_reviews(reviews: DataFrame, corpus_dir: str, run_time: datetime) -> str:
    """Write one run's reviews, overwriting any previous output of that run, and return the path.

    Reviews that cannot be serialized are written to the ``_quarantine/<run name>`` table instead.
    """
    folder = Folder(reviews.sparkSession, corpus_dir)
    run_name = format_run_file_name(run_time)
    format_reviews(reviews).write(
        folder, run_name, f"{QUARANTINE_DIR}/{run_name}", "text"
    )
    return folder.path_of(run_name)


def read_run(spark: SparkSession, corpus_dir: str, run_time: datetime) -> DataFrame:
    """Read all reviews passed to ``write_reviews`` for one run, including quarantined ones."""
    folder = Folder(spark, corpus_dir)
    run_name = format_run_file_name(run_time)
    accepted_df = parse_reviews(
        read_lines(spark, folder.path_of(run_name))
    ).accepted.select(*FIELDS)
    quarantined_df = spark.read.schema(accepted_df.schema).parquet(
        folder.path_of(f"{QUARANTINE_DIR}/{run_name}")
    )
    return accepted_df.union(quarantined_df)


def _scan(spark: SparkSession, path: str) -> DataFrame:
    text_df = spark.read.option("recursiveFileLookup", True).text(str(path))
    return text_df.select(
        _source_file_name(),
        F.col("value").alias("raw_line"),
        F.col("_metadata.file_path").alias("part"),
        F.col("_metadata.file_block_start").alias("block_start"),
    )


def _source_file_name() -> Column:
    # Part files use their parent directory's name, which may be a "file_name=<name>" partition.
    entry_name = _unescape(
        F.regexp_extract("_metadata.file_path", r"/([^/]++)(/part-[^/]++)?\z", 1)
    )
    partition_value = _unescape(F.substring_index(entry_name, "=", -1))
    return (
        F.when(entry_name.startswith("file_name="), partition_value)
        .otherwise(entry_name)
        .alias("file_name")
    )


def _unescape(name: Column) -> Column:
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
