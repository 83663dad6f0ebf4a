"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last preserve the input columns.
Null text is treated as empty, rows with null or duplicate ids are processed normally, extra columns
pass through regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.llm.decontamination import ContainmentSettings, drop_contaminated
from reelmood.llm.language import fit_languages, filter_by_language
from reelmood.llm.min_max_hash import SimilaritySettings
from reelmood.llm.near_duplicates import drop_near_duplicates
from reelmood.llm.packing import pack_pieces
from reelmood.llm.queries import SEQUENCE_TOKENS, tokenize_with_checksums, read_input
from reelmood.llm.repeats import RepeatSettings, remove_repeats
from reelmood.llm.staging import publish, store, tidy
from reelmood.plans.small import literal_dataframe
from reelmood.sources.folders import Folder

# Fifty words of prose take about 300 bytes; a boilerplate sentence is much shorter.
_REPEAT_BYTES = 256


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or do not clearly match a labelled language."""
    return filter_by_language(docs, fit_languages(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    return drop_near_duplicates(
        docs, SimilaritySettings(shingle_words=5, threshold=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicate substrings and drop documents that contain nothing else."""
    deduped = remove_repeats(docs, RepeatSettings(min_bytes=_REPEAT_BYTES))
    if "n_chars" in docs.columns:
        return deduped.withColumn(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return deduped


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    benchmark = read_input(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, ContainmentSettings(window_words=10))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's sequence, offset and token ``ids``."""
    packed = pack_pieces(tokenize_with_checksums(docs), SEQUENCE_TOKENS)
    return packed.select(*(name for name in packed.columns if name != "ids"), "ids")


STAGES = [
    ("language_id", filter_languages),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


@tidy
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> DataFrame:
    """Like ``run``, but checkpoint each stage in ``output_dir`` under the stage's name.

    An interrupted run resumes at the first stage without a checkpoint, so new input needs a new
    directory. Writes and returns the ``report`` table with ``rows_in`` and ``rows_out`` per stage.
    """
    output = Folder(spark, output_dir)
    docs = read_input(spark, sf_dir, "documents")
    report, is_done = [], True
    for step, (name, stage) in enumerate(STAGES, 1):
        rows_in = docs.count()
        is_done = is_done and output.is_complete(name)
        if is_done:
            docs = spark.read.parquet(output.path_of(name))
        else:
            docs = publish(stage(spark, docs, sf_dir), output, name)
        report.append(
            {"step": step, "stage": name, "rows_in": rows_in, "rows_out": docs.count()}
        )
    schema = "step int, stage string, rows_in bigint, rows_out bigint"
    return output.write_table("report", literal_dataframe(spark, report, schema))
