"""Queries that apply each operator to a full input table. All take ``(spark, data_dir)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.llm.decontamination import ContainmentSettings, find_contamination
from reelmood.llm.extraction import extract_main_text, fit_weights
from reelmood.llm.language import fit_languages, identify_languages
from reelmood.llm.min_max_hash import SimilaritySettings
from reelmood.llm.near_duplicates import find_near_duplicate_groups
from reelmood.llm.neighbours import MultiIndex, select_valid_vectors
from reelmood.llm.ngram_scoring import score_documents
from reelmood.llm.packing import pack_pieces
from reelmood.llm.repeats import RepeatSettings, find_repeats
from reelmood.llm.sharding import assign_shards, shard_of
from reelmood.llm.staging import text_or_empty
from reelmood.llm.tokenizing import tokenize_into_pieces
from reelmood.llm.warc import read_records, write_archive
from reelmood.plans.lineage import new_scratch_path
from reelmood.sources.tables import table_path

SEQUENCE_TOKENS = 2048

_TOKENIZER_FILE = "word_bpe_49k.json"
_N_NEIGHBOURS = 10
_N_SHARDS = 40
_ROW_OVERHEAD_BYTES = 16


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces and add an ``ids_crc32`` checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, end_id=0, by_word=True
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, by Euclidean distance, of each embedding whose id ends in 00."""
    vectors = select_valid_vectors(read_input(spark, data_dir, "embeddings"))
    index = MultiIndex.build(vectors)
    queries = vectors.filter("id % 100 = 0")
    n_candidates = index.candidates_for_recall(queries, _N_NEIGHBOURS)
    neighbours = index.search(queries, _N_NEIGHBOURS, n_candidates)
    return neighbours.withColumnsRenamed({"id": "vec_id", "distance": "score"})


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's repeated passages of 400 bytes or more, and hash the remaining text."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    remaining_bytes = F.array_join(F.col("kept").cast("array<string>"), "").cast(
        "binary"
    )
    return find_repeats(docs, RepeatSettings(min_bytes=400)).select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("bigint").alias("n_bytes"),
        F.expr("aggregate(removed, 0L, (n, span) -> n + span.end - span.start)").alias(
            "n_removed"
        ),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2(remaining_bytes, 256).alias("kept_sha256"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token training sequences and return each piece's position."""
    pieces = tokenize_with_checksums(
        read_input(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages that declare an article."""
    pages = read_input(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_weights(pages)).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained on six of seven folds."""
    return score_documents(read_input(spark, data_dir, "documents"), ~_in_fold(2, of=7))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive, then read it back and return each record's metadata."""
    archive_dir = new_scratch_path(spark, "archive")
    index = write_archive(
        read_input(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=100
    )
    return read_records(index, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from model training."""
    docs = read_input(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_languages(docs.filter(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    docs, benchmark = (
        read_input(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(
        docs, benchmark, ContainmentSettings(window_words=10)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.85 on three-word shingles."""
    docs = read_input(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        docs, SimilaritySettings(shingle_words=3, threshold=0.85)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot among 40 shards, and its shard after growing to 41."""
    text_bytes = text_or_empty("text").cast("binary")
    doc_stats = read_input(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + _ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(doc_stats, "doc_id", _N_SHARDS)
    return sharded.withColumn("grown_shard", shard_of("doc_id", _N_SHARDS + 1))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``of`` equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
