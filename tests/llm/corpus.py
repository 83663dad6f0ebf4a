"""Small synthetic documents for the tests."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.made_up import frame

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = "key row id text_ data node root length score kept shard slot lot number a.b".split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int, alphabet: str = "abcdeé") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )
    return " ".join(words)


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def make_edge_case_rows() -> list[tuple]:
    """Return duplicate rows, null and duplicate IDs, and null, empty, blank and very long texts."""
    return [
        (None, generate_text(901, 40)),
        (None, None),
        (9000, None),
        (9001, ""),
        (9002, " \t\n"),
        (9003, generate_text(903, 90)),
        (9003, generate_text(903, 90)),
        (9004, generate_text(904, 30)),
        (9004, generate_text(905, 30)),
        (9005, generate_text(906, 60_000)),
        (-(2**63), "\0 映画 🎥 \u00a0 İÉ"),
    ]


def documents(spark, rows: list[tuple], n_partitions: int = 3) -> DataFrame:
    return add_conflicting_columns(
        frame(spark, rows, "doc_id bigint, text string").repartition(n_partitions)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def sort_rows(rows) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted_rows``, with nulls first."""
    return sorted(
        rows, key=lambda row: [(False, 0) if v is None else (True, v) for v in row]
    )
