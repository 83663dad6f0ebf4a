"""Tests for published folders, versioned tables and corpus files."""

import gzip
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelmood.session import temporary_settings
from reelmood.sources.corpus_files import read_lines, read_numbered_lines, write_reviews
from reelmood.sources.corpus_format import FIELDS, parse_examples, parse_reviews
from reelmood.sources.folders import Folder
from reelmood.sources.tables import SCHEMAS, read_table
from reelmood.sources.versioned import TableUnavailable, VersionedTable
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import frame, line

RUN_TIME = datetime(2024, 3, 5, 7, 40)


def totals(spark, **amounts):
    return frame(spark, list(amounts.items()), "key string, n bigint").coalesce(1)


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def failing(rows):
    return rows.withColumn("n", F.raise_error("key").cast("bigint"))


def test_failed_write_preserves_published_table(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.write_table("totals", totals(spark, a=1))
    with pytest.raises(PySparkException):
        folder.write_table("totals", failing(totals(spark, b=2)))
    assert collect_sorted_rows(spark.read.parquet(folder.path_of("totals"))) == [
        ("a", 1)
    ]
    assert list(folder.listing()) == ["totals"]


def test_overwrite_backs_up_existing_files(spark, tmp_path):
    (tmp_path / "totals").mkdir()
    (tmp_path / "totals" / "notes.txt").write_text("mine")
    assert collect_sorted_rows(
        Folder(spark, tmp_path).write_table("totals", totals(spark, a=1))
    ) == [("a", 1)]
    assert [
        path.read_text() for path in tmp_path.glob("_replaced/*/totals/notes.txt")
    ] == ["mine"]


def test_only_written_partitions_are_overwritten(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.write_partitions("totals", totals(spark, a=1, b=1), "key")
    result_df = folder.write_partitions("totals", totals(spark, b=2, c=2), "key")
    assert collect_sorted_rows(result_df) == [("a", 1), ("b", 2), ("c", 2)]


def test_merge_combines_new_and_existing_rows(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.merge(totals(spark, a=1, b=1), add_up)
    table.merge(totals(spark, c=1, d=1), add_up)
    table.merge(totals(spark, c=5, e=1), add_up, step=3)
    assert collect_sorted_rows(table.read(add_up)) == [
        ("a", 1),
        ("b", 1),
        ("c", 6),
        ("d", 1),
        ("e", 1),
    ]
    assert table.current().properties == {"step": 3}


def test_upsert_write_size_is_proportional_to_changes(spark, tmp_path):
    df = spark.range(100_000, numPartitions=16).selectExpr(
        "sha1(string(id)) AS key", "1L AS n"
    )
    table = VersionedTable(spark, tmp_path)
    table.replace(df)
    initial_file_sizes = table.current().file_sizes
    updates_df = df.filter("crc32(key) % 100 < 3")
    for _ in range(2):
        table.merge(updates_df, add_up)
    bytes_written = sum(
        file.stat().st_size for file in tmp_path.glob("data/*/*.parquet")
    )
    assert len(initial_file_sizes) == 16 and bytes_written < 1.1 * sum(
        initial_file_sizes.values()
    )
    counts_df = table.read(add_up).groupBy("n").count()
    assert collect_sorted_rows(counts_df) == [
        (1, 100_000 - updates_df.count()),
        (3, updates_df.count()),
    ]


def test_retention_deletes_only_superseded_files_from_current_run(spark, tmp_path):
    VersionedTable(spark, tmp_path).replace(totals(spark, a=1))
    table = VersionedTable(spark, tmp_path, keep_versions=2)
    for amount in (2, 3, 4, 5):
        table.replace(totals(spark, a=amount))
    assert sorted(int(folder.name[:10]) for folder in tmp_path.glob("data/*")) == [
        1,
        4,
        5,
    ]
    assert collect_sorted_rows(table.read()) == [("a", 5)]


def test_superseded_files_are_listed_but_not_deleted(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(totals(spark, a=1))
    (first_file,) = tmp_path.glob("data/*/*.parquet")
    VersionedTable(spark, tmp_path).replace(totals(spark, a=2))
    assert table.superseded_files() == [str(first_file)]
    assert first_file.exists()


def test_small_files_are_compacted(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, keep_versions=1)
    for key in "abcdefgh":
        table.merge(totals(spark, **{key: 1}), add_up)
    assert len(list(tmp_path.glob("data/*/*.parquet"))) <= 3
    assert collect_sorted_rows(table.read(add_up)) == [(key, 1) for key in "abcdefgh"]


def test_readers_are_isolated_from_later_and_failed_merges(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(totals(spark, a=1))
    snapshot_df = table.read()
    with pytest.raises(PySparkException):
        table.merge(totals(spark, a=1), failing)
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.merge(totals(spark, a=1), add_up)
    assert (
        collect_sorted_rows(snapshot_df),
        collect_sorted_rows(table.read(add_up)),
    ) == ([("a", 1)], [("a", 2)])


def test_read_raises_for_missing_table_or_corrupt_file(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    with pytest.raises(TableUnavailable, match="Nothing"):
        table.read()
    table.replace(totals(spark, a=1))
    (tmp_path / min(table.current().file_sizes)).write_bytes(b"")
    with pytest.raises(TableUnavailable, match="incomplete"):
        table.read()


def test_reviews_round_trip_through_corpus_files(spark, tmp_path):
    titles = [
        None,
        "",
        " padded ",
        "a;b",
        "tab\t",
        "back\\",
        "映画 🎥",
        "\x0b\x85\u2028",
    ]
    invalid_titles = ['quo"te', "line\nfeed", "re\rturn"]
    reviews_df = frame(
        spark,
        [
            (n, "m;1", "u", -1, 0, title, title)
            for n, title in enumerate(titles + invalid_titles)
        ],
        SCHEMAS["reviews"],
    )
    write_reviews(reviews_df.withColumn("rating", F.lit(9)), tmp_path, RUN_TIME)
    path = write_reviews(reviews_df, tmp_path, RUN_TIME)

    assert Path(path) == tmp_path / "comments-20240305-0740.csv"
    loaded_df = parse_reviews(read_lines(spark, tmp_path)).accepted.select(*FIELDS)
    assert_same_rows(
        loaded_df, reviews_df.filter(F.col("review_id") < len(titles)).fillna("")
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "_quarantine" / Path(path).name))
    assert collect_sorted_rows(quarantined_df, "title") == sorted(
        (title,) for title in invalid_titles
    )


def test_review_and_example_parsers_differ_on_semicolon_in_title(spark):
    lines_df = frame(spark, [(line(7, "Fine; just fine"),)], "raw_line string")
    assert collect_sorted_rows(parse_reviews(lines_df).accepted, "title") == [
        ("Fine; just fine",)
    ]
    assert collect_sorted_rows(parse_examples(lines_df).accepted, "text") == [
        ('"Fine',)
    ]


@pytest.mark.parametrize("parse", [parse_reviews, parse_examples])
def test_every_line_is_accepted_or_rejected(spark, awkward_dir, parse):
    lines_df = read_table(spark, awkward_dir, "corpus_lines")
    accepted_df, rejected_df = parse(lines_df)
    assert_same_rows(
        accepted_df.select(lines_df.columns).union(rejected_df.drop("problem")),
        lines_df,
    )


def test_line_numbers_are_consecutive_across_splits_and_part_files(spark, tmp_path):
    lines = [f"{n}\n" for n in range(1, 2001)]
    (tmp_path / "a b+c%.csv").write_text("".join(lines))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"1\r\n2"))
    (tmp_path / "parts.csv").mkdir()
    (tmp_path / "parts.csv" / "part-00000.txt").write_text("".join(lines[:5]))
    (tmp_path / "parts.csv" / "part-00001.txt").write_text("".join(lines[5:]))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual = collect_sorted_rows(read_numbered_lines(spark, tmp_path))
    line_counts = {"a b+c%.csv": 2000, "packed.csv.gz": 2, "parts.csv": 2000}
    assert actual == [
        (name, n, str(n))
        for name, count in line_counts.items()
        for n in range(1, count + 1)
    ]
