"""Tests for lossless WARC round trips, format compliance and coalesced range reads."""

import gzip
import re

import pytest
from pyspark.errors import PythonException

from reelmood.llm.warc import (
    to_arrow_uri,
    coalesce_ranges,
    read_index,
    read_pages,
    read_records,
    write_archive,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import sort_rows, generate_text, add_conflicting_columns
from tests.made_up import frame

# Synthetic pages. One mimics a WARC record to verify that records are delimited only by length.
PAGES = [
    (5, "http://a.example/", "x" * 100),
    (2, "http://b.example/é?q=1", "x" * 100),
    (None, "http://c.example/", "x" * 100),
    (3, "http://d.example/\r\nWARC-Type: revisit", "y" * 99),
    (4, None, "y" * 99),
    (6, "http://e.example/", None),
    (7, "http://f.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (8, "http://g.example/", "é" * 50),
    (8, "http://g.example/", "é" * 50),
    (9, "http://h.example/", generate_text(1, 60_000)),
]


def pages(spark, rows=PAGES):
    return add_conflicting_columns(
        frame(spark, rows, "page_id bigint, url string, html string")
    )


def test_archive_round_trip_preserves_pages(spark, tmp_path, no_broadcasts):
    archive_dir = tmp_path / "an archive"
    index_df = write_archive(pages(spark), archive_dir, file_bytes=1000)
    assert collect_sorted_rows(read_pages(index_df, archive_dir)) == sort_rows(
        (n, url, html or "") for n, url, html in PAGES
    )
    records_df = read_records(index_df, archive_dir)
    revisits_df = records_df.filter("record_type = 'revisit' AND payload IS NULL")
    revisit_rows = collect_sorted_rows(
        revisits_df, "page_id", "refers_to", "payload_bytes"
    )
    assert revisit_rows == [(None, 2, 100), (5, 2, 100)]
    assert records_df.filter("record_type = 'response'").count() == len(PAGES) - 2


def test_output_files_conform_to_warc_format(spark, tmp_path):
    write_archive(pages(spark).coalesce(1), tmp_path)
    (file,) = tmp_path.glob("records/*.warc.gz")
    remaining = gzip.decompress(file.read_bytes())
    headers = []
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n")
        headers.append(dict(re.findall(r"([\w-]+): ([^\r]*)", header.decode())))
        content_length = int(headers[-1]["Content-Length"])
        assert remaining[content_length : content_length + 4] == b"\r\n\r\n"
        remaining = remaining[content_length + 4 :]
    assert headers[0]["WARC-Type"] == "warcinfo" and len(headers) == 1 + len(PAGES)
    headers_by_page = {header.get("Page-ID"): header for header in headers}
    assert (
        headers_by_page["5"]["WARC-Refers-To"] == headers_by_page["2"]["WARC-Record-ID"]
    )


def test_reads_only_selected_records_and_detects_corruption(spark, tmp_path):
    write_archive(pages(spark), tmp_path)
    write_archive(pages(spark).coalesce(1), tmp_path)
    index_df = read_index(spark, tmp_path)
    (entry,) = index_df.filter("page_id = 7").collect()
    with (tmp_path / "records" / entry.file).open("r+b") as file:
        file.seek(entry.offset + 20)
        file.write(b"damaged on purpose")
    assert (
        read_records(index_df.filter("page_id != 7"), tmp_path).count()
        == len(PAGES) - 2
    )
    with pytest.raises(PythonException):
        read_records(index_df.filter("page_id = 7"), tmp_path).collect()


def test_coalesces_nearby_byte_ranges():
    ranges = [
        ("a", 0),
        ("a", 10),
        ("a", 25),
        ("a", 41),
        ("b", 51),
        ("b", 61),
        ("b", 71),
        ("b", 81),
    ]
    entries = [
        {"file": file, "offset": offset, "length": 10} for file, offset in ranges
    ]
    reads = coalesce_ranges(entries, largest_gap=5, largest_read=35)
    offsets = [[entry["offset"] for entry in read] for read in reads]
    assert offsets == [[0, 10, 25], [41], [51, 61, 71], [81]]


def test_to_arrow_uri_converts_s3a_scheme_and_preserves_hdfs():
    assert to_arrow_uri("s3a://example/s3a:/archive") == "s3://example/s3a:/archive"
    assert to_arrow_uri("hdfs://example/archive") == "hdfs://example/archive"
