"""Tests for reading and writing WACZ archives. The pages and URLs defined here are synthetic."""

import gzip
import hashlib
import io
import json
import zipfile

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from anaquel.llm import jobs
from anaquel.llm.archives import (
    find_archives,
    locate_records,
    read_records,
    write_archives,
)
from anaquel.llm.sql import ARCHIVED_PAGES
from anaquel.llm.zip_directory import read_data_offset, read_directory, read_lines
from tests.llm.samples import CONFLICTING_COLUMNS
from tests.support.datasets import assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
ARCHIVE_MARKER_TEXT = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\nPK\x05\x06\x00"
EDGE_CASE_PAGES = [
    *((n, f"http://a.example/{n}", "é" * 500) for n in range(100, 400)),
    *((n, "http://a.example/small", "x" * 999) for n in (1, 2)),
    *[(3, "http://a.example/twice", "y" * 2_000_000)] * 2,
    (None, "http://a.example/unnamed", "é" * 500),
    (None, None, None),
    (4, "", ""),
    (5, "http://b.example/ü x\r\nWARC-Type: revisit", ARCHIVE_MARKER_TEXT),
]


def assert_matches_reference_sql(spark, input_dir):
    with duckdb.connect() as connection:
        connection.register(
            "pages", spark.read.parquet(f"{input_dir}/pages.parquet").toArrow()
        )
        assert_same_rows(
            jobs.archive_pages(spark, str(input_dir)).collect(),
            connection.sql(ARCHIVED_PAGES).fetchall(),
        )


def test_sample_pages_match_reference_sql(spark, corpus_dir):
    assert_matches_reference_sql(spark, corpus_dir)


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_edge_case_and_empty_tables_match_reference_sql(large_spark, tmp_path, rows):
    extra_cols = (
        f"1 AS `{name}`"
        for name in (*CONFLICTING_COLUMNS, "content", "original", "payload")
    )
    large_spark.createDataFrame(rows, PAGES_SCHEMA).selectExpr(
        "*", *extra_cols
    ).write.parquet(f"{tmp_path}/pages.parquet")
    assert_matches_reference_sql(large_spark, tmp_path)


def test_written_archives_are_readable_by_standard_tools(spark, tmp_path):
    archives = write_archives(
        spark.createDataFrame(EDGE_CASE_PAGES, PAGES_SCHEMA),
        str(tmp_path),
        records_per_archive=20,
    ).collect()
    assert sum(row.n_records for row in archives) == len(EDGE_CASE_PAGES)
    for archive_path, n_records in archives:
        with zipfile.ZipFile(archive_path) as zip_file:
            for resource in json.loads(zip_file.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(zip_file.read(resource['path'])).hexdigest()}"
                )
            assert (
                gzip.decompress(zip_file.read("archive/data.warc.gz")).count(
                    b"WARC-Record-ID"
                )
                == n_records
                <= 20
            )


def test_reads_selected_records_from_third_party_zip64_archive(
    spark, tmp_path, monkeypatch
):
    response = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\nabc\r\n2;x\r\nde\r\n0\r\n\r\n"
    warc_header = "WARC/1.0\r\nwarc-type:\r\n response\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n"
    record = (warc_header % len(response)).encode() + response + b"\r\n\r\n"
    entries = [
        {"url": "broken", "offset": "0", "length": "9"},
        {"url": "wanted", "offset": "9", "length": len(record)},
    ]
    index_lines = [
        f"key 2020 {json.dumps(entry | {'filename': 'b.warc'})}\n".encode()
        for entry in entries
    ]
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    with zipfile.ZipFile(tmp_path / "foreign.wacz", "w") as zip_file:
        zip_file.writestr("archive/a.warc", b"never read" * 10)
        zip_file.writestr("archive/b.warc", b"not WARC!" + record)
        zip_file.writestr(
            "indexes/index.cdx.gz",
            b"".join(map(gzip.compress, [b"!meta 0 {}\n", *index_lines])),
        )

    locations_df = locate_records(find_archives(spark, str(tmp_path)))
    (row,) = read_records(locations_df.filter("url = 'wanted'")).collect()
    assert (row.record_type, row.payload) == ("response", b"abcde")
    with pytest.raises(PythonException, match="foreign.wacz can't be read at byte"):
        read_records(locations_df).collect()


@pytest.mark.parametrize("limit", [10, 100, 2**31 - 1])
def test_locates_members_when_zip_comment_contains_eocd_signature(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    contents = {"first": b"a" * 200, "ñ/second": b"line 1\nline 2", "empty": b""}
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as zip_file:
        zip_file.comment = b"PK\x05\x06" + b"not the end record" * 3
        for name, content in contents.items():
            zip_file.writestr(name, content)
    file = pa.BufferReader(buffer.getvalue())
    members = read_directory(file)
    assert {
        name: file.read_at(member.size, read_data_offset(file, member))
        for name, member in members.items()
    } == contents
    assert list(read_lines(file, members["ñ/second"])) == [b"line 1", b"line 2"]
    for corrupt_bytes in (b"", buffer.getvalue()[:-70], buffer.getvalue()[5:]):
        with pytest.raises(ValueError, match="ZIP"):
            read_directory(pa.BufferReader(corrupt_bytes))
