"""Tests for the WARC format, its Spark data source and page archives. All records are synthetic."""

from __future__ import annotations

import gzip
import io
import re
from random import Random

import pytest
from pyspark.sql.functions import lit

from ridgebeam.llm import page_archive, warc
from ridgebeam.llm.warc_records import (
    encode_record,
    gzip_member,
    read_records,
    find_split_offsets,
)
from ridgebeam.runtime import create_small_dataframe
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, plan_of

RECORD_SCHEMA = "record_type string, target_uri string, x_note string, payload binary"
EMBEDDED_RECORD = encode_record({"WARC-Type": "response"}, b"inner")
RECORDS = [
    (
        record_type,
        f"http://site{i % 3}.example/{i}" if i % 5 else None,
        f"ü{i}",
        payload,
    )
    for i, (record_type, payload) in enumerate(
        [("response", b"x" * 900), ("request", b""), ("metadata", EMBEDDED_RECORD * 3)]
        * 20
    )
]


def read_all(content, header_filter=lambda headers: True):
    return [
        payload
        for _, payload in read_records(io.BytesIO(content), len(content), header_filter)
    ]


@pytest.fixture(scope="module", params=["gzip", "none"])
def folder(spark, tmp_path_factory, request):
    warc.register(spark)
    path = str(tmp_path_factory.mktemp("archives"))
    writer = (
        create_small_dataframe(spark, RECORDS, RECORD_SCHEMA)
        .repartition(2)
        .write.format("warc")
        .mode("append")
    )
    writer.save(path, headers="X-Note", compression=request.param, split_bytes=500)
    return path


def test_partitioned_read_returns_each_record_once(spark, folder):
    options = {"path": folder, "headers": "X-Note", "partition_bytes": "2500"}
    source = warc.WarcSource(options)
    assert len(source.reader(source.schema()).partitions()) > 2
    records_df = spark.read.format("warc").load(**options)
    assert_same_rows(
        records_df.select("record_type", "target_uri", "x_note", "payload"), RECORDS
    )


def test_header_predicates_are_pushed_down_with_sql_semantics(spark, folder):
    condition = (
        "record_type IN ('response', 'metadata') AND NOT target_uri LIKE 'http://site1%' "
        "AND x_note > 'ü2' AND NOT x_note <=> 'ü3'"
    )
    records_df = warc.read(spark, folder, condition, headers="X-Note", payload="false")
    assert not re.search(
        "Filter .*(record_type|target_uri|x_note)", plan_of(records_df)
    )
    expected_df = create_small_dataframe(spark, RECORDS, RECORD_SCHEMA).filter(
        condition
    )
    assert_same_rows(
        records_df.select("x_note", "payload"), expected_df.select("x_note", lit(None))
    )


def test_filters_do_not_leak_between_queries(spark, folder):
    unfiltered_df = spark.read.format("warc").load(folder)
    for records_df in (unfiltered_df, warc.read(spark, folder, "date IS NULL")):
        requests_df, non_requests_df = (
            records_df.filter(f"record_type {op} 'request'") for op in ("=", "!=")
        )
        assert (
            requests_df.count(),
            records_df.count(),
            requests_df.union(non_requests_df).count(),
        ) == (20, 60, 60)


def test_filtered_out_payload_is_not_decompressed():
    request = encode_record({"WARC-Type": "request"}, Random(0).randbytes(9000))
    corrupt_member = bytearray(gzip_member(request))
    corrupt_member[5000:5100] = bytes(100)
    content = bytes(corrupt_member) + gzip_member(EMBEDDED_RECORD)
    assert read_all(content, lambda headers: headers["warc-type"] == "response") == [
        b"inner"
    ]
    with pytest.raises(Exception, match="incorrect data check"):
        read_all(content)


def test_reads_third_party_archives_and_writes_standard_gzip():
    message = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>body"
    record = (
        b"WARC/1.0\r\nwarc-type: response\r\nContent-Type: application/http;\r\n"
        b" msgtype=response\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (len(message), message)
    )
    for content in (record * 2, gzip.compress(record) * 2, gzip.compress(record * 2)):
        assert read_all(content) == [b"<p>body"] * 2
        assert read_all(content, lambda headers: False) == []
    assert gzip.decompress(gzip_member(record) * 2) == record * 2


def encode_response_record(status, http_headers, body):
    warc_headers = {
        "WARC-Type": "response",
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(
        warc_headers,
        b"HTTP/1.1 %d Made up\r\n%b\r\n\r\n%b" % (status, http_headers, body),
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress, gzip_member])
def test_decodes_chunked_bodies_and_stops_malformed_http_at_record_boundary(pack):
    chunked_body = b"3;x=y\r\n<p>\r\nA\r\n0\r\n\r\nchunk\r\n0\r\n\r\n"
    bodies = [chunked_body, b"add\r\nno chunk", b"f" * 30 + b"\r\n"]
    long_headers = (
        b"Transfer-Encoding: Chunked\r\nETag: "
        + Random(0).randbytes(2000).hex().encode()
    )
    records = [encode_response_record(200, long_headers, body) for body in bodies]
    blocks = b"", b"HTTP/1.1 2", b"GET /\nA: b\n\nc"
    records += [
        encode_record({"Content-Type": "application/http"}, block) for block in blocks
    ]
    expected = [b"<p>0\r\n\r\nchunk", *bodies[1:], b"", b"", b"c"]
    assert read_all(b"".join(map(pack, records))) == expected


def test_third_party_archives_are_indexed_partitioned_and_filtered_by_http_headers(
    spark, tmp_path
):
    header_template = b"Content-Type: text/%b\r\nContent-Encoding: gzip\r\nServer: s%d"
    records, expected = [EMBEDDED_RECORD], []
    for i in range(60):
        body = Random(i).randbytes(200) + EMBEDDED_RECORD
        encoded_body = body if i % 5 == 0 else gzip.compress(body)
        status = (200, 404)[i % 2]
        mime_subtype = (b"html", b"css", b"html")[i % 3]
        records.append(
            encode_response_record(
                status, header_template % (mime_subtype, i), encoded_body
            )
        )
        expected += [(f"s{i}", body)] * ((status, mime_subtype) == (200, b"html"))
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "solid.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    assert [warc.index(spark, str(tmp_path), split_bytes=1000) for _ in range(2)] == [
        3,
        0,
    ]

    options = {"headers": "HTTP:Server", "partition_bytes": "9000", "inflate": "true"}
    source = warc.WarcSource({"path": str(tmp_path), **options})
    assert len(source.reader(source.schema()).partitions()) > 6
    condition = "http_status = 200 AND http_content_type LIKE 'text/html%'"
    records_df = warc.read(spark, str(tmp_path), condition, **options)
    assert not re.search("Filter .*http_", plan_of(records_df))
    assert_same_rows(records_df.select("http_server", "payload"), expected * 3)


def test_split_offsets_skip_gzip_members_starting_mid_record():
    outer_record = encode_record({}, EMBEDDED_RECORD)
    embedded_offset = outer_record.index(EMBEDDED_RECORD)
    members = [
        gzip.compress(part)
        for part in (
            outer_record[:embedded_offset],
            outer_record[embedded_offset:],
            outer_record,
        )
    ]
    assert find_split_offsets(io.BytesIO(b"".join(members)), 1) == [
        len(members[0] + members[1])
    ]


@pytest.mark.parametrize(
    "content", [EMBEDDED_RECORD[:-6], gzip_member(EMBEDDED_RECORD)[:-3], b"<html>"]
)
def test_truncated_or_invalid_archive_raises(content):
    with pytest.raises(ValueError, match="cut off|expected a WARC record"):
        read_all(content)


def test_pages_round_trip_and_large_duplicates_become_revisit_records(spark, tmp_path):
    large_html = "é" * 500
    small_html = "s" * 999
    huge_html = "h" * 3_000_000
    rows = [
        (1, "a\r\nb", large_html),
        (1, "a\r\nb", large_html),
        (8, None, large_html),
        (8, None, large_html),
    ]
    rows += [
        (2, "u", small_html),
        (3, "u", small_html),
        (4, "u", None),
        (5, "u", ""),
        (None, "u", large_html),
    ]
    rows += [(-6, "u", huge_html)]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id long, url string, html string")
    )
    page_archive.write_pages(pages_df, str(tmp_path))
    restored_df = page_archive.read_pages(spark, str(tmp_path))
    expected = [
        (
            page_id,
            (html or "").encode(),
            *(("revisit", 8) if page_id == 1 else ("response", None)),
        )
        for page_id, _, html in rows
    ]
    assert_same_rows(
        restored_df.select("page_id", "payload", "record_type", "refers_to"), expected
    )
