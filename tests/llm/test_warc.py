"""Tests for WARC format validity, round-tripping and deduplication of large payloads."""

import gzip
import hashlib
import io
import zlib
from datetime import datetime

import pytest

from dwellmap.llm import joins, queries, warc
from tests.compare import assert_rows_equal
from tests.helpers import frame
from tests.llm.texts import with_colliding_columns

PAGES_SCHEMA = "page_id long, url string, html string"
NOW = datetime(2024, 5, 6, 7, 8, 9)

# Synthetic payloads that mimic WARC record boundaries.
EDGE_CASE_PAYLOADS = [
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 4,
    "a\r\n",
    "b\r\n\r",
    "\r" * 101,
]
EDGE_CASE_PAYLOADS.append("\N{BYTE ORDER MARK}\0")
ROWS = [
    *((page_id, f"u{page_id}", "é" * 50) for page_id in (3, 1, 1, None)),
    *((page_id, "small", "x" * 99) for page_id in (4, 5, 5)),
    (6, None, None),
    (7, "line\r\nbreak", ""),
    (8, "long", "long\r\n\r\n" * 300_000),
    *(
        (10 + index, "tricky", html)
        for index, html in enumerate(EDGE_CASE_PAYLOADS * 2)
    ),
]


def expected_records(rows: list[tuple]) -> list[tuple]:
    first_page_ids, records = {}, []
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", first_page_ids[payload])
            if payload in first_page_ids
            else ("response", None)
        )
        if len(payload) >= 100:
            first_page_ids.setdefault(payload, page_id)
        records.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    return records


def read_warc_reference(folder) -> list[tuple[dict, bytes]]:
    records = []
    for file in folder.glob("*.warc.gz"):
        stream = io.BytesIO(gzip.decompress(file.read_bytes()))
        while version := stream.readline():
            assert version == b"WARC/1.1\r\n"
            lines = iter(stream.readline, b"\r\n")
            fields = dict(line.decode()[:-2].split(": ", 1) for line in lines)
            records.append((fields, stream.read(int(fields["Content-Length"]))))
            assert stream.read(4) == b"\r\n\r\n"
    return records


def build_external_record(record_type: str, url: str, block: bytes) -> bytes:
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:{url}>\r\n"
        f"WARC-Target-URI:\r\n {url}\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
        f"WARC-Payload-Digest: sha1:A\r\nContent-Length: {len(block)}"
    )
    return gzip.compress(header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


@pytest.mark.parametrize("with_rows", [True, False])
def test_query_classifies_responses_and_revisits(
    spark, tmp_path, sample_pages, with_rows
):
    rows = ROWS + [
        (1000 + page["page_id"], page["url"], page["html"]) for page in sample_pages
    ]
    rows = rows if with_rows else []
    with_colliding_columns(frame(spark, PAGES_SCHEMA, rows)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    result = queries.archived_pages(spark, str(tmp_path))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "string",
        "string",
        "bigint",
    ]
    assert_rows_equal(result, expected_records(rows))


def test_archives_are_well_formed_and_payloads_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    folder = tmp_path / "archives"
    warc.write_archives(
        warc.page_captures(frame(spark, PAGES_SCHEMA, ROWS), NOW), str(folder)
    )
    records = {
        fields["WARC-Record-ID"]: (fields, block)
        for fields, block in read_warc_reference(folder)
    }
    assert len(records) == len(ROWS)
    for fields, block in records.values():
        assert fields["WARC-Date"] == "2024-05-06T07:08:09Z"
        if fields["WARC-Type"] == "revisit":
            assert block.partition(b"\r\n\r\n")[2] == b""
            _, block = records[fields["WARC-Refers-To"]]
        digest = hashlib.sha256(block.partition(b"\r\n\r\n")[2]).hexdigest()
        assert fields["WARC-Payload-Digest"] == f"sha256:{digest}"
    resolved = warc.resolve_revisits(warc.read_archives(spark, str(folder)))
    normalized_urls = {None: "about:blank", "line\r\nbreak": "line%0D%0Abreak"}
    assert_rows_equal(
        resolved.selectExpr("page_id", "url", "CAST(payload AS string)"),
        [
            (page_id, normalized_urls.get(url, url), html or "")
            for page_id, url, html in ROWS
        ],
    )


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    folder = tmp_path / "archives"
    payload_size = 17 << 20
    pages = frame(spark, PAGES_SCHEMA, ROWS[:9])
    pages = (
        spark.range(1)
        .selectExpr("id", "'huge'", f"repeat('x', {payload_size} + int(id))")
        .union(pages)
    )
    captures = warc.page_captures(pages.toDF("page_id", "url", "html").coalesce(1), NOW)
    warc.write_archives(captures, str(folder))
    members = []
    for file in folder.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert [
        len(list(warc.split_records([member]))) for member in members if member
    ] == [1] * 10
    stats_df = warc.read_archives(spark, str(folder)).selectExpr(
        "count(*)", "max(length(payload))"
    )
    assert stats_df.first() == (10, payload_size)


def test_external_archives_are_deduplicated_across_files(spark, tmp_path):
    http_header = b"HTTP/1.0 404 Not Found\r\n\r\n"
    payload = bytes(range(256))
    source = tmp_path / "source"
    target = tmp_path / "target"
    source.mkdir()
    first = build_external_record("warcinfo", "i", b"x") + build_external_record(
        "response", "a", http_header + payload
    )
    second = build_external_record(
        "response", "b", http_header + payload
    ) + build_external_record("revisit", "c", http_header)
    (source / "1.warc.gz").write_bytes(first)
    (source / "2.warc.gz").write_bytes(second)
    warc.deduplicate_archives(spark, str(source), str(target))
    records = read_warc_reference(target)
    assert sorted(fields["WARC-Target-URI"] for fields, _ in records) == ["a", "b", "c"]
    assert sorted(block for _, block in records) == [
        http_header,
        http_header,
        http_header + payload,
    ]


@pytest.mark.parametrize(
    # Intentionally malformed records.
    "damaged",
    [
        b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc",
        b"WARC/1.1\r\nContent-Length: 1\r\n\r\nabcdefg",
        b"x\r\n\r\n",
    ],
)
def test_rejects_malformed_records(damaged):
    with pytest.raises(ValueError):
        list(warc.split_records([damaged]))
