import gzip
import hashlib
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_TEXTS
from tillhouse.llm.archives import (
    deduplicate_archives,
    mark_revisits,
    build_response_records,
    read_archives,
    resolve_revisits,
    write_archives,
)

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic page with embedded WARC content, so that record markers and blank lines occur inside a payload.
EMBEDDED_WARC_TEXT = (
    "﻿WWARC/WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n"
    * 3
    + "WARC"
)


def pages(spark, htmls, first_id=0):
    input_rows = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate(htmls, first_id)
    ]
    return spark.createDataFrame(input_rows, PAGES_SCHEMA).repartition(3)


def parse_warc_records(archive: Path) -> list[tuple[dict, bytes]]:
    """Return the header fields and content block of each gzip member, asserting that it is exactly one record."""
    data, records = archive.read_bytes(), []
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        header, _, body = decompressor.decompress(data).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (
            decompressor.eof
            and version == "WARC/1.1"
            and body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert (
            fields["WARC-Block-Digest"]
            == f"sha256:{hashlib.sha256(body[:-4]).hexdigest()}"
        )
        records.append((fields, body[:-4]))
        data = decompressor.unused_data
    return records


def build_external_record(record_type: str, block: bytes, *header_lines: str) -> bytes:
    header = "\r\n".join(
        [
            "WARC/1.0",
            f"warc-type: {record_type}",
            *header_lines,
            f"Content-Length: {len(block)}",
        ]
    )
    return gzip.compress(header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def test_round_trip_preserves_and_deduplicates_payloads(spark, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS,
        "x" * 99,
        "é" * 50,
        EMBEDDED_WARC_TEXT,
        "long " * 400_000,
    ] * 2 + ["hot" * 50] * 300
    pages_df = pages(spark, htmls).withColumns(
        dict.fromkeys(["payload", "date", "record_id", "a.b"], F.lit(1))
    )
    write_archives(
        mark_revisits(build_response_records(pages_df)), str(tmp_path / "out")
    )
    stored_df = read_archives(spark, str(tmp_path / "out"))

    payloads = [(html or "").encode() for html in htmls]
    original_ids = [
        payloads.index(payload) if len(payload) >= 100 else page_id
        for page_id, payload in enumerate(payloads)
    ]
    expected = {
        page_id: (
            payload,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            None if original_id == page_id else original_id,
        )
        for page_id, (payload, original_id) in enumerate(zip(payloads, original_ids))
    }
    resolved_df = resolve_revisits(stored_df).select(
        "page_id", "payload", "payload_bytes", "payload_digest", "refers_to"
    )
    assert {row[0]: row[1:] for row in resolved_df.collect()} == expected
    assert {
        row.page_id for row in stored_df.filter("payload IS NOT NULL").collect()
    } == set(original_ids)


def test_archives_conform_to_warc_format(spark, tmp_path):
    html = "<p>" + "same " * 30
    input_rows = [
        (2, "http://b/ x\r\nWARC/1.1", html),
        (1, "http://a/é", html),
        (None, None, html),
    ]
    write_archives(
        mark_revisits(
            build_response_records(spark.createDataFrame(input_rows, PAGES_SCHEMA))
        ).coalesce(1),
        str(tmp_path / "out"),
    )
    (archive,) = (tmp_path / "out").glob("*.warc.gz")
    (warcinfo, _), *captures = parse_warc_records(archive)
    by_url = {fields["WARC-Target-URI"]: (fields, block) for fields, block in captures}

    original, block = by_url.pop("http://a/é")
    assert (warcinfo["WARC-Type"], original["WARC-Type"]) == (
        "warcinfo",
        "response",
    ) and block.endswith(html.encode())
    assert set(by_url) == {"http://b/%20x%0D%0AWARC/1.1", "about:blank"}
    for fields, http_header in by_url.values():
        assert fields["WARC-Type"] == "revisit" and fields["WARC-Profile"].endswith(
            "identical-payload-digest"
        )
        assert (
            fields["WARC-Refers-To"] == original["WARC-Record-ID"]
            and http_header + html.encode() == block
        )
    assert len({fields["WARC-Record-ID"] for fields, _ in captures}) == 3


def test_merged_crawls_point_all_revisits_to_one_original(spark, tmp_path):
    htmls = ["a" * 200, "a" * 200, "b" * 200]
    for crawl, first_id in (("old", 0), ("new", 10)):
        write_archives(
            mark_revisits(build_response_records(pages(spark, htmls, first_id))),
            str(tmp_path / "crawls" / crawl),
        )
    deduplicate_archives(spark, str(tmp_path / "crawls"), str(tmp_path / "merged"))
    merged_df = read_archives(spark, str(tmp_path / "merged"))
    record_ids = dict(rows(merged_df, "page_id", "record_id"))
    expected = {
        0: None,
        1: record_ids[0],
        2: None,
        10: record_ids[0],
        11: record_ids[0],
        12: record_ids[2],
    }
    assert dict(rows(merged_df, "page_id", "refers_to_id")) == expected


def test_external_archives_resolve_revisits_by_declared_digest(spark, tmp_path):
    http_header = b"HTTP/1.0 200 OK\nServer: x\n\n"
    digest = "WARC-Payload-Digest:\r\n sha1:MADEUP"
    records = [
        build_external_record("request", b"GET / HTTP/1.0\r\n\r\n"),
        build_external_record(
            "response",
            http_header + b"\xff\x00\n\nbytes",
            digest,
            "WARC-Record-ID: <a>",
        ),
        build_external_record("revisit", http_header, digest, "WARC-Record-ID: <b>"),
        build_external_record(
            "revisit", b"", "WARC-Payload-Digest: sha1:ELSEWHERE", "WARC-Record-ID: <c>"
        ),
    ]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(records))
    resolved_df = resolve_revisits(mark_revisits(read_archives(spark, str(tmp_path))))
    payload = b"\xff\x00\n\nbytes"
    expected = [("<a>", None, payload), ("<b>", "<a>", payload), ("<c>", None, None)]
    assert rows(resolved_df, "record_id", "refers_to_id", "payload") == expected


def test_truncated_archive_raises(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort")
    )
    with pytest.raises(PythonException, match="ends inside a record"):
        read_archives(spark, str(tmp_path)).count()


def test_duplicate_rows_are_treated_as_the_same_capture(spark):
    pages_df = pages(spark, ["a" * 100] * 2)
    marked_df = mark_revisits(build_response_records(pages_df.union(pages_df)))
    assert (
        rows(marked_df, "page_id", "record_type")
        == [(0, "response")] * 2 + [(1, "revisit")] * 2
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(
        mark_revisits(build_response_records(pages(spark, []))), str(tmp_path / "out")
    )
    assert resolve_revisits(read_archives(spark, str(tmp_path / "out"))).count() == 0
