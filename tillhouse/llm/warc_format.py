"""Executor-side serialization and parsing of individual WARC 1.1 (ISO 28500) records."""

import gzip
import hashlib
import re
from collections.abc import Iterator, Mapping

RECORD_MARKER = b"WARC/"
BLANK_LINE = b"\r\n\r\n"

# Maps each column of a records table to its WARC header field. Page-ID is an extension field.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "Page-ID",
    "declared_digest": "WARC-Payload-Digest",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
# Standard identifiers for a revisit with an unchanged payload, and for a block containing an HTTP response.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"

_FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")
_HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")


def serialize_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as its own gzip member, so it can be read directly by offset. Null fields are omitted."""
    computed_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}"
        for name, value in {**fields, **computed_fields}.items()
        if value is not None
    )
    return gzip.compress(
        b"".join(
            [RECORD_MARKER, b"1.1", header.encode(), BLANK_LINE, block, BLANK_LINE]
        ),
        compression_level,
        mtime=0,
    )


def serialize_capture(row: Mapping[str, object], compression_level: int) -> bytes:
    """Serialize a row of a records table as a response record, or as a revisit record with only the HTTP headers."""
    fields = {field: row[column] for column, field in HEADER_FIELDS.items()}
    fields["WARC-Profile"] = (
        IDENTICAL_PAYLOAD_PROFILE if row["record_type"] == "revisit" else None
    )
    fields["Content-Type"] = HTTP_RESPONSE_CONTENT_TYPE if row["http_head"] else None
    return serialize_record(
        fields, row["http_head"] + (row["payload"] or b""), compression_level
    )


def parse_records(
    chunks: Iterator[bytes], archive: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields, keyed by lowercase name, and content block of each record in an archive.

    ``chunks`` is the archive split on ``RECORD_MARKER``. The marker can also occur inside a record, so chunks are
    rejoined until the declared content length is reached.
    """

    def read_next_chunk() -> bytes:
        if (chunk := next(chunks, None)) is None:
            raise ValueError(f"{archive} ends inside a record.")
        return chunk

    if next(chunks, b""):
        raise ValueError(f"{archive} does not begin with a WARC record.")
    for first_chunk in chunks:
        parts = [first_chunk]
        while BLANK_LINE not in parts[-1]:
            parts.append(read_next_chunk())
        header, _, block_prefix = RECORD_MARKER.join(parts).partition(BLANK_LINE)
        lines = (
            line.partition(":")
            for line in _FOLDED_LINE_PATTERN.sub(
                " ", header.decode(errors="replace")
            ).split("\r\n")[1:]
        )
        fields = {name.lower(): value.strip(" \t") for name, _, value in lines}

        content_length = int(fields.get("content-length", 0))
        parts = [block_prefix]
        bytes_read = len(block_prefix)
        while bytes_read < content_length + len(BLANK_LINE):
            parts.append(read_next_chunk())
            bytes_read += len(RECORD_MARKER) + len(parts[-1])
        block = RECORD_MARKER.join(parts)
        if block[content_length:] != BLANK_LINE:
            raise ValueError(
                f"{archive} holds a record that is not as long as it declares."
            )
        yield fields, block[:content_length]


def parse_capture(fields: Mapping[str, str], block: bytes) -> dict[str, object]:
    """Parse a response or revisit record into a row. A block without HTTP headers is treated entirely as payload."""
    row = {column: fields.get(field.lower()) for column, field in HEADER_FIELDS.items()}
    body_offset = (
        _HTTP_HEADER_END_PATTERN.search(block).end()
        if block.startswith(b"HTTP/")
        else 0
    )
    return row | {
        "http_head": block[:body_offset],
        "payload": block[body_offset:] if row["record_type"] == "response" else None,
    }
