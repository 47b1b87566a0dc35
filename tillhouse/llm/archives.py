"""Deduplicated WARC archives: each payload is stored once, and later captures are revisit records that reference it.

A *records DataFrame* has the header columns in ``warc_format.HEADER_FIELDS``, the binary ``http_head`` and ``payload``,
and ``payload_bytes`` and ``payload_digest`` (unprefixed SHA-256) computed from the payload. The last three are null for
a revisit until it is resolved. Records are joined on ``declared_digest``, which shuffles only their headers. A
payload's *original* is its first response, ordered by page id (nulls last), then date, then record id.

I/O uses Spark's built-in text source and sink, so any storage that Spark supports works, and a retried task leaves no
partial file. Each task holds one Arrow batch and a few copies of its largest record in memory.
"""

import gzip
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.frames import (
    ARROW_BATCH_BYTES,
    checkpointed,
    temp_column_name,
    configure_text_session,
)
from tillhouse.llm.texts import batch_by_size
from tillhouse.llm.warc_format import (
    HEADER_FIELDS,
    RECORD_MARKER,
    serialize_capture,
    serialize_record,
    parse_capture,
    parse_records,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.folders import FileSystem

WARC_SUFFIX = ".warc.gz"

# The WARC format requires a URL and a date; these placeholders are used when they are unknown.
DEFAULT_URL = "about:blank"
DEFAULT_DATE = "1970-01-01T00:00:00Z"

_BODY_COLUMNS = ("http_head", "payload")
_IS_REVISIT = "record_type = 'revisit'"


def build_response_records(pages: DataFrame, date: str = DEFAULT_DATE) -> DataFrame:
    """Build a response record for each ``page_id``, ``url`` and ``html`` row, with the UTF-8 HTML as its payload.

    Null HTML is treated as empty, a missing URL becomes ``DEFAULT_URL``, and spaces and control characters in URLs are
    percent-encoded. Other columns are ignored. Record ids are content-derived, so duplicate rows yield identical records.
    """
    escaped_chars_sql = r"transform(split(url, ''), it -> if(it RLIKE r'[\x00-\x20\x7F]', '%' || hex(it), it))"
    url = F.expr(
        rf"if(url RLIKE r'[\x00-\x20\x7F]', array_join({escaped_chars_sql}, ''), nullif(url, ''))"
    )
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(url, F.lit(DEFAULT_URL)).alias("url"),
        F.lit(date).alias("date"),
        F.lit("response").alias("record_type"),
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload"),
    )
    null_headers = {
        name: F.lit(None).cast("string")
        for name in HEADER_FIELDS
        if name not in captures.columns
    }
    http_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    return _add_payload_metadata(captures.withColumns(null_headers)).withColumns(
        {
            "record_id": _make_record_id("page_id", "url", "date", "payload_digest"),
            "http_head": F.concat(
                F.lit(http_prefix), F.col("payload_bytes"), F.lit("\r\n\r\n")
            ).cast("binary"),
        }
    )


def mark_revisits(records: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Convert responses that duplicate an original's payload of at least ``min_bytes`` into revisits with new ids.

    Existing revisits are also updated to reference the original, if there is one. Payloads are not shuffled as long as
    the list of revisits is small enough for Spark to broadcast; otherwise they are shuffled once, by record id.
    """
    headers = checkpointed(
        records.select(*HEADER_FIELDS, "payload_bytes", "payload_digest")
    )
    with_originals = lookup_join(
        headers, _get_originals_by_digest(headers, "original"), ["declared_digest"]
    )
    is_duplicate = (
        f"payload_bytes >= {min_bytes} AND payload_digest = original.payload_digest"
    )
    ref_fields = {
        "refers_to_id": "record_id",
        "refers_to_url": "url",
        "refers_to_date": "date",
    }
    ref_col = temp_column_name()
    join_keys = ["record_id", "declared_digest"]
    references = with_originals.filter(
        f"{_IS_REVISIT} OR {is_duplicate} AND record_id <> original.record_id"
    ).select(
        *join_keys,
        F.struct(*[f"original.{name}" for name in ref_fields.values()]).alias(ref_col),
    )
    revisit_columns = {
        column: F.col(ref_col)[name] for column, name in ref_fields.items()
    } | {
        "record_id": F.when(F.expr(_IS_REVISIT), F.col("record_id")).otherwise(
            _make_record_id("record_id")
        ),
        "record_type": F.lit("revisit"),
        **dict.fromkeys(["payload", "payload_bytes", "payload_digest"], F.lit(None)),
    }
    joined_df = records.join(checkpointed(references.distinct()), join_keys, "left")
    updates = {
        name: F.when(F.isnull(ref_col), F.col(name)).otherwise(value)
        for name, value in revisit_columns.items()
    }
    return joined_df.withColumns(updates).drop(ref_col)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit with its original's page id (as ``refers_to``), payload size, digest and ``payload``.

    Drop the payload column first to resolve headers only. These columns stay null for a revisit with no original.
    """
    records_df = checkpointed(records)
    original_col = temp_column_name()
    revisits = lookup_join(
        records_df.filter(_IS_REVISIT),
        _get_originals_by_digest(records_df, original_col),
        ["declared_digest"],
        "left",
    )
    payload_columns = {
        name: F.col(original_col)[name] for name in _get_payload_columns(records_df)
    }
    resolved_df = revisits.withColumns(
        {**payload_columns, "refers_to": F.col(original_col)["page_id"]}
    ).drop(original_col)
    return (
        records_df.filter(f"NOT {_IS_REVISIT}")
        .withColumn("refers_to", F.lit(None).cast("long"))
        .unionByName(resolved_df)
    )


def write_archives(records: DataFrame, folder: str, level: int = 4) -> None:
    """Write one archive per non-empty partition to a new ``folder``, compressing each record at gzip ``level``.

    Each archive starts with a warcinfo record. All headers are regenerated, including the block length and digest.
    """

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_index, rows in enumerate(
            filter(None, (batch.to_pylist() for batch in batches))
        ):
            members = [serialize_capture(row, level) for row in rows]
            data = b"".join(
                members
                if batch_index
                else [_build_warcinfo_record(rows[0], level), *members]
            )
            yield pa.record_batch({"value": [_strip_trailing_zero_byte(data)]})

    configure_text_session(records.sparkSession)
    serialized_df = records.select(*HEADER_FIELDS, *_BODY_COLUMNS).mapInArrow(
        serialize_batches, "value binary"
    )
    serialized_df.select(F.col("value").cast("string")).write.text(
        folder, compression="none", lineSep="\0"
    )
    fs = FileSystem(records.sparkSession, folder)
    for name in fs.names(folder):
        if name.endswith(".txt"):
            fs.publish(
                f"{folder}/{name}", f"{folder}/{name.removesuffix('.txt')}{WARC_SUFFIX}"
            )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read responses and revisits from all ``.warc.gz`` files under ``folder``, with the file path in ``archive``.

    Each archive is streamed through a single task, regardless of size. A truncated or malformed archive fails the job.
    """
    schema = pa.schema(
        {
            **dict.fromkeys(["archive", *HEADER_FIELDS], pa.string()),
            **dict.fromkeys(_BODY_COLUMNS, pa.binary()),
        }
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fragments = (
            fragment
            for batch in batches
            for fragment in zip(*batch.to_pydict().values())
        )
        rows = (
            parse_capture(fields, block) | {"archive": archive}
            for archive, archive_fragments in groupby(fragments, itemgetter(0))
            for fields, block in parse_records(
                map(itemgetter(1), archive_fragments), archive
            )
            if fields.get("warc-type") in ("response", "revisit")
        )
        for row_batch in batch_by_size(
            rows, ARROW_BATCH_BYTES, lambda row: 1000 + len(row["payload"] or b"")
        ):
            yield pa.RecordBatch.from_pylist(row_batch, schema)

    configure_text_session(spark)
    raw_df = spark.read.text(
        folder,
        lineSep=RECORD_MARKER.decode(),
        pathGlobFilter=f"*{WARC_SUFFIX}",
        recursiveFileLookup=True,
    )
    schema_ddl = ", ".join(f"{field.name} {field.type}" for field in schema)
    records = raw_df.select(
        "_metadata.file_path", F.col("value").cast("binary")
    ).mapInArrow(parse_batches, schema_ddl)
    return _add_payload_metadata(
        records.withColumn("page_id", F.col("page_id").try_cast("long"))
    )


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_bytes: int = 100
) -> None:
    """Deduplicate the archives under ``source`` (e.g. several crawls) and write responses and revisits to ``target``."""
    write_archives(mark_revisits(read_archives(spark, source), min_bytes), target)


def _add_payload_metadata(records: DataFrame) -> DataFrame:
    with_metadata = records.withColumns(
        {
            "payload_bytes": F.octet_length("payload").cast("long"),
            "payload_digest": F.sha2("payload", 256),
        }
    )
    return with_metadata.withColumn(
        "declared_digest",
        F.expr("coalesce(declared_digest, 'sha256:' || payload_digest)"),
    )


def _get_payload_columns(records: DataFrame) -> list[str]:
    return [
        name
        for name in ("payload_bytes", "payload_digest", "payload")
        if name in records.columns
    ]


def _get_originals_by_digest(records: DataFrame, alias: str) -> DataFrame:
    """Return the original for each declared digest as a struct. Map-side partial aggregation avoids hot keys."""
    sort_key = F.struct(
        F.isnull("page_id"),
        "page_id",
        "date",
        "record_id",
        "url",
        *_get_payload_columns(records),
    )
    return (
        records.filter(f"NOT {_IS_REVISIT}")
        .groupBy("declared_digest")
        .agg(F.min(sort_key).alias(alias))
    )


def _make_record_id(*columns: str) -> Column:
    """Build a deterministic version 8 UUID from ``columns``, so that task retries produce the same id."""
    digest = F.sha2(F.concat_ws(" ", *columns), 256)
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _build_warcinfo_record(first_record: dict[str, object], level: int) -> bytes:
    record_id = (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, str(first_record['record_id'])).urn}>"
    )
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id,
        "WARC-Date": first_record["date"],
    }
    block = b"software: tillhouse\r\nformat: WARC File Format 1.1\r\n"
    return serialize_record(
        fields | {"Content-Type": "application/warc-fields"}, block, level
    )


def _strip_trailing_zero_byte(members: bytes) -> bytes:
    """Strip the final zero byte from gzip members; the text sink adds it back as the line separator.

    A member ends with the most significant byte of its uncompressed size. If that byte is nonzero (16 MB and up), an
    empty member is appended first.
    """
    return (
        members if members.endswith(b"\0") else members + gzip.compress(b"", mtime=0)
    )[:-1]
