"""Write web pages to WARC archives and read them back, reassembling segmented records.

A large record is written as a first segment plus `continuation` records, which may be in different
files. The reader groups segments by origin id, sorts them by segment number and validates the total
length. Chunked transfer encoding is decoded last, because a chunk may span two segments.
Unsegmented records are decoded in the task that reads them, so their payloads are never shuffled.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm import warc_format
from farelane.llm.frames import (
    MAX_SLICE_BYTES,
    hint_shuffle_hash,
    map_partitions,
    deduplicate_by_id,
)
from farelane.llm.warc_format import FramingError, number
from farelane.operators.lookup import salted_join
from farelane.session import Materializer, materialize_as_parquet, working_tables

# The reader loads whole files, so cap the total size of the record blocks in each archive.
ARCHIVE_BYTES = 64 * 1024 * 1024

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = warc_format.build_http_header("text/html; charset=utf-8")
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_MAX_SEGMENT_BYTES = 8 * 1024 * 1024


class _Record(NamedTuple):
    record_id: str | None = None
    record_type: str | None = None
    page_id: int | None = None
    url: str | None = None
    captured_at: str | None = None
    content_type: str | None = None
    refers_to_record: str | None = None
    payload_digest: str | None = None
    archive: str | None = None
    status: str = "ok"
    origin_id: str | None = None
    segment: int | None = None
    total_length: int | None = None
    payload: bytes | None = None


_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, captured_at string, content_type string, "
    "refers_to_record string, payload_digest string, archive string, status string, "
    "origin_id string, segment bigint, total_length bigint, payload binary"
)


def write_archives(
    pages: DataFrame,
    path: str,
    revisit_min_bytes: int = 0,
    segment_bytes: int = 16 * 1024,
    chunk_bytes: int = 4096,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of `pages(page_id, url, html)` to gzipped archives in the new directory `path`.

    Identical payloads of at least `revisit_min_bytes` are deduplicated: the page with the largest id is
    a `response` record and the rest are `revisit` records. Null html becomes an empty payload, a null
    url becomes `about:blank`, and unsafe URL characters are percent-encoded. Pages with a null id are
    dropped. For duplicate ids, the row whose html sorts last is kept. Other columns are ignored.
    """
    if not (0 < segment_bytes <= _MAX_SEGMENT_BYTES and chunk_bytes > 0):
        raise ValueError(
            f"Segments take 1 to {_MAX_SEGMENT_BYTES} bytes, and chunks at least 1."
        )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _Writer(uuid.uuid4(), warc_date, segment_bytes, chunk_bytes)
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    pages = deduplicate_by_id(
        pages.select("page_id", "url", payload), "page_id", "payload"
    )
    with working_tables(pages.sparkSession) as materializer:
        members = map_partitions(
            _with_originals(pages, revisit_min_bytes, materializer),
            writer.members,
            "member binary",
        )
        # Spark's text writer preserves raw bytes and commits files atomically, but appends a line separator
        # to each row. A gzip member under 16 MB ends in a zero byte, so strip it and use it as the separator.
        output_df = members.select(
            F.substr("member", F.lit(1), F.length("member") - 1).cast("string")
        )
        output_df.write.options(maxRecordsPerFile=ARCHIVE_BYTES // segment_bytes).text(
            path, "none", lineSep="\0"
        )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives under `path`, returning one row per logical record.

    The columns are `record_id`, `record_type`, `page_id`, `url`, `captured_at`, `content_type`,
    `refers_to_record`, `payload_digest` (Base32 SHA-1), `archive`, `status` and `payload`, which
    is null for revisit records. Duplicate segments are dropped.

    Corrupt data never fails the job. Instead, `status` changes from `ok` to `missing_segment`,
    `wrong_length` or `bad_framing` (all with a null payload), or to `wrong_digest`. If parsing cannot
    continue, the remainder of the archive is reported as a single row with status `unreadable`.
    """
    archives = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    records = map_partitions(
        archives.select("path", "content"), _parse_archives, _RECORD_SCHEMA
    )
    is_segment = F.col("origin_id").isNotNull()
    reassembled = map_partitions(
        _reassemble_segments(records.filter(is_segment)),
        _decode_batches,
        _RECORD_SCHEMA,
    )
    return (
        records.filter(~is_segment)
        .unionByName(reassembled)
        .drop("origin_id", "segment", "total_length")
    )


def catalog(records: DataFrame) -> DataFrame:
    """Replace `payload` with `payload_bytes` in the output of `read_archives` and resolve revisit records.

    Each revisit gets the original record's payload size, and its page id as `refers_to`.
    The status is set to `unresolved` if no valid record matches the referenced id and digest.
    """
    metadata_df = materialize_as_parquet(
        records.withColumn("payload_bytes", F.length("payload").cast("bigint")).drop(
            "payload"
        )
    )
    originals = (
        metadata_df.filter(
            (F.col("status") == "ok") & F.col("payload_bytes").isNotNull()
        )
        .groupBy(F.col("record_id").alias("refers_to_record"), "payload_digest")
        .agg(
            F.max("page_id").alias("refers_to"),
            F.max("payload_bytes").alias("original_bytes"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    resolved_cols = {
        "payload_bytes": F.col("original_bytes"),
        "status": F.when(F.col("original_bytes").isNull(), "unresolved").otherwise(
            F.col("status")
        ),
    }
    revisits = salted_join(
        metadata_df.filter(is_revisit),
        ["refers_to_record", "payload_digest"],
        originals,
    )
    revisits = revisits.withColumns(resolved_cols).drop("original_bytes")
    return metadata_df.filter(~is_revisit).unionByName(
        revisits, allowMissingColumns=True
    )


def _with_originals(
    pages: DataFrame, min_bytes: int, materializer: Materializer
) -> DataFrame:
    """Add an `original` column with the id and url of the canonical page for each duplicated payload."""
    hashed_pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    groups = (
        hashed_pages.filter(F.length("payload") >= min_bytes)
        .groupBy("content")
        .agg(
            F.count("*").alias("count"),
            F.max(F.struct("page_id", "url")).alias("original"),
        )
    )
    groups = materializer(groups.filter(F.col("count") > 1))
    return salted_join(
        hashed_pages, ["content"], hint_shuffle_hash(groups.drop("count")), sizes=groups
    ).drop("content")


@dataclass(frozen=True)
class _Writer:
    """WARC serializer. Record ids are derived from `collection` and the page id, so task retries are idempotent."""

    collection: uuid.UUID
    date: str
    segment_bytes: int
    chunk_bytes: int

    def members(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        records = (
            record for page in _rows(batches) for record in self._records(**page)
        )
        return _to_column_batches(
            (warc_format.encode_gzip_record(fields, block),)
            for fields, block in records
        )

    def _records(
        self, page_id: int, url: str | None, payload: bytes, original: dict | None
    ) -> Iterator[tuple[dict, bytes]]:
        common_fields = {"WARC-Date": self.date, "WARC-Target-URI": _encode_uri(url)}
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": self._record_id(page_id),
            **common_fields,
            "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
            "Content-Type": "application/http;msgtype=response",
            "Page-ID": page_id,
        }
        if original and original["page_id"] != page_id:
            revisit_fields = {
                "WARC-Type": "revisit",
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": self._record_id(original["page_id"]),
                "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
                "WARC-Refers-To-Date": self.date,
            }
            yield fields | revisit_fields, _HTTP_HEADER
            return
        block = _HTTP_HEADER + warc_format.encode_chunked(payload, self.chunk_bytes)
        first, *rest = [
            block[i : i + self.segment_bytes]
            for i in range(0, len(block), self.segment_bytes)
        ]
        yield fields | ({"WARC-Segment-Number": 1} if rest else {}), first
        for segment_number, part in enumerate(rest, start=2):
            continuation_fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": self._record_id(page_id, segment_number),
                **common_fields,
                "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
                "WARC-Segment-Number": segment_number,
            }
            yield continuation_fields | (
                {"WARC-Segment-Total-Length": len(block)}
                if segment_number > len(rest)
                else {}
            ), part

    def _record_id(self, page_id: int, segment_number: int = 1) -> str:
        return f"<{uuid.uuid5(self.collection, f'{page_id}/{segment_number}').urn}>"


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    archives = (pair for batch in batches for pair in zip(*batch.columns, strict=True))
    return _to_column_batches(
        record
        for path, content in archives
        for record in _iter_archive_records(path.as_py(), content.as_py())
    )


def _iter_archive_records(path: str, archive: bytes) -> Iterator[_Record]:
    """Yield decoded unsegmented records, and segments with an `origin_id` and their raw block as the payload."""
    try:
        for fields, block in warc_format.read_records(archive):
            algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
            record = _Record(
                record_id=fields.get("warc-record-id"),
                record_type=fields.get("warc-type"),
                page_id=number(fields.get("page-id")),
                url=fields.get("warc-target-uri"),
                captured_at=fields.get("warc-date"),
                content_type=fields.get("content-type"),
                refers_to_record=fields.get("warc-refers-to"),
                payload_digest=(
                    digest.upper()
                    if algorithm.lower() == "sha1" and len(digest) == 32
                    else None
                ),
                archive=path,
                segment=number(fields.get("warc-segment-number")),
                total_length=number(fields.get("warc-segment-total-length")),
                payload=block,
            )
            origin_id = fields.get(
                "warc-segment-origin-id",
                None if record.segment is None else record.record_id,
            )
            yield (
                _decode_record(record)
                if origin_id is None
                else record._replace(origin_id=origin_id)
            )
    except FramingError:
        yield _Record(archive=path, status="unreadable")


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Merge segments by origin id, keeping the first segment's fields. Group size is bounded by one record."""
    first_segment = F.min_by(F.struct(*segments.drop("payload").columns), "segment")
    parts = F.array_sort(
        F.collect_list(
            F.struct("segment", F.col("payload").cast("string").alias("block"))
        )
    )
    grouped = (
        segments.dropDuplicates(["origin_id", "segment"])
        .groupBy("origin_id")
        .agg(
            first_segment.alias("head"),
            parts.alias("parts"),
            F.max("total_length").alias("total_length"),
        )
        .withColumn("block", F.array_join("parts.block", "").cast("binary"))
    )
    is_contiguous = F.col("parts.segment") == F.sequence(
        F.lit(1), F.size("parts")
    ).cast("array<bigint>")
    status = (
        F.when(~is_contiguous | F.col("total_length").isNull(), "missing_segment")
        .when(F.length("block") != F.col("total_length"), "wrong_length")
        .otherwise("ok")
    )
    overrides = {
        "record_id": F.col("origin_id"),
        "status": status,
        "payload": F.when(status == "ok", F.col("block")),
    }
    return grouped.select(
        *[
            overrides.get(name, F.col(f"head.{name}")).alias(name)
            for name in _Record._fields
        ]
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    return _to_column_batches(_decode_record(_Record(**row)) for row in _rows(batches))


def _decode_record(record: _Record) -> _Record:
    """Extract the payload from a complete record's block and verify it against the declared digest."""
    if record.status != "ok" or record.record_type == "revisit":
        return record._replace(payload=None)
    payload = record.payload
    if (record.content_type or "").lower().startswith("application/http"):
        try:
            payload = warc_format.extract_http_payload(payload)
        except FramingError:
            return record._replace(status="bad_framing", payload=None)
    digest = _digest(payload)
    status = "ok" if record.payload_digest in (None, digest) else "wrong_digest"
    return record._replace(payload=payload, payload_digest=digest, status=status)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=_URL_SAFE_CHARS)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _to_column_batches(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Transpose rows into size-bounded columnar batches. Row size is estimated from the last (binary) value."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[-1] or b"") + 1024
        if buffered_bytes >= MAX_SLICE_BYTES:
            yield list(zip(*buffer, strict=True))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield list(zip(*buffer, strict=True))
