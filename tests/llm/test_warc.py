from __future__ import annotations

import base64
import gzip
import hashlib
import random
import re
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from farelane.llm import queries_sql, warc, warc_format
from farelane.llm.__main__ import main
from farelane.session import create_local_dataframe
from farelane.sources.tables import read_parquet
from tests.llm.corpus import collect_by_key, run_corpus_sql, read_column_by_key
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string, html string, payload int"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_catalog(pages: dict, min_bytes: int = 0) -> dict:
    payloads = {page_id: (html or "").encode() for page_id, html in pages.items()}
    id_by_payload = {
        payload: page_id
        for page_id, payload in sorted(payloads.items())
        if len(payload) >= min_bytes
    }
    canonical_ids = {
        page_id: id_by_payload.get(payload, page_id)
        for page_id, payload in payloads.items()
    }
    types_and_refs = {
        page_id: (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        for page_id, canonical_id in canonical_ids.items()
    }
    return {
        page_id: (len(payload), digest(payload), *types_and_refs[page_id], "ok")
        for page_id, payload in payloads.items()
    }


def collect_catalog(records_df) -> dict:
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "status",
    ]
    return collect_by_key(warc.catalog(records_df).select(columns))


def make_warc_record(block: bytes, **fields: object) -> bytes:
    header_names = {
        name: "Content-Type" if name == "Content" else f"WARC-{name.replace('_', '-')}"
        for name in fields
    }
    header = "".join(
        f"{header_names[name]}: {value}\r\n" for name, value in fields.items()
    )
    return (
        f"WARC/1.0\r\n{header}content-length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


@given(st.binary(max_size=200), st.integers(1, 50))
def test_chunked_transfer_encoding_round_trips(payload, chunk_bytes):
    message = warc_format.build_http_header("text/html") + warc_format.encode_chunked(
        payload, chunk_bytes
    )
    assert warc_format.extract_http_payload(message) == payload


def test_corruption_is_reported_per_record(spark, tmp_path):
    # Synthetic data: third-party archives with out-of-order, duplicate, missing and corrupt segments.
    http_header = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    content_type = "application/http; msgtype=response"
    message = (
        http_header
        + b"5;name=value\r\nhello\r\nA\r\n, chunked!\r\n0\r\nTrailer: x\r\n\r\n"
    )

    def make_segments(record_id: str, total_length: int = len(message)) -> list[bytes]:
        continuation_fields = {"Type": "continuation", "Segment_Origin_ID": record_id}
        return [
            make_warc_record(
                message[:52],
                Type="response",
                Record_ID=record_id,
                Segment_Number=1,
                Content=content_type,
            ),
            make_warc_record(message[52:70], **continuation_fields, Segment_Number=2),
            make_warc_record(
                message[70:],
                **continuation_fields,
                Segment_Number=3,
                Segment_Total_Length=total_length,
            ),
        ]

    unsegmented_records = [
        make_warc_record(b"note", Type="resource", Record_ID="\r\n folded"),
        make_warc_record(
            b"HTTP/1.0 200 OK\r\n\r\nplain",
            Type="response",
            Record_ID="plain",
            Content=content_type,
        ),
        make_warc_record(
            http_header + b"9\r\nshort\r\n",
            Type="response",
            Record_ID="chunks",
            Content=content_type,
        ),
        make_warc_record(
            b"abc",
            Type="resource",
            Record_ID="digest",
            Payload_Digest=f"sha1:{digest(b'other')}",
        ),
        make_warc_record(b"", Type="revisit", Record_ID="orphan", Refers_To="gone"),
    ]
    invalid_segments = [
        *make_segments("gap")[::2],
        *make_segments("headless")[1:],
        *make_segments("endless")[:2],
        *make_segments("long", 5),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            [*make_segments("good")[:0:-1], *invalid_segments, *unsegmented_records]
        )
        + make_warc_record(b"cut off")[:-7]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, make_segments("good")[:2]))
    )
    records_df = warc.read_archives(spark, str(tmp_path))
    assert collect_by_key(records_df.select("record_id", "status", "payload")) == {
        "good": ("ok", b"hello, chunked!"),
        "folded": ("ok", b"note"),
        "plain": ("ok", b"plain"),
        "orphan": ("ok", None),
        **dict.fromkeys(["gap", "headless", "endless"], ("missing_segment", None)),
        "long": ("wrong_length", None),
        "chunks": ("bad_framing", None),
        "digest": ("wrong_digest", b"abc"),
        None: ("unreadable", None),
    }
    assert (
        collect_by_key(warc.catalog(records_df).select("record_id", "status"))["orphan"]
        == "unresolved"
    )


def test_empty_input(spark, output):
    warc.write_archives(create_local_dataframe(spark, [], PAGES_SCHEMA), output)
    assert collect_catalog(warc.read_archives(spark, output)) == {}


def test_cli_query_lists_every_page(spark, medium_dir, output):
    main(["archived_pages", "--data-dir", medium_dir, "--output", output])
    pages_df = read_parquet(spark, output)
    assert collect_by_key(pages_df) == expected_catalog(
        read_column_by_key(medium_dir, "pages", "page_id", "html")
    )
    assert_same_rows(pages_df, run_corpus_sql(queries_sql.ARCHIVED_PAGES, medium_dir))
