"""Test WARC write/read round trips and the handling of deliberately corrupted archives."""

import gzip
from base64 import b32encode
from collections import Counter
from hashlib import sha1
from pathlib import Path
from random import Random

import pytest

from starcast.llm import warc_format
from starcast.llm.warc import (
    ArchiveLayout,
    measure_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from starcast.staging import stage
from tests.llm.support import random_text, table, add_conflicting_columns
from tests.support.sessions import session_with_low_limits

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(block: bytes, **fields) -> bytes:
    field_lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header = f"WARC/1.0\r\n{field_lines}Content-Type: application/http\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.mark.parametrize(
    "body, payload",
    [
        (b"0\r\n\r\n", b""),
        (
            b"2;note=1\r\n\r\n\r\nA \r\n0123456789\r\n000\r\nTrailer: x\r\n\r\n",
            b"\r\n0123456789",
        ),
        (b"3\r\nab\r\n0\r\n\r\n", None),
        (b"2\r\nab\r\n", None),
        (b"zz\r\nab\r\n0\r\n\r\n", None),
    ],
)
def test_chunked_framing(body, payload):
    assert warc_format.decode_chunked(body) == payload


@pytest.mark.parametrize("gzipped", [False, True])
def test_round_trip_preserves_pages(spark, output, gzipped):
    rng = Random(15)
    rows = [
        (n, f"http://example.com/{n}", random_text(rng, n, "é 語 🙂 a\r\n"))
        for n in range(1, 40)
    ]
    rows += [(n, "http://example.com/", "<p>copy</p>" * 30) for n in range(100, 140)]
    rows += [
        (-1, None, None),
        (-2, "http://example.com/", ""),
        (None, "u", "<p>copy</p>" * 30),
    ]
    rows += [(50, "u", "\r\n\r\nWARC/1.1\r\n0\r\n\r\n\x00" * 20)] * 2 + [
        (51, "u", "x" * 100_000)
    ]
    session = session_with_low_limits(spark) if gzipped else spark
    layout = ArchiveLayout(
        chunk_bytes=37, segment_bytes=151, records_per_file=97, gzipped=gzipped
    )
    write_archives(
        add_conflicting_columns(table(session, rows, PAGES_SCHEMA), "payload"),
        output,
        layout,
    )
    assert len(list(Path(output).glob("part-*"))) > 5

    records = stage(read_archives(session, output))
    actual = resolve_revisits(records, "page_id", "payload").collect()
    assert {row.status for row in actual} == {"ok"}
    pages = [
        (row.page_id, row.url, (row.original or row).payload.decode()) for row in actual
    ]
    assert Counter(pages) == Counter(
        (page_id, url, html or "") for page_id, url, html in rows
    )
    for row, (*_, html) in zip(actual, pages):
        assert (
            row.declared_digest
            == f"sha1:{b32encode(sha1(html.encode()).digest()).decode()}"
        )
    revisits = {
        row.page_id: row.original.page_id
        for row in actual
        if row.record_type == "revisit"
    }
    assert revisits == dict.fromkeys([*range(100, 139), None], 139) | {-2: -1}


def test_small_payloads_skip_deduplication_and_urls_cannot_inject_headers(
    spark, output
):
    rows = [
        (n, "u\r\nWARC-Type: x", html)
        for n, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    write_archives(
        table(spark, rows, PAGES_SCHEMA), output, ArchiveLayout(min_revisit_bytes=3)
    )
    actual = read_archives(spark, output).orderBy("page_id").collect()
    assert [row.record_type for row in actual] == [
        "response",
        "response",
        "revisit",
        "response",
    ]
    assert {row.url for row in actual} == {"u%0D%0AWARC-Type: x"}


def test_reports_corruption_per_record(spark, tmp_path):
    message = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n3\r\n\xff\x00b\r\n0\r\n\r\n"

    def make_segments(
        record_id: str, block: bytes = message, length_error: int = 0
    ) -> list[bytes]:
        last_segment_fields = {
            "Segment_Number": 3,
            "Segment_Total_Length": len(block) + length_error,
        }
        return [
            make_warc_record(block[:20], Record_ID=record_id, Segment_Number=1),
            make_warc_record(
                block[20:51], Segment_Origin_ID=record_id, Segment_Number=2
            ),
            make_warc_record(
                block[51:], Segment_Origin_ID=record_id, **last_segment_fields
            ),
        ]

    records = [
        *make_segments("whole") + make_segments("whole")[1:],
        *make_segments("gap")[::2],
        *make_segments("endless")[:2],
        *make_segments("headless")[1:],
        *make_segments("miscounted", length_error=1),
        *make_segments("rival") + make_segments("rival", message.upper())[1:2],
        *make_segments("huge", message * 9),
        *make_segments("unframed", message[:-5]),
    ]
    Random(16).shuffle(records)
    plain_record = make_warc_record(b"HTTP/1.1 200 OK\r\n\r\nplain", Record_ID="plain")
    truncated_record = make_warc_record(message, Record_ID="cut")[:-30]
    (tmp_path / "a.warc").write_bytes(
        b"".join([*records[::2], b"noise\nnoise\n", plain_record, truncated_record])
    )
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))

    actual = read_archives(spark, str(tmp_path), max_record_bytes=200)
    assert Counter(
        actual.select("record_id", "status", "payload").collect()
    ) == Counter(
        [
            *(("whole", "ok", b"\xff\x00b"), ("plain", "ok", b"plain")),
            *(
                (record_id, "incomplete", None)
                for record_id in ("gap", "endless", None)
            ),
            *(("miscounted", "wrong_length", None), ("rival", "conflicting", None)),
            *(("huge", "oversized", None), ("unframed", "bad_framing", None)),
            *((None, "malformed", None), ("cut", "malformed", None)),
        ]
    )


def test_oversized_records_and_their_revisits_have_exact_size_and_digest(spark, output):
    long_html = random_text(Random(17), 2_000, "é 語 a\r\n")
    rows = [
        (1, "u", long_html),
        (2, "u", long_html),
        (3, "u", "short"),
        (4, "u", long_html + "!"),
    ]
    write_archives(
        table(spark, rows, PAGES_SCHEMA), output, ArchiveLayout(0, 37, 151, 97)
    )
    actual = (
        measure_archives(spark, output, max_record_bytes=1_000)
        .orderBy("page_id")
        .collect()
    )
    assert [row.refers_to for row in actual] == [2, None, None, None]
    for row, (*_, html) in zip(actual, rows):
        size_and_digest = (
            len(html.encode()),
            b32encode(sha1(html.encode()).digest()).decode(),
        )
        assert (row.status, row.payload_bytes, row.payload_digest) == (
            "ok",
            *size_and_digest,
        )


@pytest.mark.parametrize("max_record_bytes", [10, 1_000])
def test_revisit_inherits_status_of_original_record(spark, tmp_path, max_record_bytes):
    # Each synthetic record uses its expected status as its record ID.
    message = warc_format.HTTP_RESPONSE_HEADER + b"3\r\nabc\r\n0\r\n\r\n"
    remainder = message[20:]
    total_length = len(message)
    continuations = {
        "ok": [(remainder, 2, total_length)] * 2,
        "incomplete": [(remainder, 3, total_length)],
        "wrong_length": [(remainder, 2, total_length + 1)],
        "conflicting": [
            (remainder, 2, total_length),
            (remainder.upper(), 2, total_length),
        ],
        "bad_framing": [(remainder[:-5], 2, total_length - 5)],
    }
    records = [
        make_warc_record(b"", Type="revisit", Record_ID="orphan", Refers_To="absent")
    ]
    for status, segments in continuations.items():
        records.append(
            make_warc_record(
                b"", Type="revisit", Record_ID=f"{status} again", Refers_To=status
            )
        )
        records.append(
            make_warc_record(
                message[:20], Type="response", Record_ID=status, Segment_Number=1
            )
        )
        records += [
            make_warc_record(
                block,
                Segment_Origin_ID=status,
                Segment_Number=n,
                Segment_Total_Length=length,
            )
            for block, n, length in segments
        ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    actual = measure_archives(spark, str(tmp_path), max_record_bytes).collect()
    expected = {(status, 3 if status == "ok" else None): 2 for status in continuations}
    expected["unresolved", None] = 1
    assert Counter((row.status, row.payload_bytes) for row in actual) == expected
    assert all((row.status == "ok") == bool(row.payload_digest) for row in actual)


def test_empty_table(spark, output):
    write_archives(table(spark, [], PAGES_SCHEMA), output)
    assert read_archives(spark, output).count() == 0
