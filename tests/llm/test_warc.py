"""Tests for WARC reading and writing, using synthetic and deliberately corrupted archives."""

import base64
import gzip
import hashlib
import io
import random
from datetime import UTC, datetime
from itertools import accumulate

import pytest

from rotorwatch.llm import queries, warc
from rotorwatch.llm.warc_format import encode_record, gzip_member, scan_archive
from rotorwatch.session import create_small_dataframe
from tests.llm.support import (
    LONG_TEXT,
    sort_nulls_first,
    read_table_rows,
    with_colliding_columns,
)
from tests.support import rows

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURE_TIME = datetime(2024, 5, 1, tzinfo=UTC)


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def record(block: bytes) -> bytes:
    fields = {"WARC-Type": "resource", "WARC-Record-ID": "<urn:x>", "WARC-Date": "2024"}
    return encode_record(fields, block)


def read(archive: bytes, limit: int = 1 << 20) -> tuple[list[bytes], list[tuple]]:
    spans = list(scan_archive(io.BytesIO(archive), limit))
    ranges = list(dict.fromkeys((span.offset, span.length) for span in spans))
    assert [0, *accumulate(size for _, size in ranges)] == [
        *(offset for offset, _ in ranges),
        len(archive),
    ]
    gaps = [(span.offset, span.length, span.damage) for span in spans if span.damage]
    return [span.record.block for span in spans if span.record], gaps


def test_query_reads_back_all_pages(spark, small_fleet):
    pages = sorted(read_table_rows(small_fleet, "pages", "page_id", "html"))
    expected = [
        (i, len(html.encode()), digest(html), "response", None) for i, html in pages
    ]
    assert rows(queries.archived_pages(spark, small_fleet)) == expected


def test_round_trip_preserves_edge_case_pages_and_revisits(cluster, tmp_path):
    pages = [
        (1, None, None),
        (2, "http://a.test/empty", ""),
        (7, "http://a.test/new\r\nWARC-Type: line/WARC/1.1", "<p>Grüße</p>"),
        *[(3, "http://a.test/twice", "<p>Grüße</p>")] * 2,
        (None, "http://a.test/nameless", "<p>Grüße</p>"),
        (4, "http://a.test/long", LONG_TEXT),
        (5, "http://a.test/nested", "\r\n\r\n" + record(b"inner").decode()),
    ]
    path = str(tmp_path / "odd archives")
    pages_df = with_colliding_columns(
        create_small_dataframe(cluster, pages, PAGES_SCHEMA)
    )
    assert warc.write_archives(
        pages_df, path, CAPTURE_TIME, min_revisit_bytes=1
    ) == len(pages)

    result = warc.read_archives(cluster, path)
    assert result.gaps.isEmpty()
    expected = [
        (i, len(payload := (html or "").encode()), digest(html))
        + (("revisit", 3, None) if i in (7, None) else ("response", None, payload))
        for i, _, html in pages
    ]
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert rows(warc.resolve_revisits(result.records), *columns) == sort_nulls_first(
        expected
    )


def test_handles_empty_input(spark, tmp_path):
    assert (
        warc.write_archives(
            create_small_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path), CAPTURE_TIME
        )
        == 0
    )
    assert warc.read_archives(spark, str(tmp_path)).records.isEmpty()


def test_skips_corrupt_record_and_reports_its_byte_range(spark, tmp_path):
    pages_df = create_small_dataframe(
        spark, [(i, f"http://a.test/{i}", f"page {i}") for i in range(9)], PAGES_SCHEMA
    )
    warc.write_archives(pages_df.coalesce(1), str(tmp_path), CAPTURE_TIME)
    (file,) = tmp_path.rglob("*.warc.gz")
    content = bytearray(file.read_bytes())
    assert gzip.decompress(content).count(b"WARC/1.1\r\n") == 9
    target_span = list(scan_archive(io.BytesIO(content), 1 << 20))[4]
    content[target_span.offset + target_span.length // 2] ^= 0xFF
    file.write_bytes(content)

    result = warc.read_archives(spark, str(tmp_path))
    assert rows(result.records, "page_id") == [(i,) for i in range(9) if i != 4]
    assert rows(result.gaps, "offset", "length") == [
        (target_span.offset, target_span.length)
    ]


@pytest.mark.parametrize("wrap", [bytes, gzip_member], ids=["plain", "gzip"])
def test_recovers_all_intact_records_after_random_corruption(wrap):
    rng = random.Random(0)
    for _ in range(300):
        blocks = [rng.randbytes(rng.choice([4, 50, 20_000])) for _ in range(6)]
        parts, corrupt_indices = [wrap(record(block)) for block in blocks], rng.sample(
            range(6), 2
        )
        for index in corrupt_indices:
            part = parts[index]
            offset = rng.randrange(1, len(parts[index]))
            noise = rng.choice([b"", b"\x1f\x8b\x08", b"WARC/1.0\r\n"]) + rng.randbytes(
                9
            )
            parts[index] = rng.choice(
                [
                    part[:offset],
                    part[offset:],
                    part[:offset] + noise + part[offset + 9 :],
                ]
            )
        recovered, gaps = read(b"".join(parts))
        intact = [
            block for index, block in enumerate(blocks) if index not in corrupt_indices
        ]
        assert [block for block in recovered if block in intact] == intact
        assert set(recovered) <= set(blocks) and (gaps or recovered == blocks)


@pytest.mark.parametrize(
    ("broken", "damage"),
    [
        (b"stray bytes", "no version line"),
        (record(b"abc").replace(b"abc", b"abd"), "block digest mismatch"),
        (
            record(b"abc").replace(b"h: 3", b"h: 30"),
            "block does not end at its content length",
        ),
        (record(b"abc").replace(b"h: 3", b"h: -3"), "invalid content length"),
        (record(b"abc").replace(b"WARC-Date", b"Other"), "missing mandatory field"),
        (record(b"abc")[:31] + record(b"abc")[10:], "repeated field"),
        (record(b"abc")[:25], "malformed header"),
        (gzip_member(record(b"abc"))[:-8] + bytes(8), "corrupt gzip member"),
        (gzip_member(record(bytes(5_000))), "oversized record"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_failed_validation_check(broken, damage):
    first_record = record(b"first")
    actual = read(first_record + broken + record(b"last"), limit=1_000)
    assert actual == ([b"first", b"last"], [(len(first_record), len(broken), damage)])


def test_reads_multiple_records_from_one_gzip_member():
    archive = gzip.compress(record(b"first") + b"noise" + record(b"last"))
    assert read(archive) == (
        [b"first", b"last"],
        [(0, len(archive), "no version line")],
    )
