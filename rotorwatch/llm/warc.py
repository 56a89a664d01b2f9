"""Write pages to WARC archives and read them back, recovering intact records from corrupt files.

Each task streams whole files, holding one record at a time. Tasks access the files through PyArrow,
so the location must be on a filesystem it supports: a mounted directory, HDFS or S3.
"""

import io
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rotorwatch.llm.texts import Batches
from rotorwatch.llm.warc_format import (
    Span,
    encode_record,
    gzip_member,
    scan_archive,
    sha1_base32,
)
from rotorwatch.operators.joins import join_lookup
from rotorwatch.session import stored
from rotorwatch.shipping import ship_library
from rotorwatch.sources.folders import Folder, resolve_path, replacing

MAX_RECORD_BYTES = 256 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n"
_SPAN_SCHEMA = (
    "file string, offset long, length long, damage string, record_type string, record_id string, "
    "refers_to_record string, date string, url string, page_id long, payload_digest string, "
    "payload_bytes long, payload binary"
)
_BUFFER_BYTES = 4 << 20
_ROWS_PER_BATCH = 1_000


@dataclass(frozen=True)
class ArchiveReadResult:
    """Intact `records` and quarantined byte ranges (`gaps`), with the failure reason in `damage`.

    Both have `file`, `offset` and `length` columns, and come from a single materialized scan.
    """

    records: DataFrame
    gaps: DataFrame


def write_archives(
    pages: DataFrame, path: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> int:
    """Write one record per row to `.warc.gz` files as a new version at `path`; return the count.

    The payload is the UTF-8 `html`, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the smallest `page_id` (nulls last) gets a response
    record, and the others get revisit records that refer to it. Duplicate rows produce identical
    records. Header-unsafe URL characters are percent-encoded, and a null URL becomes `about:blank`.

    Files become visible only when complete and are named by partition, so task retries are
    idempotent: a retry overwrites its own file without duplicating records.
    """
    spark = pages.sparkSession
    ship_library(spark)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = _with_revisit_targets(pages, min_revisit_bytes)
    with replacing(spark, path) as staging:
        target = Folder(spark, staging)
        target.make()
        folder_uri = target.uri

        def write(batches: Batches) -> Batches:
            rows = (
                row
                for batch in batches
                for start in range(0, len(batch), _ROWS_PER_BATCH)
                for row in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
            )
            members = (
                gzip_member(_encode_page_record(date=date, **row)) for row in rows
            )
            yield pa.record_batch({"records": [_write_file(folder_uri, members)]})

        return (
            records.mapInArrow(write, "records long").agg(F.sum("records")).first()[0]
            or 0
        )


def read_archives(
    spark: SparkSession,
    path: str,
    with_payloads: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> ArchiveReadResult:
    """Read all `.warc` and `.warc.gz` files at `path`, skipping only the corrupt records.

    Each record's gzip checksum, header syntax, mandatory fields, content length and block digest
    are validated. `payload_digest` is computed from the bytes read, except for revisits, where it
    comes from the header. A record or gzip member larger than `max_record_bytes` is reported as a
    gap, which protects tasks from decompression bombs.
    """
    ship_library(spark)
    schema = to_arrow_schema(StructType.fromDDL(_SPAN_SCHEMA))

    def read(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for uri in chain.from_iterable(
            batch["file_path"].to_pylist() for batch in batches
        ):
            fs, file_path = FileSystem.from_uri(uri)
            with io.BufferedReader(
                fs.open_input_file(file_path), _BUFFER_BYTES
            ) as stream:
                for span in scan_archive(stream, max_record_bytes):
                    rows.append({"file": uri, **_span_to_row(span, with_payloads)})
                    buffered_bytes += len(rows[-1].get("payload") or b"")
                    if buffered_bytes >= _BUFFER_BYTES or len(rows) >= _ROWS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    listing = spark.read.load(
        resolve_path(spark, path, "archive folder"),
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    spans = stored(listing.select("_metadata.file_path").mapInArrow(read, _SPAN_SCHEMA))
    is_gap = F.col("damage").isNotNull()
    return ArchiveReadResult(
        records=spans.where(~is_gap).drop("damage"),
        gaps=spans.where(is_gap).select("file", "offset", "length", "damage"),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response to get `payload_bytes` and the page ID as `refers_to`.

    Both are null if the response is missing. Other records pass through with a null `refers_to`.
    """
    is_revisit = F.col("record_type") == "revisit"
    revisits = records.where(is_revisit)
    non_revisits = records.where(~is_revisit)
    referenced_ids = revisits.select(
        F.col("refers_to_record").alias("record_id")
    ).distinct()
    originals = (
        non_revisits.join(referenced_ids, "record_id", "left_semi")
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(
            F.min("page_id").alias("refers_to"),
            F.min("payload_bytes").alias("payload_bytes"),
        )
    )
    resolved = join_lookup(
        revisits.drop("payload_bytes"),
        stored(originals),
        ["refers_to_record"],
        "offset",
        "left",
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """For duplicate payloads, add the ID and URL of the first page with the same payload."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    # Deduplicate on SHA-256, since the records' SHA-1 digest is vulnerable to collision attacks.
    df = df.withColumn("content", F.sha2("payload", 256))
    originals = (
        df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.min("page_id").alias("first_id"),
            F.min_by("url", "page_id").alias("first_url"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    joined = join_lookup(
        df, stored(originals), ["content"], "page_id", "left", "copies"
    )
    return joined.drop("copies")


def _encode_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    content: str,
    first_id: int | None,
    first_url: str | None,
    date: str,
) -> bytes:
    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{target_page_id}/{content}').urn}>"

    is_revisit = first_id not in (None, page_id)
    http_header = (_HTTP_HEADER.format(len(payload)) + "\r\n").encode()
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if not is_revisit:
        return encode_record(fields, http_header + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(first_id),
        "WARC-Refers-To-Target-URI": _escape_target_uri(first_url),
        "WARC-Refers-To-Date": date,
    }
    return encode_record(fields, http_header)


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode anything that could end a header line or be parsed as a new record."""
    return quote(url or "about:blank", safe=string.punctuation).replace(
        "WARC/1.", "WARC/1%2E"
    )


def _write_file(folder_uri: str, members: Iterator[bytes]) -> int:
    first = next(members, None)
    if first is None:
        return 0
    fs, folder = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/_unfinished-{uuid.uuid4().hex}"
    record_count = 0
    with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        for member in chain([first], members):
            stream.write(member)
            record_count += 1
    fs.move(temp_path, f"{folder}/part-{TaskContext.get().partitionId():06}.warc.gz")
    return record_count


def _span_to_row(span: Span, with_payload: bool) -> dict:
    row = {"offset": span.offset, "length": span.length, "damage": span.damage}
    if span.record is None:
        return row
    fields = span.record.fields
    row |= {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_record": fields.get("warc-refers-to"),
        "date": fields["warc-date"],
        "url": fields.get("warc-target-uri"),
        "page_id": _long_or_none(fields.get("warc-page-id", "")),
    }
    if fields["warc-type"] == "revisit":
        return row | {
            "payload_digest": fields.get("warc-payload-digest", "").partition(":")[2]
        }
    payload = span.record.payload
    return row | {
        "payload_digest": sha1_base32(payload),
        "payload_bytes": len(payload),
        "payload": payload if with_payload else None,
    }


def _long_or_none(text: str) -> int | None:
    try:
        number = int(text)
    except ValueError:
        return None
    return number if -(1 << 63) <= number < 1 << 63 else None
