"""Read and write WARC 1.1 archives, storing duplicate payloads as revisit records.

Tasks stream archives through PyArrow, so the folder must be on a file system it supports: local or
mounted, HDFS, S3 or GCS. Each record is a separate gzip member, which allows random access from an
index.
"""

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    convert_timezone,
    count,
    lit,
    nullif,
    sha2,
    struct,
    translate,
    trim,
    try_element_at,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tasteloom.llm.expressions import text_or_empty
from tasteloom.operators.joins import lookup_join
from tasteloom.sources.storage import HadoopFileSystem, keeps_only_result, spool

MAX_ARCHIVE_BYTES = 2**30
MIN_REVISIT_BYTES = 100
READ_BYTES = 2**14
BATCH_BYTES = 2**23
ROWS_PER_SLICE = 256

# Constants from the WARC specification, and placeholders for two required fields.
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

RAW_SCHEMA = (
    "archive STRING, offset BIGINT, length BIGINT, header MAP<STRING, STRING>,"
    " payload_bytes BIGINT, payload_digest STRING, payload BINARY"
)


@keeps_only_result
def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: str | None = None,
    least_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = MAX_ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per (page_id, url, html) row and return an (archive, records, bytes) manifest.

    Payloads of at least `least_revisit_bytes` are deduplicated: the page with the smallest id is
    stored as a response, and the others as revisits that refer to it. Duplicates are found by
    grouping on digests only. `captured_at` names a timestamp column. A task rolls over to a new
    archive after `archive_bytes`.

    Each task attempt writes to unique file names, and only files from successful attempts are
    returned. Use the manifest instead of listing the folder, where a lost executor may have left a
    partial file.

    Null html becomes an empty payload. A null url or timestamp is written as `UNKNOWN_URL` or
    `UNKNOWN_DATE`, and whitespace in a url is percent-encoded. Duplicate rows each produce a
    record. A page without an id is always a response. Other columns are ignored. Empty input
    produces no archives.
    """
    folder = HadoopFileSystem(pages.sparkSession, folder).qualified(folder)
    timestamp = col(captured_at) if captured_at else lit(None)
    utc_ts = convert_timezone(None, lit("UTC"), timestamp.cast("timestamp_ntz")).cast(
        "string"
    )
    date = coalesce(concat(translate(utc_ts, " ", "T"), lit("Z")), lit(UNKNOWN_DATE))
    rows = pages.select(
        col("page_id").cast("bigint"),
        coalesce(nullif(trim("url"), lit("")), lit(UNKNOWN_URL)).alias("url"),
        date.alias("date"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    originals = spool(
        rows.where(
            (F.length("payload") >= least_revisit_bytes) & col("page_id").isNotNull()
        )
        .groupBy("digest")
        .agg(
            F.min(struct("page_id", "url", "date")).alias("original"),
            count("*").alias("n"),
        )
        .where("n > 1")
        .drop("n")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            gzip.compress(_record(**row), compresslevel=4, mtime=0)
            for batch in batches
            for start in range(0, len(batch), ROWS_PER_SLICE)
            for row in batch.slice(start, ROWS_PER_SLICE).to_pylist()
        )
        for first_member in members:
            manifest_row = _write_archive(
                folder, chain([first_member], members), archive_bytes
            )
            yield pa.RecordBatch.from_pylist([manifest_row])

    joined = lookup_join(rows, originals, "digest", "left")
    return joined.mapInArrow(
        write_partition, "archive STRING, records BIGINT, bytes BIGINT"
    )


def read_archives(archives: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read the files listed in the `archive` column, returning one row per response or revisit.

    The columns are page_id, url, captured_at, record_type, refers_to, payload_bytes,
    payload_digest, payload, and the record's location: archive, offset and length. The size and
    SHA-256 describe the full payload. They are computed for a response and read from the headers
    for a revisit, whose `payload` is null. Other record types are skipped. A truncated or corrupt
    archive fails the job.
    """
    schema = to_arrow_schema(StructType.fromDDL(RAW_SCHEMA))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            fs, path = _resolve_filesystem(archive)
            with fs.open_input_stream(path, compression=None) as stream:
                for offset, length, record in _iter_gzip_members(stream):
                    location = {"archive": archive, "offset": offset, "length": length}
                    rows.append(location | _parse_record(record, with_payloads))
                    if (buffered_bytes := buffered_bytes + len(record)) >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    def get_header(name: str) -> Column:
        return try_element_at("header", lit(name))

    # Use as many tasks as archives, so a lost executor causes few re-reads and few tasks are idle.
    paths = archives.select("archive").dropna()
    records = paths.repartition(max(paths.count(), 1)).mapInArrow(
        read_partition, RAW_SCHEMA
    )
    return records.where(get_header("warc-type").isin("response", "revisit")).select(
        get_header("page-id").try_cast("bigint").alias("page_id"),
        get_header("warc-target-uri").alias("url"),
        get_header("warc-date").try_cast("timestamp").alias("captured_at"),
        get_header("warc-type").alias("record_type"),
        get_header("refers-to-page-id").try_cast("bigint").alias("refers_to"),
        *records.drop("header").columns,
    )


def _record(
    page_id: int | None,
    url: str,
    date: str,
    payload: bytes,
    digest: str,
    original: dict | None,
) -> bytes:
    is_revisit = original is not None and page_id not in (None, original["page_id"])
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(digest, page_id, url, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(digest, **original),
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    return _serialize_header("WARC/1.1", warc_headers) + block + BLANK_LINE


def _record_id(digest: str, page_id: int | None, url: str, date: str) -> str:
    """Build a deterministic id, so a revisit can reference a response written by any task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{digest} {page_id} {date} {url}').urn}>"


def _escape_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _serialize_header(start_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + BLANK_LINE


def _split_header_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _parse_record(record: bytes, with_payload: bool) -> dict[str, object]:
    warc_headers, body = _split_header_and_body(record)
    content_length = int(warc_headers.get("content-length", -1))
    if not record.startswith(b"WARC/") or body[content_length:] != BLANK_LINE:
        raise ValueError("a gzip member does not hold exactly one WARC record")
    http_headers, payload = _split_header_and_body(body[:content_length])
    if warc_headers.get("warc-type") == "revisit":
        algorithm, _, digest = warc_headers.get("warc-payload-digest", "").partition(
            ":"
        )
        declared_length = http_headers.get("content-length", "")
        return {
            "header": warc_headers,
            "payload_bytes": (
                int(declared_length) if declared_length.isdecimal() else None
            ),
            "payload_digest": digest.lower() if algorithm == "sha256" else None,
        }
    return {
        "header": warc_headers,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
        "payload": payload if with_payload else None,
    }


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, pending = 0, b""
    while pending := pending or stream.read(READ_BYTES):
        decompressor = zlib.decompressobj(wbits=zlib.MAX_WBITS | 16)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (pending := pending or stream.read(READ_BYTES)):
                raise EOFError(f"the archive ends within the record at offset {offset}")
            chunks.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _write_archive(
    folder: str, members: Iterator[bytes], max_bytes: int
) -> dict[str, object]:
    """Write gzip members to a new archive until it reaches `max_bytes` or the input is exhausted."""
    name = f"{uuid.uuid4().hex}.warc.gz"
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    num_records = num_bytes = 0
    with fs.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=2**20
    ) as stream:
        for member in members:
            num_records, num_bytes = num_records + 1, num_bytes + stream.write(member)
            if num_bytes >= max_bytes:
                break
    return {"archive": f"{folder}/{name}", "records": num_records, "bytes": num_bytes}


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(
        re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", path))
    )
