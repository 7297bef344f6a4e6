"""Read and write WARC 1.1 archives as a chunked record table.

A record is a sequence of rows keyed by ``record_id`` and ``chunk_no``. The writer streams these rows into gzip
members, and the reader streams them back with a running digest, so neither buffers a whole record in memory.
"""

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from itertools import chain, count, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    md5,
    posexplode,
    regexp_replace,
    sequence,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lotline.llm.arrays import PORTION_BYTES, rebatch_by_size
from lotline.llm.storage import file_system, read_table, store
from lotline.operators.joins import join_lookup
from lotline.session import make_folder, make_scratch_folder, get_shuffle_partitions

CHUNK_BYTES = 1 << 16
MIN_REVISIT_BYTES = 1000
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
# WARC profile URI for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "sha1_so_far": pa.string(),
        "is_last": pa.bool_(),
        "headers": pa.map_(pa.string(), pa.string()),
    }
)

# DuckDB reference query that returns the same result as ``archived_pages`` without writing archives.
ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(strlen(payload) >= 1000 AND page_id IS DISTINCT FROM last_page, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', last_page, NULL) AS refers_to
FROM (
    SELECT *, max(page_id) OVER (PARTITION BY payload) AS last_page
    FROM (SELECT DISTINCT page_id, url, coalesce(html, '') AS payload FROM pages)
)
"""

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 24


class CorruptArchiveError(ValueError):
    """Raised when a record is truncated, is not a valid WARC record, or does not match its digest."""


def build_page_records(
    pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Build the header row for each page's record.

    Among identical payloads of at least ``min_revisit_bytes``, the page with the largest id gets the response
    record. The others become revisits that reference it in ``original``.
    """
    payload = _payload()
    records = pages.select(
        _record_id().alias("record_id"),
        col("page_id").cast("long"),
        "url",
        F.length(payload).cast("long").alias("payload_bytes"),
        F.sha1(payload).alias("sha1"),
        # SHA-1 collisions can be forged, so equality needs a second hash.
        xxhash64(payload).alias("second_hash"),
    )
    records = store(records.distinct())
    payload_keys = ["payload_bytes", "sha1", "second_hash"]
    by_payload = records.where(col("payload_bytes") >= min_revisit_bytes).groupBy(
        payload_keys
    )
    originals = by_payload.agg(
        F.max(struct("page_id", "record_id", "url")).alias("original"),
        F.count("*").alias("n"),
    )
    with_originals = join_lookup(
        records, originals.where("n > 1").drop("n"), payload_keys
    )
    original = when(col("original.record_id") != col("record_id"), col("original"))
    return with_originals.withColumn("original", original).drop("second_hash")


def split_page_payloads(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split payloads into ``record_id``, ``chunk_no`` and ``data`` rows. An empty payload yields one empty chunk."""
    # Projecting through a generator prevents Spark from rehashing the page for every chunk.
    payloads = pages.select(
        inline(
            array(struct(_record_id().alias("record_id"), _payload().alias("payload")))
        )
    )
    starts = sequence(lit(1), greatest(F.length("payload"), lit(1)), lit(chunk_bytes))
    chunks = payloads.select("*", posexplode(starts).alias("chunk_no", "start"))
    return chunks.select(
        "record_id",
        "chunk_no",
        substring("payload", col("start"), chunk_bytes).alias("data"),
    )


def write_archives(
    records: DataFrame,
    chunks: DataFrame,
    folder: str,
    date: str = UNKNOWN_DATE,
    compression_level: int = 1,
) -> DataFrame:
    """Write one ``.warc.gz`` file per shuffle partition into ``folder``, and return each file's ``path``.

    Files are moved to their final path only when complete, and a retried task produces the same name and bytes.
    Duplicate chunks are written once. Chunks of revisits and of records without a header row are skipped.
    """
    folder = make_folder(records.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in rebatch_by_size(batches, "data")
            for row in batch.to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        fs, root = file_system(folder)
        filename = (
            f"{hashlib.sha1(first_row['record_id'].encode()).hexdigest()}.warc.gz"
        )
        temp_path = f"{root}/_{uuid.uuid4().hex}.pending"
        with fs.open_output_stream(temp_path, buffer_size=PORTION_BYTES) as archive:
            for _, record_rows in groupby(
                chain([first_row], rows), itemgetter("record_id")
            ):
                if header := next(record_rows)["header"]:
                    data = (
                        next(duplicates)["data"]
                        for _, duplicates in groupby(
                            record_rows, itemgetter("chunk_no")
                        )
                    )
                    with gzip.GzipFile(
                        "", "wb", compression_level, archive, mtime=0
                    ) as member:
                        member.writelines(_serialize_record(header, data, date))
        fs.move(temp_path, f"{root}/{filename}")
        yield pa.record_batch({"path": [f"{folder}/{filename}"]})

    headers = records.select(
        "record_id", lit(-1).alias("chunk_no"), struct("*").alias("header")
    )
    partitioned = headers.unionByName(chunks, allowMissingColumns=True).repartition(
        "record_id"
    )
    return store(
        partitioned.sortWithinPartitions("record_id", "chunk_no").mapInArrow(
            write_partition, "path string"
        )
    )


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped WARC files in column ``path`` into a chunk table.

    Each row contains up to ``chunk_bytes`` of a payload, with the cumulative length and SHA-1. A record's last row
    also has its ``headers``, keyed by lowercase name, with HTTP headers prefixed by ``http:``. A corrupt record
    raises ``CorruptArchiveError``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for location in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            fs, path = file_system(location)
            with io.BufferedReader(
                fs.open_input_stream(path), PORTION_BYTES
            ) as archive:
                rows, buffered_bytes = [], 0
                for row in read_records(archive, chunk_bytes):
                    rows.append(row | {"path": location})
                    buffered_bytes += len(row["data"]) + 1000
                    if buffered_bytes >= PORTION_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)

    partitioned = archives.select("path").repartition(
        get_shuffle_partitions(archives.sparkSession)
    )
    return partitioned.mapInArrow(read_partition, from_arrow_schema(CHUNK_SCHEMA))


def read_records(archive: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunk rows of every record in an uncompressed WARC stream."""
    while version := archive.readline(_MAX_HEADER_BYTES):
        if not version.strip():
            continue
        headers, _ = _read_header_fields(archive, _MAX_HEADER_BYTES, "")
        if (
            not version.startswith(b"WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise CorruptArchiveError(
                f"Expected a WARC record, found {version[:40]!r}."
            )
        remaining_bytes = int(headers["content-length"])
        if headers.get("content-type", "").startswith("application/http"):
            remaining_bytes -= len(
                archive.readline(min(remaining_bytes, _MAX_HEADER_BYTES))
            )
            http_headers, bytes_read = _read_header_fields(
                archive, min(remaining_bytes, _MAX_HEADER_BYTES), "http:"
            )
            headers = headers | http_headers
            remaining_bytes = remaining_bytes - bytes_read
        yield from _read_payload(archive, headers, remaining_bytes, chunk_bytes)


def summarize_pages(chunks: DataFrame) -> DataFrame:
    """Return one row per record of a chunk table. Revisits report the referenced response's length and digest."""
    headers = col("headers")
    records = chunks.where("is_last").select(
        "record_id",
        headers["lotline-page-id"].cast("long").alias("page_id"),
        col("bytes_so_far").alias("payload_bytes"),
        col("sha1_so_far").alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        coalesce(headers["warc-refers-to"], "record_id").alias("holder"),
    )
    records = store(records)
    originals = records.where("record_id = holder").select(
        "holder", "payload_bytes", "payload_digest", col("page_id").alias("holder_page")
    )
    refers_to = when(col("record_type") == "revisit", col("holder_page"))
    return join_lookup(
        records.select("page_id", "record_type", "holder"), originals, "holder"
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to.alias("refers_to"),
    )


def archive_pages(
    pages: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` in ``folder``, then read back and summarize each record.

    Null html becomes an empty payload. A null url is written as ``about:blank``, and control characters in urls are
    percent-encoded. A null id stays null and sorts below all others. Rows are deduplicated on these three columns,
    and other columns are ignored. Empty input produces no files and no rows.
    """
    archives = write_archives(
        build_page_records(pages), split_page_payloads(pages, chunk_bytes), folder
    )
    return summarize_pages(read_archives(archives, chunk_bytes))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, with revisits for duplicate payloads, and summarize the written records."""
    return archive_pages(read_table(spark, folder, "pages"), make_scratch_folder(spark))


def _payload() -> Column:
    return coalesce("html", lit("")).cast("binary")


def _record_id() -> Column:
    """Build a name-based UUID so that a page's record id is deterministic across runs."""
    name = to_json(struct("page_id", "url", xxhash64(_payload()).alias("payload")))
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _serialize_record(
    header: dict, chunks: Iterator[bytes], date: str
) -> Iterator[bytes]:
    original = header["original"]
    http_header = _HTTP_HEADER_TEMPLATE % header["payload_bytes"]
    remaining_bytes = 0 if original else header["payload_bytes"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": header["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(header["url"]),
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(header["sha1"])),
        "WARC-Profile": original and IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original and original["record_id"],
        "WARC-Refers-To-Target-URI": original and _encode_target_uri(original["url"]),
        "Lotline-Page-ID": header["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + remaining_bytes,
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    yield f"WARC/1.1\r\n{lines}\r\n".encode() + http_header
    for chunk in () if original else chunks:
        remaining_bytes -= len(chunk)
        yield chunk
    if remaining_bytes:
        raise CorruptArchiveError(
            f"The chunks of {header['record_id']} do not add up to its length."
        )
    yield b"\r\n\r\n"


def _encode_target_uri(url: str | None) -> str:
    return (url or "about:blank").translate(
        {code: f"%{code:02X}" for code in range(ord(" ") + 1)}
    )


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _read_header_fields(
    archive: BinaryIO, max_bytes: int, prefix: str
) -> tuple[dict[str, str], int]:
    """Parse header fields up to the next blank line, and return them with the number of bytes read."""
    fields, bytes_read, key = {}, 0, None
    while True:
        raw_line = archive.readline(max_bytes - bytes_read)
        bytes_read = bytes_read + len(raw_line)
        line = raw_line.decode(errors="replace").rstrip("\r\n")
        if not line:
            return fields, bytes_read
        if line[0] in " \t" and key:
            fields[key] += f" {line.strip()}"
        else:
            field_name, _, value = line.partition(":")
            key = prefix + field_name.lower()
            fields[key] = value.strip()


def _read_payload(
    archive: BinaryIO, headers: dict[str, str], length: int, chunk_bytes: int
) -> Iterator[dict]:
    record_id = headers.get("warc-record-id")
    digest = hashlib.sha1()
    bytes_read = 0
    for chunk_no in count():
        read_size = min(chunk_bytes, length - bytes_read)
        data = archive.read(read_size)
        if len(data) < read_size:
            raise CorruptArchiveError(f"Record {record_id} is cut off.")
        digest.update(data)
        bytes_read += read_size
        row = {
            "record_id": record_id,
            "chunk_no": chunk_no,
            "data": data,
            "bytes_so_far": bytes_read,
        }
        row |= {"sha1_so_far": digest.hexdigest(), "is_last": bytes_read == length}
        if bytes_read == length:
            _check_digest(headers, digest.digest())
            yield row | {"headers": headers}
            return
        yield row


def _check_digest(headers: dict[str, str], sha1: bytes) -> None:
    """Validate ``sha1`` against the declared payload digest, if that is a SHA-1 of the bytes as stored."""
    declared_digest = headers.get("warc-payload-digest", "").lower()
    exempting_headers = {
        "warc-profile",
        "warc-truncated",
        "warc-segment-number",
        "http:transfer-encoding",
    } & set(headers)
    if declared_digest.startswith("sha1:") and not exempting_headers:
        if declared_digest not in (_format_digest(sha1).lower(), f"sha1:{sha1.hex()}"):
            raise CorruptArchiveError(
                f"Record {headers.get('warc-record-id')} does not match its digest."
            )
