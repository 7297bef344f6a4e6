"""Tests for WARC reading and writing. The pages and deliberately corrupted archives are synthetic."""

import gzip
import hashlib
import io
import tracemalloc
from pathlib import Path

import duckdb
import pytest

from lotline.llm import warc
from lotline.operators.frames import create_literal_df
from tests.llm.support import random_text, with_clashing_columns
from tests.support import sort_rows, collect_sorted

FORGED_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"


def make_pages(spark, rows):
    return with_clashing_columns(
        create_literal_df(spark, rows, "page_id long, url string, html string")
    )


def run_reference_sql(pages_df):
    with duckdb.connect() as connection:
        connection.register("pages", pages_df.toArrow())
        return sort_rows(connection.sql(warc.ARCHIVED_PAGES_SQL).fetchall())


def make_warc_record(payload, *headers):
    return b"\r\n".join(
        [
            b"WARC/1.0",
            *headers,
            b"Content-Length: %d" % len(payload),
            b"",
            payload,
            b"",
            b"",
        ]
    )


def test_record_round_trip_matches_reference_sql(spark, folder):
    texts = [
        None,
        "",
        FORGED_RECORD,
        random_text(0, 50_000),
        *["é" * 500] * 150,
        *["x" * 999] * 2,
        *["y" * 2048] * 2,
    ]
    rows = [
        (page_id, f"http://example.org/{page_id % 5}", text)
        for page_id, text in enumerate(texts)
    ]
    pages_df = make_pages(
        spark,
        [
            *rows,
            rows[3],
            (None, None, "y" * 2048),
            (-1, f"http://ü/ {FORGED_RECORD}", "é" * 500),
        ],
    )
    actual = collect_sorted(
        warc.archive_pages(pages_df, f"{folder}/with space", chunk_bytes=1024)
    )
    assert actual == run_reference_sql(pages_df)
    assert (
        4,
        1000,
        hashlib.sha1("é".encode() * 500).hexdigest(),
        "revisit",
        153,
    ) in actual


def test_sample_pages_round_trip_matches_reference_sql(spark, sample):
    assert collect_sorted(warc.archived_pages(spark, sample)) == run_reference_sql(
        spark.read.parquet(f"{sample}/pages.parquet")
    )


def test_write_is_idempotent_and_chunks_contain_payload_and_running_digests(
    spark, folder
):
    payload = random_text(0, 100).encode()
    pages_df = make_pages(spark, [(1, "http://example.org/", payload.decode())])
    contents = []
    for _ in range(2):
        archives = warc.write_archives(
            warc.build_page_records(pages_df),
            warc.split_page_payloads(pages_df, 7),
            folder,
        )
        contents.append(
            {file.name: file.read_bytes() for file in Path(folder).iterdir()}
        )
    assert contents[0] == contents[1]
    assert gzip.decompress(*contents[0].values()).endswith(
        b"\r\n\r\n" + payload + b"\r\n\r\n"
    )
    assert collect_sorted(
        warc.read_archives(archives, 50), "chunk_no", "data", "sha1_so_far"
    ) == [
        (
            start // 50,
            payload[start : start + 50],
            hashlib.sha1(payload[: start + 50]).hexdigest(),
        )
        for start in range(0, len(payload), 50)
    ]


def test_oversized_record_is_read_with_bounded_memory():
    archive = io.BytesIO(make_warc_record(bytes(50_000_000), b"Note: folded", b" line"))
    tracemalloc.start()
    last_chunk_notes = [
        row["headers"]["note"]
        for row in warc.read_records(archive, 65_536)
        if row["is_last"]
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert last_chunk_notes == ["folded line"] and peak_bytes < 1_000_000


@pytest.mark.parametrize(
    "data",
    [
        make_warc_record(b"payload")[:-6],
        b"<html>",
        make_warc_record(b"x", b"WARC-Payload-Digest: sha1:00"),
    ],
)
def test_corrupt_record_raises(data):
    with pytest.raises(warc.CorruptArchiveError):
        list(warc.read_records(io.BytesIO(data), 4))


def test_empty_input_writes_no_files(spark, folder):
    assert (
        warc.archive_pages(make_pages(spark, []), folder).collect()
        == list(Path(folder).iterdir())
        == []
    )
