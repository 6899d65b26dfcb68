"""Tests for the WARC writer: round trips, deduplication, file rolling, determinism and commits."""

import base64
import gzip
import hashlib
import io
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from statustide.llm import warc_records
from statustide.llm.queries import archived_pages
from statustide.llm.warc import ArchiveLayout, read_archive, write_archive
from tests.comparison import rows
from tests.llm.corpus import generate_text, read_table_rows

PAGE_SCHEMA = "page_id long, url string, html string"
SMALL_LAYOUT = ArchiveLayout(shard_bytes=20_000, file_bytes=3_000)


def read_archive_files(archive_dir):
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(archive_dir).glob("*.warc.gz"))
    }


def test_edge_case_pages_round_trip_byte_for_byte(spark, directory):
    # A synthetic WARC record header, injected into both a payload and a URL.
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    pages = [
        (1, "http://a.example/ü x", "é"),
        (7, None, "é"),
        (7, None, "é"),
        (-3, "", None),
        (None, "u", ""),
    ]
    pages += [
        (2, f"http://b.example/{fake_header}", fake_header),
        (2, "tie", "x" * 3_000_000),
    ]
    write_archive(
        spark.createDataFrame(pages, PAGE_SCHEMA).withColumn("payload", F.lit(1)),
        directory,
    )
    assert rows(
        read_archive(spark, directory), "page_id", "record_type", "refers_to", "payload"
    ) == [
        (None, "revisit", -3, b""),
        (-3, "response", None, b""),
        (1, "revisit", 7, "é".encode()),
        (2, "response", None, fake_header.encode()),
        (2, "response", None, b"x" * 3_000_000),
        (7, "response", None, "é".encode()),
        (7, "revisit", 7, "é".encode()),
    ]


def test_files_are_sorted_rolled_listed_in_manifest_and_deterministic(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [
            (i - 20, f"http://a.example/{i}", generate_text(i % 50, 100))
            for i in range(60)
        ],
        PAGE_SCHEMA,
    )
    manifest_df = write_archive(
        pages_df.coalesce(1), str(tmp_path / "first"), SMALL_LAYOUT
    )
    write_archive(
        pages_df.repartition(3, "html"), str(tmp_path / "second run"), SMALL_LAYOUT
    )
    written_files = read_archive_files(tmp_path / "first")
    assert written_files == read_archive_files(tmp_path / "second run")

    entries = rows(manifest_df, "file", "bytes", "sha256", "shard")
    assert [row[:3] for row in entries] == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in written_files.items()
    ]
    assert 3 <= len({row[3] for row in entries}) < len(entries)
    assert all(
        3_000 <= row[1] < 4_000
        for row, next_row in zip(entries, entries[1:])
        if row[3] == next_row[3]
    )
    records = warc_records.parse_records(
        io.BytesIO(gzip.decompress(b"".join(written_files.values())))
    )
    assert [
        int(headers["WARC-Page-ID"])
        for headers, _ in records
        if "WARC-Page-ID" in headers
    ] == list(range(-20, 40))
    assert not list(tmp_path.rglob("*.open"))


def test_archive_is_committed_only_by_its_manifest(spark, directory):
    pages_df = spark.createDataFrame([(1, "u", "one")], PAGE_SCHEMA)
    # Simulate partial files left by a crashed run.
    Path(directory).mkdir()
    for name in ("pages-000000-00000.warc.gz", "pages-000009-00000.warc.gz"):
        Path(directory, name).write_bytes(b"cut off")
    write_archive(pages_df, directory)
    assert rows(read_archive(spark, directory), "payload") == [(b"one",)]
    with pytest.raises(FileExistsError):
        write_archive(pages_df, directory)


def test_empty_input_produces_empty_archive(spark, directory):
    assert rows(write_archive(spark.createDataFrame([], PAGE_SCHEMA), directory)) == []
    assert rows(read_archive(spark, directory)) == []


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-6], lambda data: data.replace(b"tide", b"tile")]
)
def test_rejects_corrupt_record(damage):
    # Simulate corruption by truncating or altering a valid record.
    record = warc_records.build_response_record(
        warc_records.Capture(1, "u", bytes(20)), b"tide", ArchiveLayout.date
    )
    with pytest.raises(ValueError, match="damaged"):
        list(warc_records.parse_records(io.BytesIO(damage(record))))


def test_preserves_payload_digests_on_sample_data(spark, small_data):
    payloads = sorted(
        (page["page_id"], page["html"].encode())
        for page in read_table_rows(small_data, "pages")
    )
    expected = [
        (page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        for page_id, data in payloads
    ]
    assert (
        rows(
            archived_pages(spark, small_data),
            "page_id",
            "payload_bytes",
            "payload_digest",
        )
        == expected
    )
