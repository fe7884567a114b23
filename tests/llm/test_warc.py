"""Tests for WARC round trips, chunked reads with bounded memory, and rejection of corrupt archives."""

import gzip
import hashlib
import io
import tracemalloc
from pathlib import Path
from random import Random

import pytest

from tests.llm.corpus import random_text
from tests.support import make_timestamp, values
from tillhouse.llm.warc import summarize_archived_pages, read_chunks, write_archives
from tillhouse.llm.warc_format import CorruptArchiveError, iter_archive_chunks
from tillhouse.session import create_report_frame

PAGES_SCHEMA = "page_id long, url string, html string"


def build_external_record(payload, *extra_headers):
    """Build a WARC record as a third-party writer might, with folded and lowercase header fields."""
    header_lines = [
        "WARC/1.0",
        "warc-type: response",
        "WARC-Record-ID:\r\n <urn:x:1>",
        f"Content-Length: {len(payload)}",
    ]
    return (
        "\r\n".join([*header_lines, *extra_headers, "", ""]).encode()
        + payload
        + b"\r\n\r\n"
    )


def test_chunks_reconstruct_payloads_with_running_digests(spark, tmp_path):
    # The second payload and its URL are crafted to look like the start of another record.
    payloads = [
        random_text(Random(1), 3000),
        "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n",
        "",
        "x" * 200,
    ]
    pages = create_report_frame(
        spark,
        [(n, "http://a.example/é\r\nWARC-Type: x", p) for n, p in enumerate(payloads)],
        PAGES_SCHEMA,
    )
    output_dir = str(tmp_path / "with space%20")
    write_archives(pages.coalesce(1), output_dir, make_timestamp(), file_bytes=1000)
    assert len(list(Path(output_dir).glob("*.warc.gz"))) > 1

    chunks = (
        read_chunks(spark, output_dir, chunk_bytes=100)
        .orderBy("chunk_number")
        .collect()
    )
    assert {chunk.url for chunk in chunks} == {
        "http://a.example/%C3%A9%0D%0AWARC-Type:%20x"
    }
    for page_id, payload in enumerate(text.encode() for text in payloads):
        page_chunks = [chunk for chunk in chunks if chunk.page_id == page_id]
        assert [chunk.data for chunk in page_chunks] == [
            payload[offset : offset + 100]
            for offset in range(0, len(payload) or 1, 100)
        ]
        assert [chunk.is_last for chunk in page_chunks] == [False] * (
            len(page_chunks) - 1
        ) + [True]
        assert all(
            chunk.digest_so_far
            == hashlib.sha1(payload[: chunk.bytes_so_far]).hexdigest()
            for chunk in page_chunks
        )


def test_duplicates_at_size_threshold_become_revisit_records_without_payload(
    spark, tmp_path
):
    pages = create_report_frame(
        spark,
        [(n, None, html) for n, html in enumerate(["é" * 500, "a" * 999] * 2)],
        PAGES_SCHEMA,
    )
    write_archives(pages, str(tmp_path), make_timestamp())
    actual = values(
        summarize_archived_pages(read_chunks(spark, str(tmp_path))),
        "page_id",
        "payload_bytes",
        "refers_to",
    )
    assert actual == [(0, 1000, 2), (1, 999, None), (2, 1000, None), (3, 999, None)]
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert (
        archive_bytes.count("é".encode()),
        archive_bytes.count(b"WARC-Type: revisit"),
    ) == (500, 1)


def test_ignores_files_from_failed_attempts_and_rejects_existing_output(
    spark, tmp_path
):
    pages = create_report_frame(spark, [(1, None, "page")], PAGES_SCHEMA)
    write_archives(pages, str(tmp_path), make_timestamp())
    (tmp_path / "part-000000-lost-0000.warc.gz").write_bytes(b"half a fi")
    assert values(read_chunks(spark, str(tmp_path)), "data") == [(b"page",)]
    with pytest.raises(FileExistsError):
        write_archives(pages, str(tmp_path), make_timestamp())


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(build_external_record(b"first"))
    http_record = build_external_record(
        b"HTTP/1.0 200 OK\nServer: x\n\nsecond", "Content-Type: application/http"
    )
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(http_record))
    actual = values(read_chunks(spark, str(tmp_path)), "record_id", "data")
    assert actual == [("<urn:x:1>", b"first"), ("<urn:x:1>", b"second")]


def test_streams_large_record_with_bounded_memory():
    stream = gzip.GzipFile(
        fileobj=io.BytesIO(gzip.compress(build_external_record(bytes(50_000_000)), 1))
    )
    tracemalloc.start()
    try:
        assert (
            sum(len(chunk[-1]) for chunk in iter_archive_chunks(stream, 65_536))
            == 50_000_000
        )
        assert tracemalloc.get_traced_memory()[1] < 2_000_000
    finally:
        tracemalloc.stop()


# All three archives are intentionally corrupt: truncated, not WARC, and with a digest mismatch.
@pytest.mark.parametrize(
    "archive",
    [
        build_external_record(b"payload")[:-8],
        b"<html>\r\n\r\n",
        build_external_record(b"payload", "WARC-Payload-Digest: sha1:AAAA"),
    ],
    ids=["cut", "foreign", "altered"],
)
def test_corrupt_archive_raises_error(archive):
    with pytest.raises(CorruptArchiveError):
        list(iter_archive_chunks(io.BytesIO(archive), 4))
