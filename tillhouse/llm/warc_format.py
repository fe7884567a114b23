"""Streaming serialization and parsing of WARC 1.1 records."""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from itertools import count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa

CHUNK_BYTES = 16 << 10
CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "chunk_number": pa.int64(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
    }
)

_MAX_HEADER_BYTES = 1 << 20
_URL_SAFE_CHARS = "%/:=&?~#+!$,;'@()*[]"


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, is not valid WARC, or has a payload that fails its digest check."""


def serialize_record(
    page: dict, payload: memoryview, warc_date: str
) -> Iterator[bytes | memoryview]:
    """Yield a page's WARC record in chunks. `page` must contain `page_id`, `url`, the `content` hash and `original`."""
    is_revisit = page["original"] is not None
    body = payload[:0] if is_revisit else payload
    http_header = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["content"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URL_SAFE_CHARS),
        "WARC-Payload-Digest": _format_sha1_digest(hashlib.sha1(payload).digest()),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + len(body),
    }
    if is_revisit:
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields["WARC-Refers-To"] = _record_id(page["original"], page["content"])
    yield _serialize_header("WARC/1.1", fields) + http_header
    yield from (
        body[start : start + CHUNK_BYTES] for start in range(0, len(body), CHUNK_BYTES)
    )
    yield b"\r\n\r\n"


def iter_archive_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    """Parse an uncompressed archive and yield rows matching `CHUNK_SCHEMA`."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.isspace():
            continue
        fields, _ = _read_header_fields(stream, _MAX_HEADER_BYTES)
        if (
            not line.startswith(b"WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise CorruptArchiveError(
                f"Expected a record with a length at {line[:40]!r}."
            )
        length = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            length -= _read_header_fields(stream, min(length, _MAX_HEADER_BYTES))[1]
        yield from _iter_payload_chunks(stream, fields, length, chunk_bytes)


def _record_id(page_id: int | None, content_hash: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{content_hash.hex()}').urn}>"


def _format_sha1_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _serialize_header(start_line: str, fields: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _read_header_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Read header fields up to an empty line. Return them keyed by lowercase name, with the number of bytes read."""
    fields, name, bytes_read = {}, "", 0
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        text = line.decode(errors="replace")
        if line in (b"\r\n", b"\n"):
            break
        if text[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {text.strip()}".strip()
        else:
            raw_name, _, value = text.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip()
    return fields, bytes_read


def _iter_payload_chunks(
    stream: BinaryIO, fields: dict[str, str], length: int, chunk_bytes: int
) -> Iterator[tuple]:
    record_id = fields.get("warc-record-id")
    record_type = fields.get("warc-type")
    page_id = int(fields["page-id"]) if "page-id" in fields else None
    metadata = (
        record_id,
        record_type,
        page_id,
        fields.get("warc-target-uri"),
        fields.get("warc-refers-to"),
    )
    digest, bytes_read = hashlib.sha1(), 0
    for chunk_number in count():
        data = stream.read(min(chunk_bytes, length - bytes_read))
        if not data and length:
            raise CorruptArchiveError(
                f"Record {record_id} breaks off after {bytes_read} of {length} bytes."
            )
        digest.update(data)
        bytes_read += len(data)
        yield *metadata, chunk_number, bytes_read, digest.hexdigest(), bytes_read == length, data
        if bytes_read == length:
            break
    declared_digest = fields.get("warc-payload-digest", "").lower()
    has_full_payload = (
        record_type == "response"
        and not {"warc-truncated", "warc-segment-number"} & fields.keys()
    )
    accepted_digests = (
        _format_sha1_digest(digest.digest()).lower(),
        f"sha1:{digest.hexdigest()}",
    )
    if (
        has_full_payload
        and declared_digest.startswith("sha1:")
        and declared_digest not in accepted_digests
    ):
        raise CorruptArchiveError(
            f"The payload of record {record_id} doesn't match its digest."
        )
