"""Serialization and parsing of WARC 1.1 (ISO 28500) records for HTML pages, with generated headers."""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from string import punctuation
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

PAGE_ID_HEADER = "WARC-Page-ID"
NO_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """A single page capture. ``copy`` is an index that distinguishes otherwise identical rows."""

    page_id: int | None
    url: str | None
    payload_sha1: bytes
    copy: int = 0

    @property
    def record_id(self) -> str:
        """A deterministic record id, derived from the content so it is stable across reruns."""
        return _make_record_id(repr(tuple(self)))

    @property
    def uri(self) -> str:
        """The URL with spaces, line breaks and non-ASCII characters percent-encoded for use in a header."""
        return quote(self.url, safe=punctuation) if self.url else NO_URL


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def base32_sha1(data: bytes) -> str:
    """Return the SHA-1 digest in Base32, the conventional encoding for WARC digests."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def _build_capture_headers(
    record_type: str, capture: Capture, date: str
) -> dict[str, object]:
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.uri,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(capture.payload_sha1).decode()}",
        PAGE_ID_HEADER: capture.page_id,
        "Content-Type": "application/http; msgtype=response",
    }


def _build_http_headers(content_length: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % content_length
    )


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(f"{file_name} {date}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: statustide\r\nformat: WARC File Format 1.1\r\n"
    )


def build_response_record(capture: Capture, payload: bytes, date: str) -> bytes:
    """Build a response record containing the full payload."""
    return _serialize_record(
        _build_capture_headers("response", capture, date),
        _build_http_headers(len(payload)) + payload,
    )


def build_revisit_record(
    capture: Capture, original: Capture, content_length: int, date: str
) -> bytes:
    """Build a revisit record that references the response with the same payload."""
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.uri,
        "WARC-Refers-To-Date": date,
    }
    return _serialize_record(
        _build_capture_headers("revisit", capture, date) | revisit_headers,
        _build_http_headers(content_length),
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and HTTP payload. Raises ValueError on truncation or a digest mismatch."""
    while version := stream.readline():
        if not version.startswith(b"WARC/1."):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers.get("Content-Length", 0)))
        digest = f"sha1:{base32_sha1(block)}"
        if (
            stream.read(len(_BLANK_LINE)) != _BLANK_LINE
            or headers.get("WARC-Block-Digest", digest) != digest
        ):
            raise ValueError(f"record {headers.get('WARC-Record-ID')} is damaged")
        yield headers, block.partition(_BLANK_LINE)[2]
