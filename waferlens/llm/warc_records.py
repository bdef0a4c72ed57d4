"""Serialise and parse individual WARC 1.1 records."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

PAGE_ID_FIELD = "WARC-Page-ID"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_MAX_VERSION_LINE_BYTES = 32
_READ_CHUNK_BYTES = 1 << 20


class MalformedRecordError(ValueError):
    """Raised when the next record in a stream is invalid or truncated."""


class WarcRecord(NamedTuple):
    """A parsed record: the raw header, the header fields keyed by lowercase name, and the content block."""

    head: bytes
    fields: dict[str, str]
    block: bytes

    def field(self, name: str) -> str | None:
        """Return the value of a header field, or None if it is missing."""
        return self.fields.get(name.lower())

    def payload(self) -> bytes:
        """Return the content block, stripping the HTTP header if it is an HTTP message."""
        is_http = (self.field("Content-Type") or "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block

    def to_bytes(self) -> bytes:
        """Serialise the record as it is stored in an archive."""
        return self.head + self.block + _BLANK_LINE


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of the payload in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit record if ``original_id`` identifies a page with the same payload."""
    digest = payload_digest(payload)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (payload if original_id is None else b"")
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page_id is not None:
        fields[PAGE_ID_FIELD] = page_id
    if original_id is not None:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(original_id, digest),
        }
    warc_header = (
        "WARC/1.1\r\n"
        + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        + "\r\n"
    )
    return warc_header.encode() + block + _BLANK_LINE


def read_record(stream: BinaryIO) -> WarcRecord | None:
    """Read the next record from a decompressed stream, or return None at EOF. Only Content-Length delimits a block."""
    while (version := stream.readline(_MAX_VERSION_LINE_BYTES)).isspace():
        pass
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise MalformedRecordError(f"expected a WARC version line, found {version!r}")

    lines = [version]
    while lines[-1].strip():
        lines.append(stream.readline())
    split_lines = (line.decode(errors="replace").partition(":") for line in lines[1:-1])
    fields = {name.lower(): value.strip() for name, _, value in split_lines}
    if not lines[-1] or not fields.get("content-length", "").isdecimal():
        raise MalformedRecordError("a header is cut short or has no Content-Length")
    return WarcRecord(
        b"".join(lines), fields, _read_exactly(stream, int(fields["content-length"]))
    )


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so that a corrupt length cannot allocate more than the stream contains."""
    block = bytearray()
    while len(block) < length:
        chunk = stream.read(min(_READ_CHUNK_BYTES, length - len(block)))
        if not chunk:
            raise MalformedRecordError(
                f"a block ends after {len(block)} of {length} bytes"
            )
        block += chunk
    return bytes(block)


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"
