"""Serialization and parsing of individual WARC 1.1 records (ISO 28500), for use on executors."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

RECORD_FIELDS = (
    "record_id STRING, record_type STRING, page_id BIGINT, url STRING, date STRING, "
    "payload_digest STRING, refers_to_record STRING, payload BINARY"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")


class Capture(NamedTuple):
    page_id: int | None
    url: str | None

    @property
    def target(self) -> str:
        return _UNSAFE_IN_URL.sub(
            lambda match: f"%{ord(match[0]):02X}", self.url or "about:blank"
        )

    def record_id(self, digest: bytes, date: str) -> str:
        """Return a deterministic record ID, so a revisit can reference a response written by another task."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.target} {self.page_id} {digest.hex()} {date}').urn}>"


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def format_record(
    page: Capture,
    digest: bytes,
    payload: bytes | None,
    original: Capture | None,
    date: str,
) -> bytes:
    """Serialize a response, or a revisit with no payload if ``original`` is set. ``digest`` is the payload's SHA-1."""
    block = _HTTP_HEADER if original else _HTTP_HEADER + payload
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": f"sha1:{_base32(digest)}",
        "WARC-Block-Digest": f"sha1:{_base32(hashlib.sha1(block).digest())}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest, date),
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
        }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _read_record(stream: BinaryIO) -> dict:
    headers = {}
    while line := stream.readline().strip():
        name, _, value = line.partition(b":")
        headers[name.lower().decode(errors="replace")] = value.strip().decode(
            errors="replace"
        )
    length = int(headers["content-length"])
    block = stream.read(length)
    if len(block) != length:
        raise EOFError("The record is cut off.")

    page_id = headers.get("warc-page-id", "")
    record = {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers["warc-type"],
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:")
        or None,
        "refers_to_record": headers.get("warc-refers-to"),
    }
    if record["record_type"] == "response":
        is_http = headers.get("content-type", "").startswith("application/http")
        payload = block.partition(_BLANK_LINE)[2] if is_http else block
        record |= {
            "payload": payload,
            "payload_digest": _base32(hashlib.sha1(payload).digest()),
        }
    return record


def parse_records(archive: bytes) -> Iterator[dict]:
    """Yield the records of a plain or gzipped archive. Records are length-delimited, so payloads may hold any bytes."""
    stream = (
        gzip.open(io.BytesIO(archive))
        if archive.startswith(b"\x1f\x8b")
        else io.BytesIO(archive)
    )
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                yield _read_record(stream)
            elif line.strip():
                raise ValueError("A record should start here.")
    except (EOFError, KeyError, OSError, ValueError, zlib.error):
        yield {"record_type": "unreadable"}
