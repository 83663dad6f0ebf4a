"""Build and parse WARC 1.1 records (ISO 28500), one gzip member each to allow random access."""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Mapping
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGEST_LABEL = "sha256:"
_BLANK_LINE = b"\r\n\r\n"
# Non-alphanumeric characters that are valid in a URI and should not be percent-encoded.
_URI_CHARACTERS = "!#$%&'()*+,/:;=?@[]"


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts a WARC file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: reelmood\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a ``response`` record, or a ``revisit`` without a payload if ``refers_to`` is set."""
    page_id = page["page_id"]
    digest = page["payload_digest"]
    refers_to = page["refers_to"]
    headers = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": _record_id(f"{page_id}/{digest}"),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_CHARACTERS),
        "WARC-Payload-Digest": _DIGEST_LABEL + digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    http_header_bytes = _format_headers("HTTP/1.1 200 OK", http_headers)
    if refers_to is None:
        return _build_gzip_member(headers, http_header_bytes + page["payload"])
    revisit_headers = {
        "WARC-Type": REVISIT,
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(f"{refers_to}/{digest}"),
        "Refers-To-Page-ID": refers_to,
    }
    return _build_gzip_member(headers | revisit_headers, http_header_bytes)


def parse_record(gzip_member: bytes) -> dict:
    """Parse a record from ``build_page_record``. Raise ``ValueError`` on a digest mismatch."""
    version, headers, body = _parse_message(gzip.decompress(gzip_member))
    content_length = int(headers["content-length"])
    if version != _VERSION or body[content_length:] != _BLANK_LINE:
        raise ValueError("The bytes are not one whole WARC record")
    _, http_headers, payload = _parse_message(body[:content_length])
    digest = headers["warc-payload-digest"].removeprefix(_DIGEST_LABEL)
    is_response = headers["warc-type"] == RESPONSE
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"The payload of {headers['warc-record-id']} does not match its digest"
        )
    return {
        "page_id": _parse_optional_int(headers.get("page-id")),
        "url": headers["warc-target-uri"],
        "record_type": headers["warc-type"],
        "refers_to": _parse_optional_int(headers.get("refers-to-page-id")),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["content-length"])
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, name).urn}>"


def _parse_optional_int(value: str | None) -> int | None:
    return None if value is None else int(value)


def _format_headers(start_line: str, headers: Mapping) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    header_bytes, _, body = message.partition(_BLANK_LINE)
    start_line, *lines = header_bytes.decode().split("\r\n")
    headers = (line.partition(":") for line in lines)
    return start_line, {name.lower(): value.strip() for name, _, value in headers}, body


def _build_gzip_member(headers: Mapping, block: bytes) -> bytes:
    record = (
        _format_headers(_VERSION, {**headers, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return gzip.compress(record, compresslevel=4, mtime=0)
