"""Serialize and parse WARC 1.1 records (ISO 28500). Each is a separate gzip member to allow random access."""

import gzip
import hashlib
import zlib
from base64 import b32decode
from collections.abc import Iterator, Mapping
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

RESPONSE, REVISIT = "response", "revisit"

# Standard WARC profile for revisits whose payload is already archived.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "urn:x-page:no-url"
_BLANK_LINE = b"\r\n\r\n"


def format_record(page: Mapping, date: str) -> bytes:
    """Serialize a page as a gzipped record. A page with an ``original`` becomes a revisit with HTTP headers only."""
    payload = page["payload"]
    digest = page["payload_digest"]
    original = page["original"]
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_headers if original else http_headers + payload
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return gzip.compress(
        _format_headers("WARC/1.1", fields) + block + _BLANK_LINE,
        compresslevel=3,
        mtime=0,
    )


def parse_record(record: bytes) -> dict:
    """Parse an uncompressed record. Raises if it is truncated or its payload does not match its declared SHA-256."""
    header, _, body = record.partition(_BLANK_LINE)
    fields = _parse_headers(header)
    length = int(fields.get("content-length", -1))
    if not header.startswith(b"WARC/") or not 0 <= length <= len(body):
        raise ValueError("not a whole WARC record")
    http_headers, payload = b"", body[:length]
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = payload.partition(_BLANK_LINE)
    declared_digest = _parse_sha256(fields.get("warc-payload-digest", ""))
    if fields["warc-type"] == REVISIT:
        payload = None
        size = _parse_optional_int(_parse_headers(http_headers).get("content-length"))
        digest = declared_digest
    else:
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
        if declared_digest not in (None, digest):
            raise ValueError(
                f"the payload of {fields['warc-record-id']} does not match its digest"
            )
    url = fields.get("warc-target-uri")
    return {
        "page_id": _parse_optional_int(fields.get("page-id")),
        "url": None if url == _NO_URL else url,
        "record_type": fields["warc-type"],
        "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield (offset, compressed length, decompressed content) for each gzip member in a stream."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(1 << 16):
        decompressor = zlib.decompressobj(wbits=31)
        length = len(buffer)
        chunks = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (buffer := stream.read(1 << 16)):
                raise ValueError(f"the archive ends inside the record at byte {offset}")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer)
        buffer = decompressor.unused_data
        yield offset, length - len(buffer), b"".join(chunks)
        offset += length - len(buffer)


def encode_uri(url: str) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters."""
    return quote(url, safe=punctuation)


def _format_headers(first_line: str, fields: Mapping) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _target_uri(url: str | None) -> str:
    return _NO_URL if url is None else encode_uri(url)


def _record_id(page: Mapping, digest: str, date: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, repr((page['page_id'], page['url'], digest, date))).urn}>"


def _parse_sha256(labelled_digest: str) -> str | None:
    algorithm, _, value = labelled_digest.partition(":")
    if algorithm.lower().replace("-", "") != "sha256":
        return None
    return (
        value.lower()
        if len(value) == 64
        else b32decode(value.ljust(56, "="), casefold=True).hex()
    )


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
