"""Format and parse WARC 1.1 records and their CDXJ index lines, and find record boundaries in WARC files."""

import base64
import hashlib
import json
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

LINE_END, HEADER_END = "\r\n", b"\r\n\r\n"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = "Page-ID"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
# Read buffer size for scanning a file. A record's header must fit in one buffer.
SCAN_BYTES = 2**16


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri(page_id: int | None, url: str | None) -> str:
    """Return the URL percent-encoded for use in a header, or a URN built from the page id if there is no URL."""
    return quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"


def format_record(page: dict, date: datetime) -> tuple[bytes, dict]:
    """Return a page's WARC record and index entry. A page with an `original` becomes a revisit record."""
    payload = page["payload"]
    original = page["original"]
    uri = target_uri(page["page_id"], page["url"])
    digest = payload_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], uri, digest),
        "WARC-Date": f"{date:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID: page["page_id"],
    }
    if original:
        original_uri = target_uri(original["page_id"], original["url"])
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD,
            "WARC-Refers-To": _record_id(original["page_id"], original_uri, digest),
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": fields["WARC-Date"],
        }
    http_header = _header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_header if original else http_header + payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    entry = {
        "url": uri,
        "mime": "warc/revisit" if original else "text/html",
        "status": 200,
        "digest": f"sha1:{digest}",
    }
    return _header("WARC/1.1", fields) + block + HEADER_END, entry


def parse_record(data: bytes) -> dict:
    """Parse a record's main fields and payload. Raises `ValueError` on truncation or a SHA-1 digest mismatch.

    A revisit record has no payload, so its digest is taken from the header.
    """
    fields, start, end = _parse_header(data)
    if end > len(data):
        raise ValueError("this is no whole WARC record")
    payload = data[start:end]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(HEADER_END)[2]
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    is_revisit = fields.get("warc-type") == "revisit"
    digest = (declared_digest or None) if is_revisit else payload_digest(payload)
    if (
        algorithm == "sha1"
        and not is_revisit
        and declared_digest not in (digest, base64.b32decode(digest).hex())
    ):
        raise ValueError("a record's payload does not match its digest")
    page_id = fields.get(PAGE_ID.lower())
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": int(page_id) if page_id else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload": None if is_revisit else payload,
    }


def plain_record_lengths(stream: BinaryIO) -> Iterator[int]:
    """Yield the byte length of each record in an uncompressed WARC file, as declared by its header."""
    buffer = b""
    while buffer := buffer + stream.read(SCAN_BYTES - len(buffer)):
        length = _record_length(buffer)
        yield length
        for offset in range(len(buffer), length, SCAN_BYTES):
            stream.read(min(SCAN_BYTES, length - offset))
        buffer = buffer[length:]


def gzipped_record_lengths(stream: BinaryIO) -> Iterator[int]:
    """Yield the compressed byte length of each gzip member in a WARC file.

    Raises `ValueError` if a member is truncated or does not contain a single record.
    """
    buffer = b""
    while buffer := buffer or stream.read(SCAN_BYTES):
        decompressor = zlib.decompressobj(GZIP_WINDOW)
        prefix = b""
        compressed_size = 0
        uncompressed_size = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(SCAN_BYTES)):
                raise ValueError("a WARC file is cut off")
            decompressed = decompressor.decompress(buffer)
            prefix += decompressed[: SCAN_BYTES - len(prefix)]
            compressed_size += len(buffer) - len(decompressor.unused_data)
            uncompressed_size += len(decompressed)
            buffer = decompressor.unused_data
        if uncompressed_size > _record_length(prefix):
            raise ValueError("the records of a WARC file are not compressed one by one")
        yield compressed_size


def format_index_line(entry: dict, date: datetime) -> str:
    """Format a CDXJ line, keyed by the URL in SURT form (host labels reversed for sorting)."""
    host, _, path = entry["url"].lower().split("://", 1)[-1].partition("/")
    key = ",".join(reversed(host.removeprefix("www.").split(".")))
    return f"{key})/{path} {date:%Y%m%d%H%M%S} {json.dumps(entry)}\n"


def parse_index_line(line: bytes) -> tuple[str, int, int] | None:
    """Parse a CDXJ line into `(filename, offset, length)`. Return None for blank and metadata lines."""
    if not line.strip() or line.startswith((b"!meta ", b"@meta ")):
        return None
    entry = json.loads(line.split(b" ", 2)[-1])
    return entry["filename"], int(entry["offset"]), int(entry["length"])


def _parse_header(data: bytes) -> tuple[dict[str, str], int, int]:
    """Return the header fields and the content block's start and end offsets for the first record in `data`."""
    header_end = max(data.find(HEADER_END), 0)
    header = data[:header_end].decode(errors="replace")
    version, *lines = (
        header.replace("\r\n ", " ").replace("\r\n\t", " ").split(LINE_END)
    )
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    start = header_end + len(HEADER_END)
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or length < 0:
        raise ValueError("this is no whole WARC record")
    return fields, start, start + length


def _record_length(prefix: bytes) -> int:
    _, _, end = _parse_header(prefix)
    return end + len(HEADER_END)


def _record_id(page_id: int | None, uri: str, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {page_id} {digest}')}>"


def _header(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return LINE_END.join(lines).encode() + HEADER_END
