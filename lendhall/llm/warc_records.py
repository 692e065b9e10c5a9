"""Serialize and parse WARC 1.1 records, each compressed as a separate gzip member."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Standard WARC profile for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# WARC requires a target URI, so pages without a URL get a placeholder built from their id.
MISSING_URL_PREFIX = "urn:x-page:"

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 16 * 1024


class Page(NamedTuple):
    page_id: int
    url: str | None

    def target(self) -> str:
        """Return the target URI, percent-encoding characters that could break a header line."""
        return (
            quote(self.url, string.punctuation)
            if self.url
            else f"{MISSING_URL_PREFIX}{self.page_id}"
        )

    def record_id(self, date: str, payload_digest: str) -> str:
        return _record_id(f"{self.page_id} {self.target()} {date} {payload_digest}")


class Record(NamedTuple):
    """A parsed page record. Revisits have no ``payload`` but retain its size and digest."""

    page_id: int
    url: str | None
    record_type: str
    record_id: str
    refers_to_record: str | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None
    offset: int


def build_warcinfo_member(date: str, part_id: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"warcinfo {part_id} {date}"),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: lendhall\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_member(
    page: Page, payload: bytes, date: str, original: Page | None
) -> bytes:
    """Build a ``response`` record, or a ``revisit`` without the payload if ``original`` is set."""
    digest = _digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": page.target(),
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers)
    if not original:
        return _build_gzip_member(fields, block + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(date, digest),
        "WARC-Refers-To-Target-URI": original.target(),
        "WARC-Refers-To-Date": date,
    }
    return _build_gzip_member(fields | revisit_fields, block)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the page records of one file. Raises ``ValueError`` on a length or digest mismatch."""
    for offset, member in _members(stream):
        fields, body = _split_header(member)
        block = body[: int(fields["Content-Length"])]
        if (
            body[len(block) :] != _BLANK_LINE
            or _digest(block) != fields["WARC-Block-Digest"]
        ):
            raise ValueError(f"the record at byte {offset} is damaged")
        if fields["WARC-Type"] == "warcinfo":
            continue
        http_headers, payload = _split_header(block)
        digest = fields["WARC-Payload-Digest"]
        has_payload = fields["WARC-Type"] == "response"
        if has_payload and _digest(payload) != digest:
            raise ValueError(f"the payload of the record at byte {offset} is damaged")
        page_id = int(fields["WARC-Page-ID"])
        target_uri = fields["WARC-Target-URI"]
        yield Record(
            page_id=page_id,
            url=None if target_uri == f"{MISSING_URL_PREFIX}{page_id}" else target_uri,
            record_type=fields["WARC-Type"],
            record_id=fields["WARC-Record-ID"],
            refers_to_record=fields.get("WARC-Refers-To"),
            payload_bytes=int(http_headers["Content-Length"]),
            payload_digest=base64.b32decode(digest.removeprefix("sha1:")).hex(),
            payload=payload if has_payload else None,
            offset=offset,
        )


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _build_gzip_member(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize and gzip a record. Output is deterministic because zlib writes no timestamp."""
    all_fields = fields | {
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    return zlib.compress(
        _format_header(_VERSION, all_fields) + block + _BLANK_LINE, wbits=_GZIP_WBITS
    )


def _members(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield each gzip member's offset and decompressed content, buffering one member at a time."""
    position, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        offset = position
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        while not decompressor.eof:
            pending = pending or stream.read(_READ_BYTES)
            if not pending:
                raise ValueError(f"the record at byte {offset} is cut short")
            try:
                chunks.append(decompressor.decompress(pending))
            except zlib.error as error:
                raise ValueError(f"the record at byte {offset} is damaged") from error
            position += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield offset, b"".join(chunks)
