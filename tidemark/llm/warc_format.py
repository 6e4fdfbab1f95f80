"""Parse and serialise records in the WARC 1.1 web archive format (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import BinaryIO
from urllib.parse import quote

# Standard profile URI for a revisit record whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URL_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_MAX_HEADER_BYTES = 64 << 20
_RECORD_TERMINATOR = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when the input is not a sequence of complete WARC records."""


@dataclass(frozen=True)
class Record:
    """A raw WARC record: its header (``head``, including the blank line) and content ``block``."""

    head: bytes
    block: bytes

    @classmethod
    def of(cls, fields: Mapping[str, object], block: bytes) -> Record:
        """Build a record from header fields and a content block, omitting ``None`` fields."""
        fields = {**fields, "Content-Length": len(block)}
        lines = [
            f"{name}: {value}" for name, value in fields.items() if value is not None
        ]
        return cls(
            "\r\n".join(["WARC/1.1", *lines]).encode() + _RECORD_TERMINATOR, block
        )

    @classmethod
    def response(
        cls, page_id: int | None, url: str | None, html: bytes, date: str
    ) -> Record:
        """Build an HTTP response record for a page. ``Page-ID`` is an extension field."""
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Date": date,
            "WARC-Target-URI": quote(url or "about:blank", _URL_SAFE_CHARACTERS),
            "WARC-Payload-Digest": f"sha1:{sha1_base32(html)}",
            "Page-ID": page_id,
            "Content-Type": "application/http;msgtype=response",
        }
        return cls.of(
            fields, _HTTP_HEADER_TEMPLATE % len(html) + _RECORD_TERMINATOR + html
        )

    def __bytes__(self) -> bytes:
        return self.head + self.block + _RECORD_TERMINATOR

    def __getitem__(self, name: str) -> str | None:
        """Look up a header field by case-insensitive name."""
        return self._fields.get(name.lower())

    @cached_property
    def _fields(self) -> dict[str, str]:
        lines = re.sub(r"\r?\n[ \t]+", " ", self.head.decode(errors="replace")).split(
            "\n"
        )
        split_lines = (line.partition(":") for line in lines[1:])
        return {
            name.strip().lower(): value.strip()
            for name, colon, value in split_lines
            if colon
        }

    @cached_property
    def payload(self) -> bytes:
        """The content block with any HTTP headers removed."""
        is_http = (self["Content-Type"] or "").startswith("application/http")
        return self.block.partition(_RECORD_TERMINATOR)[2] if is_http else self.block

    def full_payload(self) -> tuple[int | None, str | None]:
        """Return the payload's size and digest, using the declared values for a revisit record."""
        if self["WARC-Type"] != "revisit":
            return len(self.payload), sha1_base32(self.payload)
        digest = self["WARC-Payload-Digest"]
        return _parse_content_length(self.block), digest and digest.rpartition(":")[2]

    def revisiting(self, record_id: str, page_id: int | None) -> Record:
        """Return a revisit record that replaces this payload with a reference to the original."""
        copied_fields = (
            "WARC-Record-ID",
            "WARC-Date",
            "WARC-Target-URI",
            "WARC-IP-Address",
            "Page-ID",
        )
        fields = {
            "WARC-Type": "revisit",
            **{name: self[name] for name in copied_fields},
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": record_id,
            "Refers-To-Page-ID": page_id,
            "WARC-Payload-Digest": f"sha1:{sha1_base32(self.payload)}",
            "Content-Type": self["Content-Type"],
        }
        return Record.of(fields, self.block[: len(self.block) - len(self.payload)])


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_stream(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of a decompressed archive, holding one in memory at a time."""
    while first_line := stream.readline(_MAX_HEADER_BYTES):
        if first_line.isspace():
            continue
        if not first_line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"expected a record, found {first_line[:20]!r}")
        header = bytearray(first_line)
        while not header.endswith((b"\n\r\n", b"\n\n")):
            if not (line := stream.readline(_MAX_HEADER_BYTES - len(header))):
                raise CorruptArchiveError("a record's head does not end")
            header += line
        if (length := _parse_content_length(header)) is None:
            raise CorruptArchiveError("a record states no length")
        if len(block := stream.read(length)) < length:
            raise CorruptArchiveError("the last record is cut off")
        yield Record(bytes(header), block)


def _parse_content_length(header: bytes | bytearray) -> int | None:
    match = re.search(rb"\ncontent-length:[ \t]*(\d{1,18})\s", header, re.IGNORECASE)
    return int(match[1]) if match else None
