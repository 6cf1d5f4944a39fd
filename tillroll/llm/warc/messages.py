"""Parse the status and headers of archived HTTP responses and decode their payloads to text."""

import codecs
import re
import zlib
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa

HEADERS_TYPE = "array<struct<name: string, value: string>>"
ARROW_HEADERS_TYPE = pa.list_(pa.struct({"name": pa.string(), "value": pa.string()}))

# A payload that expands beyond this size is treated as a decompression bomb and reported instead of decoded.
MAX_INFLATED_BYTES = 256 * 1024**2

_STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})\b")
_END_OF_HEADERS = re.compile(rb"\n\r?\n|\Z")
_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.I | re.A)
_CHARSET_SEARCH_BYTES = 1024
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


class ContentDecodingError(ValueError):
    """Raised when a payload has an unknown content encoding or cannot be decompressed."""


def parse_headers(lines: Iterable[bytes]) -> list[tuple[str, str]]:
    """Parse header lines into ordered (name, value) pairs, keeping duplicates and unfolding continuation lines."""
    headers = []
    for line in (raw.decode(errors="replace") for raw in lines):
        if line.startswith((" ", "\t")) and headers:
            headers[-1] = (headers[-1][0], f"{headers[-1][1]} {line.strip()}")
        elif line.strip():
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return headers


def _decode_chunked(body: bytes) -> bytes:
    chunks, position = [], 0
    while chunk_header := _CHUNK_HEADER.match(body, position):
        position = min(len(body), chunk_header.end() + int(chunk_header[1], 16))
        chunks.append(body[chunk_header.end() : position])
    # Some crawlers store the dechunked payload but keep the Transfer-Encoding header.
    return b"".join(chunks) if chunks else body


def _decompress(body: bytes) -> bytes:
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        try:
            decompressed = zlib.decompressobj(wbits).decompress(
                body, MAX_INFLATED_BYTES + 1
            )
        except zlib.error:
            continue
        if len(decompressed) > MAX_INFLATED_BYTES:
            raise ContentDecodingError("inflates too far")
        return decompressed
    raise ContentDecodingError("broken compression")


@dataclass(frozen=True)
class Response:
    """An HTTP response with its raw `payload`. If there is no status line, the entire block is treated as payload."""

    status: int | None
    headers: list[tuple[str, str]]
    payload: bytes

    @classmethod
    def parse(cls, block: bytes) -> "Response":
        if not (status := _STATUS_LINE.match(block)):
            return cls(None, [], block)
        separator = _END_OF_HEADERS.search(block)
        return cls(
            int(status[1]),
            parse_headers(block[: separator.start()].split(b"\n")[1:]),
            block[separator.end() :],
        )

    def _header(self, header_name: str) -> str:
        return next(
            (
                value.lower()
                for name, value in self.headers
                if name.lower() == header_name
            ),
            "",
        )

    def media_type(self) -> str:
        return self._header("content-type").partition(";")[0].strip()

    def text(self) -> str:
        """The payload in the charset of its byte order mark, its header or its own start, or else in UTF-8."""
        body = (
            _decode_chunked(self.payload)
            if "chunked" in self._header("transfer-encoding")
            else self.payload
        )
        if (encoding := self._header("content-encoding")) in (
            "gzip",
            "x-gzip",
            "deflate",
        ):
            body = _decompress(body)
        elif encoding not in ("", "identity"):
            raise ContentDecodingError(f"unknown content encoding {encoding}")

        charset_match = _CHARSET.search(
            f"{self._header('content-type')} {body[:_CHARSET_SEARCH_BYTES].decode('latin-1')}"
        )
        bom_charsets = (
            charset
            for bom, charset in _BYTE_ORDER_MARKS.items()
            if body.startswith(bom)
        )
        try:
            return (
                body.decode(
                    next(bom_charsets, charset_match[1] if charset_match else "utf-8"),
                    "replace",
                )
                .encode()
                .decode()
            )
        except (LookupError, UnicodeError):
            return body.decode(errors="replace")
