"""Parse and serialize WARC 1.1 records and their CDXJ or CDX index lines."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import zlib
from collections.abc import Iterator, Mapping
from io import BufferedReader
from urllib.parse import quote

from lakemover.llm.zip_directory import InvalidArchiveError

GZIP_WBITS = 16 + zlib.MAX_WBITS

# WARC extension field that stores the source row's page ID.
PAGE_ID_FIELD = "WARC-Page-Number"

# The eleven fields of a classic CDX line.
_CDX_FIELDS = (
    "key",
    "time",
    "url",
    "mime",
    "status",
    "digest",
    "redirect",
    "flags",
    "length",
    "offset",
    "filename",
)

_HEADER_TERMINATOR = b"\r\n\r\n"
_SKIP_CHUNK_BYTES = 1 << 20
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_URL_PATTERN = re.compile(r"\w+://(?:[^/@]*@)?(?:www\.)?([^/:?#]*)([^#]*)")


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, the convention for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def escape_url(url: str) -> str:
    """Percent-encode spaces and control characters in a URL to prevent header injection."""
    return _UNSAFE_URL_CHARS.sub(lambda match: quote(match[0]), url)


def format_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a separate gzip member to allow random access. Null fields are omitted."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        b"".join([header, _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]),
        compression_level,
        GZIP_WBITS,
    )


def parse_record(raw_record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a plain or gzipped record into its fields (lowercase keys) and its payload without HTTP framing."""
    try:
        record = (
            zlib.decompress(raw_record, GZIP_WBITS)
            if raw_record.startswith(b"\x1f\x8b")
            else raw_record
        )
        header, _, remainder = record.partition(_HEADER_TERMINATOR)
        fields = _parse_fields(header)
        content_length = int(fields["content-length"])
    except (zlib.error, KeyError, ValueError) as error:
        raise InvalidArchiveError(f"A record cannot be read: {error!r}") from error
    if not header.startswith(b"WARC/") or len(remainder) < content_length:
        raise InvalidArchiveError("A record has no version line or is cut short")
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, remainder[:content_length]
    http_header, _, body = remainder[:content_length].partition(_HEADER_TERMINATOR)
    is_chunked = (
        "chunked" in _parse_fields(http_header).get("transfer-encoding", "").lower()
    )
    return fields, _decode_chunked_body(body) if is_chunked else body


def format_index_line(url: str, timestamp: str, **fields: object) -> str:
    """Format a CDXJ line: a SURT-style sort key (reversed host), the timestamp, and the fields as JSON."""
    url = escape_url(url)
    url_match = _URL_PATTERN.match(url.lower())
    sort_key = (
        f"{','.join(reversed(url_match[1].split('.')))}){url_match[2] or '/'}"
        if url_match
        else url or "-"
    )
    return f"{sort_key} {timestamp} {json.dumps({'url': url, **fields})}\n"


def parse_index_line(line: bytes) -> dict | None:
    """Parse a CDXJ or classic CDX entry. Return None for blank or header lines, and raise on malformed lines."""
    remainder = line.split(b" ", 2)[-1]
    fields = (
        json.loads(remainder)
        if remainder.startswith(b"{")
        else dict(zip(_CDX_FIELDS, map(bytes.decode, line.split())))
    )
    if "filename" in fields and all(
        str(fields.get(name)).isdecimal() for name in ("offset", "length")
    ):
        return fields
    if line.strip() and not line.lstrip().startswith((b"!", b"CDX ")):
        raise InvalidArchiveError("An index line does not say where its record lies")
    return None


def scan_records(archive: BufferedReader) -> Iterator[tuple[int, int, str | None]]:
    """Yield the offset, stored length and URL of each plain or gzipped record, without buffering full payloads."""
    offset = 0
    while first_byte := archive.peek(1)[:1]:
        length, header = (
            _skip_gzipped_record(archive)
            if first_byte == b"\x1f"
            else _skip_plain_record(archive)
        )
        yield offset, length, _parse_fields(header).get("warc-target-uri")
        offset += length


def _skip_gzipped_record(archive: BufferedReader) -> tuple[int, bytes]:
    decompressor = zlib.decompressobj(GZIP_WBITS)
    compressed_size = 0
    uncompressed_size = 0
    header_buffer = b""
    while not decompressor.eof:
        chunk = archive.peek(1)
        if not chunk:
            raise InvalidArchiveError("A record is cut short")
        decompressed = decompressor.decompress(chunk)
        compressed_size += len(archive.read(len(chunk) - len(decompressor.unused_data)))
        uncompressed_size += len(decompressed)
        if _HEADER_TERMINATOR not in header_buffer:
            header_buffer += decompressed
    header = header_buffer.partition(_HEADER_TERMINATOR)[0]
    if uncompressed_size > len(header) + _parse_content_length(header) + 2 * len(
        _HEADER_TERMINATOR
    ):
        raise InvalidArchiveError(
            "A gzip member holds several records, which range reads cannot tell apart"
        )
    return compressed_size, header


def _skip_plain_record(archive: BufferedReader) -> tuple[int, bytes]:
    header = archive.readline()
    while (
        header.startswith(b"WARC/")
        and not header.endswith(_HEADER_TERMINATOR)
        and (line := archive.readline())
    ):
        header += line
    remaining_bytes = _parse_content_length(header)
    length = len(header) + remaining_bytes
    while remaining_bytes and (
        chunk := archive.read(min(remaining_bytes, _SKIP_CHUNK_BYTES))
    ):
        remaining_bytes -= len(chunk)
    if remaining_bytes:
        raise InvalidArchiveError("A record is cut short")
    while archive.peek(1)[:1] in (b"\r", b"\n"):
        length += len(archive.read(1))
    return length, header


def _parse_content_length(header: bytes) -> int:
    content_length = _parse_fields(header).get("content-length", "")
    if not header.startswith(b"WARC/") or not content_length.isdecimal():
        raise InvalidArchiveError("A record has no version line or no length")
    return int(content_length)


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body. Some crawlers decode it but keep the header; such bodies are returned as is."""
    chunks, pos = [], 0
    while size_line := re.compile(rb"([0-9a-fA-F]+)(?:;[^\r\n]*)?\r\n").match(
        body, pos
    ):
        chunk_size = int(size_line[1], 16)
        if not chunk_size:
            return b"".join(chunks)
        chunks.append(body[size_line.end() : size_line.end() + chunk_size])
        pos = min(len(body), size_line.end() + chunk_size + 2)
    return body
