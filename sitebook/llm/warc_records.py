"""Serialize and parse WARC 1.1 records and Zstandard archives with an embedded dictionary."""

import hashlib
import io
import string
import struct
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import zstandard

# A skippable frame header is a magic number and a size. This magic number marks a dictionary.
_FRAME_HEADER = struct.Struct("<II")
_DICTIONARY_MAGIC = 0x184D2A5D

_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PAGE_URN_PREFIX = "<urn:x-page:"
_RECORD_END = b"\r\n\r\n"


class DamagedArchive(ValueError):
    """Raised when an archive is truncated or a record does not match its headers."""


class Page(NamedTuple):
    """The contents of a WARC record. A revisit has no `payload`; page `original_id` stores it."""

    page_id: int | None
    url: str | None
    payload: bytes | None
    payload_bytes: int
    payload_digest: str
    original_id: int | None
    original_url: str | None


def build_dictionary_frame(dictionary: bytes) -> bytes:
    return _FRAME_HEADER.pack(_DICTIONARY_MAGIC, len(dictionary)) + dictionary


def format_record(page: Page, date: str) -> bytes:
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": page.payload_bytes,
        },
    )
    payload = page.payload or b""
    headers = {
        "WARC-Type": "revisit" if page.payload is None else "response",
        "WARC-Record-ID": _format_record_id(page.page_id, page.payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page.url),
        "WARC-Payload-Digest": f"sha1:{page.payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers) + len(payload),
    }
    if page.payload is None:
        headers["WARC-Profile"] = _REVISIT_PROFILE_URI
        headers["WARC-Refers-To"] = _format_record_id(
            page.original_id, page.payload_digest
        )
        headers["WARC-Refers-To-Target-URI"] = _encode_uri(page.original_url)
        headers["WARC-Refers-To-Date"] = date
    return b"".join(
        [_format_headers("WARC/1.1", headers), http_headers, payload, _RECORD_END]
    )


def read_pages(archive: BinaryIO) -> Iterator[Page]:
    """Stream the pages of an archive, verifying each payload against its digest."""
    reader = _load_decompressor(archive).stream_reader(archive, read_across_frames=True)
    return _parse_pages(io.BufferedReader(reader, 1 << 16))


def read_frames(
    archive: BinaryIO, byte_ranges: Iterable[tuple[int, int]]
) -> Iterator[Page]:
    """Like `read_pages`, but read only the frames at the given (offset, length) pairs."""
    decompressor = _load_decompressor(archive)
    for offset, length in byte_ranges:
        archive.seek(offset)
        try:
            record = decompressor.decompress(archive.read(length))
        except zstandard.ZstdError as error:
            raise DamagedArchive(
                f"there is no whole frame at offset {offset}"
            ) from error
        yield from _parse_pages(io.BytesIO(record))


def _load_decompressor(archive: BinaryIO) -> zstandard.ZstdDecompressor:
    magic, size = _FRAME_HEADER.unpack(
        archive.read(_FRAME_HEADER.size).ljust(_FRAME_HEADER.size)
    )
    if magic != _DICTIONARY_MAGIC:
        raise DamagedArchive("the archive does not begin with a dictionary")
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(archive.read(size)))


def _parse_pages(stream: BinaryIO) -> Iterator[Page]:
    while headers := _read_headers(stream):
        block = io.BytesIO(stream.read(int(headers.get("Content-Length", 0))))
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise DamagedArchive(f"record {headers.get('WARC-Record-ID')} is cut short")
        yield _parse_page(headers, _read_headers(block), block.read())


def _parse_page(
    headers: dict[str, str], http_headers: dict[str, str], payload: bytes
) -> Page:
    page_id = _parse_page_id(headers["WARC-Record-ID"])
    url = headers["WARC-Target-URI"]
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == "revisit":
        original = (
            _parse_page_id(headers["WARC-Refers-To"]),
            headers["WARC-Refers-To-Target-URI"],
        )
        return Page(
            page_id, url, None, int(http_headers["Content-Length"]), digest, *original
        )
    if hashlib.sha1(payload).hexdigest() != digest:
        raise DamagedArchive(
            f"the payload of {headers['WARC-Record-ID']} has another digest"
        )
    return Page(page_id, url, payload, len(payload), digest, None, None)


def _format_headers(start_line: str, headers: dict[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse header lines into a dict, stopping at a blank line. Returns an empty dict at EOF."""
    headers = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        headers[name] = value
    return headers


def _format_record_id(page_id: int | None, digest: str) -> str:
    return f"{_PAGE_URN_PREFIX}{'' if page_id is None else page_id}:{digest}>"


def _parse_page_id(record_id: str) -> int | None:
    id_str = record_id.removeprefix(_PAGE_URN_PREFIX).partition(":")[0]
    return int(id_str) if id_str else None


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)
