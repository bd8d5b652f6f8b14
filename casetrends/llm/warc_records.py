"""Read and write WARC 1.1 records as separate gzip members, addressable by byte range."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Mapping
from contextlib import AbstractContextManager
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem

COMPRESSION_LEVEL = 3
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A record's WARC header fields and its payload, excluding the HTTP header."""

    fields: dict[str, str]
    payload: bytes


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    fields: Mapping[str, object], payload: bytes, content_length: int
) -> bytes:
    """Serialize a record whose HTTP response declares ``content_length``, omitting None fields."""
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {content_length}\r\n\r\n"
    ).encode() + payload
    content = {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    headers = {**fields, **content}.items()
    lines = [f"{name}: {value}" for name, value in headers if value is not None]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def parse_record(data: bytes) -> WarcRecord:
    """Parse one complete record, raising ``ValueError`` on a bad version line or content length."""
    header, _, body = data.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError(f"Damaged WARC record {fields.get('WARC-Record-ID')}")
    return WarcRecord(fields, body[:length].partition(_BLANK_LINE)[2])


class GzipMemberWriter(AbstractContextManager):
    """Appends gzip members to a new file, named randomly so that task attempts do not collide."""

    def __init__(self, folder_uri: str, suffix: str) -> None:
        filesystem, folder = FileSystem.from_uri(folder_uri)
        filesystem.create_dir(folder)
        self.name = f"{uuid.uuid4().hex}{suffix}"
        self.size = 0
        self._stream = filesystem.open_output_stream(
            f"{folder}/{self.name}", None, 2**20
        )

    def append(self, data: bytes) -> tuple[str, int, int]:
        """Write one gzip member and return its file name, offset and length."""
        compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=_GZIP_WINDOW)
        length = self._stream.write(compressor.compress(data) + compressor.flush())
        self.size += length
        return self.name, self.size - length, length

    def __exit__(self, *exc_info: object) -> None:
        self._stream.close()


class GzipMemberReader(AbstractContextManager):
    """Reads individual gzip members from files in a folder, keeping the last-used file open."""

    def __init__(self, folder_uri: str) -> None:
        self._system, self._folder = FileSystem.from_uri(folder_uri)
        self._name = None
        self._file = pa.BufferReader(b"")

    def read(self, name: str, offset: int, length: int) -> bytes:
        """Read and decompress the gzip member in the given byte range."""
        if name != self._name:
            self._file.close()
            self._name, self._file = name, self._system.open_input_file(
                f"{self._folder}/{name}"
            )
        return zlib.decompress(self._file.read_at(length, offset), _GZIP_WINDOW)

    def __exit__(self, *exc_info: object) -> None:
        self._file.close()
