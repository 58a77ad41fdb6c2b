"""Write multi-member gzip files to shared storage from Spark tasks and read them by byte range."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from urllib.parse import quote

from pyarrow.fs import FileSystem

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 1 << 14


class GzipMemberWriter:
    """Writer for a file of independently readable gzip members.

    Data goes to a hidden temporary file that is renamed to its content hash once complete. A task
    retried after executor loss therefore never publishes a partial or duplicate file.
    """

    def __init__(self, directory: str, suffix: str, compression_level: int) -> None:
        self._files, self._folder = _resolve_filesystem(directory)
        self._files.create_dir(self._folder)
        self._draft = f"{self._folder}/.{uuid.uuid4().hex}"
        self._stream = self._files.open_output_stream(self._draft, None, 1 << 20)
        self._suffix = suffix
        self._level = compression_level
        self._content = hashlib.sha256()
        self.size = 0

    def append(self, content: bytes) -> tuple[int, int]:
        """Write a gzip member and return its offset and compressed length."""
        member = zlib.compress(content, self._level, _GZIP_WBITS)
        self._stream.write(member)
        self._content.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def publish(self) -> str:
        """Close the file, rename it to its content hash and return the final file name."""
        self._stream.close()
        file_name = self._content.hexdigest()[:32] + self._suffix
        self._files.move(self._draft, f"{self._folder}/{file_name}")
        return file_name


def read_gzip_members(
    directory: str, locations: Iterable[tuple[str, int, int]]
) -> Iterator[bytes]:
    """Yield the decompressed gzip member at each ``(file_name, offset, length)`` location."""
    filesystem, path = _resolve_filesystem(directory)
    for file_name, ranges in groupby(locations, key=lambda location: location[0]):
        with filesystem.open_input_file(f"{path}/{file_name}") as file:
            for _, offset, length in ranges:
                yield zlib.decompress(file.read_at(length, offset), _GZIP_WBITS)


def scan_gzip_members(
    directory: str, file_name: str, head_bytes: int
) -> Iterator[tuple[int, int, int, bytes]]:
    """Yield each member's offset, compressed length, decompressed size and leading content bytes."""
    filesystem, path = _resolve_filesystem(directory)
    with filesystem.open_input_stream(f"{path}/{file_name}", None, 1 << 20) as file:
        offset, pending = 0, b""
        while pending := pending or file.read(_CHUNK_BYTES):
            decompressor, length, content_size, head = (
                zlib.decompressobj(_GZIP_WBITS),
                0,
                0,
                b"",
            )
            while not decompressor.eof:
                if not (chunk := pending or file.read(_CHUNK_BYTES)):
                    raise ValueError(
                        f"{file_name} is cut off in the member at byte {offset}"
                    )
                content, pending = (
                    decompressor.decompress(chunk),
                    decompressor.unused_data,
                )
                head += content[: head_bytes - len(head)]
                length, content_size = length + len(chunk) - len(
                    pending
                ), content_size + len(content)
            yield offset, length, content_size, head
            offset += length


def _resolve_filesystem(directory: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified Spark path (not percent-encoded)."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", directory), safe="/:@"))
