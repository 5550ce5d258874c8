"""Sequential writes and byte-range reads for multi-member gzip files.

Standard gzip tools can decompress these files in full. Folders must be URIs supported by ``pyarrow.fs`` and accessible
from all executors. PyArrow reads credentials from the executor environment, not from the Hadoop configuration.
"""

import gzip
import hashlib
import re
import uuid
import zlib
from typing import Self
from urllib.parse import quote

from pyarrow import NativeFile, fs

_COMPRESSION_LEVEL = 3


def to_arrow_uri(path: str) -> str:
    """Convert an unescaped Spark URI to the percent-encoded form Arrow expects, mapping ``s3a``/``s3n`` to ``s3``."""
    return quote(re.sub("^s3[an]:", "s3:", path), safe=":/@") if ":/" in path else path


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(to_arrow_uri(path))


def open_file(path: str) -> NativeFile:
    """Open a file for random-access reads."""
    file_system, fs_path = _resolve(path)
    return file_system.open_input_file(fs_path)


def read_member(file: NativeFile, offset: int, length: int) -> bytes:
    """Read and decompress one gzip member, verifying its checksum."""
    return zlib.decompress(file.read_at(length, offset), 16 + zlib.MAX_WBITS)


class MemberWriter:
    """Writes gzip members to a hidden temporary file and renames it to a content-addressed name on success.

    A failed task therefore leaves no visible partial file, and a retry either overwrites the file with identical
    content or writes a separate one. Bytes reported by another task attempt are never changed.
    """

    def __init__(self, folder: str, prefix: str, suffix: str):
        self._file_system, self._folder = _resolve(folder)
        self._prefix, self._suffix = prefix, suffix
        self._unfinished = f"{self._folder}/.{uuid.uuid4().hex}.open"
        self._content = hashlib.sha1(usedforsecurity=False)
        self.size, self.name = 0, None

    def __enter__(self) -> Self:
        self._file_system.create_dir(self._folder)
        self._stream = self._file_system.open_output_stream(
            self._unfinished, compression=None, buffer_size=2**20
        )
        return self

    def __exit__(self, exc_type, *_) -> None:
        self._stream.close()
        if exc_type is None:
            self.name = f"{self._prefix}-{self._content.hexdigest()[:20]}{self._suffix}"
            self._file_system.move(self._unfinished, f"{self._folder}/{self.name}")

    def append(self, content: bytes) -> tuple[int, int]:
        """Append a gzip member and return its offset and compressed length."""
        member = gzip.compress(content, _COMPRESSION_LEVEL, mtime=0)
        offset = self.size
        self._stream.write(member)
        self._content.update(member)
        self.size += len(member)
        return offset, len(member)
