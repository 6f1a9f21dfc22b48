"""Files of gzip members, written by tasks and read back by byte range.

Such a file is ordinary gzip, and each member can also be unpacked alone. Archives and their index
share this form. The folder may be on any file system that Arrow knows.
"""

import gzip
import uuid
from typing import NamedTuple

from pyarrow import fs
from xxhash import xxh3_128


class ByteRange(NamedTuple):
    """Where a member lies in its file."""

    offset: int
    length: int


class BlockWriter:
    """Writes one file, which appears under its final name only once it is complete.

    That name is a hash of the content. A task that runs twice, after a lost executor or as a
    speculative copy, therefore never changes a file that something else refers to.
    """

    def __init__(self, folder_uri: str, level: int):
        self._files, self._folder = fs.FileSystem.from_uri(folder_uri)
        self._files.create_dir(self._folder)
        self._draft = f"{self._folder}/.{uuid.uuid4().hex}.open"
        self._stream = self._files.open_output_stream(
            self._draft, None, buffer_size=2**20
        )
        self._level, self._content = level, xxh3_128()
        self.size = 0

    def append(self, block: bytes) -> ByteRange:
        """Compress one block as a member of its own."""
        member = gzip.compress(block, self._level, mtime=0)
        self._stream.write(member)
        self._content.update(member)
        self.size += len(member)
        return ByteRange(self.size - len(member), len(member))

    def finish(self, suffix: str) -> str:
        """Close the file and return its name."""
        self._stream.close()
        name = self._content.hexdigest() + suffix
        self._files.move(self._draft, f"{self._folder}/{name}")
        return name


class BlockReader:
    """Reads members from a folder's files, and keeps the last few files open until closed."""

    def __init__(self, folder_uri: str, max_open: int = 16):
        self._files, self._folder = fs.FileSystem.from_uri(folder_uri)
        self._open, self._max_open = {}, max_open

    def read(self, name: str, offset: int, length: int) -> bytes:
        """The block in one byte range."""
        if (file := self._open.pop(name, None)) is None:
            file = self._files.open_input_file(f"{self._folder}/{name}")
        self._open[name] = file
        if len(self._open) > self._max_open:
            self._open.pop(next(iter(self._open))).close()
        return gzip.decompress(file.read_at(length, offset))

    def close(self) -> None:
        """Close all files."""
        while self._open:
            self._open.popitem()[1].close()
