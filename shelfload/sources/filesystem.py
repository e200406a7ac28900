"""Directory listing and small-file I/O on any storage accessible through the session's Hadoop configuration."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import SparkSession

FIRST_CHUNK_BYTES = 4 << 10
MAX_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class FileEntry:
    name: str
    path: str
    is_folder: bool
    size: int


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def escape_file_name(name: str) -> str:
    """Percent-encode a string as a single file name. Dots are also encoded to prevent path traversal."""
    return quote(name, safe=" ").replace(".", "%2E")


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def entries(self, folder: str) -> Iterator[FileEntry]:
        """List the direct children of a folder, in no particular order."""
        statuses = self._fs.listStatusIterator(self._path(folder))
        while statuses.hasNext():
            status = statuses.next()
            name = status.getPath().getName()
            yield FileEntry(
                name, f"{folder}/{name}", status.isDirectory(), status.getLen()
            )

    def total_size(self, path: str) -> int:
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        if not self._fs.mkdirs(self._path(path)):
            raise OSError(f"could not create {path}")

    def read_bytes(self, path: str, limit: int | None = None) -> bytes:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(
                stream.readAllBytes() if limit is None else stream.readNBytes(limit)
            )

    def read_chunks(self, path: str) -> Iterator[bytes]:
        """Yield a file's bytes in chunks of increasing size, so that stopping early is cheap."""
        with closing(self._fs.open(self._path(path))) as stream:
            chunk_size = FIRST_CHUNK_BYTES
            while chunk := bytes(stream.readNBytes(chunk_size)):
                yield chunk
                chunk_size = min(4 * chunk_size, MAX_CHUNK_BYTES)

    def create(self, path: str, content: bytes = b"") -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Move a file or folder, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(target.rpartition("/")[0])
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def delete_folder(self, path: str) -> None:
        self._fs.delete(self._path(path), True)
