"""Versioned directories with atomic commits.

Nothing is ever overwritten or deleted: new output goes into the next numbered directory and is
published by writing a commit marker last. An interrupted job leaves a directory without a marker,
which readers ignore. This works on every file system that Spark can write to, and assumes one
writer per root at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

# Reader options for manually created or edited files. On a local disk, Hadoop would otherwise reject
# file names that contain a colon, and edited files with a stale checksum file.
WITHOUT_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_MARKER = "_PUBLISHED"
_DIGITS = 8
_VERSION_PREFIX_GLOB = "[0-9]" * _DIGITS + "-"


class Folder:
    """Lists paths and reads and writes small text files under ``root``, using Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def qualified(self) -> str:
        """The fully qualified root URI, as it appears in the file paths that Spark reports."""
        return self._system.makeQualified(self._path(self.root)).toString()

    def create(self) -> None:
        self._system.mkdirs(self._path(self.root))

    def matching(self, pattern: str) -> Iterator[str]:
        """Lazily yield the paths that match a glob, in descending order."""
        statuses = self._system.globStatus(self._path(f"{self.root}/{pattern}")) or ()
        return (
            statuses[index].getPath().toString()
            for index in reversed(range(len(statuses)))
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(f"{self.root}/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{self.root}/{name}.pending")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(f"{self.root}/{name}")):
            raise OSError(f"could not create {self.root}/{name}")


class Version(NamedTuple):
    path: str
    number: int
    tag: str

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class VersionStore:
    """Manages version directories named ``<root>/<number>-<tag>``."""

    def __init__(self, spark: SparkSession, root: str):
        self._folder = Folder(spark, root)

    def published(self, tag: str = "*") -> Iterator[Version]:
        """Yield the committed versions whose tag matches a glob, newest first."""
        for marker in self._folder.matching(f"{_VERSION_PREFIX_GLOB}{tag}/{_MARKER}"):
            yield _parse_version(marker.removesuffix(f"/{_MARKER}"))

    def note(self, version: Version) -> str:
        """Return the text stored in the version's commit marker."""
        return self._folder.read_text(f"{version.name}/{_MARKER}")

    @contextmanager
    def draft(self, tag: str, note: str = "") -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        check_label(tag)
        latest_path = next(self._folder.matching(f"{_VERSION_PREFIX_GLOB}*"), None)
        number = _parse_version(latest_path).number + 1 if latest_path else 1
        version = _parse_version(f"{self._folder.root}/{number:0{_DIGITS}}-{tag}")
        yield version
        self._folder.write_text(f"{version.name}/{_MARKER}", note)


def check_label(label: str) -> None:
    """Validate that a label is safe to use in directory names and SQL statements."""
    if not re.fullmatch(r"[\w.-]+", label):
        raise ValueError(f"{label!r} may hold only letters, digits, '_', '.' and '-'")


def _parse_version(path: str) -> Version:
    number, _, tag = path.rpartition("/")[2].partition("-")
    return Version(path, int(number), tag)
