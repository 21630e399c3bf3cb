"""Lightweight file operations through the Hadoop FileSystem API that Spark uses for its own I/O."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def glob_as_regex(spark: SparkSession, glob: str) -> str:
    """Convert ``glob`` to an anchored ``rlike`` regex with the same matching rules as Spark's readers."""
    pattern = (
        getattr(spark._jvm, "org.apache.hadoop.fs.GlobPattern").compile(glob).pattern()
    )
    return rf"(?s)^(?:{pattern})\z"


class Location:
    """A file or folder on any file system the session can access. ``location / name`` returns a child location."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path().getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Location:
        return self._at(f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return self._at(self.path.rpartition("/")[0])

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._hadoop_path()).toUri().toASCIIString()

    @property
    def arrow_uri(self) -> str:
        """The URI that PyArrow uses to access this location from an executor."""
        return self.uri.replace("s3a:", "s3:", 1)

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path())

    def names(self) -> list[str]:
        """Return the sorted non-hidden names in this folder, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        names = [
            status.getPath().getName()
            for status in self._files.listStatus(self._hadoop_path())
        ]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def count(self, pattern: str) -> int:
        """Count the names in this folder that match the glob ``pattern``."""
        return len(self._matches(pattern))

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this folder that matches the glob ``pattern``, if any."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if len(matches) else None

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths, relative to this folder, that match the possibly multi-level glob ``pattern``."""
        paths = (status.getPath().toString() for status in self._matches(pattern))
        return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths]

    def read_text(self) -> str:
        stream = self._files.open(self._hadoop_path())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_file = self.parent / f"_{uuid.uuid4().hex}"
        stream = self._files.create(temp_file._hadoop_path(), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def create_folder(self) -> None:
        self._files.mkdirs(self._hadoop_path())

    def move_to(self, target: Location) -> None:
        """Rename this file or folder to ``target``, whose parent must exist. Fails if ``target`` already exists."""
        if target.exists() or not self._files.rename(
            self._hadoop_path(), target._hadoop_path()
        ):
            raise FileExistsError(f"{target.path} exists already or cannot be created")

    def new_temporary_folder(self, prefix: str) -> Location:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.create_folder()
        self._files.deleteOnExit(folder._hadoop_path())
        return folder

    @contextmanager
    def passing_folder(self, prefix: str) -> Iterator[Location]:
        """Yield a :meth:`new_temporary_folder` that is deleted as soon as the ``with`` block exits."""
        folder = self.new_temporary_folder(prefix)
        try:
            yield folder
        finally:
            self._files.delete(folder._hadoop_path(), True)
            self._files.cancelDeleteOnExit(folder._hadoop_path())

    def _matches(self, pattern: str):
        return self._files.globStatus((self / pattern)._hadoop_path()) or ()

    def _at(self, path: str) -> Location:
        location = copy.copy(self)
        location.path = path
        return location

    def _hadoop_path(self):
        return self._path_class(self.path)
