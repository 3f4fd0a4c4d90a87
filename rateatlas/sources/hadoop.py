"""Folder and small-file operations on any Hadoop file system available to the Spark session."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.uri = self._files.makeQualified(self._new_path(path)).toString()

    def _at(self, name: str):
        return self._new_path(f"{self.uri}/{name}")

    def _matches(self, pattern: str):
        return self._files.globStatus(self._at(pattern)) or []

    def _relative(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.uri}/")

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths that match ``pattern``, in ascending order."""
        return list(map(self._relative, self._matches(pattern)))

    def last(self, pattern: str) -> str | None:
        matches = self._matches(pattern)
        return self._relative(matches[len(matches) - 1]) if matches else None

    def count(self, pattern: str) -> int:
        return len(self._matches(pattern))

    def make(self, name: str) -> str:
        self._files.mkdirs(self._at(name))
        return f"{self.uri}/{name}"

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        path = self.make(name)
        self._files.deleteOnExit(self._at(name))
        return path

    @contextmanager
    def subfolder_for_now(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield self.make(name)
        finally:
            self._files.delete(self._at(name), True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, raising ``FileExistsError`` if the target exists."""
        if self.exists(target):
            raise FileExistsError(f"{self.uri}/{target}")
        self._files.mkdirs(self._at(target).getParent())
        if not self._files.rename(self._at(source), self._at(target)):
            raise OSError(f"Could not move {source} to {target} in {self.uri}")

    def move_contents(self, source: str, target: str) -> None:
        """Move non-hidden files from ``source`` to ``target``, preserving their relative paths."""
        self.make(target)
        for status in self._files.listStatus(self._at(source)):
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                needs_merge = status.isDirectory() and self.exists(f"{target}/{name}")
                move = self.move_contents if needs_merge else self.move
                move(f"{source}/{name}", f"{target}/{name}")

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file, raising ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)
