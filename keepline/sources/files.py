"""Small-file I/O through the Hadoop FileSystem API, which supports any location Spark can read."""

from __future__ import annotations

import json
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system configured for the session."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._files.makeQualified(path).toString()

    def path(self, name: str) -> str:
        """Return the fully qualified path of an entry."""
        return f"{self.location}/{name}"

    def _entry(self, name: str):
        return self._path_class(self.path(name))

    def has(self, name: str) -> bool:
        """Return whether an entry exists."""
        return self._files.exists(self._entry(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted, fully qualified paths that match a glob pattern."""
        return [
            match.getPath().toString()
            for match in self._files.globStatus(self._entry(pattern)) or ()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last entry that `find` would list, without fetching the others from the JVM."""
        matches = self._files.globStatus(self._entry(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_json(self, name: str) -> dict:
        """Read a small JSON file."""
        stream = self._files.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        """Atomically create a small JSON file. An existing file is never overwritten."""
        temp_path = self._entry(f"{name}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.path(name)} was written by another job")

    def temporary_child(self, prefix: str) -> TemporaryFolder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        return TemporaryFolder(self.path(name), self._files, self._entry(name))


class TemporaryFolder:
    """A temporary folder owned by the current run. This is the only kind of path that the library deletes."""

    def __init__(self, location: str, file_system, path):
        self.location = location
        self._files = file_system
        self._entry = path
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)

    def remove(self) -> None:
        """Delete the folder now to free space before the application exits."""
        self._files.cancelDeleteOnExit(self._entry)
        self._files.delete(self._entry, True)
