"""Read and write small metadata files on any file system that Spark is configured to access."""

import json
import uuid
from collections.abc import Container, Iterator
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Entries are never overwritten or deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._as_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._system.isDirectory(self._as_path(self.path))

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden entries."""
        if not self.exists():
            return []
        statuses = self._system.listStatus(self._as_path(self.path))
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith("."))

    def qualified(self) -> str:
        """Return the fully qualified path, so that it resolves the same way on every node."""
        return self._system.makeQualified(self._as_path(self.path)).toString()

    def files(self, known: Container[str] = ()) -> Iterator[tuple[str, int]]:
        """Yield the qualified path and size of each file at or under the path, even if hidden.

        Paths in ``known`` are skipped without a JVM call; every other path needs several.
        """
        pending_paths = [self._as_path(self.path)]
        while pending_paths:
            statuses = self._system.listStatus(pending_paths.pop())
            for index, path in enumerate(self._paths(statuses)):
                if path in known:
                    continue
                if (status := statuses[index]).isDirectory():
                    pending_paths.append(status.getPath())
                else:
                    yield path, status.getLen()

    def extent(self) -> tuple[int, int]:
        """Return the count and total size in bytes of the files at or under the path."""
        summary = self._system.getContentSummary(self._as_path(self.path))
        return summary.getFileCount(), summary.getLength()

    def has(self, name: str) -> bool:
        return self._system.exists(self._entry(name))

    def has_match(self, pattern: str) -> bool:
        return self.exists() and bool(self._system.globStatus(self._entry(pattern)))

    def size_of(self, name: str) -> int:
        """Return the size of an entry in bytes, including everything under it."""
        return self._system.getContentSummary(self._entry(name)).getLength()

    def read_json(self, name: str) -> Any:
        stream = self._system.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Write a JSON file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        stream = self._system.create(self._entry(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, temp_name: str, name: str) -> None:
        """Rename a temporary file to its final name. Raise ``FileExistsError`` if that exists."""
        if self.has(name) or not self._system.rename(
            self._entry(temp_name), self._entry(name)
        ):
            raise FileExistsError(f"Another writer has made {self.path}/{name}")

    def _entry(self, name: str):
        return self._as_path(f"{self.path}/{name}")

    def _paths(self, statuses) -> list[str]:
        """Fetch a listing's paths as one JVM string. Names may contain commas but not slashes."""
        if not len(statuses):
            return []
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined_paths = apache.commons.lang3.ArrayUtils.toString(paths)
        parent = statuses[0].getPath().toString().rpartition("/")[0]
        return [
            f"{parent}/{name}"
            for name in f",{joined_paths[1:-1]}".split(f",{parent}/")[1:]
        ]
