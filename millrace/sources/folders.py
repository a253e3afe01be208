"""File and directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = uri.rstrip("/")
        self._path = self._java("org.apache.hadoop.fs.Path")(self.uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_json(self) -> object:
        """Read and parse a small JSON file at this path."""
        with closing(self._fs.open(self._path)) as file:
            return json.loads(
                self._java("org.apache.commons.io.IOUtils").toString(file, "UTF-8")
            )

    def write_json(self, value: object) -> None:
        """Write ``value`` as a small JSON file, failing if the path already exists."""
        with closing(self._fs.create(self._path, False)) as file:
            file.write(json.dumps(value).encode())

    def names(self, prefix: str) -> list[str]:
        """Return the sorted entry names starting with ``prefix``, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        # Fetch the listing as a "{path,path}" string to make one JVM call instead of three per entry.
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(re.findall(rf"/({re.escape(prefix)}[^/,]*)[,}}]", listing))

    def create(self) -> Location:
        """Create this directory if it does not exist."""
        self._fs.mkdirs(self._path)
        return self

    def touch(self) -> None:
        """Create an empty file if this path does not exist."""
        self._fs.createNewFile(self._path)

    def rename(self, target: Location) -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(
                f"cannot rename {self.uri} to {target.uri}; is another job writing there?"
            )

    def set_modified(self, epoch_ms: int) -> None:
        """Set the modification time, which the streaming file source uses to order its input."""
        self._fs.setTimes(self._path, epoch_ms, -1)

    @contextmanager
    def temporary_subfolder(self) -> Iterator[Location]:
        """Create a temporary subdirectory and delete it recursively on exit."""
        folder = (self / f"temporary-{uuid.uuid4().hex}").create()
        try:
            yield folder
        finally:
            self._fs.delete(folder._path, True)

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)
