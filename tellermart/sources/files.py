"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = str(location).rstrip("/")
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_type(self.location)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers unaware of Spark's default file system."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def path(self, name: str) -> str:
        """Return the path of an entry."""
        return f"{self.location}/{name}"

    def has(self, name: str) -> bool:
        """Return whether an entry exists."""
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def count_numbered(self, format_name: Callable[[int], str]) -> int:
        """Count entries numbered consecutively from 1, without listing the directory."""
        upper_bound = 1
        while self.has(format_name(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda n: not self.has(format_name(n))
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file atomically."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.has(new_name):
            raise FileExistsError(self.path(new_name))
        if not self._files.rename(self._entry(old_name), self._entry(new_name)):
            raise OSError(f"could not rename {self.path(old_name)} to {new_name}")

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(self._entry(name))
        self._files.deleteOnExit(self._entry(name))
        return self.path(name)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        name = f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(self._entry(name))
        try:
            yield self.path(name)
        finally:
            self._files.delete(self._entry(name), True)

    def _entry(self, name: str) -> JavaObject:
        return self._path_type(self._root, name)
