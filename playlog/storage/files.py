"""Small-file I/O on any file system that Spark is configured for."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from pathlib import Path

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or local disk, accessed through Spark's Hadoop client."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own_names: set[str] = set()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @cached_property
    def _mounted(self) -> Path | None:
        """The directory's local path, or None if it is not on the local file system.

        Small local files bypass the Hadoop client, which may spawn subprocesses for each file it creates.
        """
        uri = self._fs.makeQualified(self._hadoop_path(self.path)).toUri()
        return Path(uri.getPath()) if uri.getScheme() == "file" else None

    def full_address(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def has(self, name: str) -> bool:
        return (
            (self._mounted / name).exists()
            if self._mounted
            else self._fs.exists(self._child(name))
        )

    def names(self, pattern: str) -> list[str]:
        """List the paths that match a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._child(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def read_text(self, name: str) -> str:
        if self._mounted:
            return (self._mounted / name).read_bytes().decode()
        stream = self._fs.open(self._child(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if the name already exists."""
        temp_name = f"_{name}.{uuid.uuid4().hex}"
        self.write_bytes(temp_name, text.encode())
        if self.has(name):
            return False
        if self._mounted:
            (self._mounted / temp_name).rename(self._mounted / name)
            return True
        return self._fs.rename(self._child(temp_name), self._child(name))

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        if self._mounted:
            path = self._mounted / name
            path.parent.mkdir(parents=True, exist_ok=True)
            with path.open("xb") as file:
                file.write(content)
            return
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        self._fs.mkdirs(self._child(new_name).getParent())
        if self.has(new_name) or not self._fs.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    def new_name(self, prefix: str) -> str:
        """Generate a unique name and register it so that this instance can ``discard`` it later."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._own_names.add(name)
        return name

    def discard(self, name: str) -> bool:
        """Delete a subdirectory only if its name came from this instance's ``new_name``."""
        if name not in self._own_names:
            return False
        self._own_names.remove(name)
        return self._fs.delete(self._child(name), True)

    def subfolder_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the Spark application exits."""
        name = self._make_subfolder(prefix)
        self._fs.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        name = self._make_subfolder(prefix)
        try:
            yield f"{self.path}/{name}"
        finally:
            self.discard(name)

    def _make_subfolder(self, prefix: str) -> str:
        name = self.new_name(prefix)
        self._fs.mkdirs(self._child(name))
        return name
