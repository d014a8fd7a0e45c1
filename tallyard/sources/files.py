"""Small-file I/O and directory listings on any Hadoop-compatible file system (HDFS, object stores, mounts)."""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from os import PathLike

from pyspark.sql import SparkSession


def generate_timestamped_id() -> str:
    """Return a unique ID that sorts by creation time."""
    return f"{time.strftime('%Y%m%d_%H%M%S', time.gmtime())}_{uuid.uuid4().hex[:10]}"


# Name of the marker file that identifies directories written by this application instance.
_OWNER_MARKER = f"_written-by-{generate_timestamped_id()}"


class SharedPath:
    """A path resolved through the session's Hadoop configuration, with a minimal ``pathlib``-style API."""

    def __init__(self, spark: SparkSession, location: str | PathLike):
        self._spark = spark
        self._location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._location}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Write a new file atomically. An existing file is never overwritten."""
        temp_file = SharedPath(self._spark, f"{self}.{generate_timestamped_id()}.draft")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self)

    def rename(self, target: "SharedPath") -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"Another writer has already created {target}")

    def claim(self) -> None:
        """Mark this newly created directory as owned by this application. The marker survives renames."""
        self._files.createNewFile((self / _OWNER_MARKER)._path)

    def remove_if_claimed(self) -> None:
        """Delete this directory only if it contains this application's owner marker."""
        if (self / _OWNER_MARKER).exists():
            self._files.delete(self._path, True)

    def new_temporary_folder(self, prefix: str) -> "SharedPath":
        """Create a uniquely named subdirectory. Only that subdirectory is deleted when the JVM exits."""
        temp_dir = self / f"{prefix}-{generate_timestamped_id()}"
        self._files.mkdirs(temp_dir._path)
        self._files.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator["SharedPath"]:
        """Create a uniquely named subdirectory. Only that subdirectory is deleted when the context exits."""
        temp_dir = self / f"{prefix}-{generate_timestamped_id()}"
        self._files.mkdirs(temp_dir._path)
        try:
            yield temp_dir
        finally:
            self._files.delete(temp_dir._path, True)
