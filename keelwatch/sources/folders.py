"""Directory access on any Hadoop-compatible file system, with atomic versioned writes."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Skip Hadoop's _SUCCESS file: readers rely on our commit marker or on the write having returned.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_VERSION_GLOB = "v[0-9]*"
_COMMITTED = "_COMMITTED"


class Folder:
    """A path on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def names(self, pattern: str) -> Iterator[str]:
        """Return the names matching a glob in descending order, or none if the folder is missing.

        The folder is listed once, and names are fetched from the JVM lazily.
        """
        return (status.getPath().getName() for status in reversed(self._glob(pattern)))

    def sizes(self, depth: int) -> dict[str, int]:
        """Return the total Parquet bytes in each folder `depth` levels below this one.

        Keys are relative paths that start with this folder's name.
        """
        bytes_by_folder = Counter()
        for status in self._glob("*/" * depth + "*.parquet"):
            path_parts = status.getPath().toString().split("/")
            bytes_by_folder["/".join(path_parts[-depth - 2 : -1])] += status.getLen()
        return bytes_by_folder

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        file_system, path = self._resolve(f"{self.path}/{name}")
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        file_system, temp_path = self._resolve(f"{self.path}/{name}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not file_system.rename(temp_path, self._resolve(f"{self.path}/{name}")[1]):
            raise OSError(f"could not create {self.path}/{name}")

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders that the caller has just created."""
        file_system, path = self._resolve(self.path)
        file_system.delete(path, True)

    def _glob(self, pattern: str):
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        file_system, path = self._resolve(f"{escaped_path}/{pattern}")
        return file_system.globStatus(path) or ()

    def _resolve(self, location: str):
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(location)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path


def next_version(folder: Folder) -> Folder:
    """Return the next unused version folder to write to. Readers ignore it until it is committed.

    Nothing is overwritten in place, so readers keep a consistent snapshot during a write and never
    see a failed one. Concurrent writers to the same folder are not supported.
    """
    return _get_version_folder(
        folder, int(next(folder.names(_VERSION_GLOB), "v0")[1:]) + 1
    )


def commit(version: Folder, metadata: str = "") -> None:
    """Make a version visible to readers by writing its commit marker, which holds `metadata`."""
    version.write_text(_COMMITTED, metadata)


def list_versions(folder: Folder) -> Iterator[Folder]:
    """List a folder's versions, newest first, including uncommitted ones."""
    return (folder / name for name in folder.names(_VERSION_GLOB))


def get_latest_commit(folder: Folder) -> tuple[Folder, str] | None:
    """Return the latest committed version and its metadata, or None if nothing is committed."""
    for version in list_versions(folder):
        if (metadata := version.read_text(_COMMITTED)) is not None:
            return version, metadata
    return None


def get_commit(folder: Folder, version_number: int) -> tuple[Folder, str] | None:
    """Return the given version and its metadata, or None if it is missing or uncommitted."""
    version = _get_version_folder(folder, version_number)
    return (
        None
        if (metadata := version.read_text(_COMMITTED)) is None
        else (version, metadata)
    )


def _get_version_folder(folder: Folder, version_number: int) -> Folder:
    return folder / f"v{version_number:08d}"
