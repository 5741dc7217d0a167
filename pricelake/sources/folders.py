"""File system utilities that use Spark's Hadoop configuration."""

import os
import re
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from pricelake.errors import required

_FILE_SOURCE_SCHEMAS = {
    "text": "value string",
    "binaryFile": "path string, modificationTime timestamp, length bigint, content binary",
}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_file_stream(
    spark: SparkSession, path: str, file_format: str, max_files: int | None
) -> DataFrame:
    """Stream files from ``path`` recursively, with at most ``max_files`` per micro-batch.

    By default, Spark ignores files more than a week older than the newest one, which can skip
    restored files. ``maxFileAge`` is raised to effectively disable that limit.
    """
    reader = spark.readStream.format(file_format).schema(
        _FILE_SOURCE_SCHEMAS[file_format]
    )
    return reader.load(
        required(path, "the staging folder"),
        recursiveFileLookup=True,
        maxFileAge="36500d",
        **({"maxFilesPerTrigger": max_files} if max_files else {}),
    )


class StorageUsage(NamedTuple):
    """A folder's file count and total size in bytes."""

    files: int
    size: int


class Folder:
    """A folder on any Hadoop-compatible file system. Names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(path)
        self._store = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._store.makeQualified(root).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the named file or folder exists."""
        return self._store.exists(self._path(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return [self._name(status) for status in self._glob(pattern)]

    def usage(self, name: str) -> StorageUsage:
        """Return the recursive file count and total size of the named folder."""
        summary = self._store.getContentSummary(self._path(name))
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def read_text(self, name: str) -> str:
        """Return the content of a small UTF-8 file."""
        return self.read_bytes(name, 2**31 - 1).decode()

    def read_bytes(self, name: str, limit: int) -> bytes:
        """Return the first ``limit`` bytes of a file."""
        stream = self._store.open(self._path(name))
        try:
            return bytes(stream.readNBytes(limit))
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a small text file. Return False if it already exists."""
        temp_path = self._path(f"{name}.{uuid4().hex}.draft")
        stream = self._store.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            return self._claim(temp_path, self._path(name))
        finally:
            self._store.delete(temp_path, False)

    def changed_at(self, name: str) -> float:
        """Return the latest modification time of a folder or anything in it, in epoch seconds."""
        latest_mtime_ms = self._store.getFileStatus(
            self._path(name)
        ).getModificationTime()
        pattern = f"{name}/*"
        while statuses := self._glob(pattern):
            latest_mtime_ms = max(
                latest_mtime_ms, *(status.getModificationTime() for status in statuses)
            )
            pattern += "/*"
        return latest_mtime_ms / 1000

    def move(self, name: str, destination: str) -> None:
        """Move a file or folder to another path on the same file system."""
        target_path = self._path_class(destination)
        self._store.mkdirs(target_path.getParent())
        if not self._store.rename(self._path(name), target_path):
            raise OSError(f"{self / name} could not be moved to {destination}")

    def _claim(self, temp_path: JavaObject, target_path: JavaObject) -> bool:
        """Atomically publish a temporary file at ``target_path``. Return False if the target exists.

        Hadoop specifies that a rename fails if the target exists, but the local file system
        overwrites it. Local paths use a hard link instead, which never overwrites.
        """
        if not self.uri.startswith("file:"):
            try:
                return self._store.rename(temp_path, target_path)
            except Py4JJavaError:
                if self._store.exists(target_path):
                    return False
                raise
        try:
            os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
        except FileExistsError:
            return False
        return True

    def _glob(self, pattern: str) -> list[JavaObject]:
        return (
            self._store.globStatus(
                self._path_class(f"{escape_glob(self.uri)}/{pattern}")
            )
            or []
        )

    def _name(self, status: JavaObject) -> str:
        return status.getPath().toString().removeprefix(f"{self.uri}/")

    def _path(self, name: str) -> JavaObject:
        return self._path_class(self / name)
