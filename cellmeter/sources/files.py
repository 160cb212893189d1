"""File system utilities for any Hadoop-compatible storage."""

import json
import uuid
from contextlib import suppress
from typing import Any

from pyspark.sql import SparkSession

from cellmeter.session import get_run_dir

_HADOOP_PATH = "org.apache.hadoop.fs.Path"
_RUN_PREFIX = uuid.uuid4().hex


def new_run_scoped_name() -> str:
    """Generate a unique directory name whose prefix marks it as owned by this process, regardless of location."""
    return f"{_RUN_PREFIX}-{uuid.uuid4().hex[:12]}"


class PathNotOwnedError(RuntimeError):
    """Raised on an attempt to delete a path that the current run did not create."""


class Folder:
    """A Hadoop path whose URI scheme selects the file system: HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._to_path = getattr(spark._jvm, _HADOOP_PATH)
        self._path = self._to_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def address(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths matching a glob, or an empty list if the directory does not exist."""
        depth = pattern.count("/") + 1
        matches = self._system.globStatus(self._to_path(self._path, pattern)) or []
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def has_data_file(self) -> bool:
        """Return whether the directory tree contains a file visible to Spark, stopping at the first match."""

        def contains_file(path) -> bool:
            return any(
                entry.isFile() or contains_file(entry.getPath())
                for entry in self._visible_entries(path)
            )

        return contains_file(self._path)

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        stream = self._system.create(self._path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._system.getContentSummary(self._path).getLength()

    def rename(self, target: str) -> None:
        """Rename the directory to ``target``, which must not already exist."""
        destination = self._to_path(target)
        if self._system.exists(destination) or not self._system.rename(
            self._path, destination
        ):
            raise OSError(f"cannot rename {self._path} to {target}")

    def move_data_into(self, target: str) -> None:
        """Move data files into ``target``, preserving relative paths. Retrying resumes an interrupted move."""

        def move(source, destination) -> None:
            for entry in self._visible_entries(source):
                target_path = self._to_path(destination, entry.getPath().getName())
                if entry.isDirectory() and self._system.exists(target_path):
                    move(entry.getPath(), target_path)
                elif not self._system.exists(target_path) and not self._system.rename(
                    entry.getPath(), target_path
                ):
                    raise OSError(f"cannot move {entry.getPath()} to {target_path}")

        if self.exists():
            move(self._path, self._to_path(target))

    def is_from_this_run(self) -> bool:
        """Return whether the path has this run's name prefix or is under this run's directory."""
        run_dir = Folder(self._spark, get_run_dir(self._spark)).address()
        return self._path.getName().startswith(
            _RUN_PREFIX
        ) or self.address().startswith(f"{run_dir}/")

    def discard(self) -> None:
        """Delete a file or directory created by this run. Raise ``PathNotOwnedError`` for any other path."""
        if not self.is_from_this_run():
            raise PathNotOwnedError(self.address())
        if self.exists() and not self._system.delete(self._path, True):
            raise OSError(f"cannot remove {self._path}")

    def _visible_entries(self, path) -> list:
        return [
            entry
            for entry in self._system.listStatus(path)
            if entry.getPath().getName()[0] not in "_."
        ]


class JsonStateFile:
    """A small JSON value persisted in a directory between job runs. Supports one writer at a time.

    Writes alternate between two files, so an interrupted write leaves the previous value intact.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self._files = [Folder(spark, f"{state_dir}/{index}.json") for index in range(2)]

    def read(self) -> Any:
        """Return the latest value, or None if nothing has been written."""
        return self._latest()[1]

    def write(self, value: Any) -> None:
        version = self._latest()[0] + 1
        self._files[version % 2].write_bytes(json.dumps([version, value]).encode())

    def _latest(self) -> list:
        entries = [[-1, None]]
        for file in filter(Folder.exists, self._files):
            with suppress(json.JSONDecodeError):
                entries.append(json.loads(file.read_bytes()))
        return max(entries)
