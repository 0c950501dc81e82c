"""Lightweight path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Iterable
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters so that Spark's readers treat the paths literally."""
    return [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]


class StoragePath:
    """A file or folder on HDFS, an object store or a local disk. Used for metadata operations only."""

    def __init__(self, spark: SparkSession, uri: object) -> None:
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> StoragePath:
        """Return this path as a fully qualified URI, including its scheme."""
        return StoragePath(self.spark, self._fs.makeQualified(self._path).toString())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> StoragePath:
        self._fs.mkdirs(self._path)
        return self

    def names(self, folders_only: bool = False) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        names = (
            e.getPath().getName()
            for e in entries
            if not folders_only or e.isDirectory()
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        return self._fs.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        """Return the number of files, including those in subfolders."""
        return self._fs.getContentSummary(self._path).getFileCount()

    def move_to(self, target: StoragePath) -> None:
        """Rename to `target`, which must not exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, value: Any) -> None:
        """Create this JSON file atomically, so readers never see a partial write."""
        temp_file = StoragePath(self.spark, self.uri.rpartition("/")[0]) / unique_name(
            "_draft"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        temp_file.move_to(self)


class OwnedFolder(StoragePath):
    """A uniquely named folder created by this run. This is the only path type that supports deletion."""

    def __init__(self, parent: StoragePath, prefix: str) -> None:
        self.name = unique_name(prefix)
        super().__init__(parent.spark, parent / self.name)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_folders_except(self, names_to_keep: Collection[str]) -> None:
        """Delete the subfolders that are not listed in `names_to_keep`."""
        for name in self.names(folders_only=True):
            if name not in names_to_keep:
                self._fs.delete((self / name)._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
