"""Versioned Parquet tables, updated by writing a new folder and pointing the catalog at it.

Overwriting in place loses data if a job fails between deleting the old files and moving in the
new ones, so existing files are never modified. A write commits atomically by creating a small
manifest (pointer file) that maps each partition to its folder. Each table supports a single writer.
"""

from __future__ import annotations

import logging
import re
import time
from collections.abc import Collection, Iterator
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from mastlake.sources.catalog import sql_text
from mastlake.sources.storage import OwnedFolder, StoragePath, escape_glob_paths

DEFAULT_RETENTION = timedelta(days=1)

_MANIFEST_PROPERTY = "mastlake.pointer"
_WRITE_FOLDER = re.compile(r"v(?P<version>\d+)_[0-9a-f]+")

_log = logging.getLogger(__name__)


class Batch(NamedTuple):
    """Micro-batch identifier. Both fields are stable when the batch is replayed after a restart."""

    stream_id: str
    number: int


@dataclass(frozen=True)
class _Manifest:
    """Partition locations relative to the table root, and the last committed batch of each stream.

    `incoming` maps partitions to folders of appended files that may not all have been moved in yet.
    """

    version: int
    locations: dict[str, str]
    batches: dict[str, int] = field(default_factory=dict)
    incoming: dict[str, str] = field(default_factory=dict)
    written_at: float = 0.0

    def folders(self) -> set[str]:
        return {
            location.partition("/")[0]
            for location in (*self.locations.values(), *self.incoming.values())
        }


class Table:
    """A snapshot of an external Parquet table, taken when opened and advanced by this instance's writes.

    Opening registers the table if it is not in the catalog and never alters an existing entry, so it cannot
    affect an active writer. Superseded files are kept for `retention`, which must exceed the longest query.

    A folder that already contains plain Parquet data is adopted in place. Partition values are
    passed as strings and must not be null; a table without `partition_by` has the single value `""`.
    """

    def __init__(
        self,
        name: str,
        root: StoragePath,
        schema: str,
        partition_by: str | None = None,
        retention: timedelta = DEFAULT_RETENTION,
    ) -> None:
        self.spark = root.spark
        self.name = name
        self.root = root.make_folder()
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self.retention = retention
        self._pointer = self._read_pointer()
        self._is_writer = False
        # Folders written by this instance, mapped to when they became unreferenced (None until then).
        self._own_folders: dict[OwnedFolder, float | None] = {}
        if not self.spark.catalog.tableExists(name):
            self._register(schema)

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._pointer.version

    @property
    def partitions(self) -> list[str]:
        return sorted(self._pointer.locations)

    def size(self, partition: str) -> int:
        """Return the storage size of a partition in bytes."""
        return self._folder(partition).size()

    def file_count(self, partition: str) -> int:
        return self._folder(partition).file_count()

    def unused_folders(self) -> list[StoragePath]:
        """List folders from superseded or aborted writes that were not referenced within the retention period.

        Jobs never delete another run's files, so cleaning these up is left to the storage administrator.
        """
        referenced_folders: set[str] = set()
        for manifest in self._pointers_newest_first():
            referenced_folders |= manifest.folders()
            if self._has_expired(manifest.written_at):
                break
        matches = filter(
            None, map(_WRITE_FOLDER.fullmatch, self.root.names(folders_only=True))
        )
        candidates = (
            match.group() for match in matches if int(match["version"]) <= self.version
        )
        return [
            self.root / name for name in candidates if name not in referenced_folders
        ]

    def purge(self) -> list[StoragePath]:
        """Immediately delete the superseded files written by this instance, ignoring the retention period.

        Returns the folders that still hold superseded rows because another run wrote them.
        """
        self.resume_writing()
        active_paths = set(self._pointer.locations.values())
        for folder in list(self._own_folders):
            if to_keep := {
                path.partition("/")[2]
                for path in active_paths
                if path.partition("/")[0] == folder.name
            }:
                folder.remove_folders_except(to_keep)
            else:
                folder.remove()
                del self._own_folders[folder]
        stale_paths = []
        for name in self.root.names():
            if _WRITE_FOLDER.fullmatch(name):
                stale_paths += sorted(
                    set(self._locations_in(name).values() or [name]) - active_paths
                )
            elif not {".", f"./{name}"} & active_paths:
                stale_paths.append(name)
        return [self.root / path for path in stale_paths if (self.root / path).size()]

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values in `rows`, sorted."""
        values_df = rows.select(col(self.partition_by).cast("string")).distinct()
        return sorted(value for (value,) in values_df.collect())

    def resume_writing(self) -> None:
        """Become the table's writer and recover any write that was committed but not fully applied."""
        if self._is_writer:
            return
        if self._pointer_file(self.version + 1).exists():
            raise RuntimeError(f"another job wrote to {self.name} after it was opened")
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        if properties.get(_MANIFEST_PROPERTY) != str(self._pointer_file(self.version)):
            partition_specs = (
                self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
                if self.partition_by
                else []
            )
            self._repoint_catalog(
                {unquote(spec.partition("=")[2]): "" for (spec,) in partition_specs}
            )
        self._move_incoming()
        self._is_writer = True

    def is_replay(self, batch: Batch | None) -> bool:
        """Resume writing and return whether this micro-batch has already been committed."""
        self.resume_writing()
        return (
            batch is not None
            and self._pointer.batches.get(batch.stream_id, -1) >= batch.number
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default) directly from this version's folders."""
        selected = (
            self.partitions
            if partitions is None
            else sorted(self._pointer.locations.keys() & set(partitions))
        )
        folders = escape_glob_paths(str(self._folder(value)) for value in selected)
        reader = self.spark.read.schema(self.schema)
        if self.partition_by and folders:
            # Partition folders are nested under different version folders.
            reader = reader.options(
                basePath=str(self.root), ignoreInvalidPartitionPaths=True
            )
        return reader.parquet(*folders).select(self.schema.names)

    def read_registered(self) -> DataFrame:
        """Read the table through the catalog, with columns in schema order."""
        return self.spark.sql(f"SELECT {', '.join(self.schema.names)} FROM {self.name}")

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Overwrite the whole table, or only `partitions` if given, with `rows`.

        Any other partition present in `rows` is also overwritten. `rows` may be derived from this table.
        """
        new_locations = self._write(rows)
        old_locations = self._pointer.locations
        retained_partitions = (
            () if partitions is None else old_locations.keys() - set(partitions)
        )
        self._commit(
            {value: old_locations[value] for value in retained_partitions}
            | new_locations,
            batch,
        )

    def append(self, rows: DataFrame, batch: Batch | None = None) -> list[str]:
        """Append `rows` as new files and return the existing partitions that received files.

        The write is committed before its files are moved, so recovery completes it instead of repeating it.
        """
        new_locations = self._write(rows)
        old_locations = self._pointer.locations
        incoming = {
            value: new_locations[value]
            for value in new_locations.keys() & old_locations.keys()
        }
        self._commit(new_locations | old_locations, batch, incoming)
        return sorted(incoming)

    def _write(self, rows: DataFrame) -> dict[str, str]:
        self.resume_writing()
        folder = OwnedFolder(self.root, f"v{self._pointer.version + 1}")
        self._own_folders[folder] = None
        rows.to(self.schema).write.parquet(str(folder), partitionBy=self.partition_by)
        return self._locations_in(folder.name)

    def _folder(self, partition: str) -> StoragePath:
        location = self._pointer.locations[partition]
        return self.root if location == "." else self.root / location

    def _locations_in(self, folder: str) -> dict[str, str]:
        if not self.partition_by:
            return {"": folder}
        prefix = f"{self.partition_by}="
        names = [
            name for name in (self.root / folder).names() if name.startswith(prefix)
        ]
        return {
            unquote(name.removeprefix(prefix)): f"{folder}/{name}" for name in names
        }

    def _pointer_file(self, version: int) -> StoragePath:
        # Store 1,000 manifests per folder so finding the latest stays cheap after years of micro-batches.
        return (
            self.root / "_pointers" / f"{version // 1000:09d}" / f"{version:012d}.json"
        )

    def _pointers_newest_first(self) -> Iterator[_Manifest]:
        manifest_root = self.root / "_pointers"
        for shard in reversed(manifest_root.names()):
            for name in reversed((manifest_root / shard).names()):
                yield _Manifest(**(manifest_root / shard / name).read_json())

    def _read_pointer(self) -> _Manifest:
        return next(self._pointers_newest_first(), None) or _Manifest(
            0, self._locations_in(".")
        )

    def _commit(
        self,
        locations: dict[str, str],
        batch: Batch | None,
        incoming: dict[str, str] | None = None,
    ) -> None:
        old = self._pointer
        batches = old.batches | (dict([batch]) if batch else {})
        new = _Manifest(
            old.version + 1, locations, batches, incoming or {}, time.time()
        )
        try:
            self._pointer_file(new.version).create_json(asdict(new))
        except FileExistsError:
            raise RuntimeError(
                f"another job wrote to {self.name} after it was opened"
            ) from None
        self._pointer = new
        self._move_incoming()
        self._repoint_catalog(old.locations)
        self._remove_expired()
        changed = sorted(
            {value for value, _ in new.locations.items() ^ old.locations.items()}
            | set(new.incoming)
        )
        _log.info(
            "%s is at version %d; changed partitions: %s",
            self.name,
            new.version,
            changed,
        )

    def _move_incoming(self) -> None:
        for value, location in self._pointer.incoming.items():
            source = self.root / location
            target = self._folder(value)
            for name in source.names():
                (source / name).move_to(target / name)
        if self._pointer.incoming:
            self.spark.catalog.refreshTable(self.name)

    def _has_expired(self, since: float) -> bool:
        return time.time() - since >= self.retention.total_seconds()

    def _remove_expired(self) -> None:
        referenced_folders = self._pointer.folders()
        for folder in [
            folder
            for folder in self._own_folders
            if folder.name not in referenced_folders
        ]:
            self._own_folders[folder] = (
                self._own_folders[folder] or self._pointer.written_at
            )
            if self._has_expired(self._own_folders[folder]):
                folder.remove()
                del self._own_folders[folder]

    def _register(self, schema: str) -> None:
        clause = f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
        self.spark.sql(
            f"CREATE TABLE {self.name} ({schema}) USING parquet {clause} LOCATION {sql_text(self.root)}"
        )
        self._repoint_catalog({})

    def _repoint_catalog(self, old_locations: dict[str, str]) -> None:
        new_locations = self._pointer.locations

        def alter_table(clause: str) -> None:
            self.spark.sql(f"ALTER TABLE {self.name} {clause}")

        def partition_spec(value: str) -> str:
            return f"PARTITION ({self.partition_by} = {sql_text(value)})"

        def location_clause(value: str) -> str:
            return f"LOCATION {sql_text(self.root / new_locations[value])}"

        if not self.partition_by:
            alter_table(f"SET {location_clause('')}")
        else:
            for value in sorted(new_locations.keys() & old_locations.keys()):
                if new_locations[value] != old_locations[value]:
                    alter_table(f"{partition_spec(value)} SET {location_clause(value)}")
            if added := sorted(new_locations.keys() - old_locations.keys()):
                alter_table(
                    "ADD IF NOT EXISTS "
                    + " ".join(
                        f"{partition_spec(v)} {location_clause(v)}" for v in added
                    )
                )
            if dropped := sorted(old_locations.keys() - new_locations.keys()):
                alter_table("DROP IF EXISTS " + ", ".join(map(partition_spec, dropped)))
        manifest_path = sql_text(self._pointer_file(self.version))
        alter_table(
            f"SET TBLPROPERTIES ({sql_text(_MANIFEST_PROPERTY)} = {manifest_path})"
        )
