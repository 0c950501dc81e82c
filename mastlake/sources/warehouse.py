"""A folder of stored tables together with the catalog database that exposes them to SQL."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from mastlake.sources.catalog import sql_name, sql_text
from mastlake.sources.scratch import scratch_folder
from mastlake.sources.storage import StoragePath
from mastlake.sources.tables import DEFAULT_RETENTION, Table

DEFAULT_DATABASE = "mastlake"


class Warehouse:
    """The output target of every job. Tables are stored in `root/<name>` and registered as `database.<name>`.

    Superseded files are kept for `retention` so that in-flight queries can finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: object,
        database: str = DEFAULT_DATABASE,
        retention: timedelta = DEFAULT_RETENTION,
    ) -> None:
        self.spark = spark
        self.retention = retention
        self.root = StoragePath(spark, root).qualified()
        self.topics = self.root / "topics"
        self.database = database
        self._tables: dict[str, Table] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {sql_name(database)} LOCATION {sql_text(self.root)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse with its own database. Its files are deleted when the application exits."""
        folder = scratch_folder(spark)
        return cls(spark, folder, folder.name)

    def name_of(self, table: str) -> str:
        """Return the qualified, quoted name of a table or view."""
        return sql_name(self.database, table)

    def table(self, name: str, schema: str, partition_by: str | None = None) -> Table:
        """Open a stored table, creating an empty one if it does not exist."""
        if name not in self._tables:
            folder = self.root / name
            self._tables[name] = Table(
                self.name_of(name), folder, schema, partition_by, self.retention
            )
        return self._tables[name]

    def unused_folders(self) -> list[StoragePath]:
        """Return the combined `Table.unused_folders` of all opened tables."""
        return [
            folder
            for table in self._tables.values()
            for folder in table.unused_folders()
        ]

    def has(self, name: str) -> bool:
        """Return whether a table or view with this name exists in the catalog."""
        return self.spark.catalog.tableExists(self.name_of(name))

    def bind_files(
        self,
        name: str,
        schema: str,
        file_format: str,
        path: StoragePath,
        **options: object,
    ) -> str:
        """Point the external table `name` at externally managed files and return its qualified name."""
        if not path.exists():
            raise FileNotFoundError(str(path))
        table = self.name_of(name)
        location_clause = f"LOCATION {sql_text(path.qualified())}"
        if self.has(name):
            self.spark.sql(f"ALTER TABLE {table} SET {location_clause}")
        else:
            options_sql = ", ".join(
                f"{option} {sql_text(value)}" for option, value in options.items()
            )
            options_clause = f"OPTIONS ({options_sql})" if options else ""
            self.spark.sql(
                f"CREATE TABLE {table} ({schema}) USING {file_format} {options_clause} {location_clause}"
            )
        return table

    def create_view(self, name: str, query: str) -> None:
        """Create a view if it does not already exist."""
        if not self.has(name):
            self.spark.sql(f"CREATE VIEW {self.name_of(name)} AS {query}")

    def read(self, name: str) -> DataFrame:
        """Read a registered table or view by name."""
        return self.spark.table(self.name_of(name))

    def sql(self, query: str, **parameters: object) -> DataFrame:
        """Run a SQL query, replacing `{db}` with this database and binding `:name` parameters."""
        return self.spark.sql(
            query.replace("{db}", sql_name(self.database)), args=parameters
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return the default checkpoint location for a stream."""
        return str(self.root / "checkpoints" / stream_name)
