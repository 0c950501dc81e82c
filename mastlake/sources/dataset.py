"""Raw input tables stored in one directory, each as a `<table>.parquet` file or subdirectory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring

from mastlake.schemas import (
    CELLS,
    FEEDS,
    MESSAGE_SCHEMA,
    OFFERS,
    PARTY_COLUMN_BY_EXPORT_COLUMN,
    SESSION,
    SLOT,
    USAGE_TIME,
    text_schema,
)
from mastlake.sources.files import file_stream, stream_pattern
from mastlake.sources.staging import Staging
from mastlake.sources.storage import StoragePath
from mastlake.sources.topics import FolderTopic
from mastlake.sources.warehouse import Warehouse

_LINES = "file_name string, line_no bigint, line_text string"

SCHEMAS = {
    **{feed.table: feed.schema for feed in FEEDS},
    "party_extract": text_schema(PARTY_COLUMN_BY_EXPORT_COLUMN),
    "subscription_messages": MESSAGE_SCHEMA,
    "payment_messages": MESSAGE_SCHEMA,
    "usage_file_lines": f"feed string, {_LINES}",
    "lookup_file_lines": f"feed string, {_LINES}",
    "event_file_lines": f"feed string, {_LINES}",
    "party_file_lines": _LINES,
}


@dataclass(frozen=True)
class Dataset:
    """Batch and streaming access to the raw tables in a directory, using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def stream(self, table_name: str) -> DataFrame:
        return file_stream(self.spark, SCHEMAS[table_name]).parquet(
            stream_pattern(self.path(table_name))
        )

    def subscription_topic(self) -> FolderTopic:
        return FolderTopic(self.spark, self.path("subscription_messages"))

    def payment_topic(self) -> FolderTopic:
        return FolderTopic(self.spark, self.path("payment_messages"))

    def staging(self) -> Staging:
        return Staging(*(self.table(feed.table) for feed in FEEDS))

    def streaming_staging(self) -> Staging:
        """Return the two usage feeds as streams and the lookup tables as static DataFrames."""
        streams = (self.stream(feed.table) for feed in (SESSION, SLOT))
        return Staging(*streams, self.table(OFFERS.table), self.table(CELLS.table))

    def register_staging(self, warehouse: Warehouse) -> None:
        """Register the four staging tables in `warehouse`, backed by this dataset's files."""
        for feed in FEEDS:
            path = StoragePath(self.spark, self.path(feed.table))
            warehouse.bind_files(feed.table, feed.schema, "parquet", path)

    def store_staging(self, staging: Staging) -> None:
        """Write the four staging tables to this directory. They must not already exist there.

        Text must be parsed on every query, whereas Parquet allows column pruning. Usage is clustered
        by day and sorted by time, so queries that filter on date can skip the other days.
        """
        for feed, df in zip(FEEDS, staging):
            if time_col := USAGE_TIME.get(feed.name):
                rebalanced_df = df.withColumn("day", substring(time_col, 1, 10)).hint(
                    "rebalance", "day"
                )
                df = rebalanced_df.drop("day").sortWithinPartitions(time_col)
            df.write.parquet(self.path(feed.table))
