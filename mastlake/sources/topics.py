"""Kafka and file-backed message topics. Both are read as (msg_offset, msg_ts, payload, msg_partition).

Offsets order messages only within a partition. For an unpartitioned topic, `msg_partition` is null.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from mastlake.schemas import MESSAGE_SCHEMA
from mastlake.sources.files import file_stream, stream_pattern
from mastlake.sources.storage import StoragePath, escape_glob_paths, unique_name

STARTING_POSITIONS = ("latest", "earliest")

_MESSAGE_COLUMNS = ("msg_offset", "msg_ts", "payload", "msg_partition")
_PARTITIONED_SCHEMA = f"{MESSAGE_SCHEMA}, msg_partition int"
_SUMMARY_FILE = "_summary.json"


class Topic(Protocol):
    """The topic interface required by streaming jobs."""

    def subscribe(
        self, checkpoint: str, starting_position: str = "latest"
    ) -> DataFrame:
        """Return the messages as a stream. `starting_position` is ignored once `checkpoint` records one."""


class FolderTopic:
    """A topic stored as Parquet files. Messages published from a file include its name and the line number."""

    _SCHEMA = f"{_PARTITIONED_SCHEMA}, file_name string, line_no bigint"

    def __init__(
        self, spark: SparkSession, path: object, files_per_batch: int | None = None
    ) -> None:
        self.spark = spark
        self.path = StoragePath(spark, path).qualified()
        self.files_per_batch = files_per_batch

    def messages(self) -> DataFrame:
        """Return all messages currently in the topic."""
        return self._read([self.path])

    def contents(self) -> tuple[set[str], int | None]:
        """Return the names of the published files and the last offset.

        Each appended segment has a summary file, so only data from other writers has to be scanned.
        """
        file_names, offsets, paths_to_scan = set(), [], []
        for name in self.path.names():
            if (summary_file := self.path / name / _SUMMARY_FILE).exists():
                summary = summary_file.read_json()
                file_names.update(summary["file_names"])
                offsets.append(summary["last_offset"])
            else:
                paths_to_scan.append(
                    self.path / name if (self.path / name).exists() else self.path
                )
        offsets += [self._last_offset_in(paths_to_scan)] if paths_to_scan else []
        return file_names, max(
            (offset for offset in offsets if offset is not None), default=None
        )

    def append(self, messages_df: DataFrame, file_names: Collection[str] = ()) -> None:
        """Atomically append messages and record their source files. Offsets must exceed the last offset."""
        segment = unique_name("segment")
        temp_folder = self.path / f"_{segment}"
        messages_df.write.parquet(str(temp_folder))
        summary = {
            "file_names": sorted(file_names),
            "last_offset": self._last_offset_in([temp_folder]),
        }
        (temp_folder / _SUMMARY_FILE).create_json(summary)
        temp_folder.move_to(self.path / segment)

    def _read(self, paths: list[StoragePath]) -> DataFrame:
        reader = self.spark.read.schema(self._SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*escape_glob_paths(map(str, paths)))

    def _last_offset_in(self, paths: list[StoragePath]) -> int | None:
        return self._read(paths).agg(F.max("msg_offset")).first()[0]

    def subscribe(
        self, checkpoint: str, starting_position: str = "latest"
    ) -> DataFrame:
        _validate_starting_position(starting_position)
        # A file stream always starts at the beginning, so persist the starting offset and apply it
        # as a filter. Parquet statistics let Spark skip the data in older files.
        start_file = StoragePath(self.spark, checkpoint) / "start.json"
        if not start_file.exists():
            start_file.create_json(
                {
                    "after_offset": (
                        self.contents()[1] if starting_position == "latest" else None
                    )
                }
            )
        after_offset = start_file.read_json()["after_offset"]

        reader = file_stream(self.spark, _PARTITIONED_SCHEMA, self.files_per_batch)
        stream_df = reader.option("recursiveFileLookup", True).parquet(
            stream_pattern(str(self.path))
        )
        return (
            stream_df
            if after_offset is None
            else stream_df.filter(col("msg_offset") > after_offset)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath and passes `options` through to it."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(
        self, checkpoint: str, starting_position: str = "latest"
    ) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.reader_options(starting_position)
        )
        return from_kafka_records(reader.load())

    def reader_options(self, starting_position: str) -> dict[str, str]:
        _validate_starting_position(starting_position)
        return {
            **self._client_options(),
            "subscribe": self.name,
            "startingOffsets": starting_position,
        }

    def send(self, messages_df: DataFrame, key: Column) -> None:
        """Produce messages with at-least-once delivery, preserving offset order within each `key`."""
        writer = to_kafka_records(messages_df, key).write.format("kafka")
        writer.options(**self._client_options(), topic=self.name).save()

    def _client_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    message_time = col("timestamp").cast("timestamp_ntz")
    return records_df.select("offset", message_time, "value", "partition").toDF(
        *_MESSAGE_COLUMNS
    )


def to_kafka_records(messages_df: DataFrame, key: Column) -> DataFrame:
    """Convert messages to records for Spark's Kafka sink.

    Kafka only preserves order per producer, so a single task sends all messages with the same key.
    Messages with a null key need no ordering and are distributed across tasks.
    """
    return (
        messages_df.withColumn("key", key)
        .repartition(coalesce("key", col("msg_offset").cast("string")))
        .sortWithinPartitions("msg_offset")
        .select("key", col("payload").alias("value"))
    )


def _validate_starting_position(starting_position: str) -> None:
    if starting_position not in STARTING_POSITIONS:
        raise ValueError(
            f"starting must be one of {STARTING_POSITIONS}, not {starting_position!r}"
        )
