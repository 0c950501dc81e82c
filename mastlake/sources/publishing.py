"""Publish each event file to a topic exactly once, with one message per line in line order."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, localtimestamp

from mastlake.functions.documents import decode_message
from mastlake.sources.files import list_files, read_numbered_lines, readable_paths
from mastlake.sources.storage import StoragePath
from mastlake.sources.topics import FolderTopic

SUBSCRIPTION_FEED = "customer_subscription"
PAYMENT_FEED = "payment_update"

_PUBLISHED_SCHEMA = "feed string, file_name string, line_no bigint, topic string, msg_offset bigint, message string"


def topic_name(feed: str) -> str:
    return feed.replace("_", "-")


def feed_topic(spark: SparkSession, topics_root: object, feed: str) -> FolderTopic:
    """Return the feed's topic under `topics_root`, creating an empty one if it does not exist."""
    return FolderTopic(
        spark, (StoragePath(spark, topics_root) / topic_name(feed)).make_folder()
    )


def publish_event_files(
    spark: SparkSession, source: object, topics_root: object
) -> dict[str, FolderTopic]:
    """Publish new files from each `source/<feed>/` to that feed's topic and return the topics by feed."""
    source = StoragePath(spark, source)
    if not source.exists():
        raise FileNotFoundError(str(source))
    topics_by_feed = {
        feed: feed_topic(spark, topics_root, feed)
        for feed in source.names(folders_only=True)
    }
    for feed, topic in topics_by_feed.items():
        publish_lines(source / feed, topic)
    return topics_by_feed


def publish_lines(folder: StoragePath, topic: FolderTopic) -> None:
    """Append each non-empty line of the unpublished files to the topic, unmodified.

    Offsets increase by file name, then line number. File names are committed atomically with their
    messages, so a failure cannot leave them inconsistent and earlier messages need not be scanned.
    """
    published_names, last_offset = topic.contents()
    if new_files := [
        file for file in list_files(folder) if file.file_name not in published_names
    ]:
        lines_df = read_numbered_lines(
            folder.spark, readable_paths(folder.spark, new_files)
        )
        topic.append(
            _to_messages(lines_df, last_offset or 0),
            [file.file_name for file in new_files],
        )


def _to_messages(lines_df: DataFrame, last_offset: int) -> DataFrame:
    return lines_df.filter(col("line_text") != "").select(
        (col("position") + last_offset).alias("msg_offset"),
        localtimestamp().alias("msg_ts"),
        col("line_text").cast("binary").alias("payload"),
        "file_name",
        "line_no",
    )


def published_lines(
    spark: SparkSession, topics_by_feed: Mapping[str, FolderTopic]
) -> DataFrame:
    """Return every message in the given topics as text, with its source file and line number."""
    dfs = [
        topic.messages().select(
            lit(feed).alias("feed"),
            "file_name",
            "line_no",
            lit(topic_name(feed)).alias("topic"),
            "msg_offset",
            decode_message(col("payload")).alias("message"),
        )
        for feed, topic in topics_by_feed.items()
    ]
    return (
        reduce(DataFrame.union, dfs)
        if dfs
        else spark.createDataFrame([], _PUBLISHED_SCHEMA)
    )
