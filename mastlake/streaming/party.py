"""Stream changes from the subscription topic into the party table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, when
from pyspark.sql.streaming import StreamingQuery

from mastlake.operators.merge import cached
from mastlake.plans.party import (
    PARTY_TABLE,
    decode_party_changes,
    load_parties,
    party_table,
    latest_party_updates,
    read_parties,
    run_party_load,
)
from mastlake.schemas import MESSAGE_SCHEMA, PARTY_COLUMNS, text_schema
from mastlake.sources.dataset import Dataset
from mastlake.sources.keyed import KeyedTable, max_row_merge_rules
from mastlake.sources.publishing import (
    SUBSCRIPTION_FEED,
    feed_topic,
    publish_event_files,
)
from mastlake.sources.scratch import scratch_folder
from mastlake.sources.tables import Batch, Table
from mastlake.sources.topics import Topic
from mastlake.sources.warehouse import Warehouse
from mastlake.streaming.runner import DEFAULT_TRIGGER, DRAIN, for_each_batch, start

PARTY_REJECTS = "party_rejects"
PARTY_COUNTS = "party_counts"

_CHANGES_SCHEMA = (
    f"msg_offset bigint, msg_ts timestamp_ntz, {text_schema(PARTY_COLUMNS)}"
)
_COUNTS_SCHEMA = (
    "wilaya string, segmentation_category string, parties bigint, streamed bigint"
)
_COUNT_KEYS = ("wilaya", "segmentation_category")


def rejects_table(warehouse: Warehouse, name: str = PARTY_REJECTS) -> KeyedTable:
    """Return the quarantine table, which stores each rejected message's raw payload and reason."""
    schema = f"msg_partition int, {MESSAGE_SCHEMA}, reason string"
    merge_rules = max_row_merge_rules("payload", "reason")
    return KeyedTable(
        warehouse, name, schema, ["msg_partition", "msg_offset", "msg_ts"], merge_rules
    )


def quarantine(rejects: KeyedTable, decoded: DataFrame, batch: Batch) -> None:
    """Upsert decoded messages that have a rejection `reason`. Unpartitioned topics use partition 0."""
    rejected = decoded.filter(col("reason").isNotNull()).fillna({"msg_partition": 0})
    if not rejected.isEmpty():
        rejects.upsert(rejected, batch)


def sync_parties(
    topic: Topic,
    warehouse: Warehouse,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    starting: str = "latest",
    after_batch: Callable[[Batch], None] | None = None,
    before_upsert: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Start the party stream, upserting customers by id and quarantining messages without an id.

    A new stream starts at the latest offset unless `starting` is "earliest"; a restart resumes
    from `checkpoint`. `after_batch` runs after a batch is written and before it is checkpointed.
    `before_upsert` receives each batch's party updates before they are applied to the table.
    """
    parties = party_table(warehouse)
    rejects = rejects_table(warehouse)
    parties.resume_writing()

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            if not parties.is_replay(batch):
                updates = latest_party_updates(batch_df, parties.version + 1)
                if before_upsert:
                    before_upsert(updates)
                parties.upsert(updates, batch)
            quarantine(rejects, batch_df, batch)
        if after_batch:
            after_batch(batch)

    # Only rejected messages need their raw payload, so null out the rest to keep the cached batch small.
    changes = decode_party_changes(topic.subscribe(checkpoint, starting)).withColumn(
        "payload", when(col("reason").isNotNull(), col("payload"))
    )
    return for_each_batch(changes, process_batch, checkpoint, trigger)


def run_customer_pipeline(
    export_path: object,
    events_dir: object,
    warehouse: Warehouse,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Load the export, publish the files in `events_dir/<feed>/` and start the subscription stream.

    The initial load runs only if the table is empty, so a restart never overwrites streamed changes.
    """
    if party_table(warehouse).is_empty():
        run_party_load(export_path, warehouse)
    publish_event_files(warehouse.spark, events_dir, warehouse.topics)
    topic = feed_topic(warehouse.spark, warehouse.topics, SUBSCRIPTION_FEED)
    return sync_parties(
        topic, warehouse, warehouse.checkpoint(PARTY_TABLE), trigger, "earliest"
    )


def load_and_sync(dataset: Dataset, warehouse: Warehouse) -> Warehouse:
    """Load a dataset's customer extract into `warehouse` and apply all its subscription messages."""
    load_parties(warehouse, dataset.table("party_extract"))
    sync_parties(
        dataset.subscription_topic(),
        warehouse,
        warehouse.checkpoint(PARTY_TABLE),
        DRAIN,
        "earliest",
    )
    return warehouse


def party_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the party table after the initial load and all subscription messages are applied."""
    return read_parties(
        load_and_sync(Dataset(spark, data_dir), Warehouse.scratch(spark))
    )


def party_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscription messages quarantined for lacking a valid customer id, with the reason."""
    warehouse = Warehouse.scratch(spark)
    rejects = rejects_table(warehouse)
    checkpoint = warehouse.checkpoint(PARTY_REJECTS)
    messages = (
        Dataset(spark, data_dir).subscription_topic().subscribe(checkpoint, "earliest")
    )
    changes = decode_party_changes(messages)
    for_each_batch(changes, partial(quarantine, rejects), checkpoint, DRAIN)
    payload_bytes = octet_length("payload").cast("bigint").alias("payload_bytes")
    return rejects.read().select("msg_offset", "msg_ts", "reason", payload_bytes)


def log_party_changes(
    topic: Topic,
    path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    starting: str = "latest",
) -> StreamingQuery:
    """Write one flattened row per message, valid or not, to Spark's exactly-once Parquet sink."""
    changes = decode_party_changes(topic.subscribe(checkpoint, starting))
    writer = changes.select("msg_offset", "msg_ts", *PARTY_COLUMNS).writeStream
    return start(writer.format("parquet").option("path", path), checkpoint, trigger)


def party_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscription topic decoded into flattened customer change records."""
    scratch_dir = scratch_folder(spark)
    path = str(scratch_dir / "changes")
    topic = Dataset(spark, data_dir).subscription_topic()
    log_party_changes(topic, path, str(scratch_dir / "checkpoint"), DRAIN, "earliest")
    return spark.read.schema(_CHANGES_SCHEMA).parquet(path)


def party_counts_table(warehouse: Warehouse) -> Table:
    """Return the table of party counts by province and segment."""
    return warehouse.table(PARTY_COUNTS, _COUNTS_SCHEMA)


def _count_groups(parties: DataFrame, sign: int = 1) -> DataFrame:
    count_exprs = (sign * count("*")).alias("parties"), (
        sign * count("last_offset")
    ).alias("streamed")
    return parties.groupBy(*_COUNT_KEYS).agg(*count_exprs)


def _adjust_counts(counts: Table, parties: KeyedTable, updates: DataFrame) -> None:
    """Decrement the counts of the updated customers' old groups and increment those of their new groups."""
    with cached(updates), parties.rows_of(updates) as existing:
        merged = parties.merged(existing.unionByName(updates))
        counts_with_deltas = (
            counts.read()
            .union(_count_groups(existing, -1))
            .union(_count_groups(merged))
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("parties", "streamed"))
        counts.replace(
            counts_with_deltas.groupBy(*_COUNT_KEYS)
            .agg(*sum_exprs)
            .filter(col("parties") > 0)
        )


def sync_party_counts(
    topic: Topic,
    warehouse: Warehouse,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    starting: str = "latest",
) -> StreamingQuery:
    """Run `sync_parties` and incrementally update the `party_counts` table.

    Counts are fully recomputed once at startup, which also repairs them after an interruption or reload.
    """
    counts = party_counts_table(warehouse)
    parties = party_table(warehouse)
    counts.replace(_count_groups(parties.read()))
    update_counts = partial(_adjust_counts, counts, parties)
    return sync_parties(
        topic, warehouse, checkpoint, trigger, starting, before_upsert=update_counts
    )


def stream_party_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live dashboard's customer counts by province and segment after draining the topic."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_parties(warehouse, dataset.table("party_extract"))
    checkpoint = warehouse.checkpoint(PARTY_TABLE)
    sync_party_counts(
        dataset.subscription_topic(), warehouse, checkpoint, DRAIN, "earliest"
    )
    return party_counts_table(warehouse).read()
