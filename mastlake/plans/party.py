"""The party (customer) table: full loads from an export, updates from messages, and version history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    lead,
    length,
    lit,
    octet_length,
    row_number,
    struct,
    when,
)

from mastlake.functions.documents import decode_message, with_json_fields
from mastlake.functions.numbers import or_zero
from mastlake.functions.text import province_from_postal_code
from mastlake.functions.times import floor_to
from mastlake.operators.joins import broadcast_if_small
from mastlake.operators.ranking import latest_per_key
from mastlake.schemas import (
    PARTY_COLUMN_BY_EXPORT_COLUMN,
    PARTY_COLUMNS,
    PARTY_VALUE_COLUMNS,
    text_schema,
)
from mastlake.sources.dataset import Dataset
from mastlake.sources.keyed import KeyedTable, max_row_merge_rules
from mastlake.sources.party_export import read_party_export
from mastlake.sources.scratch import materialize
from mastlake.sources.tables import Table
from mastlake.sources.warehouse import Warehouse

PARTY_TABLE = "party"
PARTY_HISTORY = "party_history"
PARTY_PUBLICATION = "party_published"

# JSON path of each field in a subscription message.
_MESSAGE_PATHS = {
    "id": "customer.id",
    "first_name": "customer.first-name",
    "last_name": "customer.last-name",
    "city": "customer.legal-address.city",
    "postal_code": "customer.legal-address.postal-code",
    "segmentation_category": "customer.segmentation-category",
    "msisdn": "subscription.msisdn",
}

_HISTORY_SCHEMA = (
    f"{text_schema(PARTY_COLUMNS)}, "
    "version_no bigint, from_offset bigint, to_offset bigint, changed_ts timestamp_ntz"
)


def party_table(warehouse: Warehouse) -> KeyedTable:
    """Return the current-state customer table, where the latest message fully replaces an id's rows.

    See `latest_party_updates` for the ordering. `last_offset` and `last_partition` identify that message
    and are null for rows loaded from an export. For partitioned topics, `last_write` identifies the table
    write that applied it. `messages` is the message count per id.
    """
    latest_row_rules = max_row_merge_rules(
        "last_write", "last_offset", "last_partition", *PARTY_VALUE_COLUMNS
    )
    merge_rules = {**latest_row_rules, "messages": "sum(messages)"}
    schema = f"{text_schema(PARTY_COLUMNS)}, last_offset bigint, messages bigint, last_partition int, last_write bigint"
    return KeyedTable(warehouse, PARTY_TABLE, schema, ["id"], merge_rules)


def read_parties(warehouse: Warehouse) -> DataFrame:
    """Read the seven party columns from the table registered in the catalog."""
    return warehouse.read(PARTY_TABLE).select(*PARTY_COLUMNS)


def publication_table(warehouse: Warehouse) -> Table:
    """Return the last published party snapshot, stored as plain Parquet that any engine can read."""
    return warehouse.table(PARTY_PUBLICATION, text_schema(PARTY_COLUMNS))


def publish_parties(warehouse: Warehouse) -> DataFrame:
    """Publish a snapshot of the party table and return its rows.

    Safe while the stream is running. The previous snapshot is kept for the warehouse's retention period.
    """
    snapshot_table = publication_table(warehouse)
    snapshot_table.replace(party_table(warehouse).read())
    return snapshot_table.read()


def project_party(export: DataFrame) -> DataFrame:
    """Select and rename the customer export's columns to match the party table."""
    return export.select(
        *(col(old).alias(new) for old, new in PARTY_COLUMN_BY_EXPORT_COLUMN.items())
    )


def load_parties(
    warehouse: Warehouse, export: DataFrame, files: int | None = None
) -> None:
    """Overwrite the party table, including streamed changes. Duplicates and null ids are kept.

    The input partitioning is preserved, avoiding a shuffle, unless `files` sets an output file count.
    """
    parties = project_party(export).withColumn("messages", lit(0))
    party_table(warehouse).load(
        parties if files is None else parties.repartition(files)
    )


def run_party_load(
    export_path: object, warehouse: Warehouse, files: int | None = None
) -> DataFrame:
    """Run the full load: overwrite the party table from an export file or folder and return it."""
    load_parties(warehouse, read_party_export(warehouse.spark, export_path), files)
    return read_parties(warehouse)


def decode_party_changes(messages: DataFrame) -> DataFrame:
    """Add the party columns and a nullable rejection `reason` to a batch or stream of messages."""
    parsed = with_json_fields(messages, decode_message(col("payload")), _MESSAGE_PATHS)
    wilaya = province_from_postal_code(col("postal_code"))
    return parsed.withColumns({"wilaya": wilaya, "reason": rejection_reason()}).select(
        *messages.columns, *PARTY_COLUMNS, "reason"
    )


def rejection_reason() -> Column:
    """Return the rejection reason for a parsed message, or null if it identifies a customer."""
    return (
        when(or_zero(octet_length("payload")) == 0, "no_payload")
        .when(~col("is_object"), "malformed")
        .when(or_zero(length("id")) == 0, "no_id")
    )


def filter_accepted(changes: DataFrame) -> DataFrame:
    """Return the decoded messages with no rejection reason."""
    return changes.filter(col("reason").isNull())


def latest_party_updates(changes: DataFrame, write_no: int) -> DataFrame:
    """Return each customer's latest accepted change as a party table row.

    Changes are ordered by offset within a topic partition and by timestamp across partitions. Offsets
    are not comparable across partitions, so for partitioned topics a later write replaces an earlier one.
    """
    latest_in_partition = F.max(
        struct("msg_offset", "msg_ts", *PARTY_VALUE_COLUMNS)
    ).alias("latest")
    latest_across_partitions = F.max(
        struct("latest.msg_ts", "msg_partition", "latest")
    ).alias("winner")
    return (
        filter_accepted(changes)
        .groupBy("id", "msg_partition")
        .agg(latest_in_partition, count("*").alias("messages"))
        .groupBy("id")
        .agg(latest_across_partitions, F.sum("messages").alias("messages"))
        .select(
            "id",
            *(f"winner.latest.{name}" for name in PARTY_VALUE_COLUMNS),
            col("winner.latest.msg_offset").alias("last_offset"),
            "messages",
            col("winner.msg_partition").alias("last_partition"),
            when(col("winner.msg_partition").isNotNull(), write_no)
            .cast("bigint")
            .alias("last_write"),
        )
    )


def replay_parties(export: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute, in one batch plan, the party table's state after loading `export` and streaming `messages`."""
    changes = filter_accepted(decode_party_changes(messages))
    latest = materialize(
        latest_per_key(changes, ["id"], ["msg_offset"]).select(*PARTY_COLUMNS)
    )
    unchanged = project_party(export).join(
        broadcast_if_small(latest.select("id")), "id", "left_anti"
    )
    return unchanged.unionByName(latest)


def party_versions(changes: DataFrame, offsets_per_slice: int = 1_000_000) -> DataFrame:
    """Build numbered SCD Type 2 versions per customer from accepted changes, skipping no-op updates.

    One customer may account for most of the topic, so messages are compared within offset slices to
    limit skew. Linking versions across slices needs only one summary row per customer and slice.
    """
    keys = ["id", "slice"]
    slice_window = Window.partitionBy(*keys).orderBy("msg_offset")
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # A slice's first message has step 0; whether it starts a new version depends on the previous slice.
    candidate_versions = materialize(
        changes.select(
            "id",
            floor_to(col("msg_offset"), offsets_per_slice).alias("slice"),
            "msg_offset",
            "msg_ts",
            struct(*PARTY_VALUE_COLUMNS).alias("state"),
        )
        .withColumn("repeats", col("state").eqNullSafe(lag("state").over(slice_window)))
        .filter(~col("repeats"))
        .withColumn("step", row_number().over(slice_window) - 1)
        .withColumn("next_offset", lead("msg_offset").over(slice_window))
        .withColumn("last_state", last("state").over(full_slice_window))
        .withColumn("changes", F.max("step").over(full_slice_window))
    )

    customer_window = Window.partitionBy("id").orderBy("slice")
    customer_window_desc = Window.partitionBy("id").orderBy(desc("slice"))
    later_slices_window = customer_window_desc.rowsBetween(
        Window.unboundedPreceding, -1
    )
    first_version_offset = when(col("opens"), col("msg_offset")).otherwise(
        col("next_offset")
    )
    running_version_count = F.sum(col("changes") + col("opens").cast("int")).over(
        customer_window
    )
    slice_summaries = (
        candidate_versions.filter(col("step") == 0)
        .withColumn(
            "opens", ~col("state").eqNullSafe(lag("last_state").over(customer_window))
        )
        .select(
            *keys,
            "opens",
            (running_version_count - col("changes")).alias("first_version"),
            F.min(first_version_offset).over(later_slices_window).alias("next_opening"),
        )
    )
    return (
        candidate_versions.join(slice_summaries, keys)
        .filter(col("opens") | (col("step") > 0))
        .select(
            "id",
            "state.*",
            (col("first_version") + col("step")).alias("version_no"),
            col("msg_offset").alias("from_offset"),
            coalesce("next_offset", "next_opening").alias("to_offset"),
            col("msg_ts").alias("changed_ts"),
        )
    )


def history_table(warehouse: Warehouse) -> Table:
    """Return the table of customer versions and the offset range in which each was valid."""
    return warehouse.table(PARTY_HISTORY, _HISTORY_SCHEMA)


def store_party_history(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Rebuild the `party_history` table from all of a topic's messages and return it."""
    table = history_table(warehouse)
    table.replace(party_versions(filter_accepted(decode_party_changes(messages))))
    return table.read()


def party_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each customer, including those overwritten in the current-state table."""
    messages = Dataset(spark, data_dir).table("subscription_messages")
    return store_party_history(Warehouse.scratch(spark), messages)
