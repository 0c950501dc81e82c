"""Join the subscription stream with the 5G usage stream to track subscription activation.

A stream-stream join would keep unbounded state for both sides and explode on hot keys, such as a
fleet sharing one gateway number. Instead, each batch appends its usage counts per phone and second,
along with its new matches; a view aggregates the matches per subscription.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    extract,
    lit,
    make_dt_interval,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from mastlake.functions.text import phone_key
from mastlake.functions.times import DAY, from_seconds, to_seconds
from mastlake.operators.intervals import count_events_in_ranges
from mastlake.operators.joins import broadcast_if_small
from mastlake.operators.merge import append_rows, cached
from mastlake.plans.party import filter_accepted, decode_party_changes
from mastlake.plans.usage import valid_sessions
from mastlake.sources.dataset import Dataset
from mastlake.sources.tables import Batch, Table
from mastlake.sources.warehouse import Warehouse
from mastlake.streaming.runner import DEFAULT_TRIGGER, DRAIN, for_each_batch

ACTIVATIONS = "subscription_activations"
PHONE_USAGE = "phone_use"

_USAGE_SCHEMA = "phone string, second bigint, events bigint, day date"
_MATCHES_SCHEMA = (
    "msg_partition int, msg_offset bigint, id string, msg_ts timestamp_ntz, phone string, "
    "first_use timestamp_ntz, records bigint, is_first boolean, day date"
)
_SUBSCRIPTION_KEYS = ("msg_partition", "msg_offset", "id", "msg_ts", "phone", "day")
_MATCH_AGGREGATES = ("min(first_use) AS first_use", "sum(records) AS records")


def phone_usage_table(warehouse: Warehouse) -> Table:
    """Return the table of per-batch session record counts by phone and second."""
    return warehouse.table(PHONE_USAGE, _USAGE_SCHEMA, "day")


def activations_table(warehouse: Warehouse) -> Table:
    """Create the `subscription_activations` view and return its state table, partitioned by message date.

    Each message has one `is_first` row, plus one row for each later batch that added matches for it.
    """
    table = warehouse.table(f"{ACTIVATIONS}_state", _MATCHES_SCHEMA, "day")
    columns = ", ".join([*_SUBSCRIPTION_KEYS, *_MATCH_AGGREGATES])
    warehouse.create_view(
        ACTIVATIONS, f"SELECT {columns} FROM {table.name} GROUP BY ALL"
    )
    return table


def sync_activations(
    messages: DataFrame,
    sessions: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Incrementally update `subscription_activations`, regardless of which stream is ahead."""
    usage_table = phone_usage_table(warehouse)
    activations = activations_table(warehouse)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if usage_table.is_replay(batch):
            return
        valid_df = batch_df.dropna(subset=["phone", "day"])
        is_usage = col("msg_offset").isNull()
        subscriptions = valid_df.filter(~is_usage).select(*_SUBSCRIPTION_KEYS)
        new_usage = (
            valid_df.filter(is_usage)
            .withColumn("events", lit(1))
            .select(usage_table.schema.names)
        )
        # Write matches first: they are computed against the usage stored before this batch.
        with cached(batch_df):
            if not activations.is_replay(batch):
                # Materialize the cache. Otherwise, concurrent stages would each read the sources.
                batch_df.count()
                matches = _find_new_matches(
                    activations, usage_table, subscriptions, new_usage
                )
                append_rows(activations, matches, "phone", _aggregate_matches, batch)
            append_rows(
                usage_table,
                _aggregate_usage(new_usage),
                "phone",
                _aggregate_usage,
                batch,
            )

    return for_each_batch(
        _union_streams(messages, sessions), process_batch, checkpoint, trigger
    )


def _union_streams(messages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Union both streams so they share a checkpoint. Usage rows have a null `msg_offset`."""
    subscriptions = filter_accepted(decode_party_changes(messages)).select(
        "msg_partition",
        "msg_offset",
        "id",
        "msg_ts",
        phone_key("msisdn").alias("phone"),
        col("msg_ts").cast("date").alias("day"),
    )
    usage = valid_sessions(sessions).select(
        phone_key("servedmsisdn").alias("phone"),
        to_seconds(col("usage_ts")).alias("second"),
        col("usage_ts").cast("date").alias("day"),
    )
    return subscriptions.unionByName(usage, allowMissingColumns=True)


def _find_new_matches(
    activations: Table, uses: Table, subscriptions: DataFrame, new_usage: DataFrame
) -> DataFrame:
    """Match new subscriptions against all usage, and stored subscriptions against new usage.

    A table with no relevant partitions is left out of the query plan. Otherwise, Spark would compute
    the other side of the join before finding the scan empty.
    """

    def find_partitions(
        table: Table, incoming_df: DataFrame, *day_offsets: int
    ) -> set[str]:
        days = (
            _shift_days(table.partitions_of(incoming_df), *day_offsets)
            if table.partitions
            else set()
        )
        return days.intersection(table.partitions)

    def read_matching_rows(
        table: Table, days: set[str], incoming_df: DataFrame
    ) -> DataFrame:
        return table.read(days).join(
            broadcast_if_small(incoming_df.select("phone")), "phone", "left_semi"
        )

    # A usage record can match messages from the same day or the previous day.
    all_usage = new_usage
    if days := find_partitions(uses, subscriptions, 0, 1):
        all_usage = read_matching_rows(uses, days, subscriptions).unionByName(new_usage)
    matches = count_first_day_usage(subscriptions, all_usage).withColumn(
        "is_first", lit(True)
    )
    if days := find_partitions(activations, new_usage, -1, 0):
        existing = (
            read_matching_rows(activations, days, _aggregate_usage(new_usage))
            .filter("is_first")
            .select(*_SUBSCRIPTION_KEYS)
        )
        additional_matches = count_first_day_usage(existing, new_usage).filter(
            col("records") > 0
        )
        matches = matches.union(additional_matches.withColumn("is_first", lit(False)))
    return matches


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    is_first = bool_or("is_first").alias("is_first")
    return matches.groupBy(*_SUBSCRIPTION_KEYS).agg(
        *map(expr, _MATCH_AGGREGATES), is_first
    )


def _aggregate_usage(uses: DataFrame) -> DataFrame:
    return uses.groupBy("phone", "second", "day").agg(F.sum("events").alias("events"))


def _shift_days(days: Iterable[str], *day_offsets: int) -> set[str]:
    ordinals = {
        date.fromisoformat(day).toordinal() + offset
        for day in days
        for offset in day_offsets
    }
    return {
        str(date.fromordinal(ordinal))
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def count_first_day_usage(subscriptions: DataFrame, uses: DataFrame) -> DataFrame:
    """Add `records` and `first_use` for the phone's usage from `msg_ts` to 24 hours later, inclusive."""
    # Usage timestamps have second precision, but message timestamps may have fractional seconds.
    truncated_ts = col("msg_ts") - make_dt_interval(
        secs=extract(lit("SECOND"), "msg_ts") % 1
    )
    msg_second = to_seconds(truncated_ts)
    ranges = subscriptions.withColumns(
        {
            "first": msg_second + (truncated_ts < col("msg_ts")).cast("int"),
            "last": msg_second + DAY,
        }
    )
    # A join key that differs from the grouping key shuffles both sides, so skewed partitions can be split.
    join_key = struct("phone", "first", "last").alias("key")
    counts = count_events_in_ranges(ranges, uses, "phone").select(
        join_key, "events", "first_event"
    )
    return (
        ranges.select("*", join_key)
        .join(counts, "key")
        .select(
            *subscriptions.columns,
            from_seconds(col("first_event")).alias("first_use"),
            col("events").alias("records"),
        )
    )


def stream_subscription_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription message with its phone number's 5G usage over the next 24 hours."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    checkpoint = warehouse.checkpoint(ACTIVATIONS)
    messages = dataset.subscription_topic().subscribe(checkpoint, "earliest")
    sync_activations(
        messages, dataset.stream("session_usage"), warehouse, checkpoint, DRAIN
    )
    return warehouse.read(ACTIVATIONS).drop("msg_partition", "phone", "day")
