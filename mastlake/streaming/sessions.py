"""Maintain tables from the session stream: deduplicated records, first 5G use and activity spells."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_dt_interval,
    substring,
)
from pyspark.sql.streaming import StreamingQuery

from mastlake.functions.text import fingerprint
from mastlake.functions.times import parse_strict_timestamp, from_seconds, to_seconds
from mastlake.operators.intervals import merge_intervals
from mastlake.operators.joins import broadcast_if_small
from mastlake.operators.merge import append_new, append_rows, cached
from mastlake.plans.usage import (
    deduplicate_session_records,
    typed_records,
    valid_sessions,
)
from mastlake.schemas import SESSION_CONTENT_COLUMNS, text_schema
from mastlake.sources.dataset import Dataset
from mastlake.sources.keyed import KeyedTable
from mastlake.sources.tables import Batch, Table
from mastlake.sources.warehouse import Warehouse
from mastlake.streaming.runner import DEFAULT_TRIGGER, DRAIN, for_each_batch

DISTINCT_SESSIONS = "distinct_sessions"
SUBSCRIBERS_5G = "subscribers_5g"
ACTIVITY_SPELLS = "activity_spells"

SPELL_GAP_SECONDS = 1800

_DISTINCT_SCHEMA = (
    f"{text_schema(SESSION_CONTENT_COLUMNS)}, fingerprint binary, usage_day string"
)
_SUBSCRIBERS_5G_SCHEMA = "servedimsi string, first_ts timestamp_ntz, first_cell string, last_ts timestamp_ntz, records bigint"
_SUBSCRIBERS_5G_MERGE_RULES = {
    "first_ts": "min(first_ts)",
    "first_cell": "min(nvl2(first_ts, struct(first_ts, first_cell IS NULL, first_cell), NULL)).first_cell",
    "last_ts": "max(last_ts)",
    "records": "sum(records)",
}
_SPELLS_SCHEMA = (
    "servedimsi string, spell_start timestamp_ntz, spell_end timestamp_ntz, records bigint, "
    "volume bigint, sign int, end_day date"
)
_SPELL_COLUMNS = (
    "servedimsi",
    "spell_start",
    "spell_end",
    "records",
    "volume",
    "end_day",
)


def distinct_sessions_table(warehouse: Warehouse) -> Table:
    """Return the table of deduplicated session records and their fingerprints, partitioned by usage date."""
    return warehouse.table(DISTINCT_SESSIONS, _DISTINCT_SCHEMA, "usage_day")


def register_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of each 5G subscriber's first use, last use and record count."""
    return KeyedTable(
        warehouse,
        SUBSCRIBERS_5G,
        _SUBSCRIBERS_5G_SCHEMA,
        ["servedimsi"],
        _SUBSCRIBERS_5G_MERGE_RULES,
    )


def spells_table(warehouse: Warehouse) -> Table:
    """Create the `activity_spells` view and return its state table, partitioned by spell end date.

    An extended spell is not updated in place: a retraction row (`sign` -1) cancels the old row in the view.
    """
    table = warehouse.table(f"{ACTIVITY_SPELLS}_state", _SPELLS_SCHEMA, "end_day")
    columns = ", ".join(_SPELL_COLUMNS)
    warehouse.create_view(
        ACTIVITY_SPELLS,
        f"SELECT {columns} FROM {table.name} GROUP BY {columns} HAVING sum(sign) > 0",
    )
    return table


def sync_distinct_sessions(
    session: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Deduplicate session records across batches and append the new ones to `distinct_sessions`.

    Duplicates share a usage timestamp, so each batch is checked only against fingerprints in its time
    range. Records without a parseable timestamp are partitioned by their fingerprint's first hex digit.
    """
    table = distinct_sessions_table(warehouse)

    def process_batch(batch_df: DataFrame, _: Batch) -> None:
        digest = fingerprint(*SESSION_CONTENT_COLUMNS)
        day = (
            parse_strict_timestamp(col("timeoffirstusage")).cast("date").cast("string")
        )
        fallback_partition = concat(lit("undated-"), substring(F.hex(digest), 1, 1))
        records = deduplicate_session_records(batch_df).withColumn(
            "usage_day", coalesce(day, fallback_partition)
        )
        append_new(
            table,
            records,
            ["timeoffirstusage", "fingerprint"],
            derived={"fingerprint": digest},
        )

    return for_each_batch(
        session.select(*SESSION_CONTENT_COLUMNS), process_batch, checkpoint, trigger
    )


def stream_usage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session records deduplicated within and across files, even if redelivered days later."""
    session = Dataset(spark, data_dir).stream("session_usage")
    warehouse = Warehouse.scratch(spark)
    sync_distinct_sessions(
        session, warehouse, warehouse.checkpoint(DISTINCT_SESSIONS), DRAIN
    )
    return warehouse.read(DISTINCT_SESSIONS).select(*SESSION_CONTENT_COLUMNS)


def sync_5g_register(
    session: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Upsert usage into `subscribers_5g`. A late record with an earlier timestamp corrects the first use."""
    usage = (
        typed_records(valid_sessions(session))
        .filter(col("servedimsi").isNotNull())
        .selectExpr(
            "servedimsi",
            "usage_ts AS first_ts",
            "cell_id AS first_cell",
            "usage_ts AS last_ts",
        )
        .withColumn("records", lit(1))
    )
    return for_each_batch(usage, register_table(warehouse).upsert, checkpoint, trigger)


def stream_first_5g_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 5G subscribers with the timestamp and cell of their first 5G use."""
    session = Dataset(spark, data_dir).stream("session_usage")
    warehouse = Warehouse.scratch(spark)
    sync_5g_register(session, warehouse, warehouse.checkpoint(SUBSCRIBERS_5G), DRAIN)
    return warehouse.read(SUBSCRIBERS_5G)


def sync_activity_spells(
    session: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Sessionize usage into `activity_spells`. A late record may extend a stored spell or merge two."""
    table = spells_table(warehouse)

    def process_batch(spells: DataFrame, batch: Batch) -> None:
        if table.is_replay(batch):
            return
        append_spells = partial(
            append_rows,
            table,
            sort_by="servedimsi",
            combine=_net_spell_changes,
            batch=batch,
        )
        if not table.partitions:
            append_spells(_merge_sessions(spells))
            return
        with cached(spells), cached(_read_spells_within_gap(table, spells)) as existing:
            merged = _merge_sessions(existing.select(spells.columns).union(spells))
            append_spells(
                _net_spell_changes(
                    merged.unionByName(existing.withColumn("sign", lit(-1)))
                )
            )

    single_record_spells = (
        typed_records(valid_sessions(session))
        .dropna(subset=["servedimsi", "usage_ts"])
        .selectExpr(
            "servedimsi", "usage_ts AS spell_start", "usage_ts AS spell_end", "volume"
        )
        .withColumn("records", lit(1))
    )
    return for_each_batch(single_record_spells, process_batch, checkpoint, trigger)


def _read_spells_within_gap(table: Table, new_spells: DataFrame) -> DataFrame:
    """Read stored spells within the inactivity gap of the time range of each subscriber's `new_spells`.

    Regardless of its start time, a spell can only be affected if it ends after a new record's timestamp
    minus the gap. The table is partitioned by spell end date so that earlier partitions can be pruned.
    """
    gap = make_dt_interval(secs=lit(SPELL_GAP_SECONDS))
    bounds = new_spells.groupBy("servedimsi").agg(
        (F.min("spell_start") - gap).alias("after"),
        (F.max("spell_end") + gap).alias("before"),
    )
    first_day = bounds.agg(F.min("after").cast("date")).first()[0] or date.max
    existing = table.read([day for day in table.partitions if day >= str(first_day)])
    candidates = existing.join(broadcast_if_small(bounds), "servedimsi").filter(
        "spell_end > after AND spell_start < before"
    )
    return _net_spell_changes(candidates)


def _net_spell_changes(spells: DataFrame) -> DataFrame:
    return (
        spells.groupBy(*_SPELL_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
        .filter(col("sign") != 0)
    )


def _merge_sessions(spells: DataFrame) -> DataFrame:
    intervals = spells.withColumns(
        {"first": to_seconds(col("spell_start")), "last": to_seconds(col("spell_end"))}
    )
    return (
        merge_intervals(
            intervals, "servedimsi", SPELL_GAP_SECONDS, ["records", "volume"]
        )
        .select(
            "servedimsi",
            from_seconds(col("first")).alias("spell_start"),
            from_seconds(col("last")).alias("spell_end"),
            "records",
            "volume",
        )
        .withColumns({"sign": lit(1), "end_day": col("spell_end").cast("date")})
    )


def stream_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's 5G activity spells, sessionized with a 30-minute inactivity gap."""
    session = Dataset(spark, data_dir).stream("session_usage")
    warehouse = Warehouse.scratch(spark)
    sync_activity_spells(
        session, warehouse, warehouse.checkpoint(ACTIVITY_SPELLS), DRAIN
    )
    return warehouse.read(ACTIVITY_SPELLS).drop("end_day")
