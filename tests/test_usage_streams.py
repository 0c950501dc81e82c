"""Test that each usage stream matches its SQL definition after randomly split input and a mid-run crash."""

import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from mastlake.definitions import read_definitions, build_statement
from mastlake.plans.lookups import current_cells
from mastlake.schemas import MESSAGE_SCHEMA, SESSION, SESSION_CONTENT_COLUMNS
from mastlake.sources.dataset import Dataset
from mastlake.streaming import activation, sessions, volumes
from mastlake.streaming.runner import DRAIN
from tests.builders import (
    NOON,
    make_dataframe,
    reopen_warehouse,
    session,
    stopped_at_write,
    make_subscription_message,
)
from tests.compare import assert_rows, open_duckdb
from tests.datasets import write_random_split

STREAMED_TABLES = ("session_usage", "slot_usage", "subscription_messages")
NUM_SPLITS = 3


def with_session_stream(job):
    return lambda data, *target: job(data.stream("session_usage"), *target)


def kpi_volumes(data, *target):
    volumes.sync_kpi_volumes(data.streaming_staging(), *target)


def region_traffic(data, *target):
    volumes.sync_region_traffic(
        data.stream("session_usage"), current_cells(data.spark, data.folder), *target
    )


def activations(data, warehouse, checkpoint, trigger):
    subscriptions = data.subscription_topic().subscribe(checkpoint, "earliest")
    activation.sync_activations(
        subscriptions, data.stream("session_usage"), warehouse, checkpoint, trigger
    )


JOBS = {
    "stream_kpi_volumes": (kpi_volumes, volumes.KPI_VOLUMES_TABLE),
    "stream_region_traffic": (region_traffic, volumes.REGION_TRAFFIC_TABLE),
    "stream_usage_dedup": (
        with_session_stream(sessions.sync_distinct_sessions),
        sessions.DISTINCT_SESSIONS,
    ),
    "stream_first_5g_use": (
        with_session_stream(sessions.sync_5g_register),
        sessions.SUBSCRIBERS_5G,
    ),
    "stream_activity_spells": (
        with_session_stream(sessions.sync_activity_spells),
        sessions.ACTIVITY_SPELLS,
    ),
    "stream_subscription_activation": (activations, activation.ACTIVATIONS),
}


@pytest.mark.parametrize("definition", JOBS)
def test_stream_matches_sql_after_late_records_and_batch_replay(
    spark, warehouse, rough_dir, tmp_path, definition
):
    job, table_name = JOBS[definition]
    for lookup in ("offers", "cell_sites"):
        shutil.copy(Path(rough_dir, f"{lookup}.parquet"), tmp_path)

    def write_split_and_run(split_index: int) -> None:
        for source_name in STREAMED_TABLES:
            write_random_split(
                Path(rough_dir), tmp_path, source_name, split_index, NUM_SPLITS
            )
        job(
            Dataset(spark, str(tmp_path)),
            reopen_warehouse(warehouse),
            warehouse.checkpoint(table_name),
            DRAIN,
        )

    write_split_and_run(0)
    with stopped_at_write(1, recorded=True):
        write_split_and_run(1)
    write_split_and_run(2)
    with open_duckdb(rough_dir) as connection:
        expected = connection.sql(build_statement(definition, read_definitions()))
        assert_rows(
            warehouse.read(table_name).select(expected.columns), expected.fetchall()
        )


@pytest.mark.parametrize(
    "definition",
    ["stream_kpi_volumes", "stream_activity_spells", "stream_subscription_activation"],
)
def test_write_amplification_is_bounded_for_late_records(
    spark, warehouse, data_root, tmp_path, definition
):
    (job, table_name), dataset = JOBS[definition], Dataset(spark, str(tmp_path))
    for source_name in (*STREAMED_TABLES, "offers", "cell_sites"):
        write_random_split(data_root / "sf0.01", tmp_path, source_name, 0, 1)

    def run_and_list_files() -> set[str]:
        job(dataset, warehouse, warehouse.checkpoint(table_name), DRAIN)
        return set(warehouse.read(f"{table_name}_state").inputFiles())

    files_before = run_and_list_files()
    sessions_dir = Path(dataset.path("session_usage"))
    records = pq.read_table(sessions_dir)
    pq.write_table(
        records.take([len(records) * i // 10 for i in range(10)]),
        sessions_dir / "late.parquet",
    )
    files_after = run_and_list_files()
    assert (
        files_before <= files_after
        and sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        <= 30
    )


def test_late_record_merges_two_activity_spells_across_midnight(
    spark, warehouse, tmp_path
):
    dataset = Dataset(spark, str(tmp_path))
    on_time_timestamps = [
        "2026-05-10 23:40:00",
        "2026-05-11 00:30:00",
        "2026-05-11 01:00:00",
    ]
    for timestamps in (on_time_timestamps, ["2026-05-11 00:05:00"]):
        batch_df = make_dataframe(
            spark, SESSION.schema, [session("a", time=ts) for ts in timestamps]
        )
        batch_df.write.parquet(dataset.path("session_usage"), mode="append")
        with_session_stream(sessions.sync_activity_spells)(
            dataset, warehouse, warehouse.checkpoint("spells"), DRAIN
        )
    merged_spell = (
        "a",
        datetime(2026, 5, 10, 23, 40),
        datetime(2026, 5, 11, 0, 30),
        3,
        9,
    )
    separate_spell = ("a", datetime(2026, 5, 11, 1), datetime(2026, 5, 11, 1), 1, 3)
    assert_rows(
        warehouse.read(sessions.ACTIVITY_SPELLS).drop("end_day"),
        [merged_spell, separate_spell],
    )


def test_malformed_records_from_first_batch_are_deduplicated_on_redelivery(
    spark, warehouse, tmp_path
):
    dataset = Dataset(spark, str(tmp_path))
    initial_rows = [session(imsi) for imsi in ("a", "", None)] + [
        session("a", time=ts) for ts in ("", "0000-00-00")
    ]
    new_rows = [session("a", lac=""), session(None, time="")]
    invalid_rows = [session("a", time=None), session("a", time="timeOfFirstUsage")]
    for batch in (
        invalid_rows,
        initial_rows * 2 + invalid_rows,
        initial_rows + new_rows * 2,
    ):
        rows = [row | {"file_id": str(i)} for i, row in enumerate(batch)]
        make_dataframe(spark, SESSION.schema, rows).write.parquet(
            dataset.path("session_usage"), mode="append"
        )
        with_session_stream(sessions.sync_distinct_sessions)(
            dataset, warehouse, warehouse.checkpoint("distinct"), DRAIN
        )
    actual_df = warehouse.read(sessions.DISTINCT_SESSIONS)
    expected = [
        map(row.get, SESSION_CONTENT_COLUMNS) for row in initial_rows + new_rows
    ]
    assert_rows(actual_df.select(*SESSION_CONTENT_COLUMNS), expected)
    assert (
        actual_df.filter("usage_day = 'undated-' || left(hex(fingerprint), 1)").count()
        == 3
    )


@pytest.mark.parametrize(
    "order", [["messages uses"], ["messages", "uses"], ["", "uses", "messages"]]
)
def test_activation_join_handles_dirty_data_in_any_arrival_order(
    spark, warehouse, tmp_path, order
):
    # The phone numbers are made up for the test.
    active_phone = "000111222"
    inactive_phone = "000333444"
    dataset = Dataset(spark, str(tmp_path))
    noon = datetime.fromisoformat(NOON)
    customers = [
        ("a", active_phone),
        ("a", f"+0 {active_phone}"),
        ("b", inactive_phone),
        ("c", None),
        ("d", "12"),
        ("", active_phone),
    ]
    payloads = [
        make_subscription_message(customer_id, msisdn=msisdn).encode()
        for customer_id, msisdn in customers
    ] + [b"", None]
    timestamps = [NOON, NOON, "2026-05-11 12:00:00", "2026-05-11 12:00:01", "", None]
    usage_rows = [
        session("s", time=ts, servedmsisdn=msisdn)
        for ts in timestamps
        for msisdn in (active_phone, "", None)
    ]
    feeds = {
        "messages": (
            "subscription_messages",
            MESSAGE_SCHEMA,
            [(offset, noon, payload) for offset, payload in enumerate(payloads)],
        ),
        "uses": ("session_usage", SESSION.schema, usage_rows),
    }
    for arriving_feeds in order:
        for feed_name, (table_name, schema, rows) in feeds.items():
            make_dataframe(
                spark, schema, rows if feed_name in arriving_feeds else []
            ).write.parquet(dataset.path(table_name), mode="append")
        activations(dataset, warehouse, warehouse.checkpoint("activations"), DRAIN)
    actual_df = warehouse.read(activation.ACTIVATIONS).select(
        "msg_offset", "id", "first_use", "records"
    )
    assert_rows(actual_df, [(0, "a", noon, 3), (1, "a", noon, 3), (2, "b", None, 0)])
