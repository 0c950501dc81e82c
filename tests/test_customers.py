"""Tests for the party and payment jobs. All customers and messages, including malformed ones, are synthetic."""

from datetime import datetime
from decimal import Decimal
from itertools import combinations, groupby
from random import Random

import pyarrow.parquet as pq
import pytest

from mastlake.audits.customers import (
    find_duplicate_candidates,
    find_changed_customer_ids,
)
from mastlake.plans.party import (
    PARTY_PUBLICATION,
    PARTY_TABLE,
    decode_party_changes,
    party_table,
    party_versions,
    publish_parties,
    read_parties,
    replay_parties,
    run_party_load,
)
from mastlake.schemas import MESSAGE_SCHEMA
from mastlake.sources.party_export import read_party_export
from mastlake.sources.publishing import PAYMENT_FEED, SUBSCRIPTION_FEED, feed_topic
from mastlake.sources.topics import FolderTopic
from mastlake.streaming.party import (
    PARTY_COUNTS,
    PARTY_REJECTS,
    run_customer_pipeline,
    sync_parties,
    sync_party_counts,
)
from mastlake.streaming.payments import (
    PAYMENT_LOG,
    PAYMENT_REJECTS,
    PAYMENT_STATE,
    sync_payments,
)
from mastlake.streaming.runner import DRAIN
from tests.builders import (
    EXPORT_HEADER,
    make_dataframe,
    messages,
    make_payment_message,
    reopen_warehouse,
    stopped_at_write,
    make_subscription_message,
    write_lines,
)
from tests.compare import assert_rows

EXISTING_CUSTOMERS = [
    ("1", "Ann", "One", "Town A", "Province A", "0001", "GOLD"),
    ("1", "Ann", "Again", "Town A", "Province A", "0001", "GOLD"),
    *[("01", "Bo", "Two", "Town|B", "Province B", "0002", "?")] * 2,
    (None, "No", "Id", "Town A", "Province B", "0003", "?"),
]


@pytest.fixture
def export(tmp_path):
    lines = (
        "|".join(f'"{value or ""}"' for value in row) for row in EXISTING_CUSTOMERS
    )
    return write_lines(tmp_path / "export.csv", EXPORT_HEADER, *lines)


@pytest.fixture
def topic(spark, warehouse):
    return feed_topic(spark, warehouse.topics, SUBSCRIPTION_FEED)


def run_until_drained(job, topic, warehouse, starting="earliest"):
    job(
        topic, reopen_warehouse(warehouse), warehouse.checkpoint("job"), DRAIN, starting
    )


def test_full_load_overwrites_table_and_keeps_duplicates(
    spark, warehouse, export, topic
):
    topic.append(messages(spark, [make_subscription_message("streamed")]))
    run_until_drained(sync_parties, topic, warehouse)
    assert_rows(
        run_party_load(export, reopen_warehouse(warehouse), files=2), EXISTING_CUSTOMERS
    )
    assert (
        party_table(reopen_warehouse(warehouse))
        .read()
        .selectExpr("input_file_name()")
        .distinct()
        .count()
        == 2
    )


@pytest.mark.parametrize(
    "write, recorded", [(1, False), (1, True), (2, True), (3, True)]
)
def test_stream_recovers_from_failure_without_loss_or_duplicates(
    spark, warehouse, export, topic, write, recorded
):
    run_party_load(export, warehouse)
    first_batch = [
        make_subscription_message("1"),
        make_subscription_message(3, "Cy"),
        make_subscription_message("3", "Cy", postal=9000),
        "not json",
    ]
    topic.append(messages(spark, first_batch))
    with stopped_at_write(write, recorded):
        run_until_drained(sync_parties, topic, warehouse)
    topic.append(
        messages(
            spark,
            [
                make_subscription_message("1", postal="05000", msisdn=None),
                make_subscription_message(""),
                None,
            ],
            4,
        )
    )
    run_until_drained(sync_parties, topic, warehouse)

    streamed_rows = [
        ("1", "Ann", None, "Town", "05", None, "GOLD", 4, 2),
        ("3", "Cy", None, "Town", "90", "0001", "GOLD", 2, 2),
    ]
    expected = streamed_rows + [(*row, None, 0) for row in EXISTING_CUSTOMERS[2:]]
    assert_rows(warehouse.read(PARTY_TABLE), [(*row, None, None) for row in expected])
    empty_id_payload = make_subscription_message("").encode()
    expected_rejects = [
        (0, 3, b"not json", "malformed"),
        (0, 5, empty_id_payload, "no_id"),
        (0, 6, None, "no_payload"),
    ]
    assert_rows(warehouse.read(PARTY_REJECTS).drop("msg_ts"), expected_rejects)


def test_backlog_streamed_file_by_file_matches_batch_replay(
    spark, warehouse, export, topic
):
    rng = Random(5)
    for file_index in range(3):
        payloads = [
            make_subscription_message(
                rng.choice(["1", "2", "3", None]), f"name {file_index}.{n}"
            )
            for n in range(4)
        ]
        topic.append(messages(spark, payloads, first_offset=10 * file_index))
    run_party_load(export, warehouse)
    throttled_topic = FolderTopic(spark, topic.path, files_per_batch=1)
    query = sync_parties(
        throttled_topic, warehouse, warehouse.checkpoint("job"), DRAIN, "earliest"
    )
    assert query.lastProgress.batchId == 2
    expected_df = replay_parties(read_party_export(spark, export), topic.messages())
    assert_rows(read_parties(warehouse), expected_df.collect())


def test_new_stream_skips_old_messages_and_restart_resumes_from_checkpoint(
    spark, warehouse, topic
):
    topic.append(messages(spark, [make_subscription_message("old")]))
    sync_parties(topic, warehouse, warehouse.checkpoint("job"), DRAIN)
    topic.append(messages(spark, [make_subscription_message("while down")], 1))
    run_until_drained(sync_parties, topic, warehouse, starting="latest")
    assert_rows(read_parties(warehouse).select("id"), [("while down",)])


def test_each_micro_batch_is_visible_in_sql_and_highest_offset_wins(
    spark, warehouse, topic
):
    query = sync_parties(
        topic, warehouse, warehouse.checkpoint("job"), trigger="100 milliseconds"
    )
    try:
        for offset, name, expected_name in (
            (5, "Ann", "Ann"),
            (9, "Bo", "Bo"),
            (7, "Overtaken", "Bo"),
        ):
            topic.append(
                messages(spark, [make_subscription_message("1", name)], offset)
            )
            for _ in range(2):
                # Wait twice: a poll that started before the append can make the first call return early.
                query.processAllAvailable()
            assert_rows(
                warehouse.sql("SELECT first_name FROM {db}.party"), [(expected_name,)]
            )
    finally:
        query.stop()


def test_offsets_are_compared_per_partition_and_later_batch_wins(
    spark, warehouse, topic
):
    def publish_and_sync(*records):
        rows = [
            (offset, datetime(2026, 5, day), text.encode(), partition)
            for partition, offset, day, text in records
        ]
        topic.append(
            make_dataframe(spark, f"{MESSAGE_SCHEMA}, msg_partition int", rows)
        )
        run_until_drained(sync_parties, topic, warehouse)
        return read_parties(warehouse).select("first_name")

    valid_records = [
        (0, 899, 9, "Lower offset"),
        (0, 900, 5, "Winner"),
        (1, 950, 4, "Earlier"),
    ]
    malformed_records = [(0, 7, 1, "{"), (1, 7, 1, "{")]
    assert_rows(
        publish_and_sync(
            *(
                (*metadata, make_subscription_message("1", name))
                for *metadata, name in valid_records
            ),
            *malformed_records,
        ),
        [("Winner",)],
    )
    assert_rows(
        publish_and_sync((2, 5, 1, make_subscription_message("1", "Later batch"))),
        [("Later batch",)],
    )
    assert_rows(
        warehouse.read(PARTY_REJECTS).select("msg_partition", "msg_offset"),
        [(0, 7), (1, 7)],
    )


def test_json_with_trailing_text_is_malformed(spark):
    suffixes = [",null]", ',{"customer":{"id":"3"}}]', ',{"end":"0"}]', "]", ",{}"]
    decoded_df = decode_party_changes(
        messages(spark, ['{"customer":{"id":"1"}}' + suffix for suffix in suffixes])
    )
    assert_rows(
        decoded_df.select("id", "reason"), [(None, "malformed")] * len(suffixes)
    )


def test_publish_writes_immutable_plain_parquet_snapshots(
    spark, warehouse, export, topic
):
    run_party_load(export, warehouse)
    first_snapshot_df = publish_parties(reopen_warehouse(warehouse))
    topic.append(messages(spark, [make_subscription_message("1", "New")]))
    run_until_drained(sync_parties, topic, warehouse)
    files = publish_parties(reopen_warehouse(warehouse)).inputFiles()
    expected = [
        ("1", "New", None, "Town", "16", "0001", "GOLD"),
        *EXISTING_CUSTOMERS[2:],
    ]
    assert_rows(first_snapshot_df, EXISTING_CUSTOMERS)
    assert_rows(warehouse.read(PARTY_PUBLICATION), expected)
    assert pq.read_table(files[0].rpartition("/")[0]).shape == (len(expected), 7)
    assert (
        spark.catalog.getTable(warehouse.name_of(PARTY_PUBLICATION)).tableType
        == "EXTERNAL"
    )


@pytest.mark.parametrize("write", [2, 3])
def test_counts_recover_from_failure_between_counts_and_party_writes(
    spark, warehouse, export, topic, write
):
    run_party_load(export, warehouse)
    topic.append(
        messages(
            spark, [make_subscription_message("1"), make_subscription_message("new")]
        )
    )
    with stopped_at_write(write, recorded=True):
        run_until_drained(sync_party_counts, topic, warehouse)
    run_until_drained(sync_party_counts, topic, warehouse)
    assert_rows(
        warehouse.read(PARTY_COUNTS), [("Province B", "?", 3, 0), ("16", "GOLD", 2, 2)]
    )


def test_payment_state_uses_latest_change_per_payment_id(spark, warehouse, topic):
    changes = [
        ("12", 9, "refunded", "p1"),
        ("11", 9, "settled", "p1"),
        ("10", 4, "pending", "p2"),
        ("10", 5, "settled", "p2"),
    ]
    topic.append(
        messages(
            spark,
            [
                make_payment_message("1", f"2026-06-01 {hour}:00:00", *rest)
                for hour, *rest in changes * 2
            ],
        )
    )
    run_until_drained(sync_payments, topic, warehouse)
    assert_rows(
        warehouse.read(PAYMENT_STATE).select(
            "payments", "settled_amount", "last_status"
        ),
        [(2, 5, "refunded")],
    )


def test_address_change_removes_customer_from_previous_group(
    spark, warehouse, export, topic
):
    run_party_load(export, warehouse)
    for offset, postal in enumerate(["16000", "31000"]):
        topic.append(
            messages(spark, [make_subscription_message("1", postal=postal)], offset)
        )
        run_until_drained(sync_party_counts, topic, warehouse)
        assert_rows(
            warehouse.read(PARTY_COUNTS),
            [("Province B", "?", 3, 0), (postal[:2], "GOLD", 1, 1)],
        )


def test_customer_pipeline_ignores_payments_and_does_not_reload_export(
    warehouse, export, tmp_path
):
    events_dir = tmp_path / "events"
    write_lines(
        events_dir / SUBSCRIPTION_FEED / "b.txt",
        make_subscription_message("1", "Second"),
        make_subscription_message("1", "Last"),
    )
    write_lines(
        events_dir / SUBSCRIPTION_FEED / "a.txt",
        "",
        "",
        make_subscription_message("1", "First"),
    )
    write_lines(
        events_dir / PAYMENT_FEED / "a.txt",
        make_payment_message("01", "2026-06-01 10:00:00", 5),
    )
    run_customer_pipeline(export, events_dir, warehouse, DRAIN)
    write_lines(
        events_dir / SUBSCRIPTION_FEED / "c.txt", make_subscription_message("2", "New")
    )
    run_customer_pipeline(export, events_dir, reopen_warehouse(warehouse), DRAIN)
    expected = [
        ("1", "Last", 3),
        ("2", "New", 1),
        ("01", "Bo", 0),
        ("01", "Bo", 0),
        (None, "No", 0),
    ]
    assert_rows(
        warehouse.read(PARTY_TABLE).select("id", "first_name", "messages"), expected
    )


@pytest.mark.parametrize("write, recorded", [(1, True), (2, False), (2, True)])
def test_payments_are_counted_exactly_once_and_ordered_by_event_time(
    spark, warehouse, topic, write, recorded
):
    noon_payment = make_payment_message("1", "2026-06-01 12:00:00", 10.5)
    topic.append(
        messages(
            spark,
            [
                noon_payment,
                noon_payment,
                make_payment_message("2", "2026-06-01 13:00:00", 7, " FAILED"),
                "{",
            ],
        )
    )
    with stopped_at_write(write, recorded):
        run_until_drained(sync_payments, topic, warehouse)
    topic.append(
        messages(
            spark,
            [
                noon_payment,
                make_payment_message("1", "2026-05-30 09:00:00", 4),
                make_payment_message("1", "soon", 1),
            ],
            4,
        )
    )
    run_until_drained(sync_payments, topic, warehouse)
    expected = [
        (
            "1",
            2,
            0,
            Decimal("14.50"),
            datetime(2026, 6, 1, 12),
            Decimal("10.50"),
            "settled",
            0,
            2,
        ),
        (
            "2",
            1,
            1,
            Decimal("0.00"),
            datetime(2026, 6, 1, 13),
            Decimal("7.00"),
            "failed",
            2,
            0,
        ),
    ]
    assert_rows(warehouse.read(PAYMENT_STATE), expected)
    assert_rows(warehouse.read(PAYMENT_LOG).select("msg_offset"), [(0,), (2,), (5,)])
    rejects_df = warehouse.read(PAYMENT_REJECTS).select("msg_offset", "reason")
    assert_rows(rejects_df, [(3, "malformed"), (6, "incomplete")])


@pytest.mark.parametrize("offsets_per_slice", [1, 7, 1000])
def test_party_versions_are_independent_of_offset_slice_size(spark, offsets_per_slice):
    rng = Random(3)
    updates = [
        (rng.choice("1112"), rng.choice(["Ann", "Ann", "Ann", None])) for _ in range(80)
    ]
    expected = []
    for customer_id in "12":
        customer_updates = [
            (offset, name)
            for offset, (key, name) in enumerate(updates)
            if key == customer_id
        ]
        version_starts = [
            next(group)
            for _, group in groupby(customer_updates, lambda update: update[1])
        ]
        end_offsets = [offset for offset, _ in version_starts[1:]] + [None]
        for version_no, ((offset, name), end_offset) in enumerate(
            zip(version_starts, end_offsets), 1
        ):
            expected.append((customer_id, name, version_no, offset, end_offset))
    changes_df = decode_party_changes(
        messages(spark, [make_subscription_message(*update) for update in updates])
    )
    versions_df = party_versions(changes_df, offsets_per_slice)
    assert_rows(
        versions_df.select(
            "id", "first_name", "version_no", "from_offset", "to_offset"
        ),
        expected,
    )


def test_reload_preview_compares_distinct_rows_per_customer(
    spark, warehouse, export, tmp_path
):
    lines = [
        "1|Ann|One|Town A|Province A|0001|GOLD",
        '01|Bo|Two|"Town|B"|Province B|0002|?',
        "9|New",
    ]
    new_export_df = read_party_export(
        spark, write_lines(tmp_path / "newer.csv", EXPORT_HEADER, *lines)
    )
    changes_df = find_changed_customer_ids(
        run_party_load(export, warehouse), new_export_df
    )
    assert_rows(changes_df, [("1", "changed", 2, 1), ("9", "added", 0, 1)])


def test_duplicate_candidates_include_all_pairs_with_a_common_name(spark):
    common_name_rows = [(f"{i:02}", " ÉVA", "Stone", "Town") for i in range(12)]
    other_rows = [("near", "éva ", "stoner", "TOWN"), ("far", "éva", "store!!", "town")]
    other_rows += [("accent", "eva", "stone", "town"), ("00", "éva", "stona", "town")]
    other_rows += [("", "éva", "stone", "town"), ("no city", "éva", "stone", None)]
    customers_df = make_dataframe(
        spark,
        "id string, first_name string, last_name string, city string",
        common_name_rows * 2 + other_rows,
    )
    ids = [row[0] for row in common_name_rows]
    expected = [(*pair, 0) for pair in combinations(ids, 2)] + [
        (customer_id, "near", 1) for customer_id in ids
    ]
    assert_rows(find_duplicate_candidates(customers_df, ids_per_block=3), expected)


def test_duplicate_detection_does_not_broadcast_customers_or_name_variants(spark):
    rows = [
        ("1", "Ann", "Stone", "Town"),
        ("2", "Ann", "Stona", "Town"),
        ("3", "Ann", "Other", "Town"),
    ]
    pairs_df = find_duplicate_candidates(
        make_dataframe(
            spark, "id string, first_name string, last_name string, city string", rows
        )
    )
    assert pairs_df.collect() == [("1", "2", 1)]
    assert "Broadcast" not in pairs_df._jdf.queryExecution().executedPlan().toString()
