"""Tests for ingesting text files into tables and topics. All data, including malformed lines, is synthetic."""

import gzip
from datetime import datetime

import pytest
from pyspark.sql.functions import desc, lit, to_timestamp

from mastlake.audits.deliveries import audit_lines
from mastlake.schemas import CELLS, FEEDS, OFFERS, SESSION
from mastlake.sources.files import (
    BATCH_BYTES_SETTING,
    read_numbered_lines,
    scan_feed_folders,
)
from mastlake.sources.landing import (
    land_files,
    landed_file_report,
    stage_landed_files,
    stream_landed_files,
)
from mastlake.sources.party_export import read_party_export
from mastlake.sources.publishing import feed_topic, publish_event_files, published_lines
from mastlake.sources.staging import bind_staging_table
from mastlake.sources.storage import StoragePath
from mastlake.sources.topics import KafkaTopic, from_kafka_records, to_kafka_records
from mastlake.streaming.relay import relay_to_kafka
from mastlake.streaming.runner import DRAIN, for_each_batch
from tests.builders import (
    EXPORT_HEADER,
    make_dataframe,
    messages,
    reopen_warehouse,
    stopped_at_write,
    make_subscription_message,
    write_feed_file,
    write_lines,
)
from tests.compare import assert_rows


def stage_and_read_feed(warehouse, feed, folder):
    bind_staging_table(warehouse, feed, folder)
    return warehouse.sql(f"SELECT * FROM {feed.table}")


@pytest.mark.parametrize("feed, width", list(zip(FEEDS, (29, 218, 24, 18))))
def test_feed_round_trips_through_text_file(warehouse, tmp_path, feed, width):
    values = [
        None,
        "",
        "??",
        " ?",
        '"quoted"',
        '"open',
        "back\\slash",
        " 007 ",
        "#é𝔘",
        "\0x",
    ]
    rows = [
        [values[(row + column) % len(values)] for column in range(width)]
        for row in range(10)
    ]
    write_feed_file(
        tmp_path,
        feed,
        "a.txt",
        [dict(zip(feed.columns, row, strict=True)) for row in rows],
    )
    staged_df = stage_and_read_feed(warehouse, feed, tmp_path / feed.name)
    assert staged_df.dtypes == [(name, "string") for name in feed.columns]
    assert_rows(staged_df, rows)


def test_staging_skips_only_first_and_blank_lines(warehouse, tmp_path):
    folder = tmp_path / "cells"
    write_lines(
        folder / "plain.csv",
        "HEADER",
        "short",
        "",
        " \t",
        "HEADER",
        '"a|b"',
        "|".join("x" * 30),
    )
    write_lines(folder / "no header.csv", "lost|1", "kept|2")
    write_lines(folder / "it's blank+first [1].csv", "", "second|3")
    write_lines(folder / "only_header.csv", "HEADER")
    write_lines(folder / "empty.csv")
    (folder / "windows.csv").write_bytes(b"HEADER\r\ncrlf|4\r\nno end|5")
    (folder / "packed.csv.gz").write_bytes(gzip.compress(b"HEADER\npacked|6\n"))
    expected = [
        ("short", None),
        ("HEADER", None),
        ('"a', 'b"'),
        ("x", "x"),
        ("kept", "2"),
        ("second", "3"),
    ]
    expected += [("crlf", "4"), ("no end", "5"), ("packed", "6")]
    assert_rows(
        stage_and_read_feed(warehouse, CELLS, folder).select(*CELLS.columns[:2]),
        expected,
    )


def test_multi_split_file_skips_header_once_and_preserves_line_numbers(
    warehouse, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    lines = [f"line {line_no}" for line_no in range(1, 401)]
    files = [str(write_lines(tmp_path / "split" / name, *lines)) for name in "ba"]
    staged_df = stage_and_read_feed(warehouse, OFFERS, tmp_path / "split")
    assert_rows(staged_df.select("ofr_id"), [(line,) for line in lines[1:] * 2])
    expected = [
        (name, line_no, offset + line_no, line)
        for name, offset in (("a", 0), ("b", len(lines)))
        for line_no, line in enumerate(lines, 1)
    ]
    assert_rows(read_numbered_lines(warehouse.spark, files), expected)


def test_feed_without_files_yields_empty_table(warehouse, tmp_path):
    assert stage_and_read_feed(warehouse, OFFERS, tmp_path / "nothing yet").isEmpty()


def test_each_file_is_landed_once_and_unchanged(warehouse, tmp_path):
    source = tmp_path / "source"
    first_file = write_lines(source / "session" / "day 1+%20.csv", "", "é𝔘", "")
    write_lines(source / "session" / ".still_uploading", "hidden")
    content = first_file.read_bytes()
    assert land_files(source, warehouse) == 1
    first_file.write_text("changed after landing")
    (source / "session" / "again.csv").write_bytes(content)
    write_lines(source / "slot" / first_file.name, "HEADER")
    assert [land_files(source, reopen_warehouse(warehouse)) for _ in range(2)] == [2, 3]
    assert (
        tmp_path / "warehouse/staging/main/session" / first_file.name
    ).read_bytes() == content
    expected = [
        ("session", first_file.name, 1, 3, 2, ""),
        ("session", "again.csv", 2, 3, 2, ""),
        ("slot", first_file.name, 2, 1, 6, "HEADER"),
    ]
    assert_rows(landed_file_report(reopen_warehouse(warehouse)), expected)


def test_landing_recovers_from_crash_before_log_commit(warehouse, tmp_path):
    write_lines(tmp_path / "source" / "offers" / "a.csv", "HEADER", "1")
    with stopped_at_write(1, recorded=False):
        land_files(tmp_path / "source", warehouse)
    land_files(tmp_path / "source", reopen_warehouse(warehouse))
    assert_rows(
        landed_file_report(reopen_warehouse(warehouse)),
        [("offers", "a.csv", 1, 2, 7, "HEADER")],
    )


@pytest.fixture
def awkward_source(tmp_path):
    write_lines(
        tmp_path / "source/session/_b.csv", "HEAD\rER", "\x0c", "in\rside|1", " \t"
    )
    write_lines(tmp_path / "source/session/%5Fb.csv", "", "after blank|2")
    return tmp_path / "source"


def test_table_stream_and_report_agree_on_edge_case_lines_and_file_names(
    warehouse, awkward_source, configure
):
    expected = [("\x0c", None), ("in\rside", "1"), ("after blank", "2")]
    assert_rows(
        stage_and_read_feed(warehouse, SESSION, awkward_source / "session").select(
            *SESSION.columns[:2]
        ),
        expected,
    )
    land_files(awkward_source, warehouse)
    assert_rows(
        stage_landed_files(warehouse).session.select(*SESSION.columns[:2]), expected
    )
    expected_report = [
        ("session", "_b.csv", 1, 4, 19, "HEAD\rER"),
        ("session", "%5Fb.csv", 1, 2, 13, ""),
    ]
    assert_rows(landed_file_report(warehouse), expected_report)

    configure({BATCH_BYTES_SETTING: "1"})
    batches = []
    stream_df = stream_landed_files(warehouse).session.select(*SESSION.columns[:2])
    for_each_batch(
        stream_df,
        lambda df, _: batches.append(df.collect()),
        warehouse.checkpoint("lines"),
        DRAIN,
    )
    assert sorted(batches) == [expected[:2], expected[2:]]


def test_publishes_edge_case_lines_intact_without_reading_existing_messages(
    spark, awkward_source, tmp_path
):
    topics = publish_event_files(spark, awkward_source, tmp_path / "topics")
    actual_df = (
        published_lines(spark, topics)
        .orderBy("msg_offset")
        .select("file_name", "line_no", "message")
    )
    lines = enumerate(["HEAD\rER", "\x0c", "in\rside|1", " \t"], 1)
    assert actual_df.collect() == [
        ("%5Fb.csv", 2, "after blank|2"),
        *(("_b.csv", *line) for line in lines),
    ]
    for file in (tmp_path / "topics").rglob("*.parquet"):
        file.write_bytes(b"no longer readable")
    write_lines(awkward_source / "session/c.csv", "new")
    publish_event_files(spark, awkward_source, tmp_path / "topics")
    assert topics["session"].contents() == ({"%5Fb.csv", "_b.csv", "c.csv"}, 7)


def test_delivered_files_are_audited_in_place(spark, tmp_path):
    valid = "|".join("x" * len(OFFERS.columns))
    write_lines(
        tmp_path / "offers" / "a.csv",
        '"OFR_ID"|x',
        valid,
        valid,
        " \t",
        "OFR_ID",
        "x|y",
        valid + "|",
    )
    write_lines(tmp_path / "offers" / "b.csv", valid, valid)
    write_lines(tmp_path / "unknown" / "c.csv", "ignored")
    audit_df = audit_lines(
        scan_feed_folders(StoragePath(spark, tmp_path)), order="place"
    )
    assert_rows(
        audit_df,
        [
            ("offers", "a.csv", True, 1, 1, 1, 1, 2),
            ("offers", "b.csv", False, 0, 0, 0, 0, 1),
        ],
    )


def test_party_export_maps_columns_by_per_file_header(spark, tmp_path):
    quoted_line = '"007"|" Ann "|"O\\"Ne"|"Town|B"|""||?'
    write_lines(
        tmp_path / "a.csv",
        EXPORT_HEADER,
        quoted_line,
        "",
        "  ",
        "2|Bo",
        "#3|a|b|c|d|e|f|surplus",
    )
    reversed_header = "|".join(["no. `1`", "", "", *reversed(EXPORT_HEADER.split("|"))])
    write_lines(
        tmp_path / "b [2].csv",
        "\ufeff" + reversed_header,
        "Main|x|y|GOLD|0004|North|Town|Four|Di|4",
    )
    expected = [
        ("007", " Ann ", 'O"Ne', "Town|B", None, None, "?"),
        ("2", "Bo", None, None, None, None, None),
        ("#3", "a", "b", "c", "d", "e", "f"),
        ("4", "Di", "Four", "Town", "North", "0004", "GOLD"),
    ]
    assert_rows(read_party_export(spark, tmp_path), expected)


def test_party_export_with_missing_column_is_rejected(spark, tmp_path):
    export_path = write_lines(
        tmp_path / "a.csv", EXPORT_HEADER.replace("province", "state")
    )
    with pytest.raises(ValueError, match="lacks province"):
        read_party_export(spark, export_path)


def test_lines_are_published_to_feed_topic_once_and_in_order(spark, tmp_path):
    source = tmp_path / "events"
    topics_dir = tmp_path / "topics"
    write_lines(source / "first_feed" / "b.txt", "same", "", " ", "same")
    write_lines(source / "first_feed" / "a 1.txt", "{broken")
    write_lines(source / "second" / "a 1.txt", "é")
    publish_event_files(spark, source, topics_dir)
    write_lines(source / "first_feed" / "c.txt", "later")
    published_df = published_lines(
        spark, publish_event_files(spark, source, topics_dir)
    )
    assert published_df.orderBy("topic", "msg_offset").drop(
        "feed", "msg_offset"
    ).collect() == [
        ("a 1.txt", 1, "first-feed", "{broken"),
        ("b.txt", 1, "first-feed", "same"),
        ("b.txt", 3, "first-feed", " "),
        ("b.txt", 4, "first-feed", "same"),
        ("c.txt", 1, "first-feed", "later"),
        ("a 1.txt", 1, "second", "é"),
    ]


def test_kafka_reader_options_include_topic_and_starting_offsets(spark):
    topic = KafkaTopic(
        spark, "broker.example:9092", "orders", {"maxOffsetsPerTrigger": "10"}
    )
    assert topic.reader_options("latest") == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "maxOffsetsPerTrigger": "10",
        "subscribe": "orders",
        "startingOffsets": "latest",
    }
    with pytest.raises(ValueError, match="starting"):
        topic.reader_options("middle")


def test_kafka_records_are_converted_to_messages(spark):
    kafka_df = make_dataframe(
        spark,
        "key binary, value binary, partition int, offset bigint",
        [(b"k", b"{}", 3, 9)],
    )
    sent_at = to_timestamp(lit("2026-05-10 12:00:00"))
    actual_df = from_kafka_records(kafka_df.withColumn("timestamp", sent_at))
    assert_rows(actual_df, [(9, datetime(2026, 5, 10, 12), b"{}", 3)])


class RecordingKafka:
    """Fake Kafka topic that captures the records that would be produced."""

    def __init__(self):
        self.records = []

    def send(self, df, key):
        self.records += to_kafka_records(df, key).collect()


def test_relay_sends_each_message_once_and_preserves_order_per_customer(
    spark, tmp_path
):
    outbox = feed_topic(spark, tmp_path, "feed")
    kafka = RecordingKafka()
    payloads = [make_subscription_message("1", first=f"name {i}") for i in range(4)]
    outbox.append(
        messages(spark, ["not json", *payloads[:3]]).orderBy(desc("msg_offset"))
    )
    relay_to_kafka(outbox, kafka, str(tmp_path / "checkpoint"))
    outbox.append(messages(spark, payloads[3:], first_offset=4))
    relay_to_kafka(outbox, kafka, str(tmp_path / "checkpoint"))
    assert [value.decode() for key, value in kafka.records if key == "1"] == payloads
    assert [value for key, value in kafka.records if key is None] == [b"not json"]
