"""CLI tests. Each command gets its own catalog to simulate separate processes without a metastore."""

import pytest

from mastlake.cli import build_parser, main
from mastlake.schemas import SESSION
from mastlake.sources.storage import unique_name
from tests.builders import (
    EXPORT_HEADER,
    make_payment_message,
    session,
    slot,
    make_subscription_message,
    write_delivery,
    write_feed_file,
    write_lines,
)
from tests.compare import assert_rows


@pytest.fixture
def run(spark, tmp_path):
    def run_job(*args):
        warehouse_args = [
            "--warehouse",
            tmp_path / "warehouse",
            "--database",
            unique_name("cli"),
        ]
        main([str(arg) for arg in (*args, *warehouse_args)])

    yield run_job
    spark.catalog.setCurrentDatabase("default")


@pytest.fixture
def rows_of(spark, run, tmp_path):
    def run_and_read(*args):
        output_path = str(tmp_path / unique_name("output"))
        run(*args, "--output", output_path)
        return spark.read.parquet(output_path)

    return run_and_read


@pytest.fixture
def source(tmp_path):
    return write_delivery(tmp_path / "source", "first.txt", [session("a")], [slot("b")])


def test_delivery_to_report_end_to_end(run, rows_of, source, capsys):
    run("daily-kpi", "--source", source, "--run-date", "2026-06-01")
    assert rows_of("landed", "--area", "2026-06-01").count() == 4
    layout_df = rows_of("compact", "--max-files", 1, "--dates", "2026-06-01")
    assert_rows(layout_df, [("2026-06-01", 2, 30, 3, 1, True)])
    run("unused-folders")
    assert capsys.readouterr().out == ""
    run("unused-folders", "--retention", 0)
    (superseded_dir,) = capsys.readouterr().out.splitlines()
    assert "/kpi_daily_subscriber/v1_" in superseded_dir
    assert_rows(rows_of("report", "regional_5g_volume"), [("North", 3, 1.0)])
    assert_rows(rows_of("report", "regional_5g_volume", "--run-date", "2026-05-31"), [])
    assert_rows(
        rows_of("report", "kpi_geo_rollup").select("subscribers", "vol_4g"),
        [(2, 30)] * 4,
    )


def test_batch_and_streaming_kpis_match_for_landed_files(run, rows_of, source):
    run("land", source)
    run("backfill")
    run("sync-usage", "kpi_volumes", "--trigger", "drain")
    write_feed_file(
        source, SESSION, "late.txt", [session("b", file_arriving_date="2026-05-12")]
    )
    run("land", source)
    run("sync-usage", "kpi_volumes", "--trigger", "drain")
    changes_df = rows_of("restate", "--arrived-since", "2026-05-12")
    assert_rows(
        changes_df.select("servedimsi", "old_vol_4g", "vol_5g"), [("b", 30, 33)]
    )
    comparison_query = "SELECT servedimsi, vol_4g, vol_5g FROM kpi_volumes NATURAL FULL JOIN kpi_daily_subscriber"
    assert_rows(rows_of("sql", comparison_query), [("a", 0, 3), ("b", 0, 33)])


def test_erase_logs_directories_left_by_earlier_jobs(
    spark, run, rows_of, tmp_path, caplog
):
    run(
        "land",
        write_delivery(
            tmp_path / "source",
            "usage.txt",
            [session("a", servedmsisdn="000000001")],
            [slot("b")],
        ),
    )
    run("backfill")
    run(
        "load-parties",
        write_lines(
            tmp_path / "export.csv", EXPORT_HEADER, "7|Ann|Lee|Town|W1|000000001|GOLD"
        ),
    )
    spark.range(7, 8).write.parquet(str(tmp_path / "ids"))
    report_df = rows_of("erase", tmp_path / "ids")
    assert_rows(
        report_df.select("table_name", "rows_before", "rows_after"),
        [("kpi", 2, 1), ("party", 1, 0)],
    )
    assert caplog.text.count("may still hold erased rows") == 2


def test_staging_snapshot_can_be_analysed(run, rows_of, source, tmp_path, capsys):
    run("land", source)
    run("snapshot", tmp_path / "dataset")
    main(["analyse", "distinct_5g_subscribers", str(tmp_path / "dataset")])
    assert "|a " in capsys.readouterr().out
    periods_df = rows_of("summarise", "--data", tmp_path / "dataset").select(
        "period", "subscribers"
    )
    assert_rows(periods_df, [("day", 2), ("week", 2), ("all", 2)])


def test_export_and_events_to_sql_end_to_end(run, rows_of, tmp_path):
    export_path = write_lines(tmp_path / "export.csv", EXPORT_HEADER, "1|Old", "2|Bo")
    write_lines(
        tmp_path / "events/customer_subscription/a.txt",
        make_subscription_message("1", "New"),
    )
    write_lines(
        tmp_path / "events/payment_update/a.txt",
        make_payment_message("2", "2026-06-01 10:00:00", 5),
    )
    run("load-parties", export_path)
    run("publish", tmp_path / "events")
    for job in ("sync-parties", "sync-payments"):
        run(job, "--trigger", "drain", "--starting", "earliest")
    query = "SELECT first_name, payments FROM party LEFT JOIN payment_state USING (id)"
    assert_rows(rows_of("sql", query), [("New", None), ("Bo", 1)])
    for job in ("publish-parties", "fold-parties", "party-history"):
        run(job)
    assert_rows(
        rows_of("sql", "SELECT first_name FROM party_published"), [("New",), ("Bo",)]
    )
    assert_rows(rows_of("sql", "SELECT id, version_no FROM party_history"), [("1", 1)])
    assert_rows(rows_of("preview-reload", export_path), [("1", "changed", 1, 1)])


def test_kafka_options_are_passed_to_source(run, monkeypatch):
    topics = []
    monkeypatch.setattr(
        "mastlake.streaming.party.sync_parties", lambda topic, *_: topics.append(topic)
    )
    run(
        "sync-parties",
        "--kafka",
        "broker.example:9092",
        "--kafka-option",
        "maxOffsetsPerTrigger=10",
    )
    assert topics[0].reader_options("latest")["maxOffsetsPerTrigger"] == "10"


@pytest.mark.parametrize(
    "arguments",
    ["--source in --run-date 2026-02-30", "--source in", "--run-date 2026-06-01"],
)
def test_daily_kpi_requires_source_and_valid_run_date(arguments):
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["daily-kpi", "--warehouse", "out", *arguments.split()]
        )
