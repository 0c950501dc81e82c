"""Test table storage: atomic writes, upserts, batch replays, restarts and retention."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name

from mastlake.operators import merge
from mastlake.operators.merge import append_new, append_rows, upsert
from mastlake.sources import keyed, tables
from mastlake.sources.keyed import KeyedTable, max_row_merge_rules
from mastlake.sources.scratch import materialize
from mastlake.sources.storage import unique_name
from mastlake.sources.tables import Batch
from mastlake.sources.warehouse import Warehouse
from tests.builders import make_dataframe, reopen_warehouse, stopped_at_write
from tests.compare import assert_rows

SCHEMA = "day string, key string, total bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: make_dataframe(spark, SCHEMA, values)


def get_totals_table(warehouse):
    return warehouse.table("totals", SCHEMA, "day")


def read_via_sql(warehouse, table_name="totals"):
    return warehouse.sql(f"SELECT day, key, total FROM {{db}}.{table_name}")


def add_up(rows):
    return rows.groupBy("day", "key").agg(F.sum("total").alias("total"))


def test_upsert_replaces_matched_rows_and_preserves_other_keys_and_files(
    warehouse, rows
):
    table = get_totals_table(warehouse)
    upsert(
        table,
        rows(("1", "a", 1), ("2", "b", 2), ("2", "c", 3), ("2", None, 4)),
        ["key"],
    )
    original_files = table.read(["1"]).select(input_file_name()).collect()
    for _ in range(2):
        upsert(table, rows(("2", "b", None), ("2", None, 5), ("3", "d", 6)), ["key"])
        expected = [
            ("1", "a", 1),
            ("2", "b", None),
            ("2", "c", 3),
            ("2", None, 5),
            ("3", "d", 6),
        ]
        assert_rows(read_via_sql(warehouse), expected)
    assert table.read(["1"]).select(input_file_name()).collect() == original_files


@pytest.mark.parametrize("recorded", [True, False])
def test_upsert_applies_batch_exactly_once_after_crash(warehouse, rows, recorded):
    upsert(
        get_totals_table(warehouse),
        rows(("1", "a", 1)),
        ["key"],
        add_up,
        Batch("stream", 0),
    )
    batch_df = rows(("1", "a", 10), ("2", "b", 20))
    with stopped_at_write(1, recorded):
        upsert(
            get_totals_table(warehouse), batch_df, ["key"], add_up, Batch("stream", 1)
        )
    assert_rows(read_via_sql(warehouse), [("1", "a", 1)])
    upsert(
        get_totals_table(reopen_warehouse(warehouse)),
        batch_df,
        ["key"],
        add_up,
        Batch("stream", 1),
    )
    assert_rows(read_via_sql(warehouse), [("1", "a", 11), ("2", "b", 20)])


def test_batch_from_new_stream_is_not_treated_as_replay(warehouse, rows):
    for stream_id in ("old", "new"):
        upsert(
            get_totals_table(warehouse),
            rows(("1", "a", 1)),
            ["key"],
            add_up,
            Batch(stream_id, 0),
        )
    assert_rows(read_via_sql(warehouse), [("1", "a", 2)])


def test_replace_with_empty_input_truncates_partition_or_table(warehouse, rows):
    table = get_totals_table(warehouse)
    table.replace(rows(("1", "a", 1), ("it's 2:00/x", "b", 2)))
    table.replace(rows(), ["1"])
    assert_rows(read_via_sql(warehouse), [("it's 2:00/x", "b", 2)])
    table.replace(rows())
    assert_rows(read_via_sql(warehouse), [])


def test_append_new_skips_existing_keys_and_is_visible_to_readers(warehouse, rows):
    expected = []
    for new_row in (("1", "a", 1), ("1", "b", 2), ("1", "c", 3), ("2", "d", 4)):
        expected.append(new_row)
        append_new(get_totals_table(warehouse), rows(*expected), ["key"])
        assert_rows(read_via_sql(warehouse), expected)


def test_new_catalog_finds_table_at_path_with_special_characters(spark, tmp_path, rows):
    root = tmp_path / "o'clock data+1"
    get_totals_table(Warehouse(spark, root, unique_name("first"))).replace(
        rows(("2026-06-01", "a", 1))
    )
    table = get_totals_table(Warehouse(spark, root, unique_name("second")))
    assert table.read().dtypes == [
        ("day", "string"),
        ("key", "string"),
        ("total", "bigint"),
    ]
    assert_rows(table.read(), [("2026-06-01", "a", 1)])


@pytest.mark.parametrize("partition_by", ["day", None])
def test_plain_parquet_is_migrated_without_deleting_original_files(
    warehouse, tmp_path, rows, partition_by
):
    table_dir = tmp_path / "warehouse" / "totals"
    rows(("1", "a", 1)).write.parquet(str(table_dir), partitionBy=partition_by)
    original_files = list(table_dir.rglob("*.parquet"))
    table = warehouse.table("totals", SCHEMA, partition_by)
    table.replace(table.read().withColumn("total", col("total") + 1))
    assert_rows(read_via_sql(warehouse), [("1", "a", 2)])
    assert all(map(Path.exists, original_files))


def test_concurrent_writer_is_rejected(warehouse, rows):
    first_writer = get_totals_table(warehouse)
    second_writer = get_totals_table(reopen_warehouse(warehouse))
    first_writer.replace(rows(("1", "a", 1)))
    with pytest.raises(RuntimeError, match="another job wrote"):
        second_writer.replace(rows(("1", "a", 2)))
    assert_rows(read_via_sql(warehouse), [("1", "a", 1)])


def test_run_deletes_only_its_own_versions_after_retention_period(
    warehouse, rows, monkeypatch
):
    def write_at_hour(hour: int, table) -> None:
        monkeypatch.setattr(tables, "time", SimpleNamespace(time=lambda: 3600.0 * hour))
        table.replace(rows(("1", "a", hour)))

    write_at_hour(1, get_totals_table(warehouse))
    table = get_totals_table(reopen_warehouse(warehouse))
    for hour in (2, 3, 4):
        write_at_hour(hour, table)
    assert len(table.root.names()) == 4 and table.unused_folders() == []
    write_at_hour(27, table)
    assert [name[:2] for name in table.root.names()] == ["v1", "v3", "v4", "v5"]
    assert [
        Path(str(version_dir)).name[:2] for version_dir in table.unused_folders()
    ] == ["v1"]


@pytest.mark.parametrize("recorded", [True, False])
def test_append_applies_batch_exactly_once_after_crash(warehouse, rows, recorded):
    append_rows(get_totals_table(warehouse), rows(("1", "a", 1)), "key")
    batch_df = rows(("1", "a", 10), ("2", "b", 20))
    with stopped_at_write(1, recorded):
        append_rows(
            get_totals_table(warehouse), batch_df, "key", batch=Batch("stream", 1)
        )
    append_rows(
        get_totals_table(reopen_warehouse(warehouse)),
        batch_df,
        "key",
        batch=Batch("stream", 1),
    )
    assert_rows(
        read_via_sql(warehouse), [("1", "a", 1), ("1", "a", 10), ("2", "b", 20)]
    )


def test_partition_with_many_small_files_is_compacted(warehouse, rows, monkeypatch):
    monkeypatch.setattr(merge, "SPARE_FILES", 2)
    for day in "2111":
        append_rows(get_totals_table(warehouse), rows((day, "a", 1)), "key", add_up)
    assert_rows(read_via_sql(warehouse), [("1", "a", 3), ("2", "a", 1)])
    assert get_totals_table(warehouse).file_count("1") == 1


def get_latest_day_table(warehouse):
    return KeyedTable(
        warehouse,
        "latest",
        SCHEMA,
        ["key"],
        max_row_merge_rules("day") | {"total": "sum(total)"},
    )


@pytest.mark.parametrize("fold_at_batches", [2, 100])
def test_keyed_table_returns_same_rows_with_or_without_compaction(
    warehouse, rows, monkeypatch, fold_at_batches
):
    monkeypatch.setattr(keyed, "FOLD_AT_SHARE", 100)
    monkeypatch.setattr(keyed, "FOLD_AT_BATCHES", fold_at_batches)
    unchanged_rows = [("1", "twice", 1), ("1", "twice", 1), ("1", None, 1)]
    get_latest_day_table(warehouse).load(
        rows(*unchanged_rows, ("1", "a", 1), ("5", "a", 1))
    )
    batches = [
        rows(("2", "a", 10), ("3", "a", 10), ("2", "b", 1)),
        rows(),
        rows(("4", "b", 1)),
    ]
    for batch_id in (0, 1, 1, 2, 2):
        get_latest_day_table(reopen_warehouse(warehouse)).upsert(
            batches[batch_id], Batch("stream", batch_id)
        )
    expected = [*unchanged_rows, ("5", "a", 22), ("4", "b", 2)]
    assert_rows(read_via_sql(warehouse, "latest"), expected)
    assert_rows(
        get_latest_day_table(reopen_warehouse(warehouse))
        .read()
        .select("day", "key", "total"),
        expected,
    )
    layer_count = warehouse.read("latest_layers").select("layer").distinct().count()
    assert layer_count == (1 if fold_at_batches == 2 else 3)


def test_opening_table_during_concurrent_write_preserves_all_batches(
    warehouse, rows, monkeypatch
):
    monkeypatch.setattr(keyed, "FOLD_AT_SHARE", 100)
    writer = get_latest_day_table(warehouse)
    original_read_pointer = tables.Table._read_pointer
    writer.load(rows(("1", "a", 1)))

    def read_pointer_then_upsert(table):
        pointer = original_read_pointer(table)
        writer.upsert(rows(("1", "b", 1)))
        return pointer

    with patch.object(tables.Table, "_read_pointer", read_pointer_then_upsert):
        get_latest_day_table(reopen_warehouse(warehouse))
    assert read_via_sql(warehouse, "latest").count() == 2
    writer.upsert(rows(("1", "c", 1)))
    writer.fold()
    assert_rows(
        read_via_sql(warehouse, "latest_layers"), [("1", key, 1) for key in "abc"]
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark, rows):
    files = materialize(rows(("1", "a", 1))).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )
