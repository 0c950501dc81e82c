"""Test the physical plan properties that determine whether a job scales to a large cluster."""

import io
import re
from contextlib import redirect_stdout
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from mastlake.operators.joins import BROADCAST_LIMIT_SETTING
from mastlake.operators.merge import filter_new_rows
from mastlake.plans.enrichment import enrich_slots
from mastlake.plans.kpi import daily_kpi, kpi_table
from mastlake.plans.kpi_history import arrived_before, kpi_by_day
from mastlake.plans.party import filter_accepted, decode_party_changes
from mastlake.plans.usage import valid_sessions
from mastlake.registry import ANALYSES
from mastlake.schemas import OFFERS, SESSION, SLOT, USAGE_TIME
from mastlake.sources.dataset import Dataset
from mastlake.sources.staging import bind_staging_table
from mastlake.sources.tables import Table
from mastlake.streaming.activation import (
    count_first_day_usage,
    stream_subscription_activation,
)
from mastlake.streaming.sessions import stream_usage_dedup
from tests.builders import NOON, make_dataframe, make_offer


@pytest.fixture
def staging(spark, rough_dir):
    return Dataset(spark, rough_dir).staging()


@pytest.fixture(autouse=True)
def explicit_broadcasts_only(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "10000",
        }
    )


def get_query_plan(df, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.fixture
def appended_plans():
    """Capture the formatted plan of each `Table.append` call, in call order."""
    plans, original_append = [], Table.append

    def explain_and_append(table, rows, batch=None):
        plans.append(get_query_plan(rows, "formatted"))
        return original_append(table, rows, batch)

    with patch.object(Table, "append", explain_and_append):
        yield plans


def columns_shuffled(formatted_plan: str) -> list[list[str]]:
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", formatted_plan)
    return [re.findall(r"(\w+)#", columns) for columns in exchange_inputs]


def count_scanned_columns(plan: str) -> list[int]:
    return sorted(
        schema.count(":") for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    )


def test_daily_kpi_scans_each_input_once_and_prunes_columns(staging):
    plan = get_query_plan(daily_kpi(staging))
    assert count_scanned_columns(plan) == [4, 6, 6, 104]
    assert "Not(EqualTo(timeoffirstusage,timeOfFirstUsage))" in plan
    assert "Python" not in plan


def test_daily_kpi_shuffles_usage_twice_after_partial_aggregation(staging):
    plan = get_query_plan(daily_kpi(staging))
    shuffle_children = re.findall(
        r"Exchange hashpartitioning\(servedimsi.*\n(.*)", plan
    )
    assert len(shuffle_children) == 2 and all(
        "HashAggregate" in child for child in shuffle_children
    )


def test_lookups_are_broadcast_only_within_size_limit(staging, configure):
    assert get_query_plan(daily_kpi(staging)).count("BroadcastHashJoin") == 2
    configure({BROADCAST_LIMIT_SETTING: "100"})
    assert "Broadcast" not in get_query_plan(daily_kpi(staging))


def test_analysis_prunes_unused_slot_volume_columns(spark, rough_dir):
    assert count_scanned_columns(
        get_query_plan(ANALYSES["adoption_by_day"](spark, rough_dir))
    ) == [2, 4]


def test_charging_sessions_scans_once_and_shuffles_narrow_rows(spark, rough_dir):
    sessions_df = ANALYSES["charging_sessions"](spark, rough_dir)
    assert count_scanned_columns(get_query_plan(sessions_df)) == [26]
    assert (
        max(map(len, columns_shuffled(get_query_plan(sessions_df, "formatted")))) <= 10
    )
    assert all(
        "HashAggregate" in child
        for child in re.findall(r"Exchange .*\n(.*)", get_query_plan(sessions_df))
    )


def test_staged_line_is_split_once(warehouse, tmp_path):
    staged_df = bind_staging_table(warehouse, SESSION, tmp_path / "session")
    sessions_df = valid_sessions(staged_df).filter(col("cell_id") == "c1")
    assert get_query_plan(sessions_df).count("split(") == 1


def test_filter_does_not_reparse_json_messages(spark, rough_dir):
    changes_df = decode_party_changes(
        Dataset(spark, rough_dir).table("subscription_messages")
    )
    assert (
        get_query_plan(filter_accepted(changes_df)).count("from_json")
        == get_query_plan(changes_df).count("from_json")
        == 4
    )


def test_reading_by_date_prunes_partitions(spark, warehouse):
    table = kpi_table(warehouse)
    table.replace(
        make_dataframe(
            spark,
            "date string, servedimsi string",
            [("2026-06-01", "a"), ("2026-06-02", "a")],
        )
    )
    assert [
        file.split("/")[-2] for file in table.read(["2026-06-01"]).inputFiles()
    ] == ["date=2026-06-01"]
    assert re.search(
        r"PartitionFilters: \[.*2026-06-01",
        get_query_plan(table.read_registered().filter("date = '2026-06-01'")),
    )


def test_restatement_pushes_down_date_filters_to_both_scans(staging):
    plan = get_query_plan(
        kpi_by_day(staging.where_usage(~arrived_before("2026-05-25")), ["2026-05-20"])
    )
    assert all(
        f"GreaterThanOrEqual({time_col},2026-05-20)" in plan
        for time_col in USAGE_TIME.values()
    )
    assert plan.count("GreaterThanOrEqual(file_arriving_date,2026-05-25)") == 2


def test_filter_new_rows_pushes_down_batch_key_range(spark, warehouse):
    table = warehouse.table("seen", "key string, day string", "day")
    table.replace(make_dataframe(spark, "key string, day string", [("a", "1")]))
    plan = get_query_plan(
        filter_new_rows(
            table,
            make_dataframe(spark, "key string, day string", [("k", "1"), ("m", "1")]),
            ["key"],
        )
    )
    assert "GreaterThanOrEqual(key,k), LessThanOrEqual(key,m)" in plan


def test_dedup_backlog_is_shuffled_without_fingerprints(
    spark, rough_dir, appended_plans
):
    stream_usage_dedup(spark, rough_dir)
    (shuffles,) = map(columns_shuffled, appended_plans)
    assert shuffles and not any("fingerprint" in columns for columns in shuffles)


def test_first_activation_batch_skips_empty_table_joins_and_aggregates_usage_once(
    spark, rough_dir, appended_plans
):
    stream_subscription_activation(spark, rough_dir)
    matches_plan, _ = appended_plans
    assert not re.search("Scan parquet|Broadcast", matches_plan)
    assert matches_plan.count(") InMemoryTableScan") == 3
    assert (
        sum(
            columns[:2] == ["phone", "second"]
            for columns in columns_shuffled(matches_plan)
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "cell_peak_concurrency",
        "cell_transitions",
        "session_sequence_gaps",
        "tariff_volume_cube",
    ],
)
def test_windows_run_on_aggregated_rows_without_cross_joins(spark, rough_dir, name):
    plan = get_query_plan(ANALYSES[name](spark, rough_dir))
    assert "HashAggregate" in plan.rpartition("Window ")[2]
    assert not re.search("CartesianProduct|NestedLoopJoin|SinglePartition", plan)


@pytest.fixture
def one_third_alike(spark, configure):
    """Disable broadcasts and return a skewed DataFrame in which a third of the rows share one `key`."""
    configure(
        {
            BROADCAST_LIMIT_SETTING: "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    return spark.range(90_000, numPartitions=6).selectExpr(
        "id", "string(if(id % 3 = 0, 0, id)) AS key"
    )


def get_skew_join_keys(df) -> list[str]:
    """Execute `df` and return the first key of each join whose skewed partitions were split by AQE."""
    df.toArrow()
    return re.findall(r"Join\(skew=true\) \[.*?(\w+)#", get_query_plan(df))


def test_shuffled_5g_subscriber_join_splits_skewed_imsi_partition(
    staging, one_third_alike
):
    def make_skewed_feed(feed, **constants):
        literal_columns = {name: lit(value) for name, value in constants.items()}
        skewed_df = one_third_alike.selectExpr(
            "key AS servedimsi", "md5(string(id)) AS cell_id"
        )
        return skewed_df.withColumns(literal_columns).to(
            StructType.fromDDL(feed.schema)
        )

    skewed_staging = staging._replace(
        session=make_skewed_feed(SESSION, timeoffirstusage=""),
        slot=make_skewed_feed(SLOT, offering_id="1", file_arriving_date=""),
        offers=make_dataframe(
            staging.offers.sparkSession, OFFERS.schema, [make_offer("1")]
        ),
        cells=staging.cells.limit(0),
    )
    assert "servedimsi" in get_skew_join_keys(
        enrich_slots(skewed_staging, "2026-06-01")
    )


def test_subscriptions_with_same_phone_and_timestamp_use_skew_join(
    spark, one_third_alike
):
    msg_ts_expr = (
        f"TIMESTAMP_NTZ '{NOON}' + make_dt_interval(0, 0, 0, int(key)) AS msg_ts"
    )
    subscriptions_df = one_third_alike.selectExpr(
        "md5(string(id)) AS id", "key AS phone", msg_ts_expr
    )
    empty_usage_df = make_dataframe(
        spark, "phone string, second bigint, events bigint", []
    )
    assert "key" in get_skew_join_keys(
        count_first_day_usage(subscriptions_df, empty_usage_df)
    )
