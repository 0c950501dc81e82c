"""Tests for the daily KPI and its table maintenance, using hand-calculated examples."""

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import get_json_object, input_file_name, lit

from mastlake.audits.volumes import QUARANTINE, run_volume_ledger
from mastlake.plans.kpi import (
    KPI_TABLE,
    daily_kpi,
    kpi_table,
    run_batch_pipeline,
    store_daily_kpi,
)
from mastlake.plans.kpi_history import (
    arrived_before,
    backfill_kpi,
    compact_kpi,
    kpi_by_day,
    kpi_file_layout,
    restate_kpi,
)
from mastlake.reports.dashboard import provinces_by_subscribers, volume_by_region
from mastlake.schemas import CELLS, SESSION
from tests.builders import (
    make_cell,
    make_offer,
    reopen_warehouse,
    session,
    slot,
    staging,
    stopped_at_write,
    write_delivery,
    write_feed_file,
)
from tests.compare import assert_rows

DAY = "2026-06-01"

WORKED_EXAMPLE = {
    "offers": [
        make_offer("OFR_ID", "LINE_TYPE", "MAIN_TP", "TARIFF_PROFILE"),
        make_offer("1", "4G", "PRE", "A"),
        make_offer("2", "3G", "POST", "B"),
        make_offer("3", "5G", None, None),
        make_offer("4", "2G", "M2M", "C"),
        *[make_offer("5", "4G", "DUP", "D")] * 2,
        make_offer("", "4G", "X", "X"),
    ],
    "cells": [
        make_cell("ID", "REGION", "WILAYA", "COMMUNE", "LONGITUDE", "ALTITUDE"),
        make_cell("c1", "North", "W1", "K1", "3.25", "36.5"),
        make_cell("c2", "West", "W2", "K2", "-0.5", "35.75"),
        make_cell("c3", "East", "W3", "K3", "6,5", "36.25"),
        make_cell("c4", None, "W4", "K4", "1.0", "2.0"),
    ],
    "sessions": [
        session("u1", "1", "c1", "10.00", "20.00"),
        session("u1", "1", "c1", "1.90", None),
        session("u1", "1", "c2", "100.00", "200.00"),
        session("u2", time=None),
        session("u2", time="timeOfFirstUsage"),
        session("u3", "99", "c1", "500.00", "500.00"),
        session("u4", "4", "c3", "7.00", "bad", time=""),
        session(None, "1", "c1", "2.00", "3.00"),
    ],
    "slots": [
        slot("u1", "1", "c2", "5,00", "6,00"),
        slot(
            "u2",
            "2",
            "c2",
            "10,00",
            "20,00",
            datavolumeuplink49="1,00",
            datavolumedownlink49="2,00",
        ),
        slot("u2", "1", "c1", "1,000", "12,50"),
        slot("u3", "1", "c4", "4,00", "4,00"),
        slot("u4", "1", "c2", "1,00", None),
        slot("u5", "3", "c9", "3,00", "3,00"),
        slot("u6", "4"),
        slot("u7", file_arriving_date=None),
        slot("u8", "5", "c1", "1,00", "2,00"),
        slot("u9", ""),
        slot(None, "1", "c1", "8,00", "1,00"),
    ],
}
NORTH = ("North", "W1", "K1", 3.25, 36.5)
NOWHERE = (None,) * 5
EXPECTED_KPI_ROWS = [
    # The location is chosen by highest record count, not highest volume.
    (DAY, "u1", "4G", 0, 342, f"{DAY}_u1", "PRE", "A", *NORTH),
    # Invalid session rows do not reclassify traffic as 5G. `1,000` and `12,50` count as 10 and 0.
    (DAY, "u2", "3G", 43, 0, f"{DAY}_u2", "POST", "B", *NORTH),
    # A session with an unknown offer adds no volume but reclassifies the slot traffic as 5G.
    (DAY, "u3", "5G", 0, 8, f"{DAY}_u3", "PRE", "A", *NOWHERE),
    # Only the unparseable longitude falls back to the value from the slot feed.
    (DAY, "u4", "2G", 0, 8, f"{DAY}_u4", "M2M", "C", "East", "W3", "K3", -0.5, 36.25),
    (DAY, "u5", "5G", 0, 6, f"{DAY}_u5", "UNKNOWN", "UNKNOWN", *NOWHERE),
    # A duplicate offer fans out the join and doubles the volume.
    (DAY, "u8", "4G", 6, 0, f"{DAY}_u8", "DUP", "D", *NORTH),
    (DAY, None, "4G", 0, 5, DAY, "PRE", "A", *NOWHERE),
]


def select_volumes(kpi_df):
    return kpi_df.select("date", "servedimsi", "vol_4g", "vol_5g")


def get_files_by_date(warehouse) -> set:
    return set(warehouse.read(KPI_TABLE).select("date", input_file_name()).collect())


def test_pipeline_rerun_after_crash_produces_expected_kpi_and_dashboard(
    warehouse, tmp_path
):
    source = write_delivery(tmp_path / "source", "part.txt", **WORKED_EXAMPLE)
    with stopped_at_write(2, recorded=True):
        run_batch_pipeline(source, DAY, warehouse)
    assert_rows(
        run_batch_pipeline(source, DAY, reopen_warehouse(warehouse)), EXPECTED_KPI_ROWS
    )
    region_totals = [("North", 342), ("East", 8), (None, 19)]
    assert_rows(
        volume_by_region(warehouse),
        [(region, total, total / 369) for region, total in region_totals],
    )
    assert_rows(provinces_by_subscribers(warehouse), [(1, "W1", 3), (2, "W3", 1)])


def test_daily_run_excludes_previous_delivery(warehouse, tmp_path):
    for day, sim in (("2026-05-31", "a"), (DAY, "b")):
        kpi_df = run_batch_pipeline(
            write_delivery(tmp_path / day, f"{day}.txt", [session(sim)]), day, warehouse
        )
    assert_rows(select_volumes(kpi_df), [("2026-05-31", "a", 0, 3), (DAY, "b", 0, 3)])


def test_reused_source_folder_isolates_daily_usage_and_uses_latest_lookups(
    warehouse, tmp_path
):
    source = write_delivery(tmp_path / "source", "1.txt", [session("a")])
    with stopped_at_write(1, recorded=True):
        run_batch_pipeline(source, "2026-06-01", warehouse)
    write_feed_file(source, SESSION, "2.txt", [session("b")])
    run_batch_pipeline(source, "2026-06-02", reopen_warehouse(warehouse))
    write_delivery(source, "3.txt", [session("c")], cells=[make_cell("c2")])
    write_feed_file(source, CELLS, "3 continued.txt", [make_cell(region="Moved")])
    for day in ("2026-06-01", "2026-06-03", "2026-06-02"):
        kpi_df = run_batch_pipeline(source, day, reopen_warehouse(warehouse))
    expected = [
        ("2026-06-01_a", 3, "North"),
        ("2026-06-02_b", 3, "North"),
        ("2026-06-03_c", 3, "Moved"),
    ]
    assert_rows(kpi_df.select("record_key", "vol_5g", "region"), expected)


def test_invalid_run_date_is_rejected_before_landing(warehouse, tmp_path):
    with pytest.raises(ValueError, match="2026-06-31"):
        run_batch_pipeline(
            write_delivery(tmp_path / "source", "part.txt"), "2026-06-31", warehouse
        )
    assert warehouse.root.names() == []


@pytest.mark.parametrize(
    "sessions, slots, expected",
    [
        ([session(None)], [slot(None, "3"), slot(None)], (30, 30)),
        ([session(None, up="0", down="0")], [slot(None)], (30, 0)),
        ([session(None, "unknown")], [slot(None, up="-50")], (-30, 0)),
        ([session(None, up="-9")], [slot(None, "4")], (0, -7)),
    ],
)
def test_null_sim_usage_takes_max_across_feeds_and_is_not_reclassified_as_5g(
    spark, sessions, slots, expected
):
    kpi_df = daily_kpi(staging(spark, sessions, slots, WORKED_EXAMPLE["offers"]), DAY)
    assert_rows(select_volumes(kpi_df), [(DAY, None, *expected)])


_ID_STRATEGY = st.sampled_from("123")
_USAGE_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from("abcdef"), _ID_STRATEGY, _ID_STRATEGY, st.integers(-99, 2**40)
    ),
    min_size=4,
)


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    sessions=_USAGE_STRATEGY,
    slots=_USAGE_STRATEGY,
    offers=st.lists(
        st.tuples(_ID_STRATEGY, st.sampled_from(["4G", "5G", "2G"])), min_size=3
    ),
    cells=st.lists(_ID_STRATEGY),
)
def test_volume_is_counted_once_per_matching_offer_and_cell_pair(
    spark, sessions, slots, offers, cells
):
    expected = {}
    for is_session, records in ((True, sessions), (False, slots)):
        for sim, offer_id, cell_id, volume in records:
            for line_type in (
                offer_type for lookup_id, offer_type in offers if lookup_id == offer_id
            ):
                if is_session or line_type != "2G":
                    is_5g = line_type == "5G" or any(
                        sim == session_sim for session_sim, *_ in sessions
                    )
                    expected.setdefault(sim, [0, 0])[is_5g] += volume * max(
                        cells.count(cell_id), 1
                    )
    inputs = staging(
        spark,
        [session(*ids, f"{volume}.00", None) for *ids, volume in sessions],
        [slot(*ids, None, f"{volume},00") for *ids, volume in slots],
        [make_offer(*offer) for offer in offers],
        [make_cell(cell_id, commune=str(i % 2)) for i, cell_id in enumerate(cells)],
    )
    assert_rows(
        select_volumes(daily_kpi(inputs, DAY)),
        [(DAY, sim, *totals) for sim, totals in expected.items()],
    )


def test_rerun_upserts_subscribers_and_preserves_other_rows(spark, warehouse):
    initial_inputs = staging(spark, [session("a"), session("b")])
    store_daily_kpi(warehouse, initial_inputs, "2026-05-31")
    previous_day_files = get_files_by_date(warehouse)
    store_daily_kpi(warehouse, initial_inputs, DAY)
    stored_df = store_daily_kpi(
        warehouse, staging(spark, slots=[slot("b"), slot("c")]), DAY
    )
    expected = [("2026-05-31", "a", 0, 3), ("2026-05-31", "b", 0, 3)]
    assert_rows(
        select_volumes(stored_df),
        [*expected, (DAY, "a", 0, 3), (DAY, "b", 30, 0), (DAY, "c", 30, 0)],
    )
    assert previous_day_files < get_files_by_date(warehouse)


def test_late_arriving_session_restates_only_affected_partition(spark, warehouse):
    late_fields = {"time": "2026-05-09 08:00:00", "file_arriving_date": "2026-05-14"}
    slots = [
        slot("a"),
        slot("a", time="2026-05-09 23:59:59"),
        slot("b", time="2026-05-09 01:00:00"),
    ]
    inputs = staging(
        spark, [session("a", **late_fields), session("new", **late_fields)], slots
    )
    backfill_kpi(warehouse, inputs.where_usage(arrived_before("2026-05-14")))
    original_files = get_files_by_date(warehouse)
    changes_df = restate_kpi(warehouse, inputs, "2026-05-14").drop("record_key")
    assert_rows(
        changes_df,
        [("2026-05-09", "a", 30, 0, 0, 33), ("2026-05-09", "new", None, None, 0, 3)],
    )
    assert {day for day, _ in original_files & get_files_by_date(warehouse)} == {
        "2026-05-10"
    }
    assert_rows(kpi_table(warehouse).read(), kpi_by_day(inputs).collect())


def test_compaction_writes_fewer_sorted_files_and_is_crash_safe(spark, warehouse):
    table = kpi_table(warehouse)
    for batch in range(3):
        sims = spark.range(batch, 60, 3, numPartitions=2).selectExpr(
            "nullif(string(-id), '0') AS servedimsi"
        )
        table.append(
            sims.withColumns({"date": lit(DAY), "vol_4g": lit(1), "vol_5g": lit(2)})
        )
    original_rows = table.read().collect()
    with stopped_at_write(1, recorded=False):
        compact_kpi(warehouse, max_files=2)
    assert_rows(
        kpi_file_layout(reopen_warehouse(warehouse)), [(DAY, 60, 60, 120, 6, False)]
    )

    compact_kpi(reopen_warehouse(warehouse), max_files=2)
    assert_rows(kpi_table(reopen_warehouse(warehouse)).read(), original_rows)
    files = [file.removeprefix("file://") for _, file in get_files_by_date(warehouse)]
    assert len(files) <= 2
    assert_rows(
        kpi_file_layout(reopen_warehouse(warehouse)),
        [(DAY, 60, 60, 120, len(files), True)],
    )
    for file in files:
        sims = [
            sim or "" for sim in pq.ParquetFile(file).read()["servedimsi"].to_pylist()
        ]
        assert sims == sorted(sims)


def test_quarantined_records_reconcile_with_ledger_drop_counts(spark, warehouse):
    ledger_df = run_volume_ledger(warehouse, staging(spark, **WORKED_EXAMPLE))
    sim_col = get_json_object("record", "$.servedimsi")
    dropped = [
        ("session", "missing_field", "u2", 3),
        ("session", "header", "u2", 3),
        ("session", "no_offer", "u3", 1000),
        ("slot", "line_type", "u6", 30),
        ("slot", "missing_field", "u7", 30),
        ("slot", "no_offer", "u9", 30),
    ]
    assert_rows(
        warehouse.read(QUARANTINE).select("feed", "outcome", sim_col, "volume"), dropped
    )
    accepted = [("session", "accepted", 5, 343, 343), ("slot", "accepted", 8, 81, 84)]
    assert_rows(
        ledger_df,
        accepted
        + [(feed, outcome, 1, volume, 0) for feed, outcome, _, volume in dropped],
    )
