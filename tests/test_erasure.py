"""Tests for customer erasure. All customers, SIMs and phone numbers are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from mastlake.plans.erasure import erase_customers
from mastlake.plans.kpi import KPI_SCHEMA, KPI_TABLE, kpi_table
from mastlake.plans.party import party_table, read_parties
from mastlake.sources import keyed
from tests.builders import make_dataframe, reopen_warehouse, stopped_at_write
from tests.compare import assert_rows

DAYS = ["2026-05-01", "2026-05-02", "2026-05-03"]
SIMS_BY_DAY = [
    ["own", "twin", "shared", "shared", None],
    ["own"],
    ["nameless", "former", "other"],
]
PHONES = {"own": 1, "twin": 1, "shared": 2, "nameless": 3, "former": 4, "other": 5}
RETAINED_SIMS = [
    ("shared",),
    ("shared",),
    (None,),
    ("nameless",),
    ("former",),
    ("other",),
]
RETAINED_IDS = [("stays",), ("stays",), (None,)]


@pytest.fixture
def filled(spark, warehouse, monkeypatch):
    """Populate the KPI and party tables, leaving an uncompacted phone number update in the party table."""
    monkeypatch.setattr(keyed, "FOLD_AT_SHARE", 100)
    customer_phones = [
        ("gone1", 4),
        ("gone2", 2),
        ("stays", 2),
        ("stays", 2),
        ("gone3", 3),
        (None, 3),
    ]
    parties = party_table(warehouse)
    schema = "id string, msisdn string, last_offset bigint"
    parties.load(
        make_dataframe(
            spark,
            schema,
            [
                (customer_id, f"+213 {phone:09}", None)
                for customer_id, phone in customer_phones
            ],
        )
    )
    parties.upsert(
        make_dataframe(spark, schema, [("gone1", f"0{1:09}", 7)]).to(
            parties.read().schema
        )
    )
    rows = [
        dict(date=day, servedimsi=sim, vol_4g=1, vol_5g=10)
        for day, sims in zip(DAYS, SIMS_BY_DAY)
        for sim in sims
    ]
    kpi_table(warehouse).replace(make_dataframe(spark, KPI_SCHEMA, rows))
    return warehouse


def run_erasure(warehouse):
    ids_df = make_dataframe(
        warehouse.spark,
        "id string",
        zip(["gone1", "gone1", "gone2", "gone3", "STAYS", None]),
    )
    phones_df = make_dataframe(
        warehouse.spark,
        "servedimsi string, phone string",
        [(sim, f"{n:09}") for sim, n in PHONES.items()],
    )
    return erase_customers(ids_df, warehouse, phones_df)


def files_below(folder) -> set[Path]:
    return set(Path(urlparse(str(folder)).path).rglob("*.parquet"))


def find_files_with_erased_rows(warehouse) -> set[Path]:
    def is_erased(row: dict) -> bool:
        return row.get("servedimsi") in ("own", "twin") or (
            row.get("id") or ""
        ).startswith("gone")

    return {
        file
        for file in files_below(warehouse.root)
        if any(map(is_erased, pq.read_table(file).to_pylist()))
    }


def assert_erasure_visible_in_sql(warehouse) -> None:
    assert_rows(warehouse.read(KPI_TABLE).select("servedimsi"), RETAINED_SIMS)
    assert_rows(read_parties(warehouse).select("id"), RETAINED_IDS)


def test_erases_only_unshared_sims_and_purges_them_from_all_files(filled):
    unaffected_files = {
        file for file in files_below(filled.root) if DAYS[2] in str(file)
    }
    report_df, leftover_dirs = run_erasure(filled)
    expected_kpi_rows = [
        ("kpi", DAYS[0], 5, 3, 3, 30),
        ("kpi", DAYS[1], 1, 0, 0, 0),
        ("kpi", DAYS[2], 3, 3, 3, 30),
    ]
    assert_rows(report_df, [*expected_kpi_rows, ("party", None, 6, 3, None, None)])
    assert_erasure_visible_in_sql(filled)
    files = files_below(filled.root)
    assert (
        unaffected_files
        and unaffected_files <= files
        and not leftover_dirs
        and not find_files_with_erased_rows(filled)
    )
    assert (
        run_erasure(filled).report.filter("rows_before != rows_after").isEmpty()
        and files_below(filled.root) == files
    )


@pytest.mark.parametrize("write, recorded", [(1, True), (2, False), (2, True)])
def test_rerun_completes_interrupted_erasure_and_reports_leftover_files(
    filled, write, recorded
):
    original_files = files_below(filled.root)
    with stopped_at_write(write, recorded):
        run_erasure(reopen_warehouse(filled))
    leftover_dirs = run_erasure(reopen_warehouse(filled)).folders_left
    assert_erasure_visible_in_sql(filled)
    reported_files = set().union(*map(files_below, leftover_dirs))
    reopened_warehouse = reopen_warehouse(filled)
    active_files = (
        kpi_table(reopened_warehouse).read().inputFiles()
        + party_table(reopened_warehouse).read().inputFiles()
    )
    assert (
        original_files <= files_below(filled.root)
        and find_files_with_erased_rows(filled) <= reported_files
    )
    assert reported_files.isdisjoint(Path(urlparse(file).path) for file in active_files)
