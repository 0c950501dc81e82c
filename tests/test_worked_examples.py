"""Test analyses against hand-computed results on small synthetic datasets with ties, nulls and duplicates."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import unhex

from mastlake.plans.usage import stitch_connections
from mastlake.registry import ANALYSES
from mastlake.sources.dataset import SCHEMAS
from tests.builders import (
    NOON,
    make_arrow_table,
    make_cell,
    make_dataframe,
    make_offer,
    make_payment_message,
    session,
    slot,
    make_subscription_message,
)
from tests.compare import assert_rows

SENT_AT = datetime.fromisoformat(NOON)


@pytest.fixture
def analyse(spark, tmp_path):
    """Return a function that runs an analysis on the given tables, defaulting to one offer and one cell."""

    def run_analysis(name, **tables):
        tables = {"offers": [make_offer()], "cell_sites": [make_cell()], **tables}
        for table_name, schema in SCHEMAS.items():
            pq.write_table(
                make_arrow_table(schema, tables.get(table_name, ())),
                tmp_path / f"{table_name}.parquet",
            )
        return ANALYSES[name](spark, str(tmp_path))

    return run_analysis


def make_timestamp(day: int, time: str = "12:00:00") -> str:
    return f"2026-05-{day:02} {time}"


def make_customer(customer_id, phone, segment) -> dict:
    return {"id": customer_id, "contact_phone": phone, "segmentation_category": segment}


def test_as_of_join_uses_lookup_versions_valid_on_record_date(analyse):
    offers = [
        make_offer(line_type="3G", start_date="", end_date="2026-05-10"),
        *[make_offer(line_type="4G", start_date="2026-05-10")] * 2,
        make_offer(line_type="2G", start_date="2026-05-10"),
        make_offer(line_type="5G", start_date="2026-05-11", record_deleted_flag="1"),
    ]
    cells = [
        make_cell(region="Old", end_date="2026-05-09"),
        make_cell(region="New", start_date="2026-05-11"),
    ]
    sessions = [session(str(day), time=make_timestamp(day)) for day in (9, 10, 11, 11)]
    sessions += [
        session("undated", time="soon"),
        session("no keys", offer=None, cell=""),
    ]
    result_df = analyse(
        "usage_as_of_lookups", session_usage=sessions, offers=offers, cell_sites=cells
    )
    expected = [("9", "3G", "Old"), ("10", "4G", None), *[("11", "4G", "New")] * 2]
    assert_rows(
        result_df.select("servedimsi", "line_type", "region"),
        [*expected, ("undated", None, None), ("no keys", None, None)],
    )


def test_stitches_connections_from_deduplicated_records(analyse):
    first_record = session(
        "a",
        chargingid="1",
        causeforrecclosing="0",
        changetime=make_timestamp(10, "12:05:00"),
    )
    sessions = [
        first_record,
        first_record | {"file_id": "sent again"},
        session(
            "a",
            cell="c2",
            up=None,
            time="soon",
            chargingid="1",
            causeforrecclosing="4",
            changetime=make_timestamp(11),
        ),
        session("a", cell=None, time="soon", chargingid="2", causeforrecclosing="04"),
        session("b", chargingid="1", causeforrecclosing="0"),
        session(None, chargingid="1"),
        session("a", chargingid=""),
    ]
    expected = [
        ("a", "1", 2, 1, 4, 2, SENT_AT, datetime(2026, 5, 11, 12), "dropped"),
        ("a", "2", 1, 1, 2, 0, None, None, "open"),
        ("b", "1", 1, 1, 2, 1, SENT_AT, None, "closed"),
    ]
    assert_rows(analyse("charging_sessions", session_usage=sessions), expected)


def test_deduplication_keeps_records_differing_only_in_non_aggregated_values(analyse):
    base_record = session("a", chargingid="1")
    overrides = [
        {},
        {"lac": ""},
        {"ci": ""},
        {"lac": "null"},
        {"lac": "1 2", "ci": "3"},
        {"lac": "1", "ci": "2 3"},
    ]
    overrides += [
        {"datavolumefbcuplink": "1"},
        {"changetime": "soon"},
        {"changetime": "later"},
    ]
    sessions = [
        base_record | override | {"file_id": file_id}
        for override in overrides
        for file_id in ("1", "2")
    ]
    assert_rows(
        analyse("charging_sessions", session_usage=sessions),
        [("a", "1", 9, 9, 18, 1, SENT_AT, None, "open")],
    )


def test_deduplication_keeps_records_differing_only_in_invalid_utf8_bytes(spark):
    # These synthetic bytes are not valid UTF-8.
    sessions_df = make_dataframe(
        spark,
        SCHEMAS["session_usage"],
        [session("a", chargingid="1", lac=x) for x in ("FE", "FF", "FF")],
    )
    invalid_utf8_df = sessions_df.withColumn("lac", unhex("lac").cast("string"))
    assert_rows(stitch_connections(invalid_utf8_df).select("records"), [(2,)])


def test_subscriber_maps_to_min_customer_id_of_most_frequent_msisdn(analyse):
    phones = [
        ("a", "999700000002"),
        ("a", "999700000001"),
        ("b", "999700000002"),
        ("c", "123"),
        (None, "999700000001"),
    ]
    parties = [
        make_customer("2", "0700 000 001", "GOLD"),
        make_customer("10", "0700000001", None),
        make_customer("3", "0700000002", "OLD"),
    ]
    result_df = analyse(
        "kpi_by_party_segment",
        session_usage=[session(imsi, servedmsisdn=phone) for imsi, phone in phones],
        slot_usage=[slot("d", servedmsisdn="999700000002")],
        party_extract=parties,
        subscription_messages=[
            (
                0,
                SENT_AT,
                make_subscription_message(
                    "3", msisdn="+999700000002", segment="NEW"
                ).encode(),
            )
        ],
    )
    assert_rows(
        result_df,
        [
            (True, None, 1, 1, 0, 6),
            (True, "NEW", 2, 1, 30, 3),
            (False, None, 1, 1, 0, 3),
        ],
    )


def test_revenue_counts_every_customer_once(analyse):
    parties = [
        make_customer("1", "0700000001", "GOLD"),
        make_customer("1", "0700000002", None),
        make_customer("2", "0700000001", "GOLD"),
    ]
    parties += [
        make_customer("3", "0700000002", None),
        make_customer("4", None, None),
        make_customer(None, "0700000001", "GOLD"),
    ]
    payments = [
        ("1", 10, "settled", "p"),
        ("1", 10, "settled", "p"),
        ("3", 5, "failed", "q"),
        ("9", 7, "settled", "r"),
    ]
    result_df = analyse(
        "revenue_by_5g_use",
        session_usage=[session("a", servedmsisdn="999700000001"), session("b")],
        slot_usage=[slot(imsi, servedmsisdn=f"99970000000{imsi}") for imsi in "122"],
        party_extract=parties,
        payment_messages=[
            (offset, SENT_AT, make_payment_message(customer_id, NOON, *rest).encode())
            for offset, (customer_id, *rest) in enumerate(payments)
        ],
    )
    expected = [
        ("5G", "GOLD", 2, 1, 10, 5.0),
        ("older", None, 1, 0, 0, 0.0),
        ("no_usage", None, 1, 0, 0, 0.0),
    ]
    assert_rows(result_df, [*expected, ("no_party", None, 1, 1, 7, 7.0)])


def test_slot_traffic_is_prorated_across_hours(analyse):
    overnight_slot = slot(
        "a",
        up="0,00",
        down="10,00",
        time=make_timestamp(10, "23:30:00"),
        ranendtime0=make_timestamp(11, "01:00:00"),
    )
    slots = [
        *[overnight_slot] * 2,
        slot(
            "b",
            up="4,00",
            down="10,00",
            time=make_timestamp(11, "05:00:00"),
            ranendtime0=make_timestamp(11, "05:00:00"),
        ),
        slot("backwards", ranendtime0=make_timestamp(9)),
        slot("too long", ranendtime0=make_timestamp(11, "12:00:01")),
        overnight_slot | {"cell_id": None},
    ]
    hourly_rows = [(10, 23, 6, 2, True), (11, 0, 14, 2, True), (11, 5, 14, 1, False)]
    expected = [
        ("c1", datetime(2026, 5, day, hour), *rest) for day, hour, *rest in hourly_rows
    ]
    assert_rows(analyse("cell_hourly_load", slot_usage=slots), expected)


def test_active_subscribers_use_seven_day_rolling_window(analyse):
    result_df = analyse(
        "rolling_active_subscribers",
        session_usage=[
            *[session("a", time=make_timestamp(1))] * 2,
            session(None, time=make_timestamp(2)),
            session("b", cell="gone", time=make_timestamp(7)),
        ],
        slot_usage=[
            slot("a", time=make_timestamp(7)),
            slot("b", time=make_timestamp(8)),
        ],
    )
    north_rows = [("North", 1, 1, 1, 1), ("North", 7, 1, 1, 1), ("North", 8, 1, 2, 0)]
    null_region_rows = [(None, 1, 0, 0, 0), (None, 7, 1, 1, 1), (None, 8, 0, 1, 1)]
    assert_rows(
        result_df,
        [
            (region, date(2026, 5, day), *counts)
            for region, day, *counts in north_rows + null_region_rows
        ],
    )


def test_drop_rate_counts_duplicated_connection_once(analyse):
    sessions = [
        session("a", chargingid="1", causeforrecclosing="4", file_id=str(file_id))
        for file_id in range(6)
    ]
    sessions += [
        session("a", chargingid="2", causeforrecclosing="16"),
        *[session(None, causeforrecclosing="0")] * 2,
    ]
    sessions += [
        session("b", cell="c2", chargingid=str(charging_id), causeforrecclosing="0")
        for charging_id in range(97)
    ]
    result_df = analyse(
        "cell_drop_rates",
        session_usage=sessions,
        slot_usage=[slot("a", chargingid="1", causeforrecclosing="0")],
        cell_sites=[make_cell(), make_cell("c2")],
    )
    assert_rows(
        result_df,
        [
            ("c1", None, "W1", 3, 1, 1 / 3, 0.01, False),
            ("c2", None, "W1", 97, 0, 0.0, 0.01, False),
        ],
    )


def test_fallback_counts_legacy_traffic_of_same_day_5g_users_at_launched_sites(analyse):
    cells = [
        make_cell(cell_site_id="s", technologie="5G", start_date="2026-05-10"),
        make_cell("c2", cell_site_id="t"),
    ]
    result_df = analyse(
        "site_5g_fallback",
        session_usage=[
            session("a"),
            session("a", time=make_timestamp(9)),
            session("b", cell="c2"),
            session(None),
        ],
        slot_usage=[
            slot("a", time=make_timestamp(9)),
            slot("a", time=make_timestamp(11)),
            slot("b"),
            slot("b"),
            slot("never 5G"),
        ],
        cell_sites=cells,
    )
    assert_rows(result_df, [("s", 2, 3, 60, 60 / 63)])


def test_roaming_excludes_home_and_missing_networks(analyse):
    usage = [
        ("a", "00101"),
        ("a", ""),
        ("a", None),
        ("a", "20801"),
        ("a", "20801"),
        (None, "20801"),
    ]
    sessions = [session(imsi, sgsnplmnidentifier=plmn) for imsi, plmn in usage]
    result_df = analyse(
        "roaming_usage",
        session_usage=[
            *sessions,
            session("b", time="soon", sgsnplmnidentifier="20801"),
        ],
    )
    assert_rows(
        result_df, [("20801", SENT_AT.date(), 1, 3, 9), ("20801", None, 1, 1, 3)]
    )


def test_commuter_flows_require_night_and_day_locations(analyse):
    night = make_timestamp(10, "22:00:00")
    evening = make_timestamp(10, "18:00:00")
    slots = [
        slot(imsi, cell=cell_id, time=night)
        for imsi in ("a", "b", "no work")
        for cell_id in ("c2", "c1")
    ]
    result_df = analyse(
        "commuter_flows",
        session_usage=[session("a", cell="c2"), *[session("a", cell="gone")] * 2],
        slot_usage=[
            *slots,
            slot("b"),
            *[slot("b", cell="c2")] * 2,
            slot("no work", time=evening),
        ],
        cell_sites=[make_cell(), make_cell("c2", commune="K2")],
    )
    assert_rows(result_df, [("W1", "K1", "W1", "K2", 2, 1)])


def test_adoption_counts_first_use_by_day_and_by_week(analyse):
    usage = [("a", 10), ("a", 10), ("b", 10), ("c", 11), ("a", 18), (None, 12)]
    tables = {
        "session_usage": [
            session(imsi, time=make_timestamp(day)) for imsi, day in usage
        ],
        "slot_usage": [slot("c"), slot("d", time=make_timestamp(4))],
    }
    daily_rows = [
        (4, 1, 0, 0, 0, 0.0),
        (10, 3, 2, 2, 2, 2 / 3),
        (11, 1, 1, 1, 3, 1.0),
        (18, 1, 1, 0, 3, 1.0),
    ]
    assert_rows(
        analyse("adoption_by_day", **tables),
        [(date(2026, 5, day), *rest) for day, *rest in daily_rows],
    )
    cohort_rows = [(4, 0, 2, 2, 1.0), (4, 2, 2, 1, 0.5), (11, 0, 1, 1, 1.0)]
    assert_rows(
        analyse("adoption_cohorts", **tables),
        [(date(2026, 5, day), *rest) for day, *rest in cohort_rows],
    )


def test_offer_migrations_track_changes_in_most_frequent_daily_offer(analyse):
    offers_by_day = {4: "21", 5: "221", 6: "9", 20: "1", 21: "2"}
    sessions = [
        session("a", offer_id, time=make_timestamp(day))
        for day, offer_ids in offers_by_day.items()
        for offer_id in offer_ids
    ]
    result_df = analyse(
        "offer_migrations",
        session_usage=sessions,
        offers=[make_offer("1"), make_offer("2", None)],
    )
    assert_rows(result_df, [("1", "2", "4G", None, 2, 1), ("2", "1", None, "4G", 1, 1)])


def test_device_readiness_is_based_on_5g_usage_per_model(analyse):
    first_imei = "123456780000011"
    second_imei = "123456780000029"
    result_df = analyse(
        "device_model_readiness",
        session_usage=[
            session("a", servedimeisv=first_imei + "0"),
            session("b", servedimeisv="cut"),
        ],
        slot_usage=[
            slot("b", servedimei=first_imei),
            *[slot("c", servedimei=second_imei)] * 2,
            slot(None, servedimei="9" * 15),
        ],
    )
    assert_rows(result_df, [("12345678", 2, 3, 1, 1, 1 / 3)])


def test_top_subscribers_rank_by_volume_with_imsi_tiebreaker(analyse):
    sessions = [session(imsi) for imsi in "abcdefghijkk"] + [
        session(None),
        session("z", cell="gone"),
    ]
    expected = [
        ("W1", 1, "k", 6, 6, 1 / 6),
        *(("W1", rank, imsi, 3, 3, 1 / 12) for rank, imsi in enumerate("abcdefghi", 2)),
    ]
    assert_rows(analyse("top_subscribers_per_wilaya", session_usage=sessions), expected)


def test_sequence_gaps_report_ranges_of_missing_numbers(analyse):
    seq_nums_by_charging_id = {
        "1": ["3", "003", "4", "6", "0", "x", None],
        "2": ["2", "1"],
        "": ["5"],
    }
    sessions = [
        session("a", chargingid=charging_id, recordsequencenumber=seq_num)
        for charging_id in seq_nums_by_charging_id
        for seq_num in seq_nums_by_charging_id[charging_id]
    ]
    assert_rows(
        analyse("session_sequence_gaps", session_usage=sessions),
        [("a", "1", 1, 2, 2), ("a", "1", 5, 5, 1)],
    )


def test_arrival_lag_percentiles_are_computed_per_feed_and_day(analyse):
    arrival_times = [
        make_timestamp(10, "11:59:00"),
        make_timestamp(10, "12:00:05"),
        make_timestamp(10, "12:00:05"),
        make_timestamp(11),
        "soon",
        None,
    ]
    result_df = analyse(
        "feed_arrival_lag",
        session_usage=[session("a", insertion_dt=time) for time in arrival_times],
    )
    assert_rows(result_df, [("session", SENT_AT.date(), 4, 1, 5, 86400, 86400)])


def test_overcharging_does_not_offset_unrated_volume(analyse):
    uplink_volumes = [
        (None, "9.00"),
        (None, "9.00"),
        (None, "0.00"),
        (None, "many"),
        ("7", None),
    ]
    sessions = [
        session(
            "a",
            ratinggroup=rating_group,
            datavolumegprsuplink=uplink,
            datavolumegprsdownlink="1.00",
        )
        for rating_group, uplink in uplink_volumes
    ]
    assert_rows(
        analyse("unrated_volume", session_usage=sessions),
        [(None, 4, 3, 21, 9, 2, 14), ("7", 1, 0, 0, 0, 0, 0)],
    )


def test_lookup_audit_reports_only_unmatched_and_duplicate_keys(analyse):
    result_df = analyse(
        "lookup_key_audit",
        session_usage=[
            session("a", "2"),
            session(None, "2", cell="ID"),
            session("a", None, cell=""),
        ],
        slot_usage=[slot("a", "2")],
        offers=[
            make_offer("1"),
            make_offer("2"),
            make_offer("2"),
            make_offer("3"),
            make_offer("3"),
        ],
        cell_sites=[make_cell(), make_cell("ID")],
    )
    assert_rows(result_df, [("offer", "2", 2, 3, 36, 1), ("cell", "ID", 0, 1, 3, 0)])


def test_before_and_after_windows_exclude_adoption_and_launch_dates(analyse):
    tables = {
        "session_usage": [
            session("a"),
            session("b"),
            session("b", time=make_timestamp(17)),
            session("too late", time=make_timestamp(12)),
        ],
        "slot_usage": [
            *(slot("a", time=make_timestamp(day)) for day in (2, 3, 9, 9, 18)),
            slot(None, time=make_timestamp(11)),
        ],
        "cell_sites": [
            make_cell(cell_site_id="s"),
            make_cell("c2", cell_site_id="s", technologie="5G", start_date=NOON[:10]),
        ],
    }
    assert_rows(
        analyse("adoption_uplift", **tables), [(SENT_AT.date(), 2, 90, 3, 1, 1 / 30)]
    )
    assert_rows(
        analyse("site_launch_impact", **tables),
        [("s", SENT_AT.date(), 90, 30 + 3 + 3, 1, 2)],
    )


def test_sites_with_any_5g_cell_are_covered_and_others_are_upgrade_candidates(analyse):
    covered_site_cells = [
        make_cell(cell_site_id="s"),
        make_cell("c2", wilaya="W2", cell_site_id="s", technologie="5G"),
    ]
    tables = {
        "session_usage": [session("a"), session("a")],
        "slot_usage": [
            slot("a", cell="c4"),
            slot("a", cell="c3"),
            slot("b", cell="c4"),
            slot(None, cell="c3"),
        ],
        "cell_sites": [
            *covered_site_cells,
            make_cell("c3", cell_site_id="t"),
            make_cell("c4", cell_site_id="u"),
            make_cell("no site"),
        ],
    }
    assert_rows(
        analyse("wilaya_5g_coverage", **tables),
        [("W1", 3, 1, 2, 1, 0.5), ("W2", 1, 1, 0, 0, None)],
    )
    assert_rows(
        analyse("upgrade_candidate_sites", **tables),
        [("North", 1, "t", 1, 30), ("North", 2, "u", 1, 30)],
    )


def test_cube_counts_distinct_subscribers_per_group(analyse):
    slots = [slot("a"), slot("b"), slot("b"), slot(None)]
    cube_df = analyse(
        "tariff_volume_cube",
        session_usage=[session("a")],
        slot_usage=slots,
        offers=[make_offer(main_tp=None)],
    )
    totals = {"4G": (2, 90, 3), "5G": (1, 0, 30), None: (2, 90, 33)}
    other_dimensions = [("UNKNOWN", "A"), ("UNKNOWN", None), (None, "A"), (None, None)]
    assert_rows(
        cube_df,
        [
            (line_type, *dimensions, *totals[line_type])
            for line_type in totals
            for dimensions in other_dimensions
        ],
    )


def test_grid_coordinates_are_floored_and_bands_are_ranked_by_volume(analyse):
    tables = {
        "session_usage": [session("a"), session("off the map", cell="c2")],
        "slot_usage": [slot("b")],
        "cell_sites": [make_cell(east="-0.3"), make_cell("c2", north="91")],
    }
    tiles = [(1, -1, 36), (8, -3, 292), (64, -20, 2336)]
    assert_rows(
        analyse("traffic_map_grid", **tables), [(*tile, 2, 1, 30, 3) for tile in tiles]
    )
    bands = [
        (1, 1, 30, 0, 30, 30 / 36),
        (34, 1, 3, 3, 3, 33 / 36),
        (67, 1, 3, 3, 3, 1.0),
    ]
    assert_rows(analyse("volume_concentration", **tables), bands)


def test_cell_transitions_exclude_gaps_over_one_hour(analyse):
    visits = [
        ("y", "12:00:00"),
        ("x", "12:00:00"),
        ("x", "12:00:00"),
        (None, "12:30:00"),
        ("x", "13:00:00"),
    ]
    sessions = [
        session("a", cell=cell_id, time=make_timestamp(10, time))
        for cell_id, time in [*visits, ("z", "14:00:01")]
    ]
    result_df = analyse(
        "cell_transitions",
        session_usage=sessions,
        slot_usage=[slot("b", cell=cell_id) for cell_id in "xy"],
    )
    assert_rows(result_df, [("x", "y", 2, 2), ("y", "x", 1, 1)])


def test_peak_concurrency_counts_distinct_subscribers(analyse):
    intervals = [
        ("a", 10, 20),
        ("a", 10, 30),
        ("b", 30, 50),
        ("c", 40, 45),
        ("a", 46, 55),
        (None, 10, 59),
    ]
    slots = [
        slot(
            imsi,
            time=make_timestamp(10, f"12:00:{start}"),
            ranendtime0=make_timestamp(10, f"12:00:{end}"),
        )
        for imsi, start, end in intervals
    ]
    assert_rows(
        analyse("cell_peak_concurrency", slot_usage=slots),
        [("c1", 2, SENT_AT.replace(second=40), 45)],
    )


def test_flags_zero_traffic_day_in_busy_province_as_anomaly(analyse):
    sessions = [session("a", time=make_timestamp(day)) for day in (4, 5)] * 3 + [
        session("a", cell="c2", time=make_timestamp(6))
    ] * 2
    result_df = analyse(
        "traffic_anomalies",
        session_usage=sessions,
        cell_sites=[make_cell(), make_cell("c2", wilaya="W2")],
    )
    assert_rows(result_df, [("W1", date(2026, 5, 6), 0, 3.0, 0.25)])


def test_week_over_week_change_requires_consecutive_weeks(analyse):
    result_df = analyse(
        "kpi_weekly_subscriber",
        session_usage=[
            session("a", cell="c2", time=make_timestamp(4)),
            session("a", cell="gone", time=make_timestamp(11)),
            session(None),
        ],
        slot_usage=[slot("a"), slot("a", time=make_timestamp(25))],
        cell_sites=[make_cell(), make_cell("c2", wilaya="W2")],
    )
    weekly_rows = [
        (4, 2, 1, 30, 3, "W1", None),
        (11, 1, 1, 0, 3, None, -30),
        (25, 1, 0, 30, 0, "W1", None),
    ]
    assert_rows(
        result_df, [(date(2026, 5, day), "a", *rest) for day, *rest in weekly_rows]
    )


def test_classifies_and_profiles_raw_volume_strings(analyse):
    sessions = [
        session("a", up=raw_volume)
        for raw_volume in (None, "", "x", "-1", "7", "10.00", "7", "1.75")
    ]
    categories = [
        ("null", 1, None),
        ("empty", 1, ""),
        ("unreadable", 1, "x"),
        ("negative", 1, "-1"),
    ]
    uplink_rows = [
        ("session", "uplink", *category)
        for category in [*categories, ("clean", 3, "10.00"), ("irregular", 1, "1.75")]
    ]
    audit_df = analyse("volume_text_audit", session_usage=sessions)
    assert_rows(audit_df, [*uplink_rows, ("session", "downlink", "clean", 8, "2.00")])
    profile_df = analyse("staging_column_profile", session_usage=sessions).filter(
        "column_name = 'datavolumefbcuplink'"
    )
    assert_rows(
        profile_df, [("session_usage", "datavolumefbcuplink", 8, 1, 1, 6, 5, "", "x")]
    )


def test_matches_province_by_code_or_most_frequent_name(analyse):
    provinces = [
        ("Été", "07"),
        ("Été", "07"),
        ("Other", "07"),
        ("Été", "09"),
        ("Short", "7"),
    ]
    result_df = analyse(
        "party_wilaya_repair",
        cell_sites=[
            make_cell(wilaya=name, code_wilaya=code) for name, code in provinces
        ],
        party_extract=[
            {"province": province} for province in (" ÉTÉ ", "09", "Ete", "Other", None)
        ],
    )
    unmatched_rows = [
        (None, province, None, None) for province in ("Ete", "Other", None)
    ]
    assert_rows(
        result_df,
        [(None, " ÉTÉ ", "07", "Été"), (None, "09", "09", "Été"), *unmatched_rows],
    )
