"""Tests for column expressions against Python reference implementations. Malformed inputs are synthetic."""

import json
import re
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, struct

from mastlake.dates import parse_date
from mastlake.functions import numbers, text, times
from mastlake.functions.documents import decode_message, with_json_fields
from mastlake.functions.geo import great_circle_km
from mastlake.schemas import BUSY_SLOTS, slot_columns, text_schema
from tests.builders import make_dataframe

_NUMBER_FRAGMENTS = (
    "",
    "7",
    "00",
    "-",
    "+",
    ".",
    ".00",
    ",00",
    ",5",
    " ",
    "e",
    "\n",
    "٣",
)
_BOUNDARY_VALUES = (
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808.9",
    "0" * 30 + "1",
)
NUMERIC_STRINGS = sorted(
    {"".join(parts) for parts in product(_NUMBER_FRAGMENTS, repeat=3)}
    | set(_BOUNDARY_VALUES)
)


def evaluate_column(spark, column, values, data_type="string") -> dict:
    # Force a shuffle so Spark runs generated code instead of evaluating the rows in the optimizer.
    df = make_dataframe(
        spark, f"value {data_type}", [(value,) for value in values]
    ).repartition(1)
    return dict(df.select("value", column).collect())


def parse_integer_part(value: str) -> int | None:
    match = re.fullmatch(r"([+-]?)([0-9]*)(?:\.([0-9]*))?", value)
    if not match or not (match[2] or match[3]):
        return None
    number = int(match[1] + (match[2] or "0"))
    return number if -(2**63) <= number < 2**63 else None


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "reader, clean",
    [
        (numbers.lenient_long, lambda value: value),
        (numbers.clean_dot_volume, lambda value: value.removesuffix(".00")),
        (numbers.clean_comma_volume, lambda value: value.replace(",00", "")),
    ],
)
def test_volume_parsing_matches_reference(spark, configure, reader, clean, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = {
        value: parse_integer_part(clean(value)) for value in NUMERIC_STRINGS
    } | {None: None}
    assert evaluate_column(spark, reader("value"), expected) == expected


def test_sums_all_slots_despite_null_or_invalid_values(spark):
    cases = [
        ({}, 0),
        ({"up0": "1,000", "up1": "12,50"}, 10),
        ({f"up{BUSY_SLOTS - 1}": "1,00", f"up{BUSY_SLOTS}": "2,00"}, 3),
        ({"up20": "0,00", "up30": "bad", "up49": "-5,00"}, -5),
        (dict.fromkeys(slot_columns("up"), "4000000000,00"), 200_000_000_000),
    ]
    df = make_dataframe(
        spark, text_schema(slot_columns("up")), [record for record, _ in cases]
    )
    assert df.select(numbers.sum_slots("up")).collect() == [
        (total,) for _, total in cases
    ]


@pytest.mark.parametrize(
    "function, expected",
    [
        (numbers.lenient_float, {"3.25": 3.25, "-1e1": -10.0, "6,5": None, "": None}),
        (
            numbers.plain_decimal,
            {"+3.25": 3.25, "4": 4.0, "1e1": None, " 1": None, ".5": None, "1\n": None},
        ),
        (text.strip_quotes, {'"a"b"': "ab", '""': "", None: None}),
        (text.empty_to_null, {"": None, " ": " "}),
        (
            text.phone_key,
            {
                "+999 123-456-789": "123456789",
                "0123456789": "123456789",
                "12345678": None,
            },
        ),
        (
            text.device_id,
            {
                "1" * 16: "1" * 14,
                "0" * 14 + "12": None,
                "1" * 13: None,
                "x" + "1" * 14: None,
            },
        ),
        (
            text.province_from_postal_code,
            {"05000": "05", "9000": "90", "7": "7", None: None},
        ),
        (
            times.exact_date,
            {"2026-02-28": date(2026, 2, 28), "2026-02-29": None, "2026-2-1": None},
        ),
    ],
)
def test_text_is_cleaned(spark, function, expected):
    assert evaluate_column(spark, function(col("value")), expected) == expected


def test_parses_only_valid_timestamps_in_exact_format(spark):
    invalid = [
        "2026-05-10 24:00:00",
        "2026-02-30 00:00:00",
        "2026-05-10 12:00",
        "2026/05/10 12:00:00",
    ]
    invalid += [
        "0000-00-00 00:00:00",
        "2026-05-10T12:00:00",
        "2026-05-10 12:00:00 ",
        "2026-05-10 12:00:60",
    ]
    # This timestamp falls in a DST gap in the session time zone.
    expected = {"2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30)} | dict.fromkeys(
        invalid
    )
    assert (
        evaluate_column(spark, times.parse_strict_timestamp(col("value")), expected)
        == expected
    )


def test_epoch_seconds_conversion_ignores_session_time_zone(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2026, 3, 8, 2, 30),
        datetime(2026, 11, 1, 1, 30),
    ]
    seconds = times.to_seconds(col("value"))
    actual = evaluate_column(
        spark, struct(seconds, times.from_seconds(seconds)), timestamps, "timestamp_ntz"
    )
    assert actual == {
        ts: ((ts - datetime(1970, 1, 1)).total_seconds(), ts) for ts in timestamps
    }


def test_record_key_skips_nulls(spark):
    expected = {"sim": "day_sim", "": "day_", None: "day"}
    assert (
        evaluate_column(spark, text.record_key(lit("day"), "value"), expected)
        == expected
    )


def test_fingerprints_of_similar_rows_do_not_collide(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a", "null"),
        ('a","', ""),
        ("a", '","'),
    ]
    df = make_dataframe(spark, "left string, right string", pairs + pairs)
    assert df.select(text.fingerprint("left", "right")).distinct().count() == len(pairs)


def test_json_extraction_handles_edge_case_and_malformed_payloads(spark):
    not_an_object = (False, None)
    no_value = (True, None)
    expected = {
        b'{"a": {"b-c": "caf\\u00e9 \\"x\\""}}': (True, 'café "x"'),
        b' {"a": {"b-c": 9000}} ': (True, "9000"),
        b'{"a": {"b-c": "first", "b-c": "second"}, "a": {"b-c": "third"}}': (
            True,
            "first",
        ),
        b'{"a": {"b-c": ""}}': (True, ""),
        b'{"a": {"b-c": null}}': no_value,
        b'{"A": {"b-c": "wrong case"}}': no_value,
        b'{"a": "{\\"b-c\\": \\"inside a string\\"}"}': no_value,
        b'{"a": [{"b-c": "inside a list"}]}': no_value,
        b"{}": no_value,
        b'{"a": {"b-c": "cut"}': not_an_object,
        b'{"a": {"b-c": "x"}} trailing': not_an_object,
        b'{"a": {"b-c": "x"}},{}': not_an_object,
        b'{"a": {"b-c": "x"}}]': not_an_object,
        b'[{"a": {"b-c": "x"}}]': not_an_object,
        b"{'a': {'b-c': 'x'}}": not_an_object,
        b"null": not_an_object,
        b"\xff\xfe": not_an_object,
        b"": not_an_object,
        None: not_an_object,
    }
    df = make_dataframe(spark, "payload binary", [(payload,) for payload in expected])
    parsed_df = with_json_fields(df, decode_message(col("payload")), {"field": "a.b-c"})
    assert {
        row.payload: (row.is_object, row.field) for row in parsed_df.collect()
    } == expected


def reference_parse_json(document: str, paths) -> tuple:
    def keep_first_per_key(pairs):
        return dict(reversed(pairs))

    try:
        root = json.loads(document, object_pairs_hook=keep_first_per_key, parse_int=str)
    except ValueError:
        root = None
    values = []
    for path in paths:
        value = root
        for key in path.split("."):
            value = value.get(key) if isinstance(value, dict) else None
        values.append(value)
    return isinstance(root, dict), *values


def test_json_extraction_matches_reference_on_mutated_documents(spark):
    document = '{"t":"0","x":[1,{"y":"z"}],"a":{"b":"1","n":25,"c":{"d":"2","e":"3"}},"f":{"g":"4"},"h":"5"}'
    insertions = ["", *'"{}[],: \t\\0', '"a":{"b":"9"},', '"\\u0061":null,']
    insertions += ['"t":7,', '"c":"{}",', '"d":"8",']
    mutations = {
        document[:pos] + insertion + document[pos + delete_count :]
        for pos, insertion, delete_count in product(
            range(len(document) + 1), insertions, (0, 1, len(document))
        )
    }
    paths = {"top": "t", "middle": "a.b", "deep": "a.c.d", "other": "f.g"}
    df = make_dataframe(
        spark, "text string", [(mutation,) for mutation in mutations]
    ).repartition(1)
    parsed_rows = (
        with_json_fields(df, col("text"), paths)
        .select("text", "is_object", *paths)
        .collect()
    )
    assert len(parsed_rows) == len(mutations)
    assert [
        row
        for row in parsed_rows
        if row[1:] != reference_parse_json(row.text, paths.values())
    ] == []


def test_great_circle_distance(spark):
    coordinates = [
        (3.0, 36.0, 3.0, 36.0),
        (179.5, 0.0, -179.5, 0.0),
        (0.0, 90.0, 0.0, -90.0),
    ]
    df = make_dataframe(spark, "a double, b double, c double, d double", coordinates)
    actual = [km for (km,) in df.select(great_circle_km(*map(col, "abcd"))).collect()]
    assert actual == [0, pytest.approx(111.19493), pytest.approx(20015.087)]


@pytest.mark.parametrize(
    "value", ["2026-02-30", "20260601", "2026-6-1", "2026-06-01 00:00:00", "", None]
)
def test_invalid_date_is_rejected(value):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        parse_date(value)
