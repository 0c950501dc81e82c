"""Builders for small test inputs. All names, numbers and messages are synthetic."""

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mastlake.schemas import FEEDS, MESSAGE_SCHEMA, NULL_TOKEN, Feed
from mastlake.sources.staging import Staging
from mastlake.sources.storage import StoragePath
from mastlake.sources.warehouse import Warehouse

NOON = "2026-05-10 12:00:00"
EXPORT_HEADER = (
    "Id|first_name|last_name|city|province|contact_phone|segmentation_category"
)


def make_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct_type))


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def session(
    sim, offer="1", cell="c1", up="1.00", down="2.00", time=NOON, **overrides
) -> dict:
    ids = {"servedimsi": sim, "offering_id": offer, "cell_id": cell}
    volumes = {"datavolumefbcuplink": up, "datavolumefbcdownlink": down}
    return {
        **ids,
        **volumes,
        "timeoffirstusage": time,
        "file_arriving_date": NOON[:10],
        **overrides,
    }


def slot(
    sim, offer="1", cell="c1", up="10,00", down="20,00", time=NOON, **overrides
) -> dict:
    ids = {"servedimsi": sim, "offering_id": offer, "cell_id": cell}
    volumes = {"datavolumeuplink0": up, "datavolumedownlink0": down}
    return {
        **ids,
        **volumes,
        "ranstarttime0": time,
        "file_arriving_date": NOON[:10],
        **overrides,
    }


def make_offer(
    ofr_id="1", line_type="4G", main_tp="PRE", tariff_profile="A", **overrides
) -> dict:
    values = dict(
        ofr_id=ofr_id,
        line_type=line_type,
        main_tp=main_tp,
        tariff_profile=tariff_profile,
    )
    return {
        name: f'"{value}"'
        for name, value in (values | overrides).items()
        if value is not None
    }


def make_cell(
    cell_id="c1",
    region="North",
    wilaya="W1",
    commune="K1",
    east="3.25",
    north="36.5",
    **overrides,
):
    location = {"region": region, "wilaya": wilaya, "commune": commune}
    return {
        "id": cell_id,
        **location,
        "longitude": east,
        "altitude": north,
        **overrides,
    }


def staging(
    spark: SparkSession,
    sessions=(),
    slots=(),
    offers=(make_offer(),),
    cells=(make_cell(),),
) -> Staging:
    rows_by_feed = zip(FEEDS, (sessions, slots, offers, cells))
    return Staging(
        *(make_dataframe(spark, feed.schema, rows) for feed, rows in rows_by_feed)
    )


def write_lines(path: Path, *lines: str) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return path


def write_feed_file(source: Path, feed: Feed, name: str, rows: Iterable[dict]) -> None:
    header = feed.separator.join(feed.columns).upper()
    lines = (
        feed.separator.join(
            NULL_TOKEN if row.get(column) is None else row[column]
            for column in feed.columns
        )
        for row in rows
    )
    write_lines(source / feed.name / name, header, *lines)


def write_delivery(
    source: Path,
    name: str,
    sessions=(),
    slots=(),
    offers=(make_offer(),),
    cells=(make_cell(),),
):
    for feed, rows in zip(FEEDS, (sessions, slots, offers, cells)):
        write_feed_file(source, feed, name, rows)
    return source


def make_subscription_message(
    customer_id, first="Ann", city="Town", postal="16000", msisdn="0001", segment="GOLD"
):
    address = {"city": city, "postal-code": postal}
    customer = {"id": customer_id, "first-name": first, "legal-address": address}
    return json.dumps(
        {
            "customer": customer | {"segmentation-category": segment},
            "subscription": {"msisdn": msisdn},
        }
    )


def make_payment_message(
    customer_id, time, amount, status="settled", payment_id=None
) -> str:
    payment = {"id": payment_id, "amount": amount, "status": status}
    return json.dumps(
        {"created-at": time, "customer": {"id": customer_id}, "payment": payment}
    )


def messages(
    spark: SparkSession, payloads: Iterable[str | bytes | None], first_offset: int = 0
):
    encoded = (
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    )
    msg_ts = datetime.fromisoformat(NOON)
    rows = [
        (offset, msg_ts, payload)
        for offset, payload in enumerate(encoded, first_offset)
    ]
    return make_dataframe(spark, MESSAGE_SCHEMA, rows).coalesce(1)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Simulate a restart by returning a warehouse with the same storage and catalog but no in-memory state."""
    return Warehouse(warehouse.spark, warehouse.root, warehouse.database)


@contextmanager
def stopped_at_write(number: int, recorded: bool) -> Iterator[None]:
    """Inject a failure at table write `number` (1-based) and assert that the block raises it.
    The failure occurs just after the commit if `recorded` is true, otherwise just before it.
    """
    original_create_json = StoragePath.create_json
    commit_paths = []

    def create_json_or_fail(path: StoragePath, value: dict) -> None:
        if "locations" in value:
            commit_paths.append(path)
        if recorded or len(commit_paths) < number:
            original_create_json(path, value)
        if len(commit_paths) == number:
            raise OSError("stopped by the test")

    with patch.object(StoragePath, "create_json", create_json_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
