"""Erase customers from the party table and their SIMs from the KPI history.

Party rows are the only link from a customer to their SIMs, so KPI rows are deleted first. This lets
a rerun complete an interrupted erasure.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, lit

from mastlake.functions.text import phone_key
from mastlake.operators.joins import broadcast_if_small, materialize_lookup
from mastlake.operators.merge import repartition_for_write
from mastlake.plans.kpi import kpi_table
from mastlake.plans.party import party_table
from mastlake.sources.keyed import KeyedTable
from mastlake.sources.scratch import materialize
from mastlake.sources.storage import StoragePath
from mastlake.sources.tables import Table
from mastlake.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


class ErasureResult(NamedTuple):
    """`report` holds before/after row counts for the party table and each KPI date, plus remaining volumes.

    `folders_left` lists folders from earlier runs that may still contain erased rows. No table reads them
    and no job deletes them, so the erasure is incomplete until a storage administrator removes them.
    """

    report: DataFrame
    folders_left: list[StoragePath]


def erase_customers(
    customer_ids: DataFrame, warehouse: Warehouse, phones: DataFrame
) -> ErasureResult:
    """Delete the party rows of each `id` and the KPI rows of SIMs whose number only those customers hold.

    `phones` maps each servedimsi to its `phone`. Unaffected date partitions are not rewritten, and erasing
    the same ids again writes nothing. Topics, exports and downstream tables are not modified.
    """
    parties = party_table(warehouse)
    kpi = kpi_table(warehouse)
    customer_ids = materialize(
        customer_ids.select(col("id").cast("string")).dropna().distinct()
    )
    totals_before = _table_totals(parties, kpi)
    _delete_subscribers(
        kpi,
        materialize_lookup(
            find_subscribers_to_erase(customer_ids, parties.read(), phones)
        ),
    )
    folders_left = kpi.purge()
    parties.delete(customer_ids)
    folders_left += parties.purge()
    for folder in folders_left:
        _log.warning(
            "%s may still hold erased rows; remove it to complete the erasure", folder
        )
    return ErasureResult(
        _compare_totals(totals_before, _table_totals(parties, kpi)), folders_left
    )


def find_subscribers_to_erase(
    customer_ids: DataFrame, parties: DataFrame, phones: DataFrame
) -> DataFrame:
    """Return the SIMs whose phone number belongs only to `customer_ids`, which must be distinct.

    Numbers shared with a party row that has an unlisted or null id are excluded.
    """
    phones_to_erase = (
        parties.join(
            broadcast_if_small(customer_ids.withColumn("listed", lit(True))),
            "id",
            "left",
        )
        .groupBy(phone_key("msisdn").alias("phone"))
        .agg(bool_and(col("listed").isNotNull()).alias("all_departed"))
        .filter("all_departed")
    )
    return phones.join(
        materialize_lookup(phones_to_erase), "phone", "left_semi"
    ).select("servedimsi")


def _delete_subscribers(kpi: Table, subscribers: DataFrame) -> None:
    if dates := kpi.partitions_of(
        kpi.read().join(subscribers, "servedimsi", "left_semi")
    ):
        remaining_rows = kpi.read(dates).join(subscribers, "servedimsi", "left_anti")
        kpi.replace(repartition_for_write(kpi, remaining_rows, dates), dates)


def _table_totals(parties: KeyedTable, kpi: Table) -> DataFrame:
    """Return the row count and volumes of each KPI date, and the row count of the party table."""
    row_count = count("*").alias("rows")
    volumes = (
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("vol_4g", "vol_5g")
    )
    kpi_totals = (
        kpi.read()
        .groupBy(lit("kpi").alias("table_name"), "date")
        .agg(row_count, *volumes)
    )
    party_totals = parties.read().agg(lit("party").alias("table_name"), row_count)
    return materialize(kpi_totals.unionByName(party_totals, allowMissingColumns=True))


def _compare_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    combined = before.withColumn("is_after", lit(0)).union(
        after.withColumn("is_after", lit(1))
    )
    is_after = col("is_after")
    return combined.groupBy("table_name", "date").agg(
        F.sum(col("rows") * (1 - is_after)).alias("rows_before"),
        F.sum(col("rows") * is_after).alias("rows_after"),
        *(F.sum(col(name) * is_after).alias(name) for name in ("vol_4g", "vol_5g")),
    )
