"""Audits for volume that is dropped, overcounted, misparsed or unbilled between staging and the KPI."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    nvl2,
    size,
    when,
)

from mastlake.functions.numbers import (
    clean_comma_volume,
    clean_dot_volume,
    null_safe_sum,
    slot_values,
    sum_where,
)
from mastlake.operators.joins import broadcast_if_small
from mastlake.plans.enrichment import group_usage, weight_by_cells, weight_by_offers
from mastlake.plans.lookups import cell_lookup, offer_lookup, offers_by_feed
from mastlake.plans.usage import (
    HEADER_VALUES,
    is_valid_record,
    measure_sessions,
    measure_slots,
    typed_records,
    valid_usage,
)
from mastlake.schemas import SESSION, SLOT, Feed
from mastlake.sources.dataset import Dataset
from mastlake.sources.staging import Staging
from mastlake.sources.tables import Table
from mastlake.sources.warehouse import Warehouse

QUARANTINE = "usage_quarantine"

_QUARANTINE_SCHEMA = "feed string, outcome string, volume bigint, record string"
_DIRECTIONS = ("uplink", "downlink")


def _rejection_reason(feed: Feed) -> Column:
    """Return the reason a raw row of `feed` is invalid, or null if it is a valid record."""
    header_values = HEADER_VALUES[feed.name]
    is_header = reduce(
        or_, (col(name) == value for name, value in header_values.items())
    )
    return when(is_header, "header").when(
        reduce(or_, map(isnull, header_values)), "missing_field"
    )


def _with_outcome(df: DataFrame, offers: DataFrame, is_accepted: Column) -> DataFrame:
    known_offers = (
        offer_lookup(offers)
        .select("offering_id", lit(True).alias("is_known"))
        .distinct()
    )
    offer_outcome = (
        when(is_accepted, "accepted")
        .when(col("is_known"), "line_type")
        .otherwise("no_offer")
    )
    joined_df = df.join(broadcast_if_small(known_offers), "offering_id", "left")
    return joined_df.withColumn("outcome", coalesce("flaw", offer_outcome))


def _get_raw_feeds(
    staging: Staging,
) -> list[tuple[Feed, DataFrame, Callable[[DataFrame], DataFrame]]]:
    return [
        (SESSION, staging.session, measure_sessions),
        (SLOT, staging.slot, measure_slots),
    ]


def find_dropped_usage(staging: Staging) -> DataFrame:
    """Return the raw rows that the KPI drops, with `feed`, `outcome`, `volume` and the full `record` as JSON.

    The anti join runs first, so volume parsing and serialization only apply to those few wide rows.
    """
    feed_offers = broadcast_if_small(
        offers_by_feed(staging.offers).selectExpr("feed", "offering_id AS offer")
    )
    dfs = []
    for feed, raw_df, measure in _get_raw_feeds(staging):
        join_condition = (col("feed") == feed.name) & (
            col("offer") == col("offering_id")
        )
        dropped_df = measure(
            raw_df.join(
                feed_offers, join_condition & is_valid_record(feed.name), "left_anti"
            )
        )
        record = expr(f"to_json(struct({', '.join(feed.columns)})) AS record")
        dfs.append(
            dropped_df.select(
                "feed",
                "offering_id",
                _rejection_reason(feed).alias("flaw"),
                *_DIRECTIONS,
                record,
            )
        )
    classified_df = _with_outcome(
        reduce(DataFrame.union, dfs), staging.offers, lit(False)
    )
    return classified_df.select(
        "feed", "outcome", null_safe_sum(*_DIRECTIONS).alias("volume"), "record"
    )


def build_usage_ledger(staging: Staging) -> DataFrame:
    """Aggregate the raw row count, raw `volume` and the KPI's `counted_volume` per feed and outcome.
    Duplicate lookup keys inflate `counted_volume` through join fan-out."""
    dfs = [
        measure(raw_df).select(
            "feed",
            "offering_id",
            "cell_id",
            _rejection_reason(feed).alias("flaw"),
            *_DIRECTIONS,
        )
        for feed, raw_df, measure in _get_raw_feeds(staging)
    ]
    volume = null_safe_sum(*_DIRECTIONS)
    grouped_df = group_usage(reduce(DataFrame.union, dfs), "flaw")
    grouped_df = grouped_df.withColumns({"records": col("rows"), "volume": volume})
    weighted_df = weight_by_offers(
        weight_by_cells(grouped_df, staging.cells), staging.offers
    )
    return (
        _with_outcome(weighted_df, staging.offers, col("rows") > 0)
        .groupBy("feed", "outcome")
        .agg(
            F.sum("records").alias("records"),
            F.sum("volume").alias("volume"),
            sum_where(col("outcome") == "accepted", volume).alias("counted_volume"),
        )
    )


def quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table of raw records dropped by the KPI, as of the latest ledger run."""
    return warehouse.table(QUARANTINE, _QUARANTINE_SCHEMA)


def run_volume_ledger(warehouse: Warehouse, staging: Staging) -> DataFrame:
    """Overwrite `usage_quarantine` with the records that the KPI drops and return the ledger."""
    quarantine_table(warehouse).replace(find_dropped_usage(staging).hint("rebalance"))
    return build_usage_ledger(staging)


def volume_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged record counts and volumes with the KPI, by outcome (accepted or rejection reason)."""
    return run_volume_ledger(
        Warehouse.scratch(spark), Dataset(spark, data_dir).staging()
    )


def find_lookup_key_violations(staging: Staging) -> DataFrame:
    """Return the referenced offer and cell ids that do not match exactly one lookup row, with their traffic."""
    offers = offer_lookup(staging.offers).select(lit("offer"), "offering_id")
    cells = cell_lookup(staging.cells).select(lit("cell"), "cell_id")
    join_keys = ["lookup", "key_value"]
    lookup_counts = (
        offers.union(cells)
        .toDF(*join_keys)
        .groupBy(*join_keys)
        .agg(count("*").alias("lookup_rows"))
    )
    referenced_keys = expr("stack(2, 'offer', offering_id, 'cell', cell_id)").alias(
        *join_keys
    )
    return (
        typed_records(valid_usage(staging))
        .select(referenced_keys, "servedimsi", "volume")
        .dropna(subset="key_value")
        .join(broadcast_if_small(lookup_counts), join_keys, "left")
        .fillna(0, "lookup_rows")
        .filter(col("lookup_rows") != 1)
        .groupBy(*join_keys, "lookup_rows")
        .agg(
            count("*").alias("records"),
            F.sum("volume").alias("volume"),
            count_distinct("servedimsi").alias("subscribers"),
        )
    )


def lookup_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report referenced offer and cell ids with missing or duplicate lookup rows, and the affected traffic."""
    return find_lookup_key_violations(Dataset(spark, data_dir).staging())


def classify_volume_text(staging: Staging) -> DataFrame:
    """Count the volume fields of all rows by parse result, with the minimum value of each kind as an example."""
    session_df = staging.session.select(
        *(array(f"datavolumefbc{name}").alias(name) for name in _DIRECTIONS)
    )
    slot_df = staging.slot.select(
        *(slot_values(f"datavolume{name}").alias(name) for name in _DIRECTIONS)
    )
    return (
        _classify_volume_fields(
            "session", session_df, clean_dot_volume("text"), r"\.00"
        )
        .union(
            _classify_volume_fields("slot", slot_df, clean_comma_volume("text"), ",00")
        )
        .groupBy("feed", "direction", "kind")
        .agg(F.sum("fields").alias("fields"), F.min("text").alias("example"))
    )


def _classify_volume_fields(
    feed: str, volumes: DataFrame, parsed_volume: Column, suffix_pattern: str
) -> DataFrame:
    """Explode the `uplink` and `downlink` arrays into one row per field, labeled with its `kind`.

    The many nulls in each array are collapsed into a single row, with their count in `fields`.
    """
    text = col("text")
    kind = (
        when(text.isNull(), "null")
        .when(text == "", "empty")
        .when(col("number").isNull(), "unreadable")
        .when(col("number") < 0, "negative")
        .when(text.rlike(rf"^[0-9]+({suffix_pattern})?\z"), "clean")
        .otherwise("irregular")
    )
    return (
        volumes.unpivot([], list(_DIRECTIONS), "direction", "texts")
        .withColumn("filled", array_compact("texts"))
        .withColumn("nulls", size("texts") - size("filled"))
        .select(
            "direction",
            "nulls",
            explode(array_append("filled", lit(None))).alias("text"),
        )
        .withColumns({"number": parsed_volume, "fields": nvl2(text, lit(1), "nulls")})
        .filter(col("fields") > 0)
        .select(
            lit(feed).alias("feed"), "direction", kind.alias("kind"), "text", "fields"
        )
    )


def volume_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the volume fields that the KPI's lenient numeric parsing silently zeroes or alters."""
    return classify_volume_text(Dataset(spark, data_dir).staging())


def compute_rating_gaps(session_df: DataFrame) -> DataFrame:
    """Compare carried and charged volume per rating group, using records whose four volume fields all parse."""
    carried, charged = (
        clean_dot_volume(f"datavolume{kind}uplink")
        + clean_dot_volume(f"datavolume{kind}downlink")
        for kind in ("gprs", "fbc")
    )
    volume_diff = col("carried") - col("charged")
    return (
        session_df.filter(is_valid_record("session"))
        .select("ratinggroup", carried.alias("carried"), charged.alias("charged"))
        .groupBy("ratinggroup")
        .agg(
            count("*").alias("records"),
            count(volume_diff).alias("comparable"),
            sum_where(volume_diff.isNotNull(), "carried").alias("carried"),
            sum_where(volume_diff.isNotNull(), "charged").alias("charged"),
            count_if(volume_diff > 0).alias("undercharged"),
            sum_where(volume_diff > 0, volume_diff).alias("unrated"),
        )
    )


def unrated_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare carried volume with the charged volume that the KPI reports, to find unbilled traffic."""
    return compute_rating_gaps(Dataset(spark, data_dir).table("session_usage"))
