"""Read and normalize the session and slot usage feeds.

The session feed has one volume per record and is classified as 5G. The slot feed covers legacy
technologies and splits each record's traffic across up to 50 time slots.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    get,
    is_valid_utf8,
    lit,
    posexplode_outer,
    when,
)

from mastlake.functions.numbers import (
    clean_comma_volume,
    clean_dot_volume,
    null_safe_sum,
    or_zero,
    sum_slots,
)
from mastlake.functions.text import device_id, empty_to_null, fingerprint, phone_key
from mastlake.functions.times import parse_strict_timestamp
from mastlake.operators.ranking import most_frequent
from mastlake.schemas import (
    BUSY_SLOTS,
    FIELDS_PER_SLOT,
    SESSION_CONTENT_COLUMNS,
    SLOT_COUNT,
    USAGE_TIME,
)
from mastlake.sources.dataset import Dataset
from mastlake.sources.staging import Staging

# Required columns for each feed, mapped to the values that identify an embedded header row.
HEADER_VALUES = {
    "session": {"timeoffirstusage": "timeOfFirstUsage"},
    "slot": {"offering_id": "OFFERING_ID", "file_arriving_date": "File_Arriving_Date"},
}

# `causeforrecclosing` codes that terminate a connection; any other code marks a partial record.
CAUSE_NORMAL_CLOSE = "0"
CAUSE_DROPPED = "4"

_IDENTIFIERS = ("servedimsi", "servedmsisdn", "offering_id", "cell_id", "chargingid")
_SHARED_COLUMNS = (*_IDENTIFIERS, "causeforrecclosing", "insertion_dt")
_MEASURES = ("feed", "device", "usage_ts", "uplink", "downlink")


def is_session() -> Column:
    """Return a predicate matching parsed session feed records, which represent 5G usage."""
    return col("feed") == "session"


def is_valid_record(feed: str) -> Column:
    """Return a predicate that excludes a raw feed's header rows and rows with a null required column."""
    return reduce(
        and_,
        (
            col(name) != header_value
            for name, header_value in HEADER_VALUES[feed].items()
        ),
    )


def measure_sessions(rows: DataFrame) -> DataFrame:
    """Add feed, device, timestamp and volume columns to raw session rows; unparseable volumes become null."""
    return rows.withColumns(
        {
            "feed": lit("session"),
            "device": device_id(col("servedimeisv")),
            "usage_ts": parse_strict_timestamp(col(USAGE_TIME["session"])),
            "uplink": clean_dot_volume("datavolumefbcuplink"),
            "downlink": clean_dot_volume("datavolumefbcdownlink"),
        }
    )


def measure_slots(rows: DataFrame) -> DataFrame:
    """Add feed, device, timestamp and volume columns to raw slot rows, summing the slots within each row."""
    return rows.withColumns(
        {
            "feed": lit("slot"),
            "device": device_id(col("servedimei")),
            "usage_ts": parse_strict_timestamp(col(USAGE_TIME["slot"])),
            "uplink": sum_slots("datavolumeuplink"),
            "downlink": sum_slots("datavolumedownlink"),
        }
    )


def valid_sessions(session_df: DataFrame) -> DataFrame:
    """Filter the raw session feed to valid records and parse them."""
    return measure_sessions(session_df.filter(is_valid_record("session")))


def valid_slots(slot_df: DataFrame) -> DataFrame:
    """Filter the raw slot feed to valid records and parse them."""
    return measure_slots(slot_df.filter(is_valid_record("slot")))


def valid_usage(staging: Staging) -> DataFrame:
    """Union the valid, parsed records of both feeds, leaving identifiers unchanged."""
    columns = (*_SHARED_COLUMNS, *_MEASURES)
    session_df = valid_sessions(staging.session)
    slot_df = valid_slots(staging.slot)
    return session_df.select(*columns).union(slot_df.select(*columns))


def typed_records(usage_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Normalize parsed records for analysis: empty strings become null and missing volumes become 0."""

    def nullify_empty(*names: str) -> list[Column]:
        return [empty_to_null(name).alias(name) for name in names]

    return usage_df.select(
        "feed",
        *nullify_empty("servedimsi", "servedmsisdn"),
        "device",
        *nullify_empty("offering_id", "cell_id", "chargingid"),
        "usage_ts",
        col("usage_ts").cast("date").alias("usage_day"),
        or_zero("uplink").alias("uplink"),
        or_zero("downlink").alias("downlink"),
        null_safe_sum("uplink", "downlink").alias("volume"),
        *extra_columns,
    )


def usage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the base table for the analyses: valid, typed records from both feeds, including duplicates."""
    return typed_records(valid_usage(Dataset(spark, data_dir).staging()))


def subscriber_phones(usage_df: DataFrame) -> DataFrame:
    """Return the most frequent `phone` key per servedimsi, breaking ties by the smallest key."""
    phones_df = usage_df.dropna(subset="servedimsi").withColumn(
        "phone", phone_key("servedmsisdn")
    )
    return most_frequent(phones_df, ["servedimsi"], "phone")


def explode_slots(slot_df: DataFrame) -> DataFrame:
    """Explode valid records into one row per slot that has a volume or a timestamp."""
    slot_fields = [
        ", ".join(f"{field}{slot_no}" for field in FIELDS_PER_SLOT)
        for slot_no in range(SLOT_COUNT)
    ]
    slot_exprs = [f"array({names})" for names in slot_fields]
    is_tail_null = f"coalesce({', '.join(slot_fields[BUSY_SLOTS:])}) IS NULL"
    array_expr = f"if({is_tail_null}, array({', '.join(slot_exprs[:BUSY_SLOTS])}), array({', '.join(slot_exprs)}))"
    id_columns = ("servedimsi", "chargingid", "cell_id")
    # Pack the slots into one column first so the row is narrow enough for whole-stage codegen downstream.
    return (
        slot_df.filter(is_valid_record("slot"))
        .selectExpr(*id_columns, f"{array_expr} AS slots")
        .select(*id_columns, posexplode_outer("slots").alias("slot_no", "slot"))
        .withColumns(
            {field: get("slot", index) for index, field in enumerate(FIELDS_PER_SLOT)}
        )
        .dropna(how="all", subset=FIELDS_PER_SLOT)
        .withColumns(
            {
                "start_ts": parse_strict_timestamp(col("ranstarttime")),
                "end_ts": parse_strict_timestamp(col("ranendtime")),
            }
        )
        .select(
            *(empty_to_null(name).alias(name) for name in id_columns),
            "slot_no",
            "start_ts",
            "end_ts",
            (col("end_ts") - col("start_ts")).cast("bigint").alias("seconds"),
            or_zero(clean_comma_volume("datavolumeuplink")).alias("uplink"),
            or_zero(clean_comma_volume("datavolumedownlink")).alias("downlink"),
        )
    )


def slot_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the slot feed and unpivot its 50 numbered column groups into traffic intervals."""
    return explode_slots(Dataset(spark, data_dir).table("slot_usage"))


def deduplicate_session_records(
    session_df: DataFrame, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate valid session records by content, across all deliveries and source files.

    Callers that need only some content or derived columns can list them in `required_columns`.
    Only those columns are then shuffled, along with a hash that identifies the full record.
    """
    valid_df = session_df.filter(is_valid_record("session"))
    if not required_columns:
        return valid_df.select(*SESSION_CONTENT_COLUMNS).distinct()
    # `fingerprint` cannot distinguish invalid UTF-8 bytes, so also hash the hex encoding of affected records.
    content = concat_ws(" ", *SESSION_CONTENT_COLUMNS)
    digest = fingerprint(
        *SESSION_CONTENT_COLUMNS, when(~is_valid_utf8(content), F.hex(content))
    )
    return (
        valid_df.withColumn("_digest", digest)
        .dropDuplicates([*required_columns, "_digest"])
        .drop("_digest")
    )


def stitch_connections(session_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated partial records into one row per data connection (servedimsi, chargingid)."""
    cause = col("causeforrecclosing")
    outcome = (
        when(bool_or(cause == CAUSE_DROPPED), "dropped")
        .when(bool_or(cause == CAUSE_NORMAL_CLOSE), "closed")
        .otherwise("open")
    )
    parsed_df = measure_sessions(session_df).withColumn(
        "change_ts", parse_strict_timestamp(col("changetime"))
    )
    cols = (
        "servedimsi",
        "chargingid",
        "cell_id",
        "usage_ts",
        "change_ts",
        "uplink",
        "downlink",
        "causeforrecclosing",
    )
    return (
        typed_records(
            deduplicate_session_records(parsed_df, cols),
            "change_ts",
            "causeforrecclosing",
        )
        .dropna(subset=["servedimsi", "chargingid"])
        .groupBy("servedimsi", "chargingid")
        .agg(
            count("*").alias("records"),
            F.sum("uplink").alias("uplink"),
            F.sum("downlink").alias("downlink"),
            count_distinct("cell_id").alias("cells"),
            F.min("usage_ts").alias("started"),
            F.max("change_ts").alias("ended"),
            outcome.alias("outcome"),
        )
    )


def charging_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct data connections from the session feed, with their total volume and outcome."""
    return stitch_connections(Dataset(spark, data_dir).table("session_usage"))
