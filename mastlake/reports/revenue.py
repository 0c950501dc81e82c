"""Customer revenue by network technology."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, struct, when

from mastlake.functions.numbers import or_zero
from mastlake.functions.text import phone_key
from mastlake.plans.party import read_parties
from mastlake.plans.usage import is_session, usage_records
from mastlake.sources.dataset import Dataset
from mastlake.sources.warehouse import Warehouse
from mastlake.streaming.party import load_and_sync
from mastlake.streaming.payments import PAYMENT_STATE, sync_payments
from mastlake.streaming.runner import DRAIN


def revenue_by_use(
    parties_df: DataFrame, payment_state_df: DataFrame, usage_df: DataFrame
) -> DataFrame:
    """Aggregate customers, payers and settled revenue (in whole currency units) by usage class and segment.

    Customers are deduplicated to their lowest-sorting party row. Those with only payments are classed as `no_party`.
    """
    segment = col("segmentation_category")
    msisdn = col("msisdn")
    min_party_row = F.min(
        struct(segment.isNull(), segment, msisdn.isNull(), msisdn)
    ).alias("party")
    customers_df = (
        parties_df.dropna(subset="id")
        .groupBy("id")
        .agg(min_party_row)
        .join(payment_state_df, "id", "full")
    )
    # Pre-aggregate so that phone numbers shared by many customers do not skew the join.
    phone_totals_df = customers_df.groupBy(
        col("party").isNull().alias("is_unknown"),
        "party.segmentation_category",
        phone_key("party.msisdn").alias("phone"),
    ).agg(
        count("*").alias("customers"),
        count_if(col("settled_payments") > 0).alias("payers"),
        F.sum(or_zero(col("settled_amount").cast("bigint"))).alias("revenue"),
    )
    active_df = usage_df.groupBy(phone_key("servedmsisdn").alias("phone")).agg(
        bool_or(is_session()).alias("on_5g")
    )
    on_5g = col("on_5g")
    usage_class = (
        when(col("is_unknown"), "no_party")
        .when(on_5g, "5G")
        .when(~on_5g, "older")
        .otherwise("no_usage")
    )
    return (
        phone_totals_df.join(active_df, "phone", "left")
        .groupBy(usage_class.alias("usage_class"), segment)
        .agg(*(F.sum(name).alias(name) for name in ("customers", "payers", "revenue")))
        .withColumn("revenue_per_customer", col("revenue") / col("customers"))
    )


def revenue_by_5g_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report settled revenue per customer by segment for 5G users, legacy technology users and all others."""
    dataset = Dataset(spark, data_dir)
    warehouse = load_and_sync(dataset, Warehouse.scratch(spark))
    sync_payments(
        dataset.payment_topic(),
        warehouse,
        warehouse.checkpoint(PAYMENT_STATE),
        DRAIN,
        "earliest",
    )
    return revenue_by_use(
        read_parties(warehouse),
        warehouse.read(PAYMENT_STATE),
        usage_records(spark, data_dir),
    )
