"""Audits for the format, completeness and timeliness of source files."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    inline,
    length,
    lit,
    median,
    min_by,
    octet_length,
    posexplode_outer,
    replace,
    sort_array,
    split,
    struct,
    substring_index,
    when,
    zip_with,
)

from mastlake.functions.numbers import or_zero, sum_where
from mastlake.functions.text import strip_quotes
from mastlake.functions.times import parse_strict_timestamp, floor_to
from mastlake.operators.calendar import fill_missing_days
from mastlake.plans.lookups import current_cells, with_cell
from mastlake.plans.usage import usage_records, valid_usage
from mastlake.schemas import FEEDS, Feed
from mastlake.sources.dataset import Dataset
from mastlake.sources.scratch import materialize
from mastlake.sources.staging import Staging

_LINE_KINDS = ("blank", "header", "short", "long", "good")
_SEQUENCE_BLOCK_SIZE = 4096


def audit_lines(lines: DataFrame, order: str = "line_no") -> DataFrame:
    """For each file of the four feeds, check whether the first line is a header and count the rest by kind."""
    line_kind = coalesce(
        *(when(col("feed") == feed.name, _classify_line(feed)) for feed in FEEDS)
    )
    first_line_kind = min_by("kind", order)
    line_counts = [
        (count_if(col("kind") == code) - (first_line_kind == code).cast("int")).alias(
            f"{name}_lines"
        )
        for code, name in enumerate(_LINE_KINDS)
    ]
    return (
        lines.filter(col("feed").isin([feed.name for feed in FEEDS]))
        .withColumn("kind", line_kind)
        .groupBy("feed", "file_name")
        .agg(
            (first_line_kind == _LINE_KINDS.index("header")).alias("has_header"),
            *line_counts,
        )
    )


def _classify_line(feed: Feed) -> Column:
    """Classify a line as an index into `_LINE_KINDS`. Integer codes, unlike strings, allow hash aggregation."""
    line = col("line_text")
    encode = _LINE_KINDS.index
    field_count = (
        octet_length(line) - octet_length(replace(line, lit(feed.separator))) + 1
    )
    return (
        when(btrim(line, lit(" \t")) == "", encode("blank"))
        .when(
            strip_quotes(substring_index(line, feed.separator, 1)) == feed.header_word,
            encode("header"),
        )
        .when(field_count == len(feed.columns), encode("good"))
        .when(field_count < len(feed.columns), encode("short"))
        .otherwise(encode("long"))
    )


def source_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate source files against their schemas, reporting headers and blank, short and long lines."""
    dataset = Dataset(spark, data_dir)
    return audit_lines(
        dataset.table("usage_file_lines").union(dataset.table("lookup_file_lines"))
    )


def profile_columns(staging: Staging) -> DataFrame:
    """Compute exact counts, max length and min/max values for every staging column, scanning each table once.

    Tables are unpivoted to (column, value) rows and aggregated, which takes two shuffles in total.
    Nulls make up most of the slot feed, so their count is derived from the row count to avoid shuffling them.
    """
    columns = [(feed.table, name) for feed in FEEDS for name in feed.columns]
    unpivoted_dfs = [
        df.selectExpr(f"array({', '.join(feed.columns)}) AS fields")
        .select(posexplode_outer("fields").alias("position", "value"))
        .filter("value IS NOT NULL OR position = 0")
        .select(
            col("position") + columns.index((feed.table, feed.columns[0])),
            "value",
            lit(1),
        )
        for feed, df in zip(FEEDS, staging)
    ]
    # Add a placeholder row per column so that columns with no values still appear in the profile.
    placeholders = staging.session.sparkSession.range(
        0, len(columns), numPartitions=1
    ).selectExpr("int(id) AS column_no", "string(NULL) AS value", "0 AS cells")
    value = col("value")
    row_count = F.max("counted").over(Window.partitionBy("table_name"))
    table_name, column_name = (
        split(lit(" ".join(names)), " ")[col("column_no")] for names in zip(*columns)
    )
    return (
        reduce(DataFrame.union, unpivoted_dfs, placeholders)
        .groupBy("column_no", "value")
        .agg(F.sum("cells").alias("cells"))
        .groupBy("column_no")
        .agg(
            F.sum("cells").alias("counted"),
            sum_where(value.isNotNull(), "cells").alias("filled"),
            sum_where(value == "", "cells").alias("empty_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
        .withColumns({"table_name": table_name, "column_name": column_name})
        .withColumn("row_count", row_count)
        .select(
            "table_name",
            "column_name",
            "row_count",
            (col("row_count") - col("filled")).alias("null_count"),
            "empty_count",
            "distinct_count",
            "max_length",
            "min_value",
            "max_value",
        )
    )


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every staging column to detect shifted, empty or changed source fields."""
    return profile_columns(Dataset(spark, data_dir).staging())


def compute_arrival_lag_stats(staging: Staging) -> DataFrame:
    """Compute exact lag statistics, in seconds from event time to insertion, per feed and usage day.

    Percentiles come from a histogram with one-second buckets, whose size does not grow with traffic.
    """
    insertion_ts = parse_strict_timestamp(col("insertion_dt"))
    usage_day = col("usage_ts").cast("date")
    lag = (insertion_ts - col("usage_ts")).cast("bigint")
    day_window = Window.partitionBy("feed", "usage_day")

    def percentile(percent: int) -> Column:
        return F.min(when(col("up_to") * 100 >= col("total") * percent, col("lag")))

    return (
        valid_usage(staging)
        .groupBy("feed", usage_day.alias("usage_day"), lag.alias("lag"))
        .agg(
            count("*").alias("records"),
            count_if(insertion_ts.cast("date") > usage_day).alias("late"),
        )
        .dropna(subset="lag")
        .withColumn("up_to", F.sum("records").over(day_window.orderBy("lag")))
        .withColumn("total", F.sum("records").over(day_window))
        .groupBy("feed", "usage_day")
        .agg(
            F.sum("records").alias("records"),
            F.sum("late").alias("late_records"),
            percentile(50).alias("median_lag"),
            percentile(95).alias("p95_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late usage records arrive in staging, to decide when a day's KPI is complete."""
    return compute_arrival_lag_stats(Dataset(spark, data_dir).staging())


def find_sequence_gaps(session_df: DataFrame) -> DataFrame:
    """Return the ranges of missing sequence numbers between 1 and each connection's maximum.

    Numbers are collected in blocks of bounded size, so even a very long connection is spread across tasks.
    """
    connection_keys = ["servedimsi", "chargingid"]
    raw_seq_num = col("recordsequencenumber")
    seq_num = when(raw_seq_num.rlike(r"^[0-9]{1,9}\z"), raw_seq_num.cast("bigint"))
    block_window = Window.partitionBy(*connection_keys).orderBy("block")
    prev_block_max = or_zero(F.lag(array_max("numbers")).over(block_window))
    gaps = zip_with(
        array_prepend("numbers", col("before_block")),
        "numbers",
        lambda prev, curr: struct(
            (prev + 1).alias("gap_from"), (curr - 1).alias("gap_to")
        ),
    )
    return (
        session_df.select(*connection_keys, seq_num.alias("number"))
        .filter("servedimsi != '' AND chargingid != '' AND number > 0")
        .groupBy(
            *connection_keys,
            floor_to(col("number"), _SEQUENCE_BLOCK_SIZE).alias("block"),
        )
        .agg(sort_array(collect_set("number")).alias("numbers"))
        .withColumn("before_block", prev_block_max)
        .select(*connection_keys, inline(gaps))
        .withColumn("missing", col("gap_to") - col("gap_from") + 1)
        .filter(col("missing") > 0)
    )


def session_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing session records from gaps in each connection's sequence numbers."""
    return find_sequence_gaps(Dataset(spark, data_dir).table("session_usage"))


def find_anomalous_days(
    records: DataFrame, cells: DataFrame, factor: int = 3
) -> DataFrame:
    """Return the days when a province's record count is above `factor` or below 1/`factor` times its median."""
    daily_counts = materialize(
        with_cell(records, cells, "wilaya")
        .groupBy("wilaya", "usage_day")
        .agg(count("*").alias("records"))
        .dropna()
    )
    observed = col("records") + 1
    baseline = col("typical") + 1
    return (
        fill_missing_days(daily_counts, "wilaya", daily_counts.select("usage_day"))
        .withColumn("typical", median("records").over(Window.partitionBy("wilaya")))
        .filter((observed > baseline * factor) | (observed * factor < baseline))
        .withColumn("ratio", observed / baseline)
    )


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drops or spikes in daily records per province, e.g. from outages, missing or duplicate files, or crowds."""
    return find_anomalous_days(
        usage_records(spark, data_dir), current_cells(spark, data_dir)
    )
