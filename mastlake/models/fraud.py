"""Score SIMs for anomalous usage. Detection is unsupervised because no fraud labels are available.

A resold line or gateway has heavy traffic at all hours; a cloned SIM appears in several devices
and in distant locations at the same time; a SIM farm runs many SIMs through one device.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    hour,
    lit,
    log1p,
    percentile,
    sqrt,
    struct,
    when,
)

from mastlake.functions.geo import cartesian_km
from mastlake.operators.joins import materialize_lookup
from mastlake.plans.lookups import current_cells, with_cell
from mastlake.plans.usage import usage_records
from mastlake.sources.scratch import materialize

SIGNALS = (
    "records_per_day",
    "volume_per_day",
    "hours_per_day",
    "far_apart_hours",
    "devices",
    "sims_on_device",
)
SUSPECT_SCORE = 4.0

# Impossible-travel threshold: too far to cover by ground within one clock hour.
_FAR_APART_KM = 300
# Minimum spread for near-constant signals: one score unit per factor of about 1.5.
_MIN_SPREAD = 0.4


def fraud_signals(records: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute the `SIGNALS` for each SIM. Records with a null timestamp count as one extra hour and day."""
    cell_positions = cells.withColumns(cartesian_km(col("longitude"), col("latitude")))
    records = records.dropna(subset="servedimsi")
    extent_km = sqrt(sum(F.pow(F.max(axis) - F.min(axis), 2) for axis in "xyz"))
    usage_signals = (
        with_cell(records, cell_positions, *"xyz")
        .groupBy("servedimsi", "usage_day", hour("usage_ts"))
        .agg(
            count("*").alias("records"),
            F.sum("volume").alias("volume"),
            extent_km.alias("extent_km"),
        )
        .repartition("servedimsi")
        .groupBy("servedimsi", "usage_day")
        .agg(
            F.sum("records").alias("records"),
            F.sum("volume").alias("volume"),
            count("*").alias("hours"),
            count_if(col("extent_km") > _FAR_APART_KM).alias("far_apart_hours"),
        )
        .groupBy("servedimsi")
        .agg(
            (F.sum("records") / count("*")).alias("records_per_day"),
            (F.sum("volume") / count("*")).alias("volume_per_day"),
            (F.sum("hours") / count("*")).alias("hours_per_day"),
            F.sum("far_apart_hours").alias("far_apart_hours"),
        )
    )
    sim_device_pairs = materialize(
        records.select("servedimsi", "device").distinct().dropna()
    )
    device_signals = (
        sim_device_pairs.join(
            materialize_lookup(sim_device_pairs.groupBy("device").count()), "device"
        )
        .groupBy("servedimsi")
        .agg(count("*").alias("devices"), F.max("count").alias("sims_on_device"))
    )
    return usage_signals.join(device_signals, "servedimsi", "left").fillna(0)


def score_outliers(signals: DataFrame) -> DataFrame:
    """Add `score` (distance above baseline usage), `is_suspect` and `reason` (the top contributing signal).

    Each signal is standardized on a log scale using its median and the spread from the median to the
    84th percentile. Unlike the mean and variance, these are robust to the outliers caused by fraud.
    """
    signals = materialize(signals)
    log_signals = {name: log1p(greatest(name, lit(0))) for name in SIGNALS}
    # Rounding to two decimals keeps cardinality low, so exact percentiles need little memory.
    baseline = signals.agg(
        *(
            percentile(F.round(log_col, 2), [0.5, 0.84])
            for log_col in log_signals.values()
        )
    ).first()
    z_scores = {}
    for (name, log_col), percentiles in zip(log_signals.items(), baseline):
        median, p84 = percentiles or (0.0, 0.0)
        z_scores[name] = greatest(
            (F.round(log_col, 2) - median) / max(p84 - median, _MIN_SPREAD), lit(0.0)
        )
    top_signal = greatest(
        *(struct(value, lit(name).alias("signal")) for name, value in z_scores.items())
    )
    return (
        signals.withColumn(
            "score", sqrt(sum(F.pow(value, 2) for value in z_scores.values()))
        )
        .withColumn("is_suspect", col("score") >= SUSPECT_SCORE)
        .withColumn("reason", when(col("score") > 0, top_signal["signal"]))
    )


def fraud_suspect_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each SIM's deviation from normal usage to flag fraud such as resold lines or cloned SIMs."""
    return score_outliers(
        fraud_signals(usage_records(spark, data_dir), current_cells(spark, data_dir))
    )
