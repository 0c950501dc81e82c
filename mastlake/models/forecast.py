"""Forecast next week's daily data volume per province.

A few weeks of history from one province are too noisy to estimate weekly seasonality, so a pooled regression
fits seasonality and trend across all provinces. Each province's level is then a weighted median, which is
robust to one-day outages and traffic spikes. All history is used, with recent days weighted most.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    exp,
    greatest,
    lag,
    least,
    lit,
    ln,
    median,
    pmod,
    sqrt,
    try_divide,
    when,
)

from mastlake.dates import DEFAULT_CUTOFF, parse_date
from mastlake.functions.numbers import or_zero
from mastlake.models.linear import linear_predictor
from mastlake.operators.calendar import fill_missing_days
from mastlake.plans.lookups import current_cells, with_cell
from mastlake.plans.usage import usage_records
from mastlake.sources.scratch import materialize

# Half-lives, in days, of the recency weights used to estimate seasonality and each province's level.
SEASONALITY_HALF_LIFE = 56
LEVEL_HALF_LIFE = 10
# For training, daily volumes are clipped to within this factor of the province's median.
_OUTLIER_FACTOR = 3


def daily_volumes(records: DataFrame, cells: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate daily record counts and volume for each province seen before `cutoff`, covering every
    `day` offset from the start of the history (negative) through the forecast week (0 to 6).
    """
    totals = (
        with_cell(records, cells, "wilaya")
        .groupBy("wilaya", datediff("usage_day", lit(cutoff)).alias("day"))
        .agg(count("*").alias("records"), F.sum("volume").alias("volume"))
        .dropna()
        .withColumn("first_day", F.min("day").over(Window.partitionBy("wilaya")))
        .filter(col("first_day") < 0)
        .drop("first_day")
    )
    totals = materialize(totals)
    days = totals.agg(least(F.min("day"), lit(-7)).alias("first")).selectExpr(
        "explode(sequence(first, 6)) AS day"
    )
    return materialize(fill_missing_days(totals, "wilaya", days))


def _recency_weight(half_life: int) -> Column:
    """Return an exponential decay weight: 1 on or after the cutoff, halving every `half_life` days before it."""
    return F.pow(2.0, least("day", lit(0)) / half_life)


def _with_seasonality(volumes: DataFrame) -> DataFrame:
    """Add `rhythm`, the multiplicative day-of-week and trend factor shared by all provinces."""
    day = col("day")
    log_volume = when((day < 0) & (col("volume") > 0), ln("volume"))
    max_deviation = ln(lit(_OUTLIER_FACTOR))
    deviation = col("log_volume") - median("log_volume").over(
        Window.partitionBy("wilaya")
    )
    median_records = median("records").over(Window.partitionBy("wilaya"))
    weekday_indicators = [
        (pmod(day, lit(7)) == weekday).cast("double") for weekday in range(7)
    ]
    # The trend is fitted up to the cutoff but not extrapolated beyond it.
    with_features = volumes.withColumn(
        "features", array(*weekday_indicators, _recency_weight(SEASONALITY_HALF_LIFE))
    )
    training_data = (
        with_features.withColumns(
            {"features": array_to_vector("features"), "log_volume": log_volume}
        )
        .dropna(subset="log_volume")
        .withColumn("label", greatest(-max_deviation, least(deviation, max_deviation)))
        .withColumn(
            "weight", sqrt(median_records) * _recency_weight(SEASONALITY_HALF_LIFE)
        )
    )
    if training_data.filter(col("label") * col("weight") != 0).isEmpty():
        return volumes.withColumn("rhythm", lit(1.0))
    model = LinearRegression(weightCol="weight", regParam=0.01, solver="normal").fit(
        training_data
    )
    return with_features.withColumn(
        "rhythm", exp(linear_predictor("features", model.coefficients, model.intercept))
    )


def forecast_volumes(records: DataFrame, cells: DataFrame, cutoff: date) -> DataFrame:
    """Return the seven-day `forecast` from `cutoff`, with `actual` and the previous week's volume as `naive`."""
    day = col("day")
    province_window = Window.partitionBy("wilaya")
    has_history = F.max(col("records") > 0).over(province_window.orderBy("day"))
    weight = when(has_history & (day < 0), _recency_weight(LEVEL_HALF_LIFE))
    level_window = province_window.orderBy("level", "day")
    full_window = level_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    in_upper_half = col("weight").isNotNull() & (
        2 * F.sum("weight").over(level_window) >= F.sum("weight").over(full_window)
    )
    median_level = F.min(when(col("in_upper_half"), col("level"))).over(province_window)
    return (
        _with_seasonality(daily_volumes(records, cells, cutoff))
        .withColumns({"weight": weight, "level": try_divide("volume", "rhythm")})
        .withColumn("in_upper_half", in_upper_half)
        .select(
            "wilaya",
            date_add(lit(cutoff), day).alias("usage_day"),
            col("volume").alias("actual"),
            lag("volume", 7).over(province_window.orderBy("day")).alias("naive"),
            greatest(or_zero(median_level) * col("rhythm"), lit(0.0)).alias("forecast"),
        )
        .filter(col("usage_day") >= cutoff)
    )


def wilaya_traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff: date | str = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each province's daily volume for the week starting at `cutoff`, for capacity planning."""
    records = usage_records(spark, data_dir)
    cells = current_cells(spark, data_dir)
    return forecast_volumes(records, cells, parse_date(cutoff))
