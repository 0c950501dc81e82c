"""Predict next week's 5G adoption and churn for each subscriber.

Both models train on earlier snapshots of the same features, whose next-week outcomes are already
known at the cutoff. No data dated on or after the cutoff leaks into features or training labels.
All such weeks are used for training, unless `training_weeks` limits them to the most recent ones.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    exp,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    last,
    lead,
    lit,
    log2,
    min_by,
    struct,
    when,
)

from mastlake.dates import DEFAULT_CUTOFF, parse_date
from mastlake.functions.numbers import sum_where
from mastlake.functions.text import device_model
from mastlake.models.linear import linear_predictor
from mastlake.operators.joins import broadcast_if_small, materialize_lookup
from mastlake.plans.lookups import (
    current_cells,
    current_offers,
    with_5g_site_flag,
    with_cell,
)
from mastlake.plans.usage import is_session, usage_records
from mastlake.sources.scratch import materialize

# Use only rates and recent counts: cumulative totals would drift between training and scoring snapshots.
_FEATURES = (
    "ln(1 + records_3d)",
    "ln(1 + records_7d)",
    "days_7d",
    "ln(least(idle_days, 14))",
    "ln(records / days)",
    "volume_bits / records",
    "sessions / records",
    "on_5g_sites / records",
    "on_5g_offers / records",
    "prepaid / records",
    "ln(handset_readiness)",
)


def daily_activity(
    records: DataFrame, offers: DataFrame, cells: DataFrame
) -> DataFrame:
    """Aggregate usage per subscriber and day, using integer totals so that sums are order-independent."""
    tariffs = broadcast_if_small(
        offers.select(col("ofr_id").alias("offering_id"), "line_type", "main_tp")
    )
    return (
        with_cell(records, with_5g_site_flag(cells), "on_5g_site")
        .join(tariffs, "offering_id", "left")
        .groupBy("servedimsi", "usage_day")
        .agg(
            count("*").alias("records"),
            count_if(is_session()).alias("sessions"),
            F.sum(floor(log2(greatest("volume", lit(1))))).alias("volume_bits"),
            count_if("on_5g_site").alias("on_5g_sites"),
            count_if(col("line_type") == "5G").alias("on_5g_offers"),
            count_if(col("main_tp").ilike("pre%")).alias("prepaid"),
            F.max(device_model("device").cast("int")).alias("model"),
        )
        .dropna(subset=["servedimsi", "usage_day"])
    )


def weekly_snapshots(
    activity: DataFrame, cutoff: date, training_weeks: int | None = None
) -> DataFrame:
    """Build each subscriber's `features` as of the cutoff and each earlier week (`weeks_ago`), with
    the labels `adopted` and `silent` for the seven days starting at each snapshot.

    An active week's running totals are reused for every snapshot until the next active week, so the
    cost is linear in the length of the history.
    """
    age_days = datediff(lit(cutoff), "usage_day")
    sum_cols = (
        "records",
        "sessions",
        "volume_bits",
        "on_5g_sites",
        "on_5g_offers",
        "prepaid",
    )
    weekly_totals = (
        activity.filter(age_days > -7)
        .groupBy("servedimsi", ceil(age_days / 7).cast("int").alias("week"))
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            count("*").alias("days"),
            sum_where(((age_days - 1) % 7) < 3, "records").alias("records_3d"),
            F.min(age_days).alias("age"),
            min_by("model", when(isnotnull("model"), age_days)).alias("model"),
        )
    )
    history_window = Window.partitionBy("servedimsi").orderBy(desc("week"))
    running_totals = weekly_totals.select(
        "servedimsi",
        struct("week", "age", "records", "records_3d", "days").alias("last"),
        lead(struct("week", "sessions")).over(history_window).alias("next"),
        *(F.sum(name).over(history_window).alias(name) for name in (*sum_cols, "days")),
        coalesce(last("model", ignorenulls=True).over(history_window), lit(-1)).alias(
            "model"
        ),
    )
    weeks_ago = col("weeks_ago")
    is_active_next_week = weeks_ago.eqNullSafe(col("next.week"))

    def get_last_week_value(name: str) -> Column:
        return when(weeks_ago + 1 == col("last.week"), col(f"last.{name}")).otherwise(0)

    snapshots = materialize(
        running_totals.filter("last.week > 0")
        .withColumn(
            "weeks_ago",
            explode(expr("sequence(coalesce(next.week, 0), last.week - 1)")),
        )
        .filter(lit(True) if training_weeks is None else weeks_ago <= training_weeks)
        .withColumns(
            {
                "records_3d": get_last_week_value("records_3d"),
                "records_7d": get_last_week_value("records"),
                "days_7d": get_last_week_value("days"),
                "idle_days": col("last.age") - 7 * weeks_ago,
                "adopted": is_active_next_week & (col("next.sessions") > 0),
                "silent": ~is_active_next_week,
            }
        )
        .drop("last", "next")
    )
    # 5G adoption rate per device model, smoothed so that rare models do not get exactly 0 or 1.
    adoption_rate = (count_if(col("sessions") > 0) + 0.2) / (count("*") + 2)
    readiness = snapshots.groupBy("weeks_ago", "model").agg(
        adoption_rate.alias("handset_readiness")
    )
    features = expr(f"array({', '.join(_FEATURES)})")
    return snapshots.join(
        materialize_lookup(readiness), ["weeks_ago", "model"]
    ).withColumn("features", features)


def _fit_and_score(snapshots: DataFrame, label_col: str) -> DataFrame:
    """Train on the earlier snapshots and predict the probability of `label_col` for the latest one."""
    train_df = snapshots.filter(col("weeks_ago") > 0).select(
        array_to_vector("features").alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    latest_df = snapshots.filter(col("weeks_ago") == 0)
    num_examples, num_positives = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if num_positives in (0, num_examples):
        # Fall back to a smoothed base rate when the training data has fewer than two classes.
        return latest_df.select(
            "servedimsi",
            label_col,
            lit((num_positives + 1) / (num_examples + 2)).alias("score"),
        )
    model = LogisticRegression(regParam=0.01).fit(train_df)
    log_odds = linear_predictor("features", model.coefficients, model.intercept)
    # Round for reproducibility: further digits depend on the order in which the training tasks finish.
    score = F.round(1 / (1 + exp(-log_odds)), 6)
    return latest_df.select("servedimsi", label_col, score.alias("score"))


def score_adoption(snapshots: DataFrame) -> DataFrame:
    """Predict the probability of 5G adoption next week for subscribers who have never used 5G."""
    return _fit_and_score(snapshots.filter(col("sessions") == 0), "adopted")


def score_churn(snapshots: DataFrame) -> DataFrame:
    """Predict the probability of no usage records next week for subscribers active last week."""
    return _fit_and_score(snapshots.filter(col("days_7d") > 0), "silent")


def _load_snapshots(
    spark: SparkSession, data_dir: str, cutoff: date | str, training_weeks: int | None
) -> DataFrame:
    inputs = (
        query(spark, data_dir)
        for query in (usage_records, current_offers, current_cells)
    )
    return weekly_snapshots(daily_activity(*inputs), parse_date(cutoff), training_weeks)


def adoption_propensity(
    spark: SparkSession,
    data_dir: str,
    cutoff: date | str = DEFAULT_CUTOFF,
    training_weeks: int | None = None,
) -> DataFrame:
    """Score non-5G subscribers' propensity to adopt 5G in the week starting at `cutoff`, for campaigns."""
    return score_adoption(_load_snapshots(spark, data_dir, cutoff, training_weeks))


def churn_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: date | str = DEFAULT_CUTOFF,
    training_weeks: int | None = None,
) -> DataFrame:
    """Score active subscribers' risk of having no usage in the week starting at `cutoff`."""
    return score_churn(_load_snapshots(spark, data_dir, cutoff, training_weeks))
