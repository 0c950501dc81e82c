"""Behavioural segmentation: cluster subscribers by usage and impute missing marketing segments."""

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    greatest,
    isnull,
    lit,
    ln,
    log2,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from mastlake.functions.evaluation import with_pushdown_barrier
from mastlake.functions.text import phone_key
from mastlake.functions.times import is_night, is_office_hours
from mastlake.models.linear import linear_predictor
from mastlake.operators.ranking import number_rows
from mastlake.plans.usage import is_session, usage_records
from mastlake.sources.dataset import Dataset
from mastlake.sources.scratch import materialize

_USAGE_FEATURES = ("log_volume", "uplink_share", "night_share")
_SUBSCRIBERS_PER_TASK = 250_000
# A standard deviation this small is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-9


def _share(condition: Column) -> Column:
    return count_if(condition) / count("*")


def build_usage_features(records: DataFrame) -> DataFrame:
    """Compute the log of the mean record volume, the uplink share and the night share per subscriber."""
    return (
        records.select(
            with_pushdown_barrier(
                "servedimsi", "usage_ts", "uplink", "downlink", "volume"
            )
        )
        .dropna(subset=["servedimsi", "usage_ts"])
        .filter("volume > 0 AND uplink >= 0 AND downlink >= 0")
        .groupBy("servedimsi")
        .agg(
            ln(F.sum("volume") / count("*")).alias("log_volume"),
            (F.sum("uplink") / F.sum("volume")).alias("uplink_share"),
            _share(is_night("usage_ts")).alias("night_share"),
        )
    )


def cluster_usage_features(
    features_df: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a k-means `segment` based on the three usage features, standardized to mean 0 and variance 1."""
    features_df = materialize(features_df)
    stat_exprs = (array(F.mean(name), stddev_pop(name)) for name in _USAGE_FEATURES)
    num_subscribers, *feature_stats = features_df.agg(count("*"), *stat_exprs).first()
    if not num_subscribers:
        return features_df.withColumn("segment", lit(0))
    scaled_features = [
        (col(name) - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for name, (mean, stddev) in zip(_USAGE_FEATURES, feature_stats)
    ]
    # Initial centroids are sampled per partition, so partitioning and row order must depend only on the data.
    vectors_df = (
        features_df.repartition(
            num_subscribers // _SUBSCRIBERS_PER_TASK + 1, "servedimsi"
        )
        .sortWithinPartitions("servedimsi")
        .withColumn("features", array_to_vector(array(*scaled_features)))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    ).fit(vectors_df)
    return model.transform(vectors_df).drop("features")


def usage_segments(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Cluster subscribers into five behavioural segments by record volume, uplink share and night usage."""
    return cluster_usage_features(
        build_usage_features(usage_records(spark, data_dir)), seed=seed
    )


def build_phone_profiles(records: DataFrame) -> DataFrame:
    """Build a `profile` array of data usage features for each phone key."""

    def mean_log2(volume_col: str) -> Column:
        return F.sum(floor(log2(greatest(volume_col, lit(1))))) / count("*")

    profile = array(
        ln(count("*")),
        mean_log2("volume"),
        mean_log2("volume") - mean_log2("uplink"),
        _share(is_night("usage_ts")),
        _share(is_office_hours("usage_ts")),
        _share(is_session()),
    )
    return records.groupBy(phone_key("servedmsisdn").alias("phone")).agg(
        profile.alias("profile")
    )


def labelled_customers(party_extract: DataFrame) -> DataFrame:
    """Return (id, phone, label) for customers with exactly one distinct row; `?` and '' labels become null."""
    segment = col("segmentation_category")
    return (
        party_extract.dropna(subset="id")
        .distinct()
        .groupBy("id")
        .agg(
            count("*").alias("versions"),
            phone_key(F.max("contact_phone")).alias("phone"),
            F.max(when(~segment.isin("", "?"), segment)).alias("label"),
        )
        .filter(col("versions") == 1)
        .drop("versions")
    )


def predict_segments(
    party_extract: DataFrame, records: DataFrame, num_folds: int = 3, seed: int = 0
) -> DataFrame:
    """Predict unlabelled customers' segments from usage, with a model trained on all labelled customers.

    Labelled customers are split into folds, each predicted by a model trained on the other folds. These
    out-of-fold predictions indicate how reliable the imputed segments are.
    """
    # Materialize both sides so that skew join handling can split a phone number shared by many customers.
    customers = materialize(labelled_customers(party_extract)).join(
        materialize(build_phone_profiles(records)), "phone"
    )
    # Assign labelled rows to folds round-robin so that every fold has training data.
    labelled_df = number_rows(
        customers.dropna(subset="label"), [], [xxhash64(lit(seed), "id"), "id"]
    )
    fold_filters = [col("row_no") % num_folds == fold for fold in range(num_folds)]
    fold_predictions = (
        _predict(labelled_df.filter(in_fold), labelled_df.filter(~in_fold))
        for in_fold in fold_filters
    )
    return reduce(
        DataFrame.union,
        fold_predictions,
        _predict(customers.filter(isnull("label")), labelled_df),
    )


def _predict(customers: DataFrame, train_df: DataFrame) -> DataFrame:
    examples = train_df.select(
        array_to_vector("profile").alias("features"), "label"
    ).dropna(subset="label")
    indexer = StringIndexer(
        inputCol="label", outputCol="class", stringOrderType="alphabetAsc"
    ).fit(examples)
    labels = indexer.labels
    if len(labels) < 2:
        predicted = lit(labels[0] if labels else None).cast("string")
    else:
        regression = LogisticRegression(
            labelCol="class", family="multinomial", regParam=0.01, tol=1e-3
        )
        model = regression.fit(indexer.transform(examples))
        class_params = zip(
            labels, model.coefficientMatrix.toArray(), model.interceptVector
        )
        scores = (
            struct(
                linear_predictor("profile", weights, intercept),
                lit(label).alias("label"),
            )
            for label, weights, intercept in class_params
        )
        predicted = greatest(*scores)["label"]
    return customers.select("id", "label", predicted.alias("predicted"))


def party_segment_imputation(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Predict customers' marketing segments from the data usage of their phone numbers."""
    party_extract = Dataset(spark, data_dir).table("party_extract")
    return predict_segments(party_extract, usage_records(spark, data_dir), seed=seed)
