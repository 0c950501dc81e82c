"""Score document toxicity with a convolutional network and filter using per-language thresholds.

The network is trained on a bounded sample of the labelled documents. All documents are then scored in
one pass, and the thresholds are calibrated on the full labelled set.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    length,
    lit,
    min_by,
    sequence,
    struct,
    xxhash64,
)

from mastlake.llm.convolution import Network, train, hash_words
from mastlake.llm.selection import (
    DOCUMENT_KEY_COLUMNS,
    select_with_document_key,
    filter_kept_documents,
)
from mastlake.llm.texts import map_texts, null_to_empty
from mastlake.operators.joins import join_null_safe, materialize_lookup
from mastlake.sources.scratch import materialize

SAMPLE_DOCUMENTS = 4000
SAMPLE_BYTES = 16 << 20

_THRESHOLD_STEPS = 100
# Regularization penalty, in misclassifications, for moving a threshold from 0.5 to either 0 or 1.
_THRESHOLD_PENALTY = 4.0


def classify_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Return doc_id, text_hash, lang, score (0 to 1), the language's threshold and `rejected` for each row.

    `labels` has doc_id and `toxic`; values other than 0 and 1 are ignored, and conflicts resolve to 1. Scores
    depend only on the text, and a text with no known words scores the same as an empty one.
    Null is calibrated as its own language; languages without labels default to a threshold of 0.5. If either
    class has no examples, all texts get the same score, which is below 0.5 unless all examples are toxic.
    """
    labels = materialize(
        labels.filter(col("toxic").isin(0, 1))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    network, sample = fit_network(documents, labels, sample_documents, sample_bytes)
    scores = materialize(
        score_texts(select_with_document_key(documents, "lang"), network)
    )
    labelled = scores.join(labels, "doc_id").join(
        broadcast(sample), ["text_hash", "toxic"], "left"
    )
    thresholds = calibrate(
        labelled.withColumn("score", coalesce("score_if_new", "score"))
    )
    threshold = coalesce("threshold", lit(0.5))
    return join_null_safe(
        scores, materialize_lookup(thresholds), ["lang"], "left"
    ).select(
        *DOCUMENT_KEY_COLUMNS,
        "lang",
        "score",
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("rejected")
    )


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the documents rejected by `classify_toxicity`, preserving all columns."""
    return filter_kept_documents(
        documents,
        classify_toxicity(documents, labels).withColumn("kept", ~col("rejected")),
    )


def fit_network(
    documents: DataFrame, labels: DataFrame, sample_documents: int, sample_bytes: int
) -> tuple[Network, DataFrame]:
    """Train the network on a sample of `labels`, which must have one row per id.

    Return the network and the sample's text_hash, toxic and score_if_new columns.
    """
    sample = _sample_training_texts(
        documents, labels, sample_documents // 2, sample_bytes // 2
    )
    hashed_texts = [hash_words(text.as_py()) for text in sample["text"]]
    network, scores = train(
        hashed_texts, sample["toxic"].to_numpy(), labels.agg(avg("toxic")).first()[0]
    )
    scored_sample = sample.drop_columns("text").append_column(
        "score_if_new", pa.array(scores, pa.float64())
    )
    return network, documents.sparkSession.createDataFrame(scored_sample)


def _sample_training_texts(
    documents: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> pa.Table:
    """Sample distinct, untruncated texts by hash, up to `max_texts` and `max_bytes` per class."""
    clean_labels, toxic_labels = (
        labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_texts)
        for label in (0, 1)
    )
    candidates = materialize(
        select_with_document_key(documents)
        .join(broadcast(clean_labels.union(toxic_labels)), "doc_id")
        .select("toxic", "text_hash", null_to_empty().cast("binary").alias("text"))
        .filter(length("text") <= max_bytes)
        .distinct()
    )
    window = Window.partitionBy("toxic").orderBy("text_hash")
    within_limits = (F.sum(length("text")).over(window) <= max_bytes) & (
        count("*").over(window) <= max_texts
    )
    sampled_keys = candidates.select(
        "toxic", "text_hash", within_limits.alias("fits")
    ).filter("fits")
    sample = candidates.join(
        broadcast(sampled_keys), ["toxic", "text_hash"], "left_semi"
    ).toArrow()
    return sample.sort_by([("text_hash", "ascending"), ("toxic", "ascending")])


def score_texts(rows: DataFrame, network: Network) -> DataFrame:
    """Replace `text` with the network's `score`. The broadcast network has a fixed size of about 5 MB."""
    broadcast_network = rows.sparkSession.sparkContext.broadcast(tuple(network))

    def score_chunk(texts: list[bytes]) -> list[np.ndarray]:
        local_network = Network(*broadcast_network.value)
        return [np.array([local_network.score(hash_words(text)) for text in texts])]

    return map_texts(rows, score_chunk, "score double")


def calibrate(labelled: DataFrame) -> DataFrame:
    """Compute (lang, threshold) from (lang, score, toxic) rows, minimizing misclassifications in steps of 0.01.

    Thresholds are regularized toward 0.5 to avoid overfitting languages with few labels.
    """
    histogram = labelled.groupBy(
        "lang", "toxic", floor(col("score") * _THRESHOLD_STEPS).alias("bin")
    ).count()
    is_misclassified = (col("bin") >= col("step")) != (col("toxic") == 1)
    threshold = col("step") / _THRESHOLD_STEPS
    cost = col("mistakes") + 2 * _THRESHOLD_PENALTY * F.abs(threshold - 0.5)
    return (
        histogram.withColumn(
            "step", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "step")
        .agg(F.sum(col("count") * is_misclassified.cast("long")).alias("mistakes"))
        .groupBy("lang")
        .agg(min_by(threshold, struct(cost, "step")).alias("threshold"))
    )
