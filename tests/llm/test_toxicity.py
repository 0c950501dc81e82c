"""The insults in these tests are made-up words."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from mastlake.llm import toxicity
from mastlake.llm.convolution import train, hash_words
from mastlake.llm.queries import toxicity_scores, load_training_labels
from mastlake.llm.toxicity import calibrate, classify_toxicity, drop_toxic, fit_network
from tests.builders import make_dataframe
from tests.compare import assert_rows
from tests.llm.corpora import (
    make_documents,
    generate_random_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def embed_in_random_text(rng: Random, phrase: str) -> str:
    return f"{generate_random_text(rng, rng.randint(0, 30))} {phrase} {generate_random_text(rng, rng.randint(0, 30))}"


def train_scorer(clean: list[str], toxic: list[str]):
    labels = np.repeat([0, 1], [len(clean), len(toxic)])
    network, _ = train(
        [hash_words(text.encode()) for text in clean + toxic], labels, labels.mean()
    )
    return lambda text: network.score(hash_words(text.encode()))


def test_word_hashes_ignore_case_and_punctuation():
    assert (
        hash_words("«ÉTOURDI», «Zorb»!".encode()).tolist()
        == hash_words("étourdi zorb".encode()).tolist()
    )
    assert len(set(hash_words(b"ab ba abb")[:, 0])) == 3


def test_detects_unseen_inflection_at_end_of_long_text():
    rng = Random(1)
    toxic = [
        embed_in_random_text(rng, "zorblax" + rng.choice(["", "es", "en"]))
        for _ in range(30)
    ]
    score = train_scorer([embed_in_random_text(rng, "") for _ in range(90)], toxic)
    assert score("") < 0.2 > score(embed_in_random_text(rng, ""))
    assert score("plain " * 100_000 + "Zorblaxing") > 0.5


def test_wide_convolution_filters_capture_word_order():
    rng = Random(2)
    clean, toxic = (
        [embed_in_random_text(rng, phrase) for _ in range(300)]
        for phrase in ("zorb you", "you zorb")
    )
    score = train_scorer(clean, toxic)
    assert (
        score(embed_in_random_text(rng, "zorb you"))
        < 0.5
        < score(embed_in_random_text(rng, "you zorb"))
    )


def test_distinct_borderline_words_score_higher_than_one_repeated_word():
    rng = Random(4)
    borderline_words = ["zorblax", "quenty", "vrimp", "jaxxow", "wuggy"]

    def scatter_words(words: list[str]) -> str:
        return " ".join(
            f"{embed_in_random_text(rng, word)} {generate_random_text(rng, 3)}"
            for word in words
        )

    clean, toxic = (
        [scatter_words(rng.sample(borderline_words, count)) for _ in range(200)]
        for count in (1, 3)
    )
    score = train_scorer(
        clean + [embed_in_random_text(rng, "") for _ in range(400)], toxic
    )
    assert (
        score(scatter_words(borderline_words[:1] * 3))
        < 0.5
        < score(scatter_words(borderline_words[:3]))
    )
    assert score((" plain " * 40_000).join(borderline_words[:3])) > 0.5


def test_classifies_held_out_corpus_documents_accurately(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = toxicity_scores(spark, data_dir)
    assert (
        scores_df.filter("held_out")
        .join(load_training_labels(spark, data_dir), "doc_id")
        .isEmpty()
    )
    assert scores_df.filter(
        "score NOT BETWEEN 0 AND 1 OR predicted != int(score >= 0.5)"
    ).isEmpty()
    held_out_df = scores_df.filter("held_out").join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    rate_exprs = avg("predicted"), avg(col("rejected").cast("int"))
    clean_rates, toxic_rates = (
        held_out_df.groupBy("toxic").agg(*rate_exprs).sort("toxic").collect()
    )
    assert max(clean_rates[1:]) < 0.01 and min(toxic_rates[1:]) > 0.9


def test_calibrates_threshold_per_language_from_labels(spark):
    scores = {"shy": (0.104, 0.304), "loud": (0.704, 0.9), None: (0.2, 1.0)}
    rows = [
        (lang, score, toxic)
        for lang, class_scores in scores.items()
        for toxic, score in enumerate(class_scores)
    ] * 20
    thresholds_df = calibrate(
        make_dataframe(
            spark, "lang string, score double, toxic int", [*rows, ("rare", 0.1, 1)]
        )
    )
    assert_rows(
        thresholds_df, [("shy", 0.3), ("loud", 0.71), (None, 0.5), ("rare", 0.5)]
    )


@pytest.mark.parametrize("most_documents, most_bytes", [(10, 10**6), (1000, 1000)])
def test_training_sample_respects_document_and_byte_limits(
    spark, monkeypatch, most_documents, most_bytes
):
    sampled_labels = []
    monkeypatch.setattr(
        toxicity, "train", lambda *args: sampled_labels.extend(args[1]) or train(*args)
    )
    labels_df = make_dataframe(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(200)]
    )
    fit_network(
        make_documents(spark, [f"{doc_id:0100}" for doc_id in range(200)]),
        labels_df,
        most_documents,
        most_bytes,
    )
    assert sorted(sampled_labels) == [0] * 5 + [1] * 5


def test_drops_toxic_rows_and_keeps_edge_case_rows(spark, odd):
    rng = Random(3)
    examples = [
        (100 + i, embed_in_random_text(rng, "zorblax" * (i % 4 == 0)), "en", "a")
        for i in range(200)
    ]
    label_rows = [
        (doc_id, int("zorblax" in text)) for doc_id, text, *_ in examples[:160]
    ]
    labels_df = make_dataframe(
        spark,
        LABEL_SCHEMA,
        [
            *label_rows,
            *label_rows[:9],
            (1, 0),
            (2, None),
            (3, 7),
            (5, 0),
            (None, 1),
            (9999, 1),
        ],
    )
    documents_df = with_conflicting_columns(spark, odd + examples)
    filtered_df = drop_toxic(documents_df, labels_df)
    assert filtered_df.columns == documents_df.columns
    assert_rows(
        filtered_df.select(filtered_df.columns[:4]),
        odd + [row for row in examples if "zorblax" not in row[1]],
    )


def test_rejects_nothing_without_labels(spark, odd_documents, no_documents):
    empty_labels_df = make_dataframe(spark, LABEL_SCHEMA, [])
    assert_rows(
        classify_toxicity(odd_documents, empty_labels_df).groupBy("rejected").count(),
        [(False, 12)],
    )
    assert classify_toxicity(no_documents, empty_labels_df).isEmpty()
