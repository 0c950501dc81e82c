"""End-to-end pipeline tests on a synthetic corpus, where `zorblax` is a placeholder for a toxic word."""

from collections import Counter
from random import Random

import numpy as np
import pytest

import corpus_pipeline
from mastlake.sources.scratch import materialize
from tests.builders import make_dataframe
from tests.llm.corpora import generate_random_text, with_conflicting_columns


@pytest.fixture(scope="module")
def planted():
    rng = Random(0)
    clean = [generate_random_text(rng, rng.randint(20, 200)) for _ in range(150)] + [
        generate_random_text(rng, 3000)
    ]
    toxic = [
        f"{generate_random_text(rng, 40)} zorblax {generate_random_text(rng, 40)}"
        for _ in range(40)
    ]
    texts_by_category = {
        "clean": clean,
        "toxic": toxic,
        "exact": [clean[0], clean[1].replace(" ", "\n ")],
        "near": [clean[-1] + " x"],
    }
    return {
        category: [
            (1000 * category_id + i, text, "en", f"source {i % 3}")
            for i, text in enumerate(texts)
        ]
        for category_id, (category, texts) in enumerate(texts_by_category.items(), 1)
    }


@pytest.fixture(scope="module")
def stages(spark, planted, odd, tmp_path_factory):
    """Output DataFrame of each pipeline stage, keyed by stage name."""
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (row[0], int(category == "toxic"))
        for category in ("clean", "toxic")
        for row in planted[category][5:]
    ]
    make_dataframe(spark, "doc_id long, toxic int", labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    docs = with_conflicting_columns(
        spark, odd + [row for rows in planted.values() for row in rows]
    )
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, str(data_dir)))
    return results


def ids(df) -> Counter:
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_filters_remove_expected_documents_and_keep_clean_ones(stages, planted):
    def get_removed_ids(before: str, after: str) -> Counter:
        assert stages[after].columns == stages["input"].columns
        return ids(stages[before]) - ids(stages[after])

    assert get_removed_ids("input", "toxicity") == Counter(
        row[0] for row in planted["toxic"]
    )
    assert get_removed_ids("toxicity", "exact_dedup") == Counter(
        [3000, 3001, 2, 5, 6, None]
    )
    assert get_removed_ids("exact_dedup", "simhash_near_dedup") == Counter(
        [4000, 3, 2**62]
    )


def test_packing_includes_every_sampled_copy(stages):
    mixed_ids = ids(stages["source_mixing"])
    assert stages["source_mixing"].columns == stages["input"].columns
    assert (
        set(mixed_ids.values()) == {1, 2}
        and mixed_ids.keys() <= ids(stages["simhash_near_dedup"]).keys()
    )
    assert ids(stages["packing"].where("piece = 0")) == mixed_ids


def test_packing_preserves_input_file_order(spark):
    # Each text fills over half a sequence. Later files are larger, and Spark reads large files first.
    docs = spark.range(40, numPartitions=4).selectExpr(
        "id AS doc_id", "array_join(sequence(1, 500 + 5 * id), ' x ') AS text"
    )
    first_pieces = (
        corpus_pipeline.pack(spark, materialize(docs), "").where("piece = 0").toPandas()
    )
    assert (np.diff(first_pieces.sort_values("doc_id").sequence_id) > 0).all()


def test_empty_input_produces_no_sequences(spark, no_documents, tmp_path):
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    make_dataframe(spark, "doc_id long, toxic int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
