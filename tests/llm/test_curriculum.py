import re
from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import explode

from mastlake.llm.curriculum import (
    mix_sources,
    assign_schedules_round_robin,
    build_training_order,
)
from mastlake.llm.queries import source_mix
from tests.builders import make_dataframe
from tests.compare import assert_rows
from tests.llm.corpora import split_words

DOC_SIZE_SCHEMA = "doc_id long, source string, size long"
SCHEDULE_SCHEMA = "source string, schedule array<double>"


def reference_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source for source in shares if shares[source] > 2 * sizes[source]
            ]
        ):
            return targets | shares
        for source in capped_sources:
            targets[source] = 2.0 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_mix_matches_targets(mix_df, doc_sizes: list[tuple]) -> None:
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, source, size in doc_sizes:
        source_sizes[source] += size
    targets = reference_targets(source_sizes)
    expected = [
        (doc_id, size, source_sizes[source], targets[source])
        for doc_id, source, size in doc_sizes
    ]
    assert_rows(mix_df.select("doc_id", "size", "source_size", "target"), expected)
    for row in mix_df.collect():
        assert row.taken == len(row.positions) * row.size <= 2 * row.size
        assert all(0 < position <= 1 for position in row.positions)
        sampled_sizes[row.source] += row.taken
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(size for _, doc_source, size in doc_sizes if doc_source == source)
            / 2
        )


def test_corpus_mix_matches_targets(spark, corpus_dir, corpus):
    doc_sizes = [
        (doc_id, source, len(split_words(text))) for doc_id, text, _, source in corpus
    ]
    assert_mix_matches_targets(source_mix(spark, corpus_dir), doc_sizes)


def test_redistributes_excess_until_no_source_exceeds_cap(spark, without_broadcasts):
    sizes = {"B": 10, "a": 400, "b": 150, "c": 0, "é": 330, None: 200}
    rows = [
        (10 * i + j, source, size)
        for i, (source, size) in enumerate(sizes.items())
        for j in range(5)
    ]
    sizes_df = make_dataframe(spark, DOC_SIZE_SCHEMA, rows)
    assert_mix_matches_targets(
        mix_sources(sizes_df, assign_schedules_round_robin(sizes_df)), rows
    )


def test_mix_follows_schedules_in_each_training_interval(spark):
    weights = {"0": [4.0, 0.0], "1": [1.0], "2": [0.0, 0.0, 6.0, 0.0]}
    sizes_df = spark.range(8000).selectExpr(
        "id AS doc_id", "string(id % 4) AS source", "1 + id % 7 AS size"
    )
    mix_df = mix_sources(
        sizes_df,
        make_dataframe(spark, SCHEDULE_SCHEMA, weights.items()),
        budget=1.0,
        max_epochs=9.0,
    )
    samples = mix_df.select(
        "source", "size", explode("positions").alias("position")
    ).toPandas()
    assert set(samples.source) == set(weights)
    progress_grid = (np.arange(6000) + 0.5) / 6000
    for source, source_samples in samples.groupby("source"):
        weight = np.interp(
            progress_grid, np.linspace(0, 1, len(weights[source])), weights[source]
        )
        expected = samples["size"].sum() / 5 * weight.reshape(10, -1).mean(axis=1) / 10
        actual, _ = np.histogram(
            source_samples.position, 10, (0, 1), weights=source_samples["size"]
        )
        assert actual == pytest.approx(expected, abs=10)


def test_mix_is_independent_of_partitioning(spark):
    sizes_df = spark.range(900).selectExpr(
        "id AS doc_id", "string(least(id % 6, 3)) AS source", "id % 11 AS size"
    )
    first, second = (
        mix_sources(df, assign_schedules_round_robin(df))
        for df in (sizes_df, sizes_df.repartition(5, "size"))
    )
    assert_rows(first, second.collect())


def test_rejects_negative_weight(spark):
    with pytest.raises(Exception, match="negative"):
        mix_sources(
            make_dataframe(spark, DOC_SIZE_SCHEMA, [(1, "a", 1)]),
            make_dataframe(spark, SCHEDULE_SCHEMA, [("a", [1.0, -1.0])]),
        )


def test_training_order_preserves_and_sorts_edge_case_rows_without_python_udfs(
    odd_documents, odd
):
    ordered_df = build_training_order(
        odd_documents, assign_schedules_round_robin(odd_documents)
    )
    plan = ordered_df._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(position" in plan and not re.search(
        "Python|Pandas|Arrow|SinglePartition", plan
    )
    rows = ordered_df.collect()
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    assert list(rows[0].document.asDict()) == odd_documents.columns
    sample_counts = Counter(row.document[:4] for row in rows)
    assert sample_counts.keys() == set(odd[3:])
    assert all(
        odd.count(row) <= count <= 2 * odd.count(row)
        for row, count in sample_counts.items()
    )


def test_empty_input_returns_no_rows(no_documents):
    assert build_training_order(
        no_documents, assign_schedules_round_robin(no_documents)
    ).isEmpty()
