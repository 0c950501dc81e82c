import re
from hashlib import sha256

from pyspark.sql.functions import length

from mastlake.definitions import read_definitions
from mastlake.llm.exact_dedup import (
    aggregate_duplicates,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from mastlake.llm.queries import exact_duplicates
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpora import make_documents

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]
TEXTS = ["a b", "a \t\n b", "a\x0bb", "A b", " a b", "a b", None, "", "\n", "  ", "c d"]
EXPECTED_GROUPS = [
    (0, 3),
    (0, 3),
    (0, 3),
    (3, 1),
    (4, 1),
    (5, 1),
    (6, 2),
    (6, 2),
    (8, 2),
    (8, 2),
    (10, 1),
]
EXPECTED = [
    (doc_id, keep_id, size, doc_id == keep_id)
    for doc_id, (keep_id, size) in enumerate(EXPECTED_GROUPS)
]


def test_corpus_duplicates_match_sql_definition(spark, corpus_dir):
    definition = read_definitions()["exact_duplicates"]
    sql = f"WITH documents AS (FROM '{corpus_dir}/documents.parquet') {definition}"
    assert_matches_sql(exact_duplicates(spark, corpus_dir), sql, corpus_dir)


def test_normalization_only_collapses_ascii_whitespace(spark):
    result_df = find_exact_duplicates(make_documents(spark, TEXTS))
    assert_rows(result_df.select(RESULT_COLUMNS), EXPECTED)
    assert result_df.filter("doc_id = 1").first().digest == sha256(b"a b").hexdigest()


def test_hash_collisions_do_not_merge_different_texts(spark):
    assert_rows(
        find_exact_duplicates(
            make_documents(spark, TEXTS), salts=2, digest=length
        ).select(RESULT_COLUMNS),
        EXPECTED,
    )


def test_handles_skewed_duplicate_group(spark, without_broadcasts):
    docs = spark.range(6000, numPartitions=12).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'hot', string(id)) AS text"
    )
    groups = (
        find_exact_duplicates(docs, salts=3)
        .filter("group_size > 1")
        .groupBy("keep_id", "group_size", "kept")
        .count()
    )
    assert_rows(groups, [(1, 2000, True, 1), (1, 2000, False, 1999)])


def test_aggregates_by_content_before_and_after_both_shuffles(spark):
    duplicates_df = spark.range(10).selectExpr(
        "id AS doc_id", "id % 2 AS digest", "string(id % 4) AS content"
    )
    plan = (
        aggregate_duplicates(duplicates_df, salts=4)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    operators = re.findall(r"Exchange|Aggregate\(keys=\[[^]]*content", plan)
    assert [operator[0] for operator in reversed(operators)] == [
        "A",
        "E",
        "A",
        "E",
        "A",
        "A",
    ]


def test_deduplicates_edge_case_rows_by_text(odd_documents, odd):
    duplicates_df = (
        find_exact_duplicates(odd_documents)
        .filter("keep_id = 5")
        .select(RESULT_COLUMNS)
    )
    assert_rows(
        duplicates_df,
        [(5, 5, 4, True), (5, 5, 4, False), (6, 5, 4, False), (None, 5, 4, False)],
    )
    deduped_df = drop_exact_duplicates(odd_documents)
    assert deduped_df.columns == odd_documents.columns
    assert_rows(
        deduped_df.select(deduped_df.columns[:4]),
        [odd[i] for i in (0, 2, 3, 4, 7, 9, 10, 11)],
    )


def test_empty_input_returns_no_rows(no_documents):
    assert drop_exact_duplicates(no_documents).isEmpty()
