"""Join filtering decisions back to their source documents.

Operators compute decisions on narrow projections. The join key is the document id plus a hash of
its text, so decisions match their documents even when ids are null or duplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from mastlake.llm.texts import null_to_empty
from mastlake.operators.joins import broadcast_if_small
from mastlake.sources.scratch import materialize

DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash")


def select_with_document_key(documents: DataFrame, *columns: str) -> DataFrame:
    """Select the document key, any additional `columns`, and the text."""
    return documents.select(
        "doc_id", xxhash64(null_to_empty()).alias("text_hash"), *columns, "text"
    )


def document_join_condition(documents: DataFrame, lookup: DataFrame) -> Column:
    """Build the null-safe condition for joining documents to a materialized table on the document key."""
    text_hash_matches = (
        xxhash64(null_to_empty(documents["text"])) == lookup["text_hash"]
    )
    return documents["doc_id"].eqNullSafe(lookup["doc_id"]) & text_hash_matches


def join_documents(documents: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join a materialized table on the document key, broadcasting it if small to avoid shuffling the text."""
    return documents.join(
        broadcast_if_small(lookup), document_join_condition(documents, lookup), how
    )


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter `documents` by the `kept` flag in `decisions`, preserving all columns.

    If only some rows sharing a document key are marked `kept`, retain one: the first ordered by its other columns.
    """
    rejected_keys = materialize(
        decisions.groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(bool_or("kept").alias("some_kept"), bool_and("kept").alias("all_kept"))
        .filter(~col("all_kept"))
    )
    fully_kept = join_documents(documents, rejected_keys, "left_anti")
    partially_kept_keys = rejected_keys.filter("some_kept")
    if partially_kept_keys.isEmpty():
        return fully_kept
    deduplicated = (
        join_documents(documents, partially_kept_keys, "left_semi")
        .select(
            "doc_id",
            xxhash64(null_to_empty()).alias("text_hash"),
            struct("*").alias("row"),
        )
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(min_by("row", to_json("row")).alias("row"))
    )
    return fully_kept.union(deduplicated.select("row.*"))
