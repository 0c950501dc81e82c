"""Exact deduplication using salted aggregation to handle skew.

Only texts that share a digest can be duplicates, so only those are compared. They are aggregated by
full content in three stages: per task, per salted digest group, and globally. However often a text
is duplicated, each task emits one row for it and the final stage receives one row per salt.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    row_number,
    sha2,
    spark_partition_id,
    when,
)

from mastlake.llm.selection import (
    DOCUMENT_KEY_COLUMNS,
    select_with_document_key,
    join_documents,
    filter_kept_documents,
)
from mastlake.llm.texts import null_to_empty, repartition_if_small
from mastlake.operators.joins import broadcast_if_small, materialize_lookup
from mastlake.sources.scratch import materialize

NUM_SALTS = 256

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def sha256(content: Column) -> Column:
    return sha2(content, 256)


def find_exact_duplicates(
    documents_df: DataFrame,
    salts: int = NUM_SALTS,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Group exact duplicates, returning doc_id, text_hash, digest, keep_id, group_size and kept for each row.

    Texts are compared after collapsing each whitespace run to a single space. The row with the smallest
    ID in each group is kept, and only once if that row is itself repeated. Collisions from a weak
    `digest` slow the job down but never merge different texts.
    """

    def normalize_and_hash(df: DataFrame) -> DataFrame:
        content = regexp_replace(
            null_to_empty(), _IRREGULAR_WHITESPACE_PATTERN, " "
        ).alias("content")
        return df.select(*DOCUMENT_KEY_COLUMNS, content).withColumn(
            "digest", digest(col("content"))
        )

    index_df = materialize(
        normalize_and_hash(
            repartition_if_small(select_with_document_key(documents_df))
        ).drop("content")
    )
    shared_digests_df = (
        index_df.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
    candidate_keys_df = materialize(
        index_df.join(
            materialize_lookup(shared_digests_df), "digest", "left_semi"
        ).select(*DOCUMENT_KEY_COLUMNS)
    )
    candidates_df = normalize_and_hash(
        select_with_document_key(
            join_documents(documents_df, candidate_keys_df, "left_semi")
        )
    )

    members_df = _join_duplicate_groups(
        index_df, candidates_df, materialize(aggregate_duplicates(candidates_df, salts))
    )
    dedup_window = Window.partitionBy("digest", "keep_id", "doc_id").orderBy(
        "text_hash"
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")) & (
        row_number().over(dedup_window) == 1
    )
    return members_df.select(
        *DOCUMENT_KEY_COLUMNS, "digest", "keep_id", "group_size", is_kept.alias("kept")
    )


def drop_exact_duplicates(documents_df: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, preserving all input columns."""
    return filter_kept_documents(documents_df, find_exact_duplicates(documents_df))


def aggregate_duplicates(candidates_df: DataFrame, salts: int) -> DataFrame:
    """Return one row per distinct content: digest, keep_id, group_size and content (null unless digests collide)."""
    # All rows in a partition share a salt, so the map-side partial aggregation deduplicates them locally.
    salted_groups_df = (
        candidates_df.withColumn("salt", spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(F.min("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )
    groups_df = (
        salted_groups_df.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    return groups_df.withColumn("content", when(has_collision, col("content")))


def _join_duplicate_groups(
    index_df: DataFrame, candidates_df: DataFrame, groups_df: DataFrame
) -> DataFrame:
    """Join rows to their duplicate groups on digest, adding content to the join key where digests collide."""
    collision_free_df = groups_df.filter(col("content").isNull()).drop("content")
    is_unique = col("group_size").isNull()
    digest_joined_df = index_df.join(
        broadcast_if_small(collision_free_df), "digest", "left"
    ).withColumns(
        {
            "keep_id": when(is_unique, col("doc_id")).otherwise(col("keep_id")),
            "group_size": coalesce("group_size", lit(1)),
        }
    )
    collisions_df = groups_df.filter(col("content").isNotNull())
    if collisions_df.isEmpty():
        return digest_joined_df
    content_joined_df = candidates_df.join(collisions_df, ["digest", "content"]).drop(
        "content"
    )
    return digest_joined_df.join(collisions_df, "digest", "left_anti").unionByName(
        content_joined_df
    )
