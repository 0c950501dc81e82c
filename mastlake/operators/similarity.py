"""Find strings at edit distance 1 without comparing all pairs in a group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    xxhash64,
)

_MAX_SEGMENTS = 32


def find_one_edit_pairs(df: DataFrame, keys: Sequence[str], text_col: str) -> DataFrame:
    """Return (keys, left, right) for each pair of distinct strings at edit distance 1 within a key.

    When the longer string is split into segments, the edit falls in one of them and both strings match
    before and after it. The join key is therefore a hash of the string with one segment masked. Strings
    of up to 32 characters have one segment per character, so every candidate pair is a true match.
    """
    texts = df.select(*keys, text_col).distinct()
    text_length = F.length(text_col)
    left_df = _hash_masked_segments(
        texts, keys, text_col, text_length
    ).withColumnRenamed(text_col, "left")
    right_df = _hash_masked_segments(
        texts, keys, text_col, explode(array(text_length, text_length + 1))
    )
    is_canonical_order = (F.length("left") > F.length("right")) | (
        col("left") < col("right")
    )
    # Force a sort-merge join: Spark estimates exploded rows at their source's size and would broadcast them.
    return (
        left_df.hint("merge")
        .join(right_df.withColumnRenamed(text_col, "right"), [*keys, "remainder"])
        .filter(is_canonical_order & (levenshtein("left", "right", 1) == 1))
        .select(*keys, "left", "right")
        .distinct()
    )


def _hash_masked_segments(
    texts: DataFrame, keys: Sequence[str], text_col: str, length: Column
) -> DataFrame:
    """Hash the prefix and suffix of `text_col` around each segment of a string of `length` characters."""
    prefix_length = expr("segment * length DIV segments")
    suffix_length = expr("length - (segment + 1) * length DIV segments")
    masked_hash = xxhash64(
        "length",
        "segment",
        left(text_col, prefix_length),
        right(text_col, suffix_length),
    )
    return (
        texts.withColumn("length", length)
        .withColumn("segments", least(greatest("length", lit(1)), lit(_MAX_SEGMENTS)))
        .withColumn("segment", explode(sequence(lit(0), col("segments") - 1)))
        .select(*keys, text_col, masked_hash.alias("remainder"))
    )
