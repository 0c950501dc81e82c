"""Pack documents into training sequences using the sum-of-squares bin packing heuristic.

Open sequences are counted by gap (remaining capacity), and each piece is placed to minimise the sum of
the squared counts. This keeps gap sizes varied, so later pieces can find an exact fit. The heuristic is
sequential, so it runs on bounded groups of consecutive pieces, longest piece first.
"""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    concat,
    crc32,
    floor,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from mastlake.llm.tokens import SEQUENCE_CAPACITY, END_TOKEN_ID, tokenize_and_chunk
from mastlake.operators.ranking import number_rows
from mastlake.sources.scratch import materialize

PIECES_PER_GROUP = 50_000

_LAST_RESORT, _NEVER = 1 << 28, 1 << 29


def split_documents(
    documents: DataFrame,
    tokenizer_file: os.PathLike | str,
    order: Column | None = None,
    capacity: int = SEQUENCE_CAPACITY,
    end_token_id: int = END_TOKEN_ID,
) -> DataFrame:
    """Split documents with `tokenize_and_chunk`, returning doc_id, order, piece, start, length and ids per piece.

    `order` is the training order for packing to respect, and defaults to a hash of doc_id. An empty text
    yields only the end token, and duplicate rows are packed once per occurrence.
    """
    order = xxhash64("doc_id") if order is None else order
    return tokenize_and_chunk(
        documents.select("doc_id", order.alias("order"), "text"),
        tokenizer_file,
        capacity,
        end_token_id,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Replace each piece's `order` with its `sequence_id` and its `offset` within that sequence.

    Sequence ids are unique and increase with the order of each sequence's earliest piece. All other
    columns are shuffled with the pieces, so drop `ids` first if only the placement is needed.
    """
    columns = [name for name in pieces.columns if name != "order"]
    numbered = number_rows(
        materialize(pieces), [], ["order", "piece", xxhash64(*columns)]
    )
    num_groups = ceil(col("group_rows") / group_pieces)
    grouped = numbered.select(
        *columns,
        "row_no",
        floor((col("row_no") - 1) / col("group_rows") * num_groups).alias("group"),
    )
    schema = grouped.select(
        *columns, col("row_no").alias("sequence_id"), col("row_no").alias("offset")
    ).schema

    def pack(group: pa.Table) -> pa.Table:
        return _pack_group(group, capacity).drop_columns(["row_no", "group"])

    return grouped.groupBy("group").applyInArrow(pack, schema)


def plan_sequences(
    documents: DataFrame, tokenizer_file: os.PathLike | str, order: Column | None = None
) -> DataFrame:
    """Split and pack `documents`, replacing `ids` with the checksum `ids_crc32` to avoid shuffling tokens."""
    pieces = split_documents(documents, tokenizer_file, order)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: sequence_id, `ids` (32-bit little-endian), and its pieces' doc_ids and lengths."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", ids, "parts.doc_id", "parts.length")
        .toDF("sequence_id", "ids", "doc_ids", "lengths")
    )


def pack_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Pack items in input order and return their bins and offsets. Ties are broken by best fit.

    A new bin is opened only if no open bin has room: a finite input may never fill one opened speculatively.
    """
    # Change in the sum of squares when a bin is added to, or removed from, the count for each gap size.
    add_cost = np.ones(capacity + 1, np.int32)
    remove_cost = np.full(capacity + 1, _NEVER, np.int32)
    add_cost[0], remove_cost[capacity] = 0, _LAST_RESORT
    open_bins: list[list[int]] = [[] for _ in range(capacity)]

    def update_costs(gap: int) -> None:
        count = len(open_bins[gap])
        add_cost[gap], remove_cost[gap] = 2 * count + 1, (
            1 - 2 * count if count else _NEVER
        )

    bins, offsets, num_bins = [], [], 0
    for length in lengths:
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        gap = new_gap + length
        if gap == capacity:
            bin_id, num_bins = num_bins, num_bins + 1
        else:
            bin_id = open_bins[gap].pop()
            update_costs(gap)
        if new_gap:
            open_bins[new_gap].append(bin_id)
            update_costs(new_gap)
        bins.append(bin_id)
        offsets.append(capacity - gap)
    return bins, offsets


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    group = group.sort_by([("length", "descending"), ("row_no", "ascending")])
    lengths = group["length"].to_pylist()
    if not 0 < lengths[-1] <= lengths[0] <= capacity:
        raise ValueError(f"pieces must have from 1 to {capacity} tokens")
    bins, offsets = pack_sum_of_squares(lengths, capacity)
    min_row_numbers = np.full(len(bins), np.iinfo(np.int64).max)
    np.minimum.at(min_row_numbers, bins, group["row_no"].to_numpy())
    return group.append_column("sequence_id", [min_row_numbers[bins]]).append_column(
        "offset", [offsets]
    )
