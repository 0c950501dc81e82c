"""Upserts and appends on partitioned tables. Only affected partitions are read."""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from mastlake.operators.joins import broadcast_if_small, join_null_safe
from mastlake.sources.tables import Batch, Table

# Compact a partition when its file count exceeds the target for its size by more than this threshold.
SPARE_FILES = 120
_BYTES_PER_FILE = 8 << 20


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the context and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_for_write(
    table: Table, rows: DataFrame, partitions: Collection[str] | None = None
) -> DataFrame:
    """Rebalance `rows` so that small partitions are written as one file and large ones are split.

    Rows known to belong to a single partition are distributed evenly, without a partition key.
    """
    if partitions is not None and len(partitions) == 1:
        return rows.hint("rebalance")
    return rows.hint("rebalance", table.partition_by)


def upsert(
    table: Table,
    updates: DataFrame,
    key: Sequence[str],
    combine: Callable[[DataFrame], DataFrame] | None = None,
    batch: Batch | None = None,
    partitions: Collection[str] | None = None,
) -> None:
    """Upsert `updates`, which must be unique by `key`, into `table`. The key must determine the partition.

    Each update overwrites the entire matching row, unless `combine` is provided to merge the two into
    one row. Unmatched rows are preserved and unaffected partitions are not rewritten. A replayed `batch`
    is skipped. Pass the affected `partitions`, if known, to avoid an extra scan of `updates`.
    """
    if table.is_replay(batch):
        return
    if not any(
        partitions is None or existing in partitions for existing in table.partitions
    ):
        table.replace(repartition_for_write(table, updates, partitions), [], batch)
        return
    with cached(updates):
        affected_partitions = (
            table.partitions_of(updates) if partitions is None else partitions
        )
        existing = table.read(affected_partitions)
        update_keys = broadcast_if_small(updates.select(*key))
        merged = updates
        if combine:
            merged = combine(
                join_null_safe(existing, update_keys, key, "left_semi").unionByName(
                    updates
                )
            )
        rows = join_null_safe(existing, update_keys, key, "left_anti").unionByName(
            merged
        )
        table.replace(
            repartition_for_write(table, rows, affected_partitions),
            affected_partitions,
            batch,
        )


def append_rows(
    table: Table,
    rows: DataFrame,
    sort_by: str,
    combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    batch: Batch | None = None,
    derived: dict[str, Column] | None = None,
) -> None:
    """Append `rows` to `table` as files sorted by `sort_by`, so that write size depends only on the batch.

    Partitions with too many files are compacted, using `combine` to aggregate their rows. A replayed `batch`
    is skipped. The `derived` columns are computed last to keep them out of the shuffle and sort.
    """

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        return repartition_for_write(table, df.to(table.schema)).sortWithinPartitions(
            table.partition_by, sort_by
        )

    if table.is_replay(batch):
        return
    affected_partitions = table.append(
        repartition_and_sort(rows).withColumns(derived or {}), batch
    )
    if to_compact := [
        name
        for name in affected_partitions
        if table.file_count(name) > SPARE_FILES + table.size(name) / _BYTES_PER_FILE
    ]:
        table.replace(repartition_and_sort(combine(table.read(to_compact))), to_compact)


def filter_new_rows(table: Table, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `table`. Cache `rows` first, as it is scanned multiple times.

    The table scan is limited to the per-partition min/max ranges of the first key column in `rows`. Existing
    keys are then semi-joined with `rows`, so that a small batch does not shuffle a large partition.
    """
    if not table.partitions:
        return rows
    # Collect the bounds as strings to avoid time zone conversion of timestamps.
    leading_col = col(key[0])
    data_type = table.schema[key[0]].dataType
    bounds = F.min(leading_col).cast("string"), F.max(leading_col).cast("string")
    partition_bounds = (
        rows.groupBy(col(table.partition_by).cast("string")).agg(*bounds).collect()
    )
    range_filters = [
        leading_col.between(lit(lower).cast(data_type), lit(upper).cast(data_type))
        for _, lower, upper in partition_bounds
    ]
    existing_keys = (
        table.read([partition for partition, *_ in partition_bounds])
        .filter(_any_of(range_filters))
        .select(*key)
    )
    matched_keys = existing_keys.join(
        broadcast_if_small(rows.select(*key)), list(key), "left_semi"
    )
    return rows.join(matched_keys, list(key), "left_anti")


def _any_of(conditions: list[Column]) -> Column:
    """Combine `conditions` with OR in a balanced tree, since chaining thousands would overflow the planner's stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])


def append_new(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    derived: dict[str, Column] | None = None,
) -> None:
    """Idempotently append the rows not already in `table`. Each row must have a unique, non-null `key`.

    The key may include `derived` columns. If the table is empty, there are no existing keys to compare
    against, so these columns are only computed at write time.
    """
    table.resume_writing()
    if not table.partitions:
        append_rows(table, rows, key[0], derived=derived)
        return
    with cached(rows.withColumns(derived or {})) as keyed_rows:
        append_rows(table, filter_new_rows(table, keyed_rows, key), key[0])
