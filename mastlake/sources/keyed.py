"""Merge-on-read current-state tables, whose keys have no date to limit an upsert to a few partitions.

Rewriting such a table every 30 seconds would make each batch's cost proportional to the table size.
Instead, each batch is written as a new delta partition and a view merges the deltas with the base
layer. The deltas are compacted into the base layer once they reach a size or count threshold.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from mastlake.operators.joins import broadcast_if_small
from mastlake.operators.merge import cached
from mastlake.sources.storage import StoragePath
from mastlake.sources.tables import Batch
from mastlake.sources.warehouse import Warehouse

# Compact when the deltas reach this fraction of the base layer's size in bytes, or this many batches.
FOLD_AT_SHARE = 0.1
FOLD_AT_BATCHES = 120

_BASE_LAYER = 0

_CURRENT_STATE_SQL = """
    WITH settled AS (SELECT {columns} FROM {table} WHERE layer = {settled}),
         changes AS (SELECT {columns} FROM {table} WHERE layer > {settled})
    SELECT {columns} FROM settled ANTI JOIN changes USING ({key})
    UNION ALL
    SELECT {key}, {merged}
    FROM (SELECT {columns} FROM settled SEMI JOIN changes USING ({key})
          UNION ALL
          SELECT {columns} FROM changes)
    GROUP BY {key}
"""


def max_row_merge_rules(*columns: str) -> dict[str, str]:
    """Build merge rules that take all `columns` from the greatest row when ordered by them, nulls lowest."""
    return {column: f"max(struct({', '.join(columns)})).{column}" for column in columns}


class KeyedTable:
    """A table upserted by `key`, with its merged state exposed as the SQL view `name`.

    `merge_rules` maps each non-key column to the SQL aggregate that combines rows with the same key. The
    aggregates are also applied to partial results, so they must be associative and commutative.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        key: Sequence[str],
        merge_rules: Mapping[str, str],
    ) -> None:
        self._key = list(key)
        self._layers = warehouse.table(
            f"{name}_layers", f"{schema}, layer int", "layer"
        )
        value_columns = [
            column for column in self._layers.schema.names if column in merge_rules
        ]
        self._columns = [*key, *value_columns]
        self._merged = [
            f"{merge_rules[column]} AS {column}" for column in value_columns
        ]
        query = _CURRENT_STATE_SQL.format(
            table=self._layers.name,
            settled=_BASE_LAYER,
            key=", ".join(key),
            columns=", ".join(self._columns),
            merged=", ".join(self._merged),
        )
        warehouse.create_view(name, query)

    @property
    def version(self) -> int:
        """The number of completed writes."""
        return self._layers.version

    def read(self) -> DataFrame:
        """Read the merged state directly from this version's directories."""
        layers_df = self._layers.read()
        return (
            self._merged_state(layers_df)
            if self._pending()
            else layers_df.select(self._columns)
        )

    @contextmanager
    def rows_of(self, keys_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the merged state for the cached `keys_df` within a `with` block, shuffling no other rows."""
        lookup_keys_df = broadcast_if_small(keys_df.select(self._key))
        with cached(
            self._layers.read().join(lookup_keys_df, self._key, "left_semi")
        ) as layers_df:
            yield self._merged_state(layers_df)

    def _merged_state(self, layers_df: DataFrame) -> DataFrame:
        """Merge the base and delta rows in `layers_df` using the same logic as the SQL view."""
        is_base = col("layer") == _BASE_LAYER
        base_df, delta_df = (
            layers_df.filter(cond).select(self._columns) for cond in (is_base, ~is_base)
        )
        upserted_df = self.merged(
            base_df.join(delta_df, self._key, "left_semi").union(delta_df)
        )
        return base_df.join(delta_df, self._key, "left_anti").union(upserted_df)

    def merged(self, rows: DataFrame) -> DataFrame:
        """Aggregate `rows` to one row per key using the merge rules."""
        return rows.groupBy(self._key).agg(*map(expr, self._merged))

    def resume_writing(self) -> None:
        """Take over as the table's writer and complete any write a previous writer logged but did not finish."""
        self._layers.resume_writing()

    def is_replay(self, batch: Batch | None) -> bool:
        """Resume writing and return whether this micro-batch has already been committed."""
        return self._layers.is_replay(batch)

    def load(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the whole table. Duplicate and null keys are retained until a change replaces them."""
        self._layers.replace(rows.withColumn("layer", lit(_BASE_LAYER)), batch=batch)

    def upsert(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Upsert `rows`, whose keys must be non-null, into the table. A replayed batch is skipped."""
        if self.is_replay(batch):
            return
        delta_df = self.merged(rows)
        if self.is_empty():
            self.load(delta_df, batch)
            return
        next_layer = max(self._pending(), default=_BASE_LAYER) + 1
        self._layers.replace(
            delta_df.withColumn("layer", lit(next_layer)), [str(next_layer)], batch
        )
        if self._is_due_to_fold():
            self.fold()

    def fold(self) -> None:
        """Compact the table by merging all delta layers into the base layer."""
        if self._pending():
            self.load(self.read())

    def delete(self, keys_df: DataFrame) -> None:
        """Rewrite the table without rows matching the materialized `keys_df`; skip the write if none match."""
        self.resume_writing()
        delete_keys_df = broadcast_if_small(keys_df.select(self._key))
        if (
            not self._layers.read()
            .join(delete_keys_df, self._key, "left_semi")
            .isEmpty()
        ):
            self.load(self.read().join(delete_keys_df, self._key, "left_anti"))

    def purge(self) -> list[StoragePath]:
        """Run `Table.purge` on the underlying table."""
        return self._layers.purge()

    def is_empty(self) -> bool:
        return not self._layers.partitions

    def _pending(self) -> list[int]:
        return [
            layer for layer in map(int, self._layers.partitions) if layer != _BASE_LAYER
        ]

    def _is_due_to_fold(self) -> bool:
        delta_layers = self._pending()
        delta_bytes = sum(self._layers.size(str(layer)) for layer in delta_layers)
        base_bytes = self._layers.size(str(_BASE_LAYER))
        return (
            len(delta_layers) >= FOLD_AT_BATCHES
            or delta_bytes >= FOLD_AT_SHARE * base_bytes
        )
