"""Helpers that write dirty, empty and late-arriving variants of a dataset."""

import os
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from mastlake.functions.times import DAY
from mastlake.sources.dataset import SCHEMAS

_UNCONSTRAINED_TABLES = (
    "session_usage",
    "slot_usage",
    "offers",
    "cell_sites",
    "party_extract",
)
_SKEWED_COLUMNS = ("servedimsi", "cell_id")


def write_dirty_dataset(source_dir: Path, target_dir: Path) -> str:
    """Copy a dataset, injecting skew, duplicates and nulls into its unconstrained tables. One SIM and one cell
    each get about a third of the usage, about 10% of rows are duplicated, and any value may be null.
    """
    rng = np.random.default_rng(1)
    for table_name in SCHEMAS:
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        if table_name in _UNCONSTRAINED_TABLES:
            table = pa.concat_tables(
                [table, table.filter(rng.random(len(table)) < 0.1)]
            )
            table = pa.table(
                {
                    column: _inject_skew_and_nulls(table, column, rng)
                    for column in table.column_names
                }
            )
        pq.write_table(table, target_dir / f"{table_name}.parquet")
    return str(target_dir)


def _inject_skew_and_nulls(
    table: pa.Table, column: str, rng: np.random.Generator
) -> pa.ChunkedArray:
    values = table[column]
    if column in _SKEWED_COLUMNS:
        hot_key = values.to_pandas().mode()[0]
        values = pc.if_else(rng.random(len(table)) < 1 / 3, hot_key, values)
    return pc.if_else(rng.random(len(table)) < 0.02, None, values)


def write_empty_dataset(source_dir: Path, target_dir: Path) -> str:
    """Write an empty copy of each table in a dataset, preserving its schema."""
    for table_name in SCHEMAS:
        pq.write_table(
            pq.read_schema(source_dir / f"{table_name}.parquet").empty_table(),
            target_dir / f"{table_name}.parquet",
        )
    return str(target_dir)


def write_random_split(
    source_dir: Path,
    target_dir: Path,
    table_name: str,
    split_index: int,
    num_splits: int,
) -> None:
    """Add one of `num_splits` random splits of a table to `target_dir` to simulate late-arriving data."""
    table = pq.read_table(source_dir / f"{table_name}.parquet")
    split_mask = (
        np.random.default_rng(2).integers(num_splits, size=len(table)) == split_index
    )
    table_dir = target_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"part{split_index}.parquet"
    pq.write_table(table.filter(split_mask), file_path)
    # Backdate each split a month further than the previous one to mimic delayed file delivery.
    mtime = time.time() - split_index * 30 * DAY
    os.utime(file_path, (mtime, mtime))
