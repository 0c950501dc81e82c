"""Apply Python functions to a DataFrame's text column in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mastlake.operators.joins import estimate_size_bytes

CHUNK_BYTES = 1 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_ROW = 64
_MIN_TASK_BYTES = 256 << 10
_MIN_SPLIT_BYTES = 2 << 20


def null_to_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition `df` if it is too small for its scan to use all cores; otherwise return it unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * _MIN_SPLIT_BYTES
        else df
    )


def map_texts(
    df: DataFrame, func: Callable[[list[bytes]], Sequence], result_schema: str
) -> DataFrame:
    """Replace `text` with the columns in the DDL string `result_schema`, preserving all other columns.

    `func` takes a chunk of UTF-8 texts and returns one sequence per result column, with one value per text.
    """
    passthrough_schema = df.drop("text").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(result_schema)])
    arrow_schema = to_arrow_schema(schema)
    result_types = arrow_schema.types[len(passthrough_schema) :]

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            results = func(chunk["text"].to_pylist())
            columns = [
                pa.array(values, dtype)
                for values, dtype in zip(results, result_types, strict=True)
            ]
            yield pa.record_batch(
                [*chunk.drop_columns("text").columns, *columns],
                names=arrow_schema.names,
            )

    return _prepare_arrow_input(df).mapInArrow(map_partition, schema)


def scan_texts(
    df: DataFrame,
    func: Callable[[Iterator[list[bytes]]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's iterator of UTF-8 text chunks, producing rows with the given `schema`."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(chunk["text"].to_pylist() for chunk in _iter_chunks(batches))

    return _prepare_arrow_input(df.select("text")).mapInArrow(map_partition, schema)


def count_in_texts(
    df: DataFrame, extract_items: Callable[[list[bytes]], pa.Array], key_ddl: str
) -> DataFrame:
    """Count item occurrences across all texts, returning the column declared by `key_ddl` and `count`.

    `extract_items` returns the items in a chunk of texts. Counts are pre-aggregated per partition before the shuffle.
    """
    key_column = key_ddl.split()[0]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_counts = (
            pc.value_counts(extract_items(chunk["text"].to_pylist()))
            for chunk in _iter_chunks(batches)
        )
        return partial_sums(
            pa.table(counts.flatten(), names=[key_column, "count"])
            for counts in chunk_counts
        )

    partial_counts = _prepare_arrow_input(df.select("text")).mapInArrow(
        count_partition, f"{key_ddl}, count long"
    )
    return partial_counts.groupBy(key_column).agg(F.sum("count").alias("count"))


def partial_sums(
    tables: Iterable[pa.Table], max_rows: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums grouped by the first column, flushing as needed to bound the buffer by `max_rows`."""

    def sum_by_key(parts: list[pa.Table]) -> pa.Table:
        key_column, *value_columns = column_names = parts[0].column_names
        groups = pa.concat_tables(parts).group_by(key_column, use_threads=False)
        return groups.aggregate(
            [(column, "sum") for column in value_columns]
        ).rename_columns(column_names)

    buffer: list[pa.Table] = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) > max_rows:
            buffer = [sum_by_key(buffer)]
            if len(buffer[0]) > max_rows // 2:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from sum_by_key(buffer).to_batches()


def _prepare_arrow_input(df: DataFrame) -> DataFrame:
    """Cast `text` to binary and set a small Arrow batch size, unless the session already configures one.

    Each batch is copied several times, off-heap and in the Python worker, so Spark's 64 MB default is expensive.
    """
    conf = df.sparkSession.conf
    conf.set(
        _BATCH_BYTES_CONFIG_KEY, conf.get(_BATCH_BYTES_CONFIG_KEY, str(8 * CHUNK_BYTES))
    )
    return repartition_if_small(df).withColumn("text", null_to_empty().cast("binary"))


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most `CHUNK_BYTES` of text. An oversized text gets its own slice."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _BYTES_PER_ROW
        )
        end_offsets, start = np.cumsum(row_sizes), 0
        while start < len(batch):
            max_offset = end_offsets[start] - row_sizes[start] + CHUNK_BYTES
            stop = max(
                start + 1, int(np.searchsorted(end_offsets, max_offset, "right"))
            )
            yield batch.slice(start, stop - start)
            start = stop
