"""Helpers for listing and copying source text files, and the shared line reader for them.

Lines are terminated by LF or CRLF. Every other character is treated as data.
"""

import logging
import re
import shutil
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from mastlake.operators.joins import broadcast_if_small
from mastlake.sources.scratch import materialize, scratch_folder
from mastlake.sources.storage import StoragePath, escape_glob_paths, unique_name

BATCH_BYTES_SETTING = "spark.mastlake.maxBytesPerBatch"
LINE_OPTIONS = {"lineSep": "\n"}

# Spark reports the scanned file as a URI, where `+` is literal and must not be decoded as a space.
_SCANNED_PATH = "url_decode(replace(file_path, '+', '%2B'))"
_COPY_BUFFER_BYTES = 8 << 20

_log = logging.getLogger(__name__)


class File(NamedTuple):
    """A source file. `feed` is the name of its parent directory."""

    path: str
    feed: str
    file_name: str


def list_files(location: StoragePath) -> list[File]:
    """List the non-empty files at `location`, a directory or a single file, without reading them.

    Names that start with a dot or end in `._COPYING_` are skipped as in-progress uploads.
    """
    uri = str(location.qualified())
    fs, path = open_file_system(uri)
    if (entry := fs.get_file_info(path)).is_file:
        uri, entries = uri.rpartition("/")[0], [entry]
    else:
        entries = fs.get_file_info(FileSelector(path))
    names = {entry.base_name for entry in entries if entry.is_file and entry.size}
    if in_progress := {
        name for name in names if name.startswith(".") or name.endswith("._COPYING_")
    }:
        _log.info(
            "%s: %d unfinished or hidden files are left for later",
            uri,
            len(in_progress),
        )
    return [
        File(f"{uri}/{name}", uri.rpartition("/")[2], name)
        for name in sorted(names - in_progress)
    ]


def list_feed_files(root_dir: StoragePath) -> list[File]:
    """Apply `list_files` to every `root_dir/<feed>/` directory. Files at other depths are ignored."""
    if not root_dir.exists():
        raise FileNotFoundError(str(root_dir))
    return [
        file
        for feed in root_dir.names(folders_only=True)
        for file in list_files(root_dir / feed)
    ]


def files_to_dataframe(spark: SparkSession, files: list[File]) -> DataFrame:
    schema = pa.schema(dict.fromkeys(File._fields, pa.string()))
    return spark.createDataFrame(
        pa.Table.from_pylist([file._asdict() for file in files], schema)
    )


def escape_file_name(name: str) -> str:
    """Percent-encode a leading `_` or `%`, because Spark skips files whose names start with `_`."""
    return re.sub("^[_%]", lambda match: f"%{ord(match[0]):X}", name)


def _unescape_file_name(escaped_name: Column) -> Column:
    return regexp_replace(regexp_replace(escaped_name, "^%5F", "_"), "^%25", "%")


def copy_files(files_df: DataFrame, target_dir: Column) -> None:
    """Copy files on the executors to `target_dir/<feed>/` with escaped names, skipping existing targets.

    Each copy is written to a hidden temporary file and then renamed, so readers never see a partial file.
    """

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                _copy_file(
                    file["path"],
                    f"{file['folder']}/{file['feed']}/{escape_file_name(file['file_name'])}",
                )
            yield batch

    num_partitions = files_df.sparkSession.sparkContext.defaultParallelism
    copies_df = files_df.select(*File._fields, target_dir.alias("folder")).repartition(
        num_partitions, "path"
    )
    copies_df.mapInArrow(copy_partition, copies_df.schema).write.format("noop").mode(
        "append"
    ).save()


def _copy_file(source_uri: str, target_uri: str) -> None:
    source_fs, source_path = open_file_system(source_uri)
    target_fs, target_path = open_file_system(target_uri)
    if target_fs.get_file_info(target_path).is_file:
        return
    target_dir = target_path.rpartition("/")[0]
    temp_path = f"{target_dir}/{unique_name('.landing')}"
    target_fs.create_dir(target_dir)
    with (
        source_fs.open_input_stream(source_path, compression=None) as reader,
        target_fs.open_output_stream(temp_path, compression=None) as writer,
    ):
        shutil.copyfileobj(reader, writer, _COPY_BUFFER_BYTES)
    target_fs.move(temp_path, target_path)


def readable_paths(spark: SparkSession, files: Iterable[File]) -> list[str]:
    """Return Spark-readable paths for `files`, making scratch copies of those whose names need escaping."""
    paths, files_to_copy = [], []
    for file in files:
        if escape_file_name(file.file_name) == file.file_name:
            paths.append(file.path)
        else:
            files_to_copy.append(file)
    if files_to_copy:
        scratch_dir = scratch_folder(spark)
        copy_files(files_to_dataframe(spark, files_to_copy), lit(str(scratch_dir)))
        paths += [
            f"{scratch_dir}/{file.feed}/{escape_file_name(file.file_name)}"
            for file in files_to_copy
        ]
    return paths


def file_stream(
    spark: SparkSession, schema: str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader, raising `maxFileAge` because the default skips week-old files.

    Micro-batches are limited by `files_per_batch` if given, otherwise by `BATCH_BYTES_SETTING` if set.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, None)
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def stream_pattern(path: str) -> str:
    """Return a glob matching only `path`. A file stream accepts a single file only as a glob."""
    parent_dir, _, name = escape_glob_paths([path])[0].rpartition("/")
    return f"{parent_dir}/{{{name}}}"


def open_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and a path within it, for use on executors."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups()
    scheme = "s3" if scheme == "s3a" else scheme
    fs, base_path = FileSystem.from_uri(f"{scheme}://{authority or ''}/")
    return fs, base_path.rstrip("/") + path


def scan_text(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read the given files or directories recursively as input for `text_lines`."""
    return spark.read.text(
        escape_glob_paths(paths), recursiveFileLookup=True, **LINE_OPTIONS
    )


def text_lines(text_df: DataFrame) -> DataFrame:
    """Convert a batch or stream of text read with `LINE_OPTIONS` to (file_path, split, is_first, line_text).

    No built-in function identifies a file's first line, so an Arrow UDF detects where the hash of the file
    path and split offset changes. Only that hash is sent to Python; the line text stays in the JVM.
    """

    @arrow_udf("boolean")
    def detect_hash_changes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        prev_hash = None
        for batch in batches:
            hashes = batch.to_numpy()
            yield pa.array(
                np.concatenate([hashes[:1] != prev_hash, hashes[1:] != hashes[:-1]])
            )
            prev_hash = hashes[-1] if len(hashes) else prev_hash

    line = col("value")
    split_offset = col("_metadata.file_block_start")
    is_split_start = detect_hash_changes.asNondeterministic()(
        xxhash64("_metadata.file_path", split_offset)
    )
    return text_df.select(
        "_metadata.file_path",
        split_offset.alias("split"),
        (is_split_start & (split_offset == 0)).alias("is_first"),
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
    )


def read_lines(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read all lines of the given files or directories as (feed, file_name, place, is_first, line_text).

    `place` is a (`split`, `row_id`) struct; sorting by it restores the line order within a file.
    """
    return text_lines(scan_text(spark, paths)).select(
        expr(f"split_part({_SCANNED_PATH}, '/', -2)").alias("feed"),
        _unescape_file_name(expr(f"substring_index({_SCANNED_PATH}, '/', -1)")).alias(
            "file_name"
        ),
        struct("split", monotonically_increasing_id().alias("row_id")).alias("place"),
        "is_first",
        "line_text",
    )


def scan_feed_folders(root_dir: StoragePath) -> DataFrame:
    """Read the files in every `root_dir/<feed>/` directory with `read_lines`."""
    return read_lines(
        root_dir.spark, readable_paths(root_dir.spark, list_feed_files(root_dir))
    )


def read_numbered_lines(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read all lines of the given files or directories as (file_name, line_no, position, line_text).

    `line_no` numbers lines within a file and `position` across all files in name order; both are 1-based.
    Splits of a large file are read in parallel and only their line counts are shuffled.
    """
    lines_df = materialize(
        read_lines(spark, paths).select("file_name", "place.*", "line_text")
    )
    splits_df = lines_df.groupBy("file_name", "split").agg(
        count("*").alias("lines"), F.max("row_id").alias("last_row_id")
    )
    file_window = Window.partitionBy("file_name").orderBy("split")
    global_window = Window.orderBy("file_name", "split")
    offsets_df = splits_df.select(
        "file_name",
        "split",
        (F.sum("lines").over(global_window) - col("last_row_id")).alias("to_position"),
        (F.sum("lines").over(file_window) - col("last_row_id")).alias("to_line_no"),
    )
    return lines_df.join(
        broadcast_if_small(materialize(offsets_df)), ["file_name", "split"]
    ).select(
        "file_name",
        (col("row_id") + col("to_line_no")).alias("line_no"),
        (col("row_id") + col("to_position")).alias("position"),
        "line_text",
    )
