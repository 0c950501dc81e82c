"""Read the customer export: quoted, pipe-delimited text with columns resolved by header name."""

import csv
import io
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from mastlake.schemas import PARTY_COLUMN_BY_EXPORT_COLUMN, text_schema
from mastlake.sources.files import list_files, open_file_system, readable_paths
from mastlake.sources.storage import StoragePath, escape_glob_paths

_SEPARATOR = "|"
_COLUMNS = list(PARTY_COLUMN_BY_EXPORT_COLUMN)


def read_party_export(spark: SparkSession, path: object) -> DataFrame:
    """Read the seven customer columns from an export file or folder as strings.

    Blank lines are skipped, empty and missing fields become null, and `?` is a literal value. Files are
    grouped by header because Spark would otherwise apply the first file's header to all files by position.
    """
    paths = readable_paths(spark, list_files(StoragePath(spark, path)))
    paths_by_header: dict[str, list[str]] = {}
    with ThreadPoolExecutor() as pool:
        for file_path, header in zip(paths, pool.map(_read_header, paths)):
            paths_by_header.setdefault(header, []).append(file_path)
    dfs = [
        _read_files(spark, header, paths) for header, paths in paths_by_header.items()
    ]
    if not dfs:
        return spark.createDataFrame([], text_schema(_COLUMNS))
    return reduce(DataFrame.unionByName, dfs)


def _read_header(uri: str) -> str:
    file_system, path = open_file_system(uri)
    with io.TextIOWrapper(
        file_system.open_input_stream(path), "utf-8-sig", "replace"
    ) as stream:
        return stream.readline().rstrip("\n")


def _read_files(spark: SparkSession, header: str, paths: list[str]) -> DataFrame:
    names = [name.lower() for name in next(csv.reader([header], delimiter=_SEPARATOR))]
    if missing_columns := [name for name in _COLUMNS if name not in names]:
        raise ValueError(f"the header of {paths[0]} lacks {', '.join(missing_columns)}")
    unique_names = (
        name if names.index(name) == i else f"{name} {i}"
        for i, name in enumerate(names)
    )
    df = spark.read.csv(
        escape_glob_paths(paths),
        schema=StructType([StructField(name, StringType()) for name in unique_names]),
        header=True,
        sep=_SEPARATOR,
        quote='"',
        escape="\\",
        # A backslash escapes only a quote, never another backslash.
        charToEscapeQuoteEscaping="\0",
    )
    return df.select(_COLUMNS)
