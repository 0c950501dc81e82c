"""Staging tables: folders of delimited text registered as schema-on-read tables."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from mastlake.schemas import FEEDS, NULL_TOKEN, Feed
from mastlake.sources.catalog import sql_text
from mastlake.sources.files import (
    LINE_OPTIONS,
    file_stream,
    list_files,
    readable_paths,
    scan_text,
    text_lines,
)
from mastlake.sources.storage import StoragePath, escape_glob_paths
from mastlake.sources.warehouse import Warehouse


class Staging(NamedTuple):
    """The four raw inputs of the batch jobs. All columns are strings."""

    session: DataFrame
    slot: DataFrame
    offers: DataFrame
    cells: DataFrame

    @classmethod
    def by_name(cls, warehouse: Warehouse) -> Staging:
        """Load the staging tables that a dataset has registered in `warehouse`."""
        return cls(*(warehouse.read(feed.table) for feed in FEEDS))

    def where_usage(self, condition: Column) -> Staging:
        """Filter the usage records by `condition`, leaving the lookup tables unfiltered."""
        return self._replace(
            session=self.session.filter(condition), slot=self.slot.filter(condition)
        )


def bind_staging_table(warehouse: Warehouse, feed: Feed, folder: object) -> DataFrame:
    """Register the text files in `folder` and return their rows, parsed by `parse_staged_rows`.

    Raw lines are exposed as the catalog table `<table>_lines`, and parsed rows as the temp view `<table>`.
    The files are never modified. Call this again after new files arrive.
    """
    spark = warehouse.spark
    folder = StoragePath(spark, folder).qualified().make_folder()
    lines_table = warehouse.bind_files(
        f"{feed.table}_lines", "value string", "text", folder, **LINE_OPTIONS
    )
    df = parse_staged_rows(feed, spark.table(lines_table))
    if hidden_files := [
        file for file in list_files(folder) if file.file_name.startswith("_")
    ]:
        df = df.union(
            parse_staged_rows(
                feed, scan_text(spark, readable_paths(spark, hidden_files))
            )
        )
    df.createOrReplaceTempView(feed.table)
    return spark.table(feed.table)


def stream_feed(feed: Feed, folder: StoragePath) -> DataFrame:
    """Stream existing and newly landed files from `folder`, parsed by `parse_staged_rows`."""
    reader = file_stream(folder.spark, "value string").options(**LINE_OPTIONS)
    return parse_staged_rows(
        feed, reader.text(*escape_glob_paths([str(folder.make_folder())]))
    )


def parse_staged_rows(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Split lines into the feed's columns, skipping each file's first line and lines of only spaces and tabs.

    Lines are split on every delimiter, with no quote handling. `?` becomes null and empty fields stay
    empty strings. Missing trailing fields are null and extra fields are ignored.
    """
    lines_df = text_lines(raw_df).filter(
        ~col("is_first") & col("line_text").rlike(r"[^ \t]")
    )
    # Exploding a one-element array blocks predicate pushdown, which would duplicate the split expression.
    fields_expr = f"explode(array(split(line_text, {sql_text(re.escape(feed.separator))}))) AS fields"
    null_token = sql_text(NULL_TOKEN)
    column_exprs = (
        f"nullif(get(fields, {i}), {null_token}) AS {name}"
        for i, name in enumerate(feed.columns)
    )
    return lines_df.selectExpr(fields_expr).selectExpr(*column_exprs)
