"""Helpers to avoid evaluating expensive expressions twice."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def with_pushdown_barrier(*columns: Column | str) -> Column:
    """Wrap `columns` in a `select` expression that returns them unchanged but blocks predicate pushdown.

    Spark pushes down a filter on a derived column by copying its expression. For parsed text, this
    doubles the work without reducing the scan. All `columns` are computed, even unused ones.
    """
    return inline(array(struct(*columns)))
