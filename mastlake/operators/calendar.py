"""Gap filling for sparse daily totals, so that days without activity have explicit rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode

from mastlake.operators.joins import join_null_safe


def fill_missing_days(totals: DataFrame, key: str, days: DataFrame) -> DataFrame:
    """Return exactly one row for each key in `totals` and each day in the single-column `days`.

    Missing totals are filled with 0 and other days are dropped. `totals` is read more than once.
    The days are collected into a single array, whose size is bounded by the date range.
    """
    (day_col,) = days.columns
    day_array = days.agg(collect_set(day_col)).scalar()
    date_spine = (
        totals.select(key)
        .distinct()
        .withColumn(day_col, day_array)
        .withColumn(day_col, explode(day_col))
    )
    return join_null_safe(date_spine, totals, [key, day_col], "left").fillna(0)
