"""Numeric parsing of feed strings, and null-safe arithmetic.

The volume parsers build SQL strings and take column names: they are applied to many columns at once,
and parsing a single expression is much faster than making hundreds of JVM calls.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from mastlake.schemas import BUSY_SLOTS, slot_columns

_NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]*)?"
_BARE_FRACTION_PATTERN = r"[+-]?\.[0-9]+"
_PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _integer_part_sql(
    text: str,
    number_pattern: str = _NUMBER_PATTERN,
    fraction_pattern: str = _BARE_FRACTION_PATTERN,
) -> str:
    # Validate with a regex first, since every failed cast incurs the cost of an exception.
    return rf"""CASE
        WHEN {text} RLIKE r'^{number_pattern}\z' THEN try_cast(substring_index({text}, '.', 1) AS bigint)
        WHEN {text} RLIKE r'^{fraction_pattern}\z' THEN 0
    END"""


def _comma_volume_sql(text: str) -> str:
    return _integer_part_sql(f"replace({text}, ',00')")


def lenient_long(column: str) -> Column:
    """Parse the integer part of a signed decimal; null for other text, padding or 64-bit overflow."""
    return expr(_integer_part_sql(column))


def clean_dot_volume(column: str) -> Column:
    """Parse a session volume such as `1234.00` like `lenient_long`, ignoring one trailing `.00`."""
    suffix = r"(\.00)?"
    not_suffix_only = r"(?![+-]?\.00\z)"
    return expr(
        _integer_part_sql(
            column,
            _NUMBER_PATTERN + suffix,
            not_suffix_only + _BARE_FRACTION_PATTERN + suffix,
        )
    )


def clean_comma_volume(column: str) -> Column:
    """Parse a slot volume such as `1234,00` like `lenient_long`, after removing every `,00`.

    `,00` is removed at any position, so `1,000` parses as 10, while `12,50` yields null.
    """
    return expr(_comma_volume_sql(column))


def sum_slots(field: str) -> Column:
    """Sum a volume field across all slots of a record, treating unparseable values as 0.

    The leading slots are summed in generated code, and any remaining slots in an `aggregate` loop.
    Either approach alone is about twice as slow: code for all 50 slots is too large to compile well,
    and Spark interprets the loop. Slots holding only `0,00` padding are dropped before the loop.
    """
    columns = slot_columns(field)
    head_sum_sql = " + ".join(
        f"coalesce({_comma_volume_sql(name)}, 0)" for name in columns[:BUSY_SLOTS]
    )
    tail_columns = ", ".join(columns[BUSY_SLOTS:])
    merge_sql = f"(total, text) -> total + coalesce({_comma_volume_sql('text')}, 0)"
    tail_sum_sql = (
        f"aggregate(array_remove(array({tail_columns}), '0,00'), 0L, {merge_sql})"
    )
    return expr(
        f"{head_sum_sql} + if(coalesce({tail_columns}) IS NULL, 0, {tail_sum_sql})"
    )


def slot_values(field: str) -> Column:
    """Return `field` from every slot of a record as an array, in slot order."""
    return expr(f"array({', '.join(slot_columns(field))})")


def lenient_float(text: Column) -> Column:
    """Parse a 32-bit float, returning null for non-numeric text such as `6,5`."""
    return text.try_cast("float")


def plain_decimal(text: Column) -> Column:
    """Parse digits with an optional sign and dot-separated fraction as a double; otherwise return null."""
    return when(text.rlike(_PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def or_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def null_safe_sum(*values: Column | str) -> Column:
    """Sum the values row-wise, treating null as 0."""
    return reduce(add, map(or_zero, values))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Return the aggregate sum of `value` over rows matching `condition`, or 0 if none match."""
    value = col(value) if isinstance(value, str) else value
    return or_zero(F.sum(when(condition, value)))
