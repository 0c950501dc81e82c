"""Time helpers. Feed timestamps have no zone, so they stay `timestamp_ntz` and ignore the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, lit, pmod, trunc, when

HOUR = 3600
DAY = 24 * HOUR

_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_strict_timestamp(text: Column) -> Column:
    """Parse a valid timestamp formatted exactly as `yyyy-MM-dd HH:mm:ss`; otherwise return null."""
    is_well_formed = text.rlike(_DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return when(is_well_formed, text.try_cast("timestamp_ntz"))


def exact_date(text: Column) -> Column:
    """Parse a valid date formatted exactly as `yyyy-MM-dd`; otherwise return null."""
    return when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast("date"))


def to_seconds(timestamp: Column) -> Column:
    """Return whole seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return (timestamp - expr(_EPOCH)).cast("bigint")


def from_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of `to_seconds`."""
    return expr(_EPOCH) + expr("INTERVAL 1 SECOND") * seconds


def floor_to(seconds: Column, step: int) -> Column:
    """Round `seconds` down to a multiple of `step`."""
    return seconds - pmod(seconds, lit(step))


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing `day`."""
    return trunc(day, "week")


def is_night(timestamp: Column | str) -> Column:
    """Check whether the time is between 22:00 (inclusive) and 06:00 (exclusive)."""
    return ~hour(timestamp).between(6, 21)


def is_office_hours(timestamp: Column | str) -> Column:
    """Check whether the time is between 08:00 (inclusive) and 18:00 (exclusive)."""
    return hour(timestamp).between(8, 17)
