"""Date parsing for job parameters, and the default reporting period for the built-in queries."""

from datetime import date

DEFAULT_RUN_DATE = date(2026, 6, 1)
DEFAULT_CUTOFF = date(2026, 5, 25)


def parse_date(value: date | str) -> date:
    """Parse `value` as a date, raising ValueError unless it is a valid date in yyyy-MM-dd format."""
    date_str = str(value)
    try:
        parsed_date = date.fromisoformat(date_str)
    except ValueError:
        parsed_date = None
    if parsed_date is None or parsed_date.isoformat() != date_str:
        raise ValueError(f"not a real date written yyyy-MM-dd: {value!r}")
    return parsed_date
