"""Identifier normalisation and key generation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat_ws,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    sha2,
    substring,
    to_json,
    unhex,
    when,
)


def strip_quotes(text: Column | str) -> Column:
    """Remove all double quotes, including embedded ones."""
    return replace(text, lit('"'))


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def record_key(*parts: Column | str) -> Column:
    """Build a composite key by joining the parts with `_`, skipping nulls."""
    return concat_ws("_", *parts)


def phone_key(text: Column | str) -> Column:
    """Normalise a phone number to its last nine digits, common to all formats; null if it has fewer."""
    # Fast path: most numbers already end in nine digits and skip the slower regex replacement.
    raw_suffix = substring(text, -9, 9)
    digit_suffix = substring(regexp_replace(text, "[^0-9]", ""), -9, 9)
    return when(raw_suffix.rlike("^[0-9]{9}"), raw_suffix).when(
        length(digit_suffix) == 9, digit_suffix
    )


def device_id(handset: Column) -> Column:
    """Extract the 14-digit handset identifier; null if it is truncated, all zeros or non-numeric."""
    return when(handset.rlike("^(?!0{14})[0-9]{14}"), substring(handset, 1, 14))


def device_model(device: Column | str) -> Column:
    """Extract the model code, the first eight digits of a handset identifier."""
    return substring(device, 1, 8)


def province_from_postal_code(postal_code: Column) -> Column:
    """Return the first two characters of the postal code, without padding or validation."""
    return substring(postal_code, 1, 2)


def fingerprint(*columns: Column | str) -> Column:
    """Compute a SHA-256 row hash over string columns, distinguishing nulls from empty strings."""
    return unhex(sha2(to_json(array(*columns)), 256))
