"""Parsing of potentially malformed JSON messages."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    size,
    when,
    xxhash64,
)

from mastlake.functions.evaluation import with_pushdown_barrier

_JSON_OBJECT_SCHEMA = "map<string, string>"
_ESCAPED_QUOTE = r'\\("|u0022)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_message(payload: Column) -> Column:
    """Decode message bytes as UTF-8. Unlike `decode`, a cast does not fail on invalid bytes."""
    return payload.cast("string")


def with_json_fields(
    df: DataFrame, text: Column, paths: Mapping[str, str]
) -> DataFrame:
    """Add a string column per dotted path, and `is_object`: whether `text` is one complete JSON object.

    Keys are case-sensitive, and duplicate keys resolve to the first occurrence. Missing paths, JSON
    nulls and input that is not a complete object yield null. Each object along the paths is parsed
    only once, into a map, because a struct would keep the last occurrence of a duplicate key.
    """
    input_columns = df.columns
    # The parser stops after the first value, so wrap the text in an array to detect trailing content.
    # The array ends with the text's own hash as a sentinel, which input that closes the array early cannot forge.
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"end":"'), sentinel, lit('"}]'))
    is_complete = (size("_listed") == 2) & (get("_listed", 1)["end"] == sentinel)
    df = df.withColumn(
        "_listed",
        from_json(wrapped, f"array<{_JSON_OBJECT_SCHEMA}>", _STRICT_JSON_OPTIONS),
    ).withColumns(
        {
            "_object0": when(is_complete, get("_listed", 0)),
            "_has_inner_quote": text.contains("\\") & text.rlike(_ESCAPED_QUOTE),
        }
    )
    object_columns = {(): "_object0"}
    fields = {"is_object": col("_object0").isNotNull()}
    for name, path in paths.items():
        keys = tuple(path.split("."))
        for depth in range(1, len(keys)):
            if keys[:depth] not in object_columns:
                nested_json = col(object_columns[keys[: depth - 1]])[keys[depth - 1]]
                object_columns[keys[:depth]] = f"_object{len(object_columns)}"
                df = df.withColumn(
                    object_columns[keys[:depth]],
                    from_json(nested_json, _JSON_OBJECT_SCHEMA, _STRICT_JSON_OPTIONS),
                )
        # In a string map, a JSON-encoded string is indistinguishable from a nested object. Such strings
        # need escaped quotes, so the extra path check runs only on the rare messages that contain them.
        path_exists = get_json_object(
            text, "$" + "".join(f"['{key}']" for key in keys)
        ).isNotNull()
        fields[name] = when(
            ~col("_has_inner_quote") | path_exists,
            col(object_columns[keys[:-1]])[keys[-1]],
        )
    return df.select(
        *input_columns,
        with_pushdown_barrier(*(value.alias(name) for name, value in fields.items())),
    )
