"""SQL quoting helpers for table registration DDL, where Spark does not support parameter markers."""


def sql_text(value: object) -> str:
    """Quote and escape `value` as a SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(*parts: str) -> str:
    """Build a backtick-quoted, optionally qualified SQL identifier from `parts`."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
