"""Strict CSV line parsing. Spark's built-in reader silently repairs malformed quoting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Possessive quantifiers prevent regex backtracking on long or malformed lines.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_UNQUOTED_FIELD_PATTERN = '[^",]*+'
_VALID_LINE_PATTERN = (
    rf'^(?:(?:"{_QUOTED_CONTENT_PATTERN}"|{_UNQUOTED_FIELD_PATTERN}),)++\z'
)
_FIELD_PATTERN = f'"?+((?<="){_QUOTED_CONTENT_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"?+,'


def split_csv_line(line: Column) -> Column:
    """Split a line into fields and strip enclosing quotes; return null for malformed quoting."""
    terminated = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        terminated.rlike(_VALID_LINE_PATTERN),
        regexp_extract_all(terminated, lit(_FIELD_PATTERN)),
    )


def csv_field(fields: Column, position: Column) -> Column:
    """Return the field at 1-based ``position`` with doubled quotes unescaped, or null if empty."""
    field = get(fields, position - 1)
    return when(field != "", replace(field, lit('""'), lit('"')))
