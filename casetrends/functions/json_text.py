"""Strict parsing of JSON record arrays, without partial results or type coercion."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    format_string,
    from_json,
    isnotnull,
    json_array_length,
    lit,
    regexp_replace,
    substr,
    transform,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Spark can parse any JSON value as a string, but that makes "12" indistinguishable from 12.
# Prefix every string, including field names, with a marker that no other JSON value starts with.
_STRING_MARKER = "_"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
# The parser rejects very long numbers. Truncated to 25 digits, they still exceed any valid count.
_STRING_OR_LONG_DIGITS_PATTERN = rf"({_STRING_PATTERN})|(\d{{25}})\d++"


def parse_json_records(text: Column, fields: Sequence[str]) -> Column:
    """Parse JSON text into an array of structs with the given fields.

    Return null unless the entire text is a single valid JSON array of objects. Use
    :func:`json_string` and :func:`json_integer` to extract the field values.
    """
    marked_fields = ", ".join(f"`{_STRING_MARKER}{name}` string" for name in fields)
    schema = f"records array<struct<{marked_fields}>>, seal bigint, corrupt string"

    def parse(marked_json: Column) -> Column:
        # Spark ignores content after the first JSON value. To detect it, wrap the text in an
        # object that ends with the text's checksum. The parser only reaches the checksum if any
        # trailing content consists of object members, which the array length check rejects.
        checksum = xxhash64(marked_json)
        wrapped_json = concat(
            lit('{"records":'), marked_json, format_string(',"seal":%s}', checksum)
        )
        is_single_value = (
            json_array_length(concat(lit("["), marked_json, lit("]"))) == 1
        )

        def validate(parsed: Column) -> Column:
            is_valid = (
                parsed.corrupt.isNull() & (parsed.seal == checksum) & is_single_value
            )
            return when(is_valid & forall(parsed.records, isnotnull), parsed.records)

        return _evaluate_once(
            from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS), validate
        )

    truncated = regexp_replace(text, _STRING_OR_LONG_DIGITS_PATTERN, "$1$3")
    truncated = when(text.rlike(r"\d{100}"), truncated).otherwise(text)
    records = _evaluate_once(
        regexp_replace(truncated, _STRING_PATTERN, f'"{_STRING_MARKER}$1'), parse
    )
    return records.cast(
        f"array<struct<{', '.join(f'`{name}` string' for name in fields)}>>"
    )


def json_string(value: Column) -> Column:
    """Return a parsed field's value if it is a JSON string, otherwise null."""
    return when(value.startswith(_STRING_MARKER), substr(value, lit(2)))


def json_integer(value: Column) -> Column:
    """Return a parsed field's value if it is a JSON integer in bigint range, otherwise null."""
    return when(value.rlike(r"^-?\d{1,19}\z"), value.try_cast("bigint"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` via a one-element array so Spark does not duplicate the input expression."""
    return transform(array(value), func)[0]
