"""Convert floating-point values and strings to integer counts."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when

_LONG_LIMIT = 2.0**63
_COUNT_PATTERN = r"^-?\d{1,18}(?:\.\d+)?\z"


def truncate_count(value: Column) -> Column:
    """Truncate toward zero, returning null for NaN, infinities and values that overflow bigint."""
    return when((value >= -_LONG_LIMIT) & (value < _LONG_LIMIT), value.cast("bigint"))


def parse_count(text: Column) -> Column:
    """Parse a count of up to 18 digits with an optional minus sign, dropping any fractional part.

    Return null for any other format, such as ``n/a`` or ``1,204``.
    """
    return when(text.rlike(_COUNT_PATTERN), substring_index(text, ".", 1)).cast(
        "bigint"
    )


def clamp_negative(value: Column) -> Column:
    """Replace negative values with 0. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0).otherwise(value)
