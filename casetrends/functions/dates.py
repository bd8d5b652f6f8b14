"""Date parsing and calendar helpers."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_sub,
    dayofyear,
    expr,
    floor,
    hour,
    lit,
    lpad,
    replace,
    substring_index,
    timestamp_add,
    trim,
    trunc,
    weekday,
    when,
)

# Year 0000 is not a valid year. ``\z`` is used because ``$`` also matches before a line break.
_SLASH_DATE_PATTERN = r"^\d\d?/\d\d?/(?!0000)\d\d(?:\d\d)?\z"
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"


def parse_report_date(text: Column) -> Column:
    """Parse dates like ``2/9/20``, ``02/09/2020`` or ``2020-02-09``, ignoring surrounding spaces.

    Two-digit years are interpreted as 20yy. Return null for other formats and invalid dates.
    """
    trimmed = trim(text)
    year = lpad(substring_index(trimmed, "/", -1), 4, "20")
    month_and_day = replace(substring_index(trimmed, "/", 2), lit("/"), lit("-"))
    return (
        when(trimmed.rlike(_SLASH_DATE_PATTERN), concat_ws("-", year, month_and_day))
        .when(trimmed.rlike(_ISO_DATE_PATTERN), trimmed)
        .try_cast("date")
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-mm-dd`` date, returning null for anything else."""
    return when(text.rlike(_ISO_DATE_PATTERN), text).try_cast("date")


def date_literal(day: dt.date) -> Column:
    """Return a date literal. ``lit`` fails on years before 1000, which typos can produce."""
    return expr(f"DATE '{day.isoformat()}'")


def week_start(date: Column) -> Column:
    """Return the Monday on or before ``date``."""
    return date_sub(date, weekday(date))


def week_column(date: Column) -> Column:
    """Return the week index of ``date``, used as its column in a yearly calendar grid.

    The index is 0 on 1 January and increments on each subsequent Monday. Unlike ISO week
    numbering, it never assigns a date to the previous or next year.
    """
    offset = weekday(trunc(date, "year"))
    return floor((dayofyear(date) - 1 + offset) / 7).cast("int")


def hour_start(moment: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour, independent of the session time zone."""
    midnight = moment.cast("date").cast("timestamp_ntz")
    return timestamp_add("HOUR", hour(moment), midnight)
