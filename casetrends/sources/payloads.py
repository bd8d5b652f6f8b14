"""Encode and decode the JSON payloads for the area and bar charts."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from casetrends.functions.dates import parse_iso_date
from casetrends.functions.json_text import json_integer, json_string, parse_json_records
from casetrends.operators.skew import ensure_parallelism


class Field(NamedTuple):
    """A JSON field's name, target column and value parser."""

    name: str
    column: str
    read: Callable[[Column], Column]


_DATE_FIELD = Field("Date", "date", lambda value: parse_iso_date(json_string(value)))
CHART_FIELDS = {
    "area": (
        _DATE_FIELD,
        Field("Case", "case_type", json_string),
        Field("Count", "case_count", json_integer),
    ),
    "bar": (
        _DATE_FIELD,
        Field("Confirmed", "confirmed", json_integer),
        Field("Deaths", "deaths", json_integer),
    ),
}


def encode_payload(
    df: DataFrame, chart: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Serialize a chart's rows as one single-quoted JSON array, sorted by ``order_by``.

    A chart has only a few rows per date, so the payload size is bounded by the date range.
    """
    record = struct(
        *(col(field.column).alias(field.name) for field in CHART_FIELDS[chart])
    )
    records = sort_array(collect_list(struct(*order_by, record.alias("record")))).record
    json_text = concat(
        lit("'"), to_json(records, {"dateFormat": "yyyy-MM-dd"}), lit("'")
    )
    payload_df = df.select(lit(chart).alias("chart"), json_text.alias("json_text"))
    return payload_df.select(xxhash64("chart", "json_text").alias("payload_id"), "*")


def decode_payloads(payloads_df: DataFrame, chart: str) -> DataFrame:
    """Parse a chart's payloads into one row per record, plus one row per malformed payload.

    ``outcome`` is ``accepted`` or ``rejected``, respectively. ``position`` is the record's 1-based
    index in its payload. A missing or mistyped field yields null in that column only.
    """
    fields = CHART_FIELDS[chart]
    # Producers wrap the JSON in single quotes to pass it as a shell argument.
    unquoted_json = expr("""if(startswith(json_text, "'") AND endswith(json_text, "'"),
              substring(json_text, 2, length(json_text) - 2), json_text)""")
    parsed_df = (
        ensure_parallelism(payloads_df.filter(col("chart") == chart), "payload_id")
        .withColumn("text", unquoted_json)
        .withColumn(
            "records", parse_json_records(col("text"), [field.name for field in fields])
        )
    )
    records_or_placeholder = coalesce("records", array(lit(None)))
    return parsed_df.select(
        "payload_id",
        expr("if(records IS NULL, 'rejected', 'accepted')").alias("outcome"),
        posexplode(records_or_placeholder).alias("index", "record"),
    ).select(
        "payload_id",
        (col("index") + 1).alias("position"),
        *(
            field.read(col("record")[field.name]).alias(field.column)
            for field in fields
        ),
        "outcome",
    )
