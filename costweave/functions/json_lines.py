"""Strict parsing of individual lines in a JSON Lines export.

Spark's JSON reader accepts some malformed lines: it ignores content after the first value, and it
parses numbers and loosely formatted dates as timestamps. This module wraps each line in an
envelope to detect trailing content and validates timestamps separately.
"""

from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from costweave.functions.columns import ColumnOrName, to_column
from costweave.schema import BILLING_SCHEMA

TIME_COLUMNS = tuple(
    field.name for field in BILLING_SCHEMA if isinstance(field.dataType, TimestampType)
)
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_RAW_LINE_SCHEMA = StructType(
    [
        StructField(field.name, StringType()) if field.name in TIME_COLUMNS else field
        for field in BILLING_SCHEMA
    ]
)
# Both values are random so that input cannot close the envelope early or inject a second one.
_VALUES_FIELD = f"values_{token_hex(16)}"
_END_SENTINEL = token_hex(16)
_ENVELOPE_SCHEMA = (
    StructType()
    .add(_VALUES_FIELD, ArrayType(_RAW_LINE_SCHEMA))
    .add("error", StringType())
)

_RFC3339_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"


def _build_timestamp_pattern(date_sep: str, time_sep: str) -> str:
    """Build a regex for a calendar, ordinal or week date with optional time, fraction and offset."""
    date_pattern = (
        rf"(\d{{4}}){date_sep}(\d\d{date_sep}\d\d|\d{{3}}|W\d\d{date_sep}[1-7])"
    )
    time_pattern = rf"(\d\d(?:{time_sep}\d\d){{0,2}})(?:[.,](\d+))?"
    return rf"\A{date_pattern}(?:[T ]{time_pattern}(Z|[+-]\d\d(?::?\d\d)?)?)?\z"


def is_blank(line: ColumnOrName) -> Column:
    """Check whether a line is empty or contains only whitespace."""
    return ~to_column(line).rlike(r"(?U)\S")


def is_json_object(line: ColumnOrName) -> Column:
    """Check whether a line is exactly one complete JSON object, regardless of its schema."""
    json_array = F.concat(F.lit("["), to_column(line), F.lit(f',"{_END_SENTINEL}"]'))
    values = F.from_json(json_array, "array<string>", STRICT_JSON)
    is_single_value = F.slice(values, 2, 2).eqNullSafe(F.array(F.lit(_END_SENTINEL)))
    return to_column(line).rlike(r"\A\s*\{") & is_single_value


def parse_envelope(line: ColumnOrName) -> Column:
    """Parse a line with the billing schema. Store the result in a column for `unwrap_envelope`."""
    wrapped = F.concat(
        F.lit(f'{{"{_VALUES_FIELD}":['),
        to_column(line),
        F.lit(f',{{"cost_type":"{_END_SENTINEL}"}}]}}'),
    )
    return F.from_json(
        wrapped, _ENVELOPE_SCHEMA, {**STRICT_JSON, "columnNameOfCorruptRecord": "error"}
    )


def unwrap_envelope(envelope: ColumnOrName) -> Column:
    """Extract the parsed record as a struct, leaving timestamps as strings.

    Return null unless the line was a single object matching the schema.
    """
    envelope = to_column(envelope)
    values = envelope[_VALUES_FIELD]
    is_single_value = (F.array_size(values) == 2) & (
        F.get(values, 1)["cost_type"] == _END_SENTINEL
    )
    return F.when(envelope["error"].isNull() & is_single_value, F.get(values, 0))


def is_number(line: ColumnOrName, name: str) -> Column:
    """Check whether a field is a JSON number, which can resemble a date when read as a string."""
    return F.from_json(line, f"{name} double", STRICT_JSON)[name].isNotNull()


def _parse_date(year: Column, day: Column) -> Column:
    """Parse a day in MMDD, DDD or WwwD format. Return null if it does not exist in that year."""

    def extract_int(start: int, length: int) -> Column:
        return F.substring(day, start, length).try_cast("int")

    # January 4 is always in ISO week 1.
    jan_4 = F.concat(year, F.lit("-01-04")).try_cast("date")
    week_date = F.date_add(
        jan_4, 7 * extract_int(2, 2) + extract_int(4, 1) - 8 - F.weekday(jan_4)
    )
    ordinal_date = F.date_add(jan_4, extract_int(1, 3) - 4)
    return (
        F.when(
            day.startswith("W"),
            F.when(F.weekofyear(week_date) == extract_int(2, 2), week_date),
        )
        .when(
            F.length(day) == 3,
            F.when(F.dayofyear(ordinal_date) == extract_int(1, 3), ordinal_date),
        )
        .otherwise(
            F.concat(year, F.regexp_replace(day, "(..)", "-$1")).try_cast("date")
        )
    )


def _parse_general_timestamp(text: Column) -> Column:
    def build_timestamp(parts: Column) -> Column:
        year, day, time_str, fraction, offset = (F.get(parts, i) for i in range(5))
        time_str = F.translate(time_str, ":", "")
        base_ts = F.concat(
            _parse_date(year, F.translate(day, "-", "")).cast("string"),
            F.regexp_replace(F.rpad(time_str, 6, "0"), "(..)(..)(..)", "T$1:$2:$3"),
            F.regexp_replace(offset, "^$", "Z"),
        ).try_cast("timestamp")
        # The fraction applies to the smallest unit present: hours, minutes or seconds.
        unit_seconds = (
            F.when(F.length(time_str) == 2, 3600)
            .when(F.length(time_str) == 4, 60)
            .otherwise(1)
        )
        fraction_value = F.concat(F.lit("0."), F.rpad(fraction, 15, "0")).cast(
            "decimal(15,15)"
        )
        return F.timestamp_micros(
            F.unix_micros(base_ts)
            + (fraction_value * unit_seconds * 10**6).cast("long")
        )

    is_valid = text.rlike(_build_timestamp_pattern("-", ":")) | text.rlike(
        _build_timestamp_pattern("", "")
    )
    parts = F.split(
        F.regexp_replace(text, _build_timestamp_pattern("-?", ":?"), "$1 $2 $3 $4 $5"),
        " ",
    )
    # Bind `parts` to a lambda variable via a one-element array so the split is evaluated only once.
    return F.when(is_valid, F.transform(F.array(parts), build_timestamp)[0])


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if invalid.

    The date and time must both use extended format (with separators) or both use basic format.
    """
    text = to_column(text)
    return F.when(text.rlike(_RFC3339_PATTERN), text.try_cast("timestamp")).otherwise(
        _parse_general_timestamp(text)
    )
