"""Strict CSV parsing for delivered files.

Spark's CSV parser silently repairs malformed quoting and supports only one separator per scan. Deliveries mix
separators and malformed records must be rejected, so records are parsed with column expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    struct,
    substring,
    when,
)

from studyhall.functions.clock import TIME_OF_DAY, time_to_seconds

QUOTE = '"'

_INTEGER = "[+-]?[0-9]++"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# ~ is a placeholder for the separator. A field that is neither properly quoted nor unclosed is treated as unquoted.
_QUOTED_CONTENT = '(?:[^"]++|"")*+'
_UNCLOSED_FIELD = rf'"{_QUOTED_CONTENT}\z'
_RECORD_WITH_UNCLOSED_FIELD = rf'(?:(?!{_UNCLOSED_FIELD})(?:"{_QUOTED_CONTENT}"(?=~|\z)|[^~]*+)(?:~|\z))*+{_UNCLOSED_FIELD}'


def split_record(record: Column, separator: Column) -> Column:
    """Split a record into fields, preserving their quotes. Return null if the quoting is malformed.

    A field is either unquoted, with no quotes or separators, or fully quoted with inner quotes escaped by doubling.
    """
    separator_pattern = _with_separator("~", separator)
    field_pattern = _with_separator(rf'\G("{_QUOTED_CONTENT}"|[^"~]*+)~', separator)
    terminated = concat(record, separator)
    return when(~record.contains(QUOTE), split(record, separator_pattern, -1)).when(
        regexp_replace(terminated, field_pattern, "") == "",
        regexp_extract_all(terminated, field_pattern, 1),
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. An unquoted empty field becomes null, while ``""`` becomes the empty string."""
    inner = substring(field, 2, length(field) - 2)
    return when(
        field.startswith(QUOTE), replace(inner, lit(QUOTE * 2), lit(QUOTE))
    ).when(field != "", field)


def cast_field(text: Column, field_type: str) -> Column:
    """Cast a field to ``field_type``, or null if invalid. Text is kept as is; other types allow space or tab padding."""
    if field_type == "text":
        return text
    if field_type == "time":
        return when(_matches(text, TIME_OF_DAY), time_to_seconds(text))
    if field_type == "date":
        return when(_matches(text, _DATE), text.try_cast("date"))
    return when(
        _matches(text, _INTEGER),
        text.try_cast("bigint" if field_type == "bigint" else "int"),
    )


def classify_line_quotes(line: Column, separator: Column) -> Column:
    """Return flags for a physical line's possible roles in a multiline record, or null if it has no unescaped quote.

    ``opens``: parsed from the start of a record, it leaves a quoted field open. ``closes``: parsed from inside a
    quoted field, it closes that field properly. ``reopens``: it closes that field and leaves another one open.
    """

    def matches_prefix(pattern: str) -> Column:
        return rlike(line, _with_separator(rf"\A{pattern}", separator))

    quote_flags = struct(
        matches_prefix(_RECORD_WITH_UNCLOSED_FIELD).alias("opens"),
        matches_prefix(rf'{_QUOTED_CONTENT}"(?:~|\z)').alias("closes"),
        matches_prefix(f'{_QUOTED_CONTENT}"~{_RECORD_WITH_UNCLOSED_FIELD}').alias(
            "reopens"
        ),
    )
    return when(
        line.contains(QUOTE) & line.rlike(rf'\A{_QUOTED_CONTENT}"'), quote_flags
    )


def strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _with_separator(pattern: str, separator: Column) -> Column:
    escaped = when(separator.rlike("[0-9A-Za-z]"), separator).otherwise(
        concat(lit("\\"), separator)
    )
    return replace(lit(pattern), lit("~"), escaped)


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A[ \t]*+{pattern}[ \t]*+\z")
