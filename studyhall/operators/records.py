"""A common record schema for incoming rows of any table, so that a multi-table delivery is validated in one pass.

A record has a ``table_name``, its fields as canonical strings in the columns ``value_0``, ``value_1`` and
so on, and a ``fault`` that is null if parsing succeeded. The first field is the key.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, lit, when

from studyhall.functions.csv_text import split_record, cast_field, unquote
from studyhall.operators.joins import with_columns_evaluated_once
from studyhall.schema import TABLES, Field, fields_of

MALFORMED, BAD_VALUE = "malformed", "bad_value"

VALUE_COLUMNS = [
    f"value_{position}" for position in range(max(map(len, TABLES.values())))
]
KEY_COLUMN = VALUE_COLUMNS[0]


def by_field[T: Hashable](
    position: int,
    get_attribute: Callable[[Field], T],
    build_expr: Callable[[T], Column] = lit,
) -> Column:
    """Build a CASE expression that branches on an attribute of the field at ``position`` in the record's table.

    The result is null if the table has no such field or the attribute is falsy.
    """
    tables_by_attribute = defaultdict(list)
    for table, fields in TABLES.items():
        if position < len(fields) and (attribute := get_attribute(fields[position])):
            tables_by_attribute[attribute].append(table)
    case_expr = None
    for attribute, tables in tables_by_attribute.items():
        matches_table = expr(
            f"array_contains(array({', '.join(map(repr, tables))}), table_name)"
        )
        case_expr = (
            when(matches_table, build_expr(attribute))
            if case_expr is None
            else case_expr.when(matches_table, build_expr(attribute))
        )
    return lit(None) if case_expr is None else case_expr


def parse_records(lines: DataFrame, wide_counters: bool = False) -> DataFrame:
    """Parse CSV lines into records, always skipping the first line of each file as its header."""
    return parse_lines(lines.filter("line_no > 1"), wide_counters)


def parse_lines(lines: DataFrame, wide_counters: bool = False) -> DataFrame:
    """Parse all lines into records, including headers. ``wide_counters`` lets counters use their stored 64-bit range."""
    raw_cols = [f"text_{position}" for position in range(len(VALUE_COLUMNS))]

    def get_kind(field: Field) -> str:
        return (
            field.spark_type
            if wide_counters and field.kind == "counter"
            else field.kind
        )

    def parse_value(position: int) -> Column:
        return by_field(
            position,
            get_kind,
            lambda kind: cast_field(col(raw_cols[position]), kind).cast("string"),
        )

    records = with_columns_evaluated_once(
        lines, fields=split_record(col("line_text"), col("sep"))
    )
    records = records.withColumns(
        {raw_col: unquote(get("fields", n)) for n, raw_col in enumerate(raw_cols)}
    )
    records = with_columns_evaluated_once(
        records,
        **{name: parse_value(position) for position, name in enumerate(VALUE_COLUMNS)},
    )

    field_count_cases = " ".join(
        f"WHEN '{table}' THEN {len(fields)}" for table, fields in TABLES.items()
    )
    any_cast_failed = " OR ".join(
        f"{name} IS NULL AND {raw_col} IS NOT NULL"
        for name, raw_col in zip(VALUE_COLUMNS, raw_cols)
    )
    parse_error = when(
        expr(
            f"(array_size(fields) = CASE table_name {field_count_cases} END) IS NOT TRUE"
        ),
        MALFORMED,
    )
    return with_columns_evaluated_once(
        records, fault=parse_error.when(expr(any_cast_failed), BAD_VALUE)
    ).drop("sep", "fields", *raw_cols)


def parse_valid_records(lines: DataFrame) -> DataFrame:
    """Parse CSV lines, keeping only well-formed records whose values cast to their declared types."""
    return parse_records(lines).filter(col("fault").isNull())


def parse_rows(lines: DataFrame, table: str, separator: str) -> DataFrame:
    """Parse one table's CSV lines directly into typed rows. Rows that fail to parse get a null key."""
    fields = fields_of(table)
    raw_cols = [f"text_{position}" for position in range(len(fields))]
    tokenized = with_columns_evaluated_once(
        lines.filter("line_no > 1"),
        fields=split_record(col("line_text"), lit(separator)),
    )
    tokenized = tokenized.select(
        "fields",
        *(
            unquote(get("fields", n)).alias(raw_col)
            for n, raw_col in enumerate(raw_cols)
        ),
    )
    rows = with_columns_evaluated_once(
        tokenized,
        **{
            field.name: cast_field(col(raw_col), field.kind)
            for field, raw_col in zip(fields, raw_cols)
        },
    )

    key, *non_key_cols = (field.name for field in fields)
    all_casts_valid = " AND ".join(
        f"({field.name} IS NOT NULL OR {raw_col} IS NULL)"
        for field, raw_col in zip(fields, raw_cols)
    )
    return rows.selectExpr(
        f"if(array_size(fields) = {len(fields)} AND {all_casts_valid}, {key}, NULL) AS {key}",
        *non_key_cols,
    )


def records_as_rows(records: DataFrame, table: str) -> DataFrame:
    """Select one table's records and cast them to its schema."""
    return records.filter(col("table_name") == table).select(*typed_fields(table))


def typed_fields(table: str) -> list[Column]:
    """Return expressions that cast and alias a record's values to a table's columns."""
    return [
        col(name).cast(field.spark_type).alias(field.name)
        for name, field in zip(VALUE_COLUMNS, fields_of(table))
    ]
