"""Data quality reports for stored tables. Parquet enforces no constraints, so external tables should be checked."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, bool_or, col, count, expr

from studyhall.functions.bitsets import bit_mask, word_index
from studyhall.functions.constants import typed_literal
from studyhall.operators.joins import union_by_name
from studyhall.schema import TABLES, Field
from studyhall.sources.tables import Tables

# All columns of all tables. A column's index in this list is its ``id`` below.
_COLUMNS = [(table, field) for table, fields in TABLES.items() for field in fields]
_KEY_COLUMN_IDS = {
    table: _COLUMNS.index((table, fields[0])) for table, fields in TABLES.items()
}


def profile_columns(tables: Tables) -> DataFrame:
    """Count the rows, nulls and distinct non-null values for every column of the ten tables."""
    number = col("number")
    column_stats = (
        _unpivot_tables(tables)
        .groupBy("id", word_index(number), "text")
        .agg(
            count("*").alias("count"),
            bit_count(bit_or(bit_mask(number))).alias("numbers"),
        )
        .groupBy("id")
        .agg(
            F.sum("count").alias("row_count"),
            expr("sum(if(numbers IS NULL AND text IS NULL, count, 0)) AS null_count"),
            expr("sum(if(text IS NULL, numbers, 1)) AS distinct_count"),
        )
    )
    return _join_column_names(tables.spark, column_stats)


def count_rule_violations(tables: Tables) -> DataFrame:
    """Count the rows violating each constraint type for every column of the ten tables. Valid tables report all zeros.

    When rows share a key, all but one count as duplicates.
    """
    rules = [
        {
            "required": field.required,
            "allowed": field.allowed,
            "is_key": id_ == _KEY_COLUMN_IDS[table],
            "key_id": _KEY_COLUMN_IDS.get(field.parent, id_),
        }
        for id_, (table, field) in enumerate(_COLUMNS)
    ]
    rules_lit = typed_literal(
        rules,
        "array<struct<required: boolean, allowed: array<string>, is_key: boolean, key_id: int>>",
    )
    # Each window partition groups a primary key value with its foreign keys and has at most one row per column.
    key_exists = bool_or("rule.is_key").over(Window.partitionBy("value", "rule.key_id"))
    violations = {
        "missing_values": "rule.required AND value IS NULL",
        "bad_states": "NOT array_contains(rule.allowed, value)",
        "missing_parents": "rule.key_id != id AND value IS NOT NULL AND NOT key_exists",
    }
    violation_counts = (
        _value_counts(tables)
        .withColumn("rule", rules_lit[col("id")])
        .withColumn("key_exists", key_exists)
        .groupBy("id")
        .agg(
            *(
                expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in violations.items()
            ),
            expr(
                "sum(if(rule.is_key AND value IS NOT NULL, count - 1, 0)) AS repeated_keys"
            ),
        )
    )
    return _join_column_names(tables.spark, violation_counts)


def _value_counts(tables: Tables) -> DataFrame:
    """Return the ``count`` per column ``id`` and string ``value``, using one shuffle for all columns."""
    counts = _unpivot_tables(tables).groupBy("id", "number", "text").count()
    return counts.selectExpr("id", "coalesce(text, string(number)) AS value", "count")


def _unpivot_tables(tables: Tables) -> DataFrame:
    """Unpivot all tables to one row per cell, with the column ``id`` and the value in ``number`` or ``text``."""

    def unpivot(table: str) -> DataFrame:
        exprs = [
            f"{id_}, {_as_number_and_text(field)}"
            for id_, (name, field) in enumerate(_COLUMNS)
            if name == table
        ]
        return tables[table].selectExpr(
            f"stack({len(exprs)}, {', '.join(exprs)}) AS (id, number, text)"
        )

    return union_by_name(map(unpivot, TABLES))


def _as_number_and_text(field: Field) -> str:
    """Build SQL for a (number, text) pair with one side null, so only distinct numbers need casting to string."""
    if field.kind == "text":
        return f"bigint(NULL), {field.name}"
    number_expr = f"unix_date({field.name})" if field.kind == "date" else field.name
    return f"bigint({number_expr}), string(NULL)"


def _join_column_names(spark: SparkSession, column_stats: DataFrame) -> DataFrame:
    """Replace column ids with table and column names, filling in zeros for empty tables."""
    names = typed_literal(
        [[table, field.name] for table, field in _COLUMNS], "array<array<string>>"
    )[col("id")]
    return (
        spark.range(len(_COLUMNS))
        .join(column_stats, "id", "left")
        .select(
            names[0].alias("table_name"),
            names[1].alias("column_name"),
            *column_stats.columns[1:],
        )
        .fillna(0)
    )
