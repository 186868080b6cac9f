"""Constraint validation for typed rows. Types are preserved so that batch keys can prune scans of stored tables."""

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    stack,
    when,
)

from studyhall.functions.clock import DAY
from studyhall.lineage import materialize
from studyhall.operators.admission import find_rejected_claims
from studyhall.operators.integrity import (
    BAD_STATE,
    DUPLICATE_KEY,
    MISSING_PARENT,
    MISSING_VALUE,
    has_key_conflicts,
)
from studyhall.operators.joins import lookup, union_by_name
from studyhall.operators.pruning import KeyFilter
from studyhall.operators.records import BAD_VALUE
from studyhall.schema import fields_of, key_of
from studyhall.sources.tables import Tables


def cast_to_schema(table: str) -> list[Column]:
    """Return the table's columns cast to their declared types, plus a ``fault`` for invalid or out-of-range values."""
    columns, has_invalid_value = [], lit(False)
    for field in fields_of(table):
        value = col(field.name).try_cast(field.spark_type)
        is_valid = (
            value.between(0, DAY - 1) if field.kind == "time" else value.isNotNull()
        )
        has_invalid_value |= isnotnull(field.name) & ~is_valid.eqNullSafe(True)
        columns.append(value.alias(field.name))
    return [*columns, when(has_invalid_value, BAD_VALUE).alias("fault")]


def row_level_violation(table: str) -> Column:
    """Return the first row-level violation (``MISSING_VALUE``, then ``BAD_STATE``), or null if there is none."""
    fields = fields_of(table)
    has_missing_value = reduce(
        or_, (isnull(field.name) for field in fields if field.required)
    )
    disallowed_conditions = (
        ~col(field.name).isin(*field.allowed) for field in fields if field.allowed
    )
    return when(has_missing_value, MISSING_VALUE).when(
        reduce(or_, disallowed_conditions, lit(False)), BAD_STATE
    )


def find_related_keys(
    df: DataFrame, table: str, stored_tables: Tables, row_count: int | None = None
) -> dict[str, DataFrame]:
    """Return the stored keys matching the primary and foreign keys in ``df``, for the table and each of its parents.

    The filter is approximate, so the result may include extra keys.
    """
    key_columns, row_count = defaultdict(list, {table: [key_of(table)]}), (
        df.count() if row_count is None else row_count
    )
    for field in fields_of(table):
        if field.parent:
            key_columns[field.parent].append(field.name)

    def prune_stored_keys(name: str) -> DataFrame:
        batch_keys = df.select(explode(array(*key_columns[name])).alias(key_of(name)))
        return KeyFilter(batch_keys, row_count * len(key_columns[name]))(
            stored_tables[name].select(key_of(name))
        )

    return {name: prune_stored_keys(name) for name in key_columns}


def has_violations(
    offered: Mapping[str, DataFrame], stored_keys: Mapping[str, DataFrame]
) -> bool:
    """Return whether inserting all ``offered`` rows as one batch would violate a constraint.

    Uses a single aggregation and does not identify the violating rows. A foreign key is checked only if its parent
    table is in ``offered`` or ``stored_keys``.
    """

    def unpivot_key_uses(table: str) -> DataFrame:
        key = when(row_level_violation(table).isNull(), col(key_of(table)))
        stack_args = _key_use_columns(table, key, True)
        for field in fields_of(table):
            if field.parent in {*offered, *stored_keys}:
                stack_args += _key_use_columns(field.parent, col(field.name), False)
        return offered[table].select(stack(lit(len(stack_args) // 4), *stack_args))

    stored_key_uses = (
        keys.select(*_key_use_columns(name, col(key_of(name)), None))
        for name, keys in stored_keys.items()
    )
    key_uses = (
        df.toDF("table_name", "number", "text", "holds")
        for df in (*map(unpivot_key_uses, offered), *stored_key_uses)
    )
    return has_key_conflicts(union_by_name(key_uses))


def validate_rows(
    df: DataFrame, table: str, stored_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Populate ``fault`` as if the rows were inserted one at a time, ordered by their unique ``row_id``.

    An existing fault takes precedence, followed by duplicate keys and then missing parents. Both are checked against
    stored and previously inserted rows, and a task may reference itself. ``stored_keys`` is the result of
    ``find_related_keys``; foreign keys to tables it does not contain are not checked.
    """
    key = key_of(table)
    flagged = _flag_key_found(df, key, stored_keys[table]).withColumn(
        "is_orphan", lit(False)
    )
    flagged = flagged.withColumn(
        "fault", coalesce("fault", when(col("found"), DUPLICATE_KEY))
    )
    foreign_keys = [field for field in fields_of(table) if field.parent in stored_keys]
    for field in foreign_keys:
        is_dangling = isnotnull(field.name) & ~col("found")
        flagged = _flag_key_found(flagged, field.name, stored_keys[field.parent])
        flagged = flagged.withColumn("is_orphan", col("is_orphan") | is_dangling)
    flagged = materialize(flagged)

    candidates = flagged.filter("fault IS NULL")
    if parent_column := next(
        (field.name for field in foreign_keys if field.parent == table), None
    ):
        unresolved_parent = when(
            col("is_orphan") & (col(parent_column) != col(key)), col(parent_column)
        )
        rejections = find_rejected_claims(
            candidates.select("row_id", key, unresolved_parent).toDF(
                "unit", "key", "parent"
            )
        )
        flagged = flagged.join(rejections.toDF("row_id", "reason"), "row_id", "left")
    else:
        first_valid_rows = (
            candidates.filter("NOT is_orphan")
            .groupBy(key)
            .agg(F.min("row_id").alias("owner"))
        )
        reason = when(col("owner") < col("row_id"), DUPLICATE_KEY).when(
            col("is_orphan"), MISSING_PARENT
        )
        flagged = lookup(flagged, first_valid_rows, [key]).withColumn("reason", reason)
    return flagged.withColumn("fault", coalesce("fault", "reason")).select(*df.columns)


def _flag_key_found(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    key_lookup = keys.toDF(column).distinct().withColumn("found", lit(True))
    return lookup(df.drop("found"), key_lookup, [column]).fillna(False, "found")


def _key_use_columns(table: str, key: Column, is_new_key: bool | None) -> list[Column]:
    numeric_key, text_key = (
        (lit(None), key) if fields_of(table)[0].kind == "text" else (key, lit(None))
    )
    return [
        lit(table),
        numeric_key.cast("bigint"),
        text_key.cast("string"),
        lit(is_new_key).cast("boolean"),
    ]
