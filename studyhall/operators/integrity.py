"""Data quality checks for table constraints. Each check takes successfully parsed records and returns the violations."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    stack,
    when,
)

from studyhall.functions.bitsets import bit_mask, word_index
from studyhall.lineage import materialize, materialize_with_stats
from studyhall.operators.joins import among, broadcast_if_small, lookup, union_by_name
from studyhall.operators.records import KEY_COLUMN, VALUE_COLUMNS, by_field
from studyhall.schema import TABLES, key_of
from studyhall.sources.tables import StoredRows

MISSING_VALUE = "missing_value"
BAD_STATE = "bad_state"
DUPLICATE_KEY = "duplicate_key"
MISSING_PARENT = "missing_parent"

FOREIGN_KEY_POSITIONS = sorted(
    {i for fields in TABLES.values() for i, field in enumerate(fields) if field.parent}
)
MAX_ERROR_EXAMPLES = 5


class IntegrityError(ValueError):
    """Raised when an atomic write is rejected because rows violate table constraints. No data is changed."""


def missing_values(records: DataFrame) -> DataFrame:
    """Return one row for each null value in a required column."""
    return (
        _unpivot_fields(records, _is_missing)
        .filter("finding")
        .select("line_id", "table_name", "column_name")
    )


def disallowed_states(records: DataFrame) -> DataFrame:
    """Return records whose state is not an allowed value. Null states are handled by ``missing_values``."""
    violations = _unpivot_fields(records, _is_disallowed).filter("finding")
    return violations.select("line_id", "table_name", col("value").alias("state_value"))


def duplicate_keys(records: DataFrame, stored_tables: StoredRows) -> DataFrame:
    """Return primary keys that are duplicated within the batch or already exist in a stored table."""
    batch_keys = materialize(
        records.select("table_name", col(KEY_COLUMN).alias("key"), "line_id").dropna(
            subset="key"
        )
    )
    return (
        union_by_name(
            [
                batch_keys,
                among(
                    stored_keys(stored_tables, TABLES),
                    batch_keys.select("table_name", "key"),
                    batch_keys.count(),
                ),
            ]
        )
        .groupBy("table_name", col("key").alias("key_value"))
        .agg(
            count("line_id").alias("records"),
            bool_or(col("line_id").isNull()).alias("in_store"),
            F.min("line_id").alias("first_line_id"),
        )
        .filter("records > 1 OR records = 1 AND in_store")
    )


def missing_parents(records: DataFrame, stored_tables: StoredRows) -> DataFrame:
    """Return one row per record and foreign key with no matching parent in the stored tables or the batch."""
    parent_table_names = parent_tables(TABLES)
    batch_keys = records.filter(col("table_name").isin(parent_table_names)).select(
        "table_name", col(KEY_COLUMN).alias("key")
    )
    parent_keys = union_by_name(
        [stored_keys(stored_tables, parent_table_names), batch_keys.distinct()]
    ).toDF("finding", "value")
    orphans = lookup(
        _unpivot_fields(records, parent_at).dropna(),
        parent_keys,
        parent_keys.columns,
        "left_anti",
    )
    return orphans.select(
        "line_id", "table_name", "column_name", col("value").alias("missing_key")
    )


def has_key_conflicts(key_uses: DataFrame) -> bool:
    """Return whether any primary key is duplicated or null, or any foreign key is unmatched.

    Each row of ``key_uses`` has a ``table_name`` and a key in ``number`` or ``text``. ``holds`` is true for a new row's
    primary key, false for its foreign keys and null for a stored key. Numeric keys are compared using 64-bit bitsets.
    """
    is_new_key = col("holds")
    numeric_key = coalesce("number", when(isnotnull("text"), 0))
    role_conditions = {
        "held": is_new_key,
        "needed": ~is_new_key,
        "stored": is_new_key.isNull(),
    }
    bitsets = key_uses.groupBy("table_name", "text", word_index(numeric_key)).agg(
        count_if(is_new_key).alias("holders"),
        *(
            bit_or(coalesce(when(condition, bit_mask(numeric_key)), lit(0))).alias(name)
            for name, condition in role_conditions.items()
        ),
    )
    return not bitsets.filter(
        "holders > bit_count(held) OR (held & stored | needed & ~(held | stored)) != 0"
    ).isEmpty()


def with_own_fault(records: DataFrame) -> DataFrame:
    """Populate ``fault`` with row-level violations (missing values and invalid states), keeping any existing fault."""

    def any_field_matches(predicate: Callable[[int], Column]) -> Column:
        return greatest(*map(predicate, range(len(VALUE_COLUMNS))))

    violation = when(any_field_matches(_is_missing), MISSING_VALUE).when(
        any_field_matches(_is_disallowed), BAD_STATE
    )
    return records.withColumn("fault", coalesce("fault", violation))


def flag_orphans(
    records: DataFrame, stored_tables: StoredRows, table: str
) -> DataFrame:
    """Set ``fault`` on one table's records that have a row-level violation or a foreign key with no stored parent.

    ``records`` is read multiple times and should be materialized. It is joined only to the unmatched keys, which
    avoids shuffling it while those keys are few enough to broadcast, even if a foreign key is heavily skewed.
    """
    records = with_own_fault(records)
    for column, field in zip(VALUE_COLUMNS, TABLES[table]):
        if field.parent:
            parent_keys = stored_keys(stored_tables, [field.parent]).select(
                col("key").alias(column)
            )
            unmatched_keys = materialize_with_stats(
                records.select(column)
                .dropna()
                .distinct()
                .join(parent_keys, column, "left_anti")
            )
            flagged = lookup(
                records,
                broadcast_if_small(unmatched_keys).withColumn("is_orphan", lit(True)),
                [column],
            )
            violation = coalesce("fault", when(col("is_orphan"), MISSING_PARENT))
            records = flagged.withColumn("fault", violation).drop("is_orphan")
    return records


def stored_keys(stored_tables: StoredRows, table_names: Iterable[str]) -> DataFrame:
    """Return ``table_name`` and ``key`` for all rows of the given tables, with keys cast to string to match records."""
    return union_by_name(
        stored_tables[name].selectExpr(
            f"'{name}' AS table_name", f"string({key_of(name)}) AS key"
        )
        for name in table_names
    )


def parent_tables(table_names: Iterable[str]) -> list[str]:
    """Return the names of the tables referenced by the given tables' foreign keys."""
    return sorted(
        {field.parent for name in table_names for field in TABLES[name] if field.parent}
    )


def parent_at(position: int) -> Column:
    """Return the table referenced by the field at ``position``, or null if the field is not a foreign key."""
    return by_field(position, lambda field: field.parent)


def _is_missing(position: int) -> Column:
    return by_field(
        position,
        lambda field: field.required,
        lambda _: isnull(VALUE_COLUMNS[position]),
    )


def _is_disallowed(position: int) -> Column:
    value = col(VALUE_COLUMNS[position])
    return by_field(
        position,
        lambda field: field.allowed,
        lambda allowed: ~value.isin(*map(str, allowed)),
    )


def _unpivot_fields(
    records: DataFrame, evaluate_field: Callable[[int], Column]
) -> DataFrame:
    """Unpivot records to one row per field, with ``column_name``, ``value`` and the ``finding`` from ``evaluate_field``."""
    stack_args = []
    for position, value_column in enumerate(VALUE_COLUMNS):
        stack_args += [
            by_field(position, lambda field: field.name),
            value_column,
            evaluate_field(position),
        ]
    unpivoted = stack(lit(len(VALUE_COLUMNS)), *stack_args).alias(
        "column_name", "value", "finding"
    )
    return records.select("line_id", "table_name", unpivoted)
