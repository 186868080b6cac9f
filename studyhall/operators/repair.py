"""Find rows in typed tables that violate an integrity constraint or depend on a row that does."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from studyhall.functions.bitsets import bit_mask, word_index
from studyhall.lineage import materialize, materialize_with_stats
from studyhall.operators import constraints, hierarchy, joins
from studyhall.operators.integrity import (
    BAD_STATE,
    DUPLICATE_KEY,
    MISSING_PARENT,
    MISSING_VALUE,
)
from studyhall.operators.joins import lookup
from studyhall.schema import Field, fields_of, key_of


def split_off_violations(
    rows: DataFrame, table: str, parents: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split a table into valid rows and rejected rows, the latter with a ``reason`` and the offending ``column_name``.

    ``rows`` has the table's columns and a ``row_id``. ``parents`` holds the valid rows of the other tables it references.
    Four checks run in order, each on the rows that passed so far: missing values, invalid states, duplicate keys
    (the lowest ``row_id`` is kept, nulls first) and missing parents, recursively. Cycles of valid rows are kept.

    The rows are read several times, so pass table scans or a materialized result.
    """
    fields = fields_of(table)
    if any(field.parent == table for field in fields):
        return _judge(rows, table, parents)
    flagged = _flag_suspect_rows(rows, table, parents)
    valid, rejected = _judge(
        flagged.filter("is_suspect").select(*rows.columns), table, parents
    )
    return (
        flagged.filter("NOT is_suspect").select(*valid.columns).union(valid),
        rejected,
    )


def _flag_suspect_rows(
    rows: DataFrame, table: str, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``is_suspect``, true for all rows that violate a constraint or share a key. False positives are possible.

    Candidates are found from single columns, to avoid shuffling the valid majority of the table.
    """
    key, *non_key_fields = fields_of(table)
    key_col = col(key.name)
    word, bit = (
        (key_col, lit(1))
        if key.kind == "text"
        else (word_index(key_col), bit_mask(key_col))
    )
    bitset_words = rows.groupBy(word.alias("word")).agg(
        (count("*") > bit_count(bit_or(bit))).alias("has_repeats")
    )

    flagged = rows.withColumn(
        "is_suspect", constraints.row_level_violation(table).isNotNull()
    )
    flagged = _flag_hash_matches(
        flagged, word, bitset_words.filter("has_repeats").select("word")
    )
    for field in non_key_fields:
        if field.parent:
            parent_keys = parents[field.parent].select(
                col(key_of(field.parent)).alias(field.name), lit(1).alias("found")
            )
            orphan_keys = (
                rows.select(field.name)
                .distinct()
                .join(parent_keys, field.name, "left")
                .filter("found IS NULL")
            )
            flagged = _flag_hash_matches(
                flagged, col(field.name), orphan_keys.select(field.name)
            )
    return flagged


def _flag_hash_matches(
    rows: DataFrame, value: Column, suspect_values: DataFrame
) -> DataFrame:
    """Flag rows whose ``value`` matches ``suspect_values`` by hash. Rows aren't shuffled if the hashes can be broadcast."""
    suspect_hashes = materialize(
        suspect_values.select(
            xxhash64(*suspect_values.columns).alias("digest")
        ).distinct()
    )
    hashed = rows.withColumn("digest", xxhash64(value))
    hash_lookup = suspect_hashes.withColumn("hit", lit(True))
    if suspect_hashes.count() <= joins.MAX_BROADCAST_KEYS:
        joined = hashed.join(broadcast(hash_lookup), "digest", "left")
    else:
        joined = lookup(hashed, hash_lookup, ["digest"])
    return joined.withColumn("is_suspect", col("is_suspect") | isnotnull("hit")).select(
        *rows.columns
    )


def _judge(
    rows: DataFrame, table: str, parents: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Run the four checks. ``rows`` must include all rows that share their keys and all their parents in the same table."""
    fields, key = fields_of(table), key_of(table)
    row_violation = coalesce(
        _first_violation(
            fields,
            MISSING_VALUE,
            lambda field: lit(field.required) & isnull(field.name),
        ),
        _first_violation(
            [field for field in fields if field.allowed], BAD_STATE, _is_disallowed
        ),
    )
    rank = struct("row_id", monotonically_increasing_id())
    rows = materialize(rows.withColumns({"rank": rank, "fault": row_violation}))

    key_stats = (
        rows.filter("fault IS NULL")
        .groupBy(key)
        .agg(F.min("rank").alias("holder"), count("*").alias("claims"))
    )
    flagged = lookup(rows, key_stats.filter("claims > 1"), [key])
    flagged = _flag_violation(flagged, col("rank") != col("holder"), DUPLICATE_KEY, key)
    for field in fields:
        if field.parent == table:
            flagged = materialize(flagged)
            flagged = _flag_orphans(
                flagged,
                field,
                _rooted_keys(flagged.filter("fault IS NULL"), key, field.name),
            )
        elif field.parent:
            flagged = _flag_orphans(
                flagged, field, parents[field.parent].select(key_of(field.parent))
            )

    column_names = [field.name for field in fields]
    rejected = materialize_with_stats(
        flagged.filter("fault IS NOT NULL").select(
            "rank", "row_id", *column_names, "fault.*"
        )
    )
    return rows.join(rejected.select("rank"), "rank", "left_anti").select(
        *column_names
    ), rejected.drop("rank")


def _is_disallowed(field: Field) -> Column:
    return ~col(field.name).isin(*field.allowed)


def _fault(reason: str, column: str) -> Column:
    return struct(lit(reason).alias("reason"), lit(column).alias("column_name"))


def _first_violation(
    fields: list[Field] | tuple[Field, ...],
    reason: str,
    is_invalid: Callable[[Field], Column],
) -> Column:
    return coalesce(
        *(when(is_invalid(field), _fault(reason, field.name)) for field in fields),
        lit(None)
    )


def _flag_violation(
    rows: DataFrame, condition: Column, reason: str, column: str
) -> DataFrame:
    return rows.withColumn(
        "fault", coalesce("fault", when(condition, _fault(reason, column)))
    )


def _flag_orphans(rows: DataFrame, field: Field, parent_keys: DataFrame) -> DataFrame:
    joined = lookup(
        rows, parent_keys.toDF(field.name).withColumn("found", lit(True)), [field.name]
    )
    return _flag_violation(
        joined, isnotnull(field.name) & isnull("found"), MISSING_PARENT, field.name
    ).drop("found")


def _rooted_keys(rows: DataFrame, key: str, parent_col: str) -> DataFrame:
    """Return the keys whose chain of ``parent_col`` references never reaches a missing row."""
    parent_keys = rows.select(col(key).alias("parent"))
    edges = rows.join(parent_keys, col(parent_col) == col("parent"), "left").select(
        col(key).alias("node"), "parent", isnotnull(parent_col).alias("value")
    )
    orphans = hierarchy.root_values(edges).filter("value")
    return edges.select("node").join(orphans.select("node"), "node", "left_anti")
