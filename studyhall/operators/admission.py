"""Validate a delivery against table constraints, with the same result as sequential inserts.

A unit, either a record or a whole file, is accepted or rejected atomically. Parent tables are processed first, then
each table's units in order. A unit's outcome therefore depends on earlier units: a rejected unit neither reserves a
primary key nor satisfies a foreign key. A fast path compares all keys as bitmaps of 64-bit words to confirm that a
delivery is valid. Otherwise, only units that share or reference a delivered key are checked further.

Records are resolved in one step per table. Tasks, which reference each other, and files, which contain many keys,
are re-evaluated against the previous verdicts until they reach a fixed point. Since units depend only on earlier
units, the fixed point is unique and equals the sequential result.

Each iteration propagates a verdict by only one unit, so pointer doubling is used for long chains: prerequisite chains,
files that each overlap the previous one, and rolling exports that overlap several. Doubling only seeds the next
iteration, so it can speed up convergence but never changes the result.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    floor,
    lit,
    min_by,
    sequence,
    stack,
    when,
    xxhash64,
)

from studyhall.functions.bitsets import bit_mask, word_index
from studyhall.lineage import (
    materialize,
    materialize_with_metrics,
    materialize_with_stats,
)
from studyhall.operators import hierarchy, integrity
from studyhall.operators.awards import AWARD_RULES
from studyhall.operators.integrity import (
    BAD_STATE,
    DUPLICATE_KEY,
    MISSING_PARENT,
    MISSING_VALUE,
)
from studyhall.operators.joins import (
    lookup,
    sift,
    union_by_name,
    prefilter_by_membership,
)
from studyhall.operators.ordering import adjacent_pairs
from studyhall.operators.records import BAD_VALUE, KEY_COLUMN, MALFORMED, VALUE_COLUMNS
from studyhall.schema import DEPENDENCY_LEVELS, TABLES, key_of
from studyhall.sources.tables import StoredRows

# Rejection reasons in priority order. If several apply to a record, the first is reported.
REASONS = [
    MALFORMED,
    BAD_VALUE,
    MISSING_VALUE,
    BAD_STATE,
    DUPLICATE_KEY,
    MISSING_PARENT,
    *AWARD_RULES,
]

_KEY_COLUMNS = ["table_name", "key"]
_BITMAP_WORD_COLUMNS = ["table_name", "text", "word"]
# A typical delivery converges within this many plain iterations, which are cheaper than pointer doubling.
_PLAIN_PASSES = 4
_MAX_KEY_USES_PER_RECORD = 1 + len(integrity.FOREIGN_KEY_POSITIONS)
_NUMERIC_KEY_TABLES = [
    table for table, fields in TABLES.items() if fields[0].kind != "text"
]
_SELF_REFERENCING_TABLES = [
    table for table in TABLES if table in integrity.parent_tables([table])
]


@dataclass(frozen=True)
class Delivery:
    """A batch of ``with_own_fault`` records that is cheap to re-read, with its target tables and row counts."""

    records: DataFrame
    tables: list[str]
    size: int
    faulty: int


def refused_records(delivery: Delivery, stored: StoredRows) -> DataFrame:
    """Return ``line_id`` and ``reason`` for records rejected when inserted one at a time in ``line_id`` order."""
    is_valid = col("fault").isNull()
    rejections = _row_level_violations(delivery, "line_id")
    uses = _find_conflicting_key_uses(delivery, is_valid, "line_id", stored)
    if uses is not None:
        rejections = _resolve_record_conflicts(rejections, uses)
    return rejections.select(
        col("unit").alias("line_id"), _decode_reason().alias("reason")
    )


def find_rejected_files(delivery: Delivery, stored: StoredRows) -> DataFrame:
    """Return ``file_name``, ``first_bad_line`` and ``reason`` for files rejected when loaded in name order.

    A file is validated as a whole, so a task may reference a prerequisite anywhere in the same file.
    """
    is_parsed = col("fault").isNull() | ~col("fault").isin(MALFORMED, BAD_VALUE)
    rejections = _row_level_violations(delivery, "file_name")
    uses = _find_conflicting_key_uses(delivery, is_parsed, "file_name", stored)
    if uses is not None:
        first_uses = materialize(
            uses.groupBy(
                "unit", *_KEY_COLUMNS, "holds", "in_own_table", "in_store"
            ).agg(
                F.min("flaw").alias("flaw"), min_by("line_id", "flaw").alias("line_id")
            )
        )
        primary_keys = first_uses.filter("holds")
        duplicates = (
            uses.filter("holds")
            .join(primary_keys, "line_id", "left_anti")
            .select("unit", "flaw")
        )
        external_refs = first_uses.filter("NOT holds").join(
            primary_keys, ["unit", *_KEY_COLUMNS], "left_anti"
        )
        rejections = _resolve_conflicts(
            union_by_name([rejections, duplicates]),
            materialize(
                _collapse_keys_by_file_set(union_by_name([primary_keys, external_refs]))
            ),
        )
    return rejections.select(
        col("unit").alias("file_name"),
        floor(col("flaw") / len(REASONS)).cast("int").alias("first_bad_line"),
        _decode_reason().alias("reason"),
    )


def find_rejected_claims(claims: DataFrame) -> DataFrame:
    """Return ``unit`` and ``reason`` for claims rejected when processed one at a time in ``unit`` order.

    A claim's ``key`` must not belong to an earlier accepted claim, and its ``parent``, unless null, must belong to one.
    """
    stack_args = f"key, true, {REASONS.index(DUPLICATE_KEY)}L, parent, false, {REASONS.index(MISSING_PARENT)}L"
    uses = claims.selectExpr(
        "unit", f"stack(2, {stack_args}) AS (key, holds, flaw)"
    ).dropna()
    uses = materialize_with_stats(
        uses.selectExpr(
            "*", "'' AS table_name", "true AS in_own_table", "false AS in_store"
        )
    )
    return _resolve_conflicts(uses.limit(0), uses).select(
        "unit", _decode_reason().alias("reason")
    )


def _encode_violation(reason: Column) -> Column:
    """Encode a line number and reason as one integer that sorts by line, then by reason priority."""
    return (
        col("line_no").cast("bigint") * len(REASONS)
        + array_position(lit(REASONS), reason)
        - 1
    )


def _decode_reason() -> Column:
    return lit(REASONS)[(col("flaw") % len(REASONS)).cast("int")]


def _row_level_violations(delivery: Delivery, unit_col: str) -> DataFrame:
    invalid = (
        delivery.records.dropna(subset="fault")
        if delivery.faulty
        else delivery.records.filter(lit(False))
    )
    return invalid.select(
        col(unit_col).alias("unit"), _encode_violation(col("fault")).alias("flaw")
    )


def _find_conflicting_key_uses(
    delivery: Delivery, predicate: Column, unit_col: str, stored: StoredRows
) -> DataFrame | None:
    """Return the key uses that could cause a rejection, along with the uses they depend on.

    Only records matching ``predicate`` are considered. Return None if the whole delivery is valid.
    """
    if not delivery.tables:
        return None
    records = delivery.records.filter(predicate)
    uses = _extract_key_uses(records, unit_col)
    indexed_uses = uses.select(
        "*", *_bitmap_position(col("key"), col("table_name").isin(_NUMERIC_KEY_TABLES))
    )
    bitmaps = _build_key_bitmaps(
        indexed_uses,
        stored,
        sorted({*delivery.tables, *integrity.parent_tables(delivery.tables)}),
    )
    bitmaps = bitmaps.selectExpr(
        *_BITMAP_WORD_COLUMNS,
        "held",
        "stored",
        "held & stored | repeated AS clashing",
        "needed",
    )
    candidates, metrics = materialize_with_metrics(
        bitmaps.selectExpr("*", "clashing | needed & ~stored AS disputed")
        .drop("needed")
        .filter("disputed != 0"),
        conflicts=expr("count_if((clashing | disputed & ~held) != 0)"),
        keys=expr("sum(bit_count(disputed))"),
    )
    if (
        not delivery.faulty
        and not metrics["conflicts"]
        and not _has_forward_references(records, unit_col)
    ):
        return None
    is_candidate = "(bit & disputed) != 0"
    bits = candidates.withColumn("bit", explode(sequence(lit(0), lit(63))))
    keys = (
        bits.withColumn("bit", bit_mask(col("bit")))
        .filter(is_candidate)
        .select(*_BITMAP_WORD_COLUMNS, "bit")
    )
    # Most uses are new keys or references to stored parents. Prefilter to avoid shuffling and sorting them in the join.
    matched = lookup(
        sift(indexed_uses, keys, metrics["keys"] or 0),
        candidates,
        _BITMAP_WORD_COLUMNS,
        "inner",
    ).filter(is_candidate)
    matched = matched.selectExpr(*uses.columns, "(bit & stored) != 0 AS in_store")
    return materialize(matched.filter("holds OR NOT in_store"))


def _bitmap_position(key: Column, is_numeric: Column) -> list[Column]:
    """Return a key's ``text``, ``word`` and ``bit``. Nearby numeric keys share a word; each string key has its own."""
    number = when(is_numeric, key.try_cast("bigint")).otherwise(0)
    text = when(is_numeric, "").otherwise(key.cast("string"))
    return [
        text.alias("text"),
        word_index(number).alias("word"),
        bit_mask(number).alias("bit"),
    ]


def _build_key_bitmaps(
    uses: DataFrame, stored: StoredRows, tables: list[str]
) -> DataFrame:
    """Build bitmaps of the ``held`` (primary), ``needed`` (foreign), ``stored`` and possibly ``repeated`` keys.

    There is one row per used word. A primary key that occurs twice cancels out of the word's XOR parity. If that
    doesn't account for all occurrences, some key occurs more than twice and all primary keys in the word are flagged
    as repeated. These false positives only cost extra checks.
    """
    aggregated = uses.groupBy(*_BITMAP_WORD_COLUMNS).agg(
        count_if("holds").alias("holders"),
        expr("bit_or(if(holds, bit, 0)) AS held"),
        expr("bit_xor(if(holds, bit, 0)) AS parity"),
        expr("bit_or(if(holds, 0, bit)) AS needed"),
    )
    duplicates_sql = "if(holders = bit_count(held) + bit_count(held ^ parity), held ^ parity, held) AS repeated"
    used_words, metrics = materialize_with_metrics(
        aggregated.selectExpr(*_BITMAP_WORD_COLUMNS, "held", "needed", duplicates_sql),
        words=F.count("*"),
    )
    stored_keys = union_by_name(
        stored[name].select(
            lit(name).alias("table_name"),
            *_bitmap_position(col(key_of(name)), lit(name in _NUMERIC_KEY_TABLES)),
        )
        for name in tables
    )
    stored_bits = prefilter_by_membership(
        stored_keys, used_words.select(*_BITMAP_WORD_COLUMNS), metrics["words"]
    ).withColumnRenamed("bit", "stored")
    bitmap_aggs = (
        coalesce(bit_or(column), lit(0)).alias(column)
        for column in ("held", "needed", "stored", "repeated")
    )
    return (
        union_by_name([used_words, stored_bits])
        .groupBy(*_BITMAP_WORD_COLUMNS)
        .agg(*bitmap_aggs)
    )


def _extract_key_uses(records: DataFrame, unit_col: str) -> DataFrame:
    """Unpivot each unit's primary (``holds``) and foreign keys, with the ``flaw`` to report on a violation."""
    stack_args = [
        "table_name",
        KEY_COLUMN,
        lit(True),
        _encode_violation(lit(DUPLICATE_KEY)),
    ]
    for position in integrity.FOREIGN_KEY_POSITIONS:
        stack_args += [
            integrity.parent_at(position),
            VALUE_COLUMNS[position],
            lit(False),
            _encode_violation(lit(MISSING_PARENT)),
        ]
    return (
        records.select(
            "*",
            stack(lit(_MAX_KEY_USES_PER_RECORD), *stack_args).alias(
                "used", "key", "holds", "flaw"
            ),
        )
        .selectExpr(
            f"{unit_col} AS unit",
            "line_id",
            "table_name AS home",
            "used AS table_name",
            "key",
            "holds",
            "flaw",
        )
        .withColumn("in_own_table", col("home") == col("table_name"))
        .dropna(subset=_KEY_COLUMNS)
    )


def _has_forward_references(records: DataFrame, unit_col: str) -> bool:
    """Return whether a unit references a same-table key defined only by a later unit, or a record references itself."""
    first_defined = F.min(expr("if(holds, unit, NULL)"))
    first_referenced = F.min(expr("if(holds, NULL, unit)"))
    is_forward_ref = (
        first_defined >= first_referenced
        if unit_col == "line_id"
        else first_defined > first_referenced
    )
    uses = _extract_key_uses(
        records.filter(col("table_name").isin(_SELF_REFERENCING_TABLES)), unit_col
    ).filter("in_own_table")
    return (
        not uses.groupBy(*_KEY_COLUMNS)
        .agg(is_forward_ref.alias("late"))
        .filter("late")
        .isEmpty()
    )


def _collapse_keys_by_file_set(uses: DataFrame) -> DataFrame:
    """Merge keys defined by the same set of files, so the result scales with file count rather than key count."""
    file_set_hashes = (
        F.sum(when(col("holds"), xxhash64(lit(seed), "unit").cast("decimal(28, 0)")))
        for seed in (1, 2)
    )
    fingerprints = uses.groupBy(*_KEY_COLUMNS).agg(
        concat_ws(" ", *file_set_hashes).alias("holders")
    )
    return (
        lookup(uses, fingerprints, _KEY_COLUMNS, "inner")
        .groupBy(
            "unit",
            "table_name",
            col("holders").alias("key"),
            "holds",
            "in_own_table",
            "in_store",
        )
        .agg(F.min("flaw").alias("flaw"))
    )


def _first_violation_per_unit(*violations: DataFrame) -> DataFrame:
    return materialize_with_stats(
        union_by_name(violations).groupBy("unit").agg(F.min("flaw").alias("flaw"))
    )


def _resolve_record_conflicts(violations: DataFrame, uses: DataFrame) -> DataFrame:
    """Resolve key conflicts like ``_resolve_conflicts``, but for individual records.

    Except in self-referencing tables (tasks), each key goes to the first record with that key whose parents exist.
    """
    is_recursive = col("home").isin(_SELF_REFERENCING_TABLES)
    rejections = [violations, uses.filter("in_store")]
    available = uses.filter(is_recursive & expr("holds AND NOT in_store"))
    if not uses.filter(is_recursive).isEmpty():
        rejections.append(
            _resolve_conflicts(
                violations.limit(0), materialize_with_stats(uses.filter(is_recursive))
            )
        )
        available = available.join(rejections[-1], "unit", "left_anti")
    present_tables = {
        row.home
        for row in uses.filter(~is_recursive).select("home").distinct().collect()
    }
    for tables in filter(None, map(present_tables.intersection, DEPENDENCY_LEVELS)):
        level_uses = uses.filter(col("home").isin(tables) & ~col("in_store"))
        orphans = materialize_with_stats(
            lookup(
                level_uses.filter("NOT holds"),
                available.select(*_KEY_COLUMNS),
                _KEY_COLUMNS,
                "left_anti",
            )
        )
        claims = level_uses.filter("holds").join(
            orphans.select("unit"), "unit", "left_anti"
        )
        owners = materialize_with_stats(
            claims.groupBy(*_KEY_COLUMNS).agg(F.min("unit").alias("owner"))
        )
        rejections += [
            orphans,
            lookup(level_uses.filter("holds"), owners, _KEY_COLUMNS, "inner").filter(
                "owner < unit"
            ),
        ]
        available = union_by_name([available, owners])
    return _first_violation_per_unit(*rejections)


def _resolve_conflicts(violations: DataFrame, uses: DataFrame) -> DataFrame:
    """Return each rejected ``unit`` and its lowest ``flaw``, given known ``violations`` and conflicting ``uses``."""
    certain = _first_violation_per_unit(violations, uses.filter("in_store"))
    uses = uses.filter("NOT in_store")
    refused = certain.select("unit")
    holders = uses.filter("holds").join(refused, "unit", "left_anti")
    next_guess_iteration = _PLAIN_PASSES + 1
    for iteration in count(1):
        verdicts, metrics = materialize_with_metrics(
            _judge(uses, holders, certain, refused),
            changed=count_if("changed"),
            changed_in_chains=expr("count_if(changed AND decider IS NOT NULL)"),
        )
        if not metrics["changed"]:
            return verdicts.select("unit", "flaw").dropna()
        if iteration == next_guess_iteration:
            # A wrong guess discards the progress of earlier iterations, so back off exponentially.
            refused = _guess_rolling_export_rejections(
                uses, verdicts.filter("fails_alone").select("unit")
            )
            next_guess_iteration *= 2
        elif iteration >= _PLAIN_PASSES and metrics["changed_in_chains"]:
            refused = _propagate_rejections(verdicts)
        else:
            refused = verdicts.dropna(subset="flaw").select("unit")


def _judge(
    uses: DataFrame, holders: DataFrame, certain: DataFrame, refused: DataFrame
) -> DataFrame:
    """Run one iteration, computing each unit's ``flaw`` on the assumption that the ``refused`` units are rejected.

    ``changed`` marks key holders whose verdict differs from that assumption. If a unit depends on exactly one earlier
    unit of the same table, that unit is its ``decider``. It inherits the verdict of a decider that provides its parent,
    and inverts (``flips``) that of one with the same key. ``fails_alone`` marks units rejected even without a
    competing unit.
    """
    refused = refused.withColumn("was_refused", lit(True))
    owners = (
        holders.join(refused, "unit", "left")
        .groupBy(*_KEY_COLUMNS)
        .agg(
            expr("min(if(was_refused, NULL, unit)) AS owner"),
            F.min("unit").alias("first"),
        )
    )
    evaluated = lookup(uses, owners, _KEY_COLUMNS).selectExpr(
        "unit",
        "if(if(holds, owner < unit, owner IS NULL OR in_own_table AND owner >= unit), flaw, NULL) AS flaw",
        "if(in_own_table AND first < unit, if(owner < unit, owner, first), NULL) AS decider",
        "if(in_own_table AND first < unit, holds, NULL) AS flips",
        "holds",
    )
    has_one_dependency = "min(decider) = max(decider) AND min(flips) = max(flips)"
    depends_only_on_decider = (
        f"{has_one_dependency} AND count_if(decider IS NULL AND flaw IS NOT NULL) = 0"
    )
    return (
        union_by_name(
            [
                certain,
                evaluated.filter("holds OR flaw IS NOT NULL OR decider IS NOT NULL"),
                refused,
            ]
        )
        .groupBy("unit")
        .agg(
            F.min("flaw").alias("flaw"),
            expr(f"if({depends_only_on_decider}, min(decider), NULL) AS decider"),
            F.min("flips").alias("flips"),
            expr("count_if(flaw IS NOT NULL AND holds IS NOT TRUE) > 0 AS fails_alone"),
            expr(
                "bool_or(holds) AND (count(flaw) > 0) != (count(was_refused) > 0) AS changed"
            ),
        )
    )


def _propagate_rejections(verdicts: DataFrame) -> DataFrame:
    """Return the units rejected after propagating each root's verdict down its dependency chain."""
    edges = verdicts.selectExpr(
        "unit AS node", "decider AS parent", "flips", "flaw IS NOT NULL AS value"
    )
    missing_roots = (
        edges.selectExpr("parent AS node")
        .dropna()
        .subtract(edges.select("node"))
        .withColumn("value", lit(False))
    )
    outcomes = hierarchy.flipped_root_values(
        materialize_with_stats(union_by_name([edges, missing_roots]))
    )
    return outcomes.filter("value").selectExpr("node AS unit")


def _guess_rolling_export_rejections(
    uses: DataFrame, invalid_units: DataFrame
) -> DataFrame:
    """Estimate rejections, assuming each unit overlaps a contiguous run of later units and ``invalid_units`` fail.

    A unit is then accepted if it overlaps no earlier unit, or directly follows the last overlap of an accepted unit.
    """
    holders = materialize(
        uses.filter("holds")
        .join(invalid_units, "unit", "left_anti")
        .select("unit", *_KEY_COLUMNS)
    )
    bounds = F.min("first").alias("first"), F.max("last").alias("last")
    key_ranges = (
        holders.selectExpr(*_KEY_COLUMNS, "unit AS first", "unit AS last")
        .groupBy(*_KEY_COLUMNS)
        .agg(*bounds)
    )
    overlaps = materialize_with_stats(
        lookup(holders, key_ranges, _KEY_COLUMNS)
        .groupBy(col("unit").alias("node"))
        .agg(*bounds)
    )
    neighbours = adjacent_pairs(holders, _KEY_COLUMNS, ["unit"]).selectExpr(
        "earlier.unit AS last", "later.unit AS parent"
    )
    successors = (
        neighbours.dropna().groupBy("last").agg(F.min("parent").alias("parent"))
    )

    edges = materialize_with_stats(
        lookup(overlaps, successors, ["last"]).select("node", "parent")
    )
    accepted = hierarchy.nodes_on_root_paths(
        edges, overlaps.filter("first = node").select("node")
    )
    return invalid_units.union(
        overlaps.join(accepted, "node", "left_anti").select("node")
    )
