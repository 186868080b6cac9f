"""Row numbers, running aggregates and adjacent row pairs for groups of any size.

A window function sorts each group in one task, which fails for a whole table or a hot key such as a shared badge.
This module range-partitions the sort order into even slices, using sampled rows as boundaries (cuts), and runs
the window per group *and* slice. Large groups span many slices, while small ones are rarely split. Only one value
is carried across each boundary. Sampling affects only load balancing: any boundaries give the same result.

The input is read several times, so pass a table scan or a materialized result. Key and order columns
must not be null, and together they should uniquely identify a row. Pass an approximate row count as ``size``
to avoid counting the input.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, LongType

from studyhall.functions.constants import typed_literal
from studyhall.lineage import materialize
from studyhall.operators.joins import with_columns_evaluated_once
from studyhall.session import get_shuffle_partitions

SLICES_PER_PARTITION = 8
MAX_SLICES = 32_768
MIN_SLICE_ROWS = 4_096
SAMPLES_PER_SLICE = 8
MAX_LITERAL_CUTS = 256


def highest_id(table: DataFrame) -> Column:
    """Return a scalar subquery for the table's maximum id, or 0 if it is empty. New ids start after it."""
    return table.agg(coalesce(F.max("id"), lit(0))).scalar()


def number_rows(
    rows: DataFrame, order_by: list[str], name: str, after: Column | int = 0
) -> DataFrame:
    """Add the column ``name`` with consecutive row numbers in the given order, starting at ``after + 1``."""
    return with_running_values(rows, [], order_by, sums={name: lit(1)}).withColumn(
        name, col(name) + after
    )


def with_running_values(
    rows: DataFrame,
    keys: list[str],
    order_by: list[str],
    sums: dict[str, Column] | None = None,
    latest: dict[str, Column] | None = None,
    size: int | None = None,
) -> DataFrame:
    """Add running aggregates, partitioned by ``keys`` and ordered by ``order_by``, up to and including the current row.

    ``sums`` maps new column names to integer expressions to sum. ``latest`` maps them to integer expressions to
    forward-fill with the last non-null value, which gives an as-of join when applied to a union of two tables.
    """
    sums, latest = sums or {}, latest or {}
    slices = RangeSlices(rows, keys, order_by, size)
    sliced = slices.assign(rows).withColumns(sums | latest)
    carryovers = _slice_carryovers(sliced, slices, list(sums), list(latest))

    window = slices.window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sliced.withColumns(
        {
            name: F.sum(name).over(window) + coalesce(carryovers[name], lit(0))
            for name in sums
        }
        | {
            name: coalesce(last(name, ignorenulls=True).over(window), carryovers[name])
            for name in latest
        }
    ).drop("_slice")


def adjacent_pairs(
    rows: DataFrame, keys: list[str], order_by: list[str], size: int | None = None
) -> DataFrame:
    """Return each pair of consecutive rows in a group as the structs ``earlier`` and ``later``.

    The structs hold the order columns. A group's first row also appears once with a null ``earlier``, and
    its last row once with a null ``later``.
    """
    slices = RangeSlices(rows, keys, order_by, size)
    slice_index = col("_slice")
    # Duplicate each boundary row into the next slice, so that no pair spans two slices.
    sliced = (
        slices.assign(rows.select(*keys, *order_by))
        .withColumn(
            "_is_cut", slices.cut(slice_index).eqNullSafe(struct(*keys, *order_by))
        )
        .withColumn(
            "_copy", explode(when(col("_is_cut"), lit([0, 1])).otherwise(lit([0])))
        )
        .withColumn("_slice", slice_index + col("_copy"))
    )
    row, window = struct(*order_by), slices.window()
    is_original = col("_copy") == 0
    is_last_in_group = lead(order_by[0]).over(window).isNull() & ~(
        col("_is_cut") & is_original
    )
    pairs = F.array(
        when(
            is_original,
            struct(lag(row).over(window).alias("earlier"), row.alias("later")),
        ),
        when(is_last_in_group, struct(row.alias("earlier"), lit(None).alias("later"))),
    )
    return (
        sliced.select(*keys, pairs.alias("pairs"))
        .select(*keys, explode("pairs").alias("pair"))
        .filter(col("pair").isNotNull())
        .select(*keys, "pair.*")
    )


class RangeSlices:
    """Range partitioning on ``keys`` and ``order_by``. Slice n covers the interval ``(cuts[n-1], cuts[n]]``."""

    def __init__(
        self,
        rows: DataFrame,
        keys: list[str],
        order_by: list[str],
        size: int | None = None,
    ):
        self.keys, self.order = keys, order_by
        sort_keys = rows.select(*keys, *order_by)
        self.cuts = _sample_slice_boundaries(
            sort_keys, sort_keys.count() if size is None else size
        )
        self._position_type = sort_keys.schema.toNullable()
        boundaries = [boundary.asDict(recursive=True) for boundary in self.cuts]
        self._cut_array = _constant_array(
            rows.sparkSession, boundaries, self._position_type
        )

    def cut(self, index: Column) -> Column:
        return get(self._cut_array, index)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of boundaries below the row, using a binary search with one projection per bit."""
        slice_index = col("_below")
        sort_key = struct(*self.keys, *self.order).cast(self._position_type)
        search = rows.withColumns({"_position": sort_key, "_below": lit(0)})
        for step in (2**bit for bit in reversed(range(len(self.cuts).bit_length()))):
            is_past_boundary = self.cut(slice_index + (step - 1)) < col("_position")
            search = search.withColumn(
                "_below", slice_index + when(is_past_boundary, step).otherwise(0)
            )
        return with_columns_evaluated_once(search, _slice=slice_index).drop(
            "_position", "_below"
        )

    def shares_group_with(self, index: Column) -> Column:
        """Return whether the row has the same group keys as the boundary at ``index``."""
        condition = self.cut(index).isNotNull()
        for key in self.keys:
            condition &= self.cut(index)[key] == col(key)
        return condition

    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)


def _constant_array(spark: SparkSession, values: list, element: DataType) -> Column:
    """Build a constant array. Long arrays become scalar subqueries, as a literal is copied wherever the plan uses it."""
    array = typed_literal(values, ArrayType(element))
    if len(values) <= MAX_LITERAL_CUTS:
        return array
    return materialize(
        spark.range(0, 1, numPartitions=1).select(array.alias("values"))
    ).scalar()


def _sample_slice_boundaries(sort_keys: DataFrame, total: int) -> list[Row]:
    num_partitions = get_shuffle_partitions(sort_keys.sparkSession)
    num_slices = min(
        num_partitions * SLICES_PER_PARTITION, MAX_SLICES, total // MIN_SLICE_ROWS
    )
    if num_slices < 2:
        return []
    sample = sorted(
        set(
            sort_keys.sample(
                min(1.0, num_slices * SAMPLES_PER_SLICE / total), seed=0
            ).collect()
        )
    )
    return (
        [
            sample[n]
            for n in sorted(
                {len(sample) * i // num_slices for i in range(1, num_slices)}
            )
        ]
        if sample
        else []
    )


def _slice_carryovers(
    sliced: DataFrame, slices: RangeSlices, sums: list[str], latest: list[str]
) -> dict:
    """Map each running column to the value that the row's group accumulated in preceding slices."""
    slice_index = col("_slice")
    sort_key = struct(*slices.order) if len(slices.order) > 1 else col(slices.order[0])
    partial_aggs = (
        sliced.filter(slices.shares_group_with(slice_index))
        .groupBy("_slice")
        .agg(
            *(F.sum(name).alias(name) for name in sums),
            *(
                max_by(name, when(col(name).isNotNull(), sort_key)).alias(name)
                for name in latest
            ),
        )
    )
    aggs_by_slice = (
        {row["_slice"]: row for row in partial_aggs.collect()} if slices.cuts else {}
    )

    carryovers = {}
    for name in (*sums, *latest):
        acc, group, values = None, None, []
        for i, boundary in enumerate(slices.cuts):
            if boundary[: len(slices.keys)] != group:
                acc, group = None, boundary[: len(slices.keys)]
            value = aggs_by_slice[i][name]
            if value is not None:
                acc = value + (acc or 0) if name in sums else value
            values.append(acc)
        previous_value = get(
            _constant_array(sliced.sparkSession, values, LongType()), slice_index - 1
        )
        carryovers[name] = when(
            slices.shares_group_with(slice_index - 1), previous_value
        )
    return carryovers
