"""Skew-resistant joins and join prefilters."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    inline,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from studyhall.functions.bitsets import bit_mask
from studyhall.lineage import materialize_with_stats
from studyhall.session import get_shuffle_partitions

MAX_BROADCAST_KEYS = 1_000_000
MAX_BROADCAST_BYTES = 8_000_000
MAX_SIEVE_WORDS = 1_000_000
KEYS_PER_TASK = 1_000_000

_KEYS_PER_WORD = 8
_BYTES_PER_ROW = 32
_COPIES_PER_ROW = 10_000
_TILE_SIDE = 500


def lookup(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from the join's own
    shuffle. A side that was just grouped or joined on the same keys skips that shuffle, leaving the hot key
    in one task. Adding a hash of the keys to the join condition forces a new shuffle.
    Spark still broadcasts ``table`` if it is small.
    """
    key_hash = F.hash(*keys)
    joined = rows.withColumn("_spread", key_hash).join(
        table.withColumn("_spread", key_hash), [*keys, "_spread"], how
    )
    return joined.select(
        *rows.columns,
        *(c for c in joined.columns if c not in (*rows.columns, "_spread")),
    )


def semi_join(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``wanted`` on all columns of ``wanted``. Both sides may be skewed."""
    return lookup(rows, wanted.distinct(), wanted.columns, "left_semi")


def broadcast_if_small(names: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame of one string column if it fits in ``MAX_BROADCAST_BYTES``."""
    size_bytes = (
        names.agg(F.sum(octet_length(names.columns[0]) + _BYTES_PER_ROW)).first()[0]
        or 0
    )
    return broadcast(names) if size_bytes <= MAX_BROADCAST_BYTES else names


def partition_for_hash_join(table: DataFrame, key: str) -> DataFrame:
    """Prepare a narrow, materialized table as the build side of a hash join on ``key``, so the probe side isn't sorted.

    A small table is broadcast and a larger one is repartitioned, so each task holds at most about ``MAX_BROADCAST_BYTES``.
    """
    min_partitions = table.count() * _BYTES_PER_ROW // MAX_BROADCAST_BYTES + 1
    if min_partitions == 1:
        return broadcast(table)
    return table.repartition(
        max(get_shuffle_partitions(table.sparkSession), min_partitions), key
    ).hint("shuffle_hash")


def prefilter_by_keys(
    rows: DataFrame, wanted: DataFrame, count: int | None = None
) -> DataFrame:
    """Prefilter a large table by the keys of a small batch to avoid shuffling all of it.

    The result is a superset of ``semi_join(rows, wanted)``. If ``wanted`` is small, its key hashes are
    broadcast, at eight bytes each regardless of key length. Otherwise the table is returned unfiltered,
    as a shuffle follows anyway. Pass an upper bound as ``count`` to avoid counting ``wanted``.
    """
    if (wanted.count() if count is None else count) > MAX_BROADCAST_KEYS:
        return rows
    key_hash = xxhash64(*wanted.columns)
    return rows.join(
        broadcast(wanted.select(key_hash.alias("_digest"))),
        key_hash == col("_digest"),
        "left_semi",
    )


def sift(rows: DataFrame, wanted: DataFrame, count: int) -> DataFrame:
    """Prefilter like ``prefilter_by_keys``, falling back to a Bloom filter if there are too many keys to broadcast.

    Each key sets three bits of one 64-bit word. The filter size is capped, beyond which the false positive rate rises.
    """
    if count <= MAX_BROADCAST_KEYS:
        return prefilter_by_keys(rows, wanted, count)
    key_hash = xxhash64(*wanted.columns)
    num_words = min(count // _KEYS_PER_WORD + 1, MAX_SIEVE_WORDS)
    first, second, third = (
        bit_mask(shiftright(key_hash, shift)) for shift in (0, 6, 12)
    )
    bloom_cols = {
        "_word": pmod(shiftright(key_hash, 18), num_words),
        "_bits": first.bitwiseOR(second).bitwiseOR(third),
    }
    bloom_filter = broadcast(
        wanted.withColumns(bloom_cols)
        .groupBy("_word")
        .agg(bit_or("_bits").alias("_set"))
    )
    return (
        rows.withColumns(bloom_cols)
        .join(bloom_filter, "_word")
        .filter("(_set & _bits) = _bits")
        .select(*rows.columns)
    )


def among(keys: DataFrame, wanted: DataFrame, count: int) -> DataFrame:
    """Filter a table's unique ``keys`` to those in ``wanted``, with very few false positives at any input size.

    ``count`` is an upper bound on the rows in ``wanted``. Each task holds at most about ``KEYS_PER_TASK`` of their
    hashes and streams the table's keys as the probe side, so task memory is independent of table size.
    """
    keys = sift(keys, wanted, count)
    if count <= MAX_BROADCAST_KEYS:
        return keys
    key_hash = xxhash64(*wanted.columns)
    num_partitions = max(
        get_shuffle_partitions(keys.sparkSession), count // KEYS_PER_TASK + 1
    )
    build_side = (
        wanted.select(key_hash.alias("_digest"))
        .distinct()
        .repartition(num_partitions, "_digest")
        .hint("shuffle_hash")
    )
    return (
        keys.repartition(num_partitions, key_hash)
        .join(build_side, key_hash == col("_digest"))
        .drop("_digest")
    )


def prefilter_by_membership(
    rows: DataFrame, wanted: DataFrame, count: int
) -> DataFrame:
    """Prefilter with ``sift``, which doesn't shuffle ``rows``, or with ``among`` above the Bloom filter's capacity."""
    return (sift if count <= MAX_SIEVE_WORDS * _KEYS_PER_WORD else among)(
        rows, wanted, count
    )


def filter_to_batch_dates(rows: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter ``rows`` to the ``date`` values in a batch. This prunes partitions if the table is partitioned by date."""
    return rows.filter(
        col("date").isin(
            [row.date for row in batch.select("date").distinct().collect()]
        )
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join in which a key may have many rows on both sides.

    AQE detects skew from a partition's input size, so it misses keys whose output explodes. These hot keys are found
    by counting and salted on both sides to spread their output across tasks. Rows on each side should be distinct.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    all_keys = union_by_name(
        [left.select(*keys, lit(True).alias("_is_left")), right.select(*keys)]
    )
    key_counts = all_keys.groupBy(*keys).agg(
        F.count("_is_left").alias("_rows"),
        count_if(isnull("_is_left")).alias("_columns"),
    )
    hot_keys = key_counts.filter(
        col("_rows").cast("double") * col("_columns") > _TILE_SIDE**2
    )
    if hot_keys.isEmpty():
        return left.join(right, keys, how)
    hot_keys = materialize_with_stats(hot_keys)

    def salt_and_replicate(side: DataFrame, own_col: str, other_col: str) -> DataFrame:
        own_buckets, other_buckets = (
            least(ceil(col(c) / _TILE_SIDE), lit(num_partitions))
            for c in (own_col, other_col)
        )
        salted = side.join(hot_keys, keys).withColumn(
            own_col, pmod(xxhash64(*side.columns), own_buckets)
        )
        replicated = salted.withColumn(
            other_col, explode(sequence(lit(0), other_buckets - 1))
        )
        return replicated.repartition(num_partitions, *hot_keys.columns)

    skewed = salt_and_replicate(left, "_rows", "_columns").join(
        salt_and_replicate(right, "_columns", "_rows"), hot_keys.columns
    )
    non_skewed = left.join(hot_keys, keys, "left_anti").join(
        right.join(hot_keys, keys, "left_anti"), keys, how
    )
    return non_skewed.unionByName(skewed.drop("_rows", "_columns"))


def for_every(rows: DataFrame, choices: DataFrame) -> DataFrame:
    """Cross join ``rows`` with a small ``choices`` table. Use only for reports that output the full Cartesian product.

    Rows are hashed into buckets by their first column, and ``choices`` is replicated to each bucket. This balances
    the output across tasks without requiring ``choices`` to fit in memory.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    num_buckets = 4 * num_partitions
    bucketed = rows.withColumn(
        "_share", pmod(F.hash(rows.columns[0]), num_buckets)
    ).repartition(num_partitions, "_share")
    replicated = choices.withColumn(
        "_share", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    return bucketed.join(replicated, "_share").drop("_share")


def repeat_rows(
    rows: DataFrame, times: Column, position: str = "position"
) -> DataFrame:
    """Repeat each row ``times`` times (at least once) with a 1-based ``position``. Large counts are split across tasks."""
    first = col("_first")
    last = times.cast("bigint")
    return (
        rows.withColumn("_first", explode(sequence(lit(1), last, lit(_COPIES_PER_ROW))))
        .repartition(get_shuffle_partitions(rows.sparkSession), *rows.columns, first)
        .withColumn(
            position, explode(sequence(first, least(first + _COPIES_PER_ROW - 1, last)))
        )
        .drop("_first")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Grouping the union replaces a multi-way outer join with a single shuffle and map-side aggregation.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator, so that downstream filters can't re-evaluate them.

    A generator also gets its own method in the generated code, which keeps each method small enough to compile.
    """
    return rows.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )
