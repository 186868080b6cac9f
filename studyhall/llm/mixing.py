"""Mix corpus sources to target weights using systematic sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from studyhall.lineage import materialize, materialize_with_stats
from studyhall.llm.runtime import join_findings, broadcast_if_small
from studyhall.llm.texts import WORD, text_or_empty
from studyhall.operators.joins import lookup
from studyhall.operators.ordering import number_rows, with_running_values

# Fixed-point scale for expected copy counts, so that prefix sums are exact regardless of summation order.
_COPY_SCALE = 1 << 24


def mix_sources(
    docs: DataFrame,
    weight: Column,
    volume: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` using the copy counts from ``plan_mix``, keeping the same columns."""
    plan = materialize(
        _sample_copy_counts(docs, weight, volume, max_repeats, seed).select(
            "doc_id", "row_key", "copies"
        )
    )
    joined, plan_col = join_findings(docs, broadcast_if_small(plan), _row_key(seed))
    return joined.withColumn(
        plan_col, explode(array_repeat(lit(0), col(plan_col)["copies"]))
    ).drop(plan_col)


def plan_mix(
    docs: DataFrame,
    weight: Column,
    volume: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the per-row sampling plan: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    Sizes are word counts. ``weight`` is an expression over ``source``, ``source_size`` and ``source_rank`` (0-based,
    in code point order, nulls last); sources without a positive weight are not sampled. A budget of ``volume`` times
    the corpus size is allocated by weight. Each target is capped at ``max_repeats`` times the source size, and the
    excess is redistributed to the other sources.

    Within a source, documents are sorted by size with ties in random order. Their expected copy counts are
    accumulated from a single random offset, and a document gets one copy per integer the running sum crosses. Each
    copy count is therefore its expected value rounded up or down, and a source deviates from its target by less than
    the size of its largest document.

    A null source is treated as its own source, null text has size 0, and ids may be null. Rows with the same id,
    source and text are sampled as one large document and get the same copy count. The plan is deterministic for the
    same rows and ``seed``. Texts are never split or truncated. Other columns are ignored, and empty input gives empty
    output.
    """
    plan = _sample_copy_counts(docs, weight, volume, max_repeats, seed)
    row_plan = plan.withColumn("row", explode(sequence(lit(1), "rows")))
    return row_plan.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def _row_key(seed: int) -> Column:
    return xxhash64(
        lit(seed), "doc_id", col("source").isNull(), "source", text_or_empty()
    )


def _sample_copy_counts(
    docs: DataFrame, weight: Column, volume: float, max_repeats: int, seed: int
) -> DataFrame:
    word_count = regexp_count(text_or_empty(), lit(WORD)).cast("long")
    doc_sizes = docs.select(
        "doc_id",
        _row_key(seed).alias("row_key"),
        col("source").isNull().alias("is_unnamed"),
        coalesce(col("source").cast("string"), lit("")).alias("name"),
        word_count.alias("size"),
    )
    units = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("rows"))
    )
    units = units.withColumn("unit_size", col("size") * col("rows"))

    sources = materialize_with_stats(
        _allocate_budget(_weighted_sources(units, weight), volume, max_repeats)
    )
    expected = F.round(
        coalesce(try_divide("target", "source_size"), lit(0.0)) * _COPY_SCALE
    ).cast("long")
    units = materialize(
        lookup(
            units,
            sources.withColumn("expected", expected),
            ["is_unnamed", "name"],
            "inner",
        )
    )
    running_totals = with_running_values(
        units,
        ["source_rank"],
        ["unit_size", "row_key"],
        sums={"reached": col("expected")},
    )

    shifted_total = col("reached") + pmod(
        xxhash64(lit(seed), "is_unnamed", "name"), lit(_COPY_SCALE)
    )
    carry = pmod(shifted_total - col("expected"), lit(_COPY_SCALE))
    return running_totals.withColumn(
        "copies", floor((carry + col("expected")) / _COPY_SCALE).cast("int")
    )


def _weighted_sources(units: DataFrame, weight: Column) -> DataFrame:
    sources = materialize(
        units.groupBy("is_unnamed", "name").agg(F.sum("unit_size").alias("source_size"))
    )
    ranked = number_rows(sources, ["is_unnamed", "name"], "source_rank", after=-1)
    named = ranked.withColumn("source", when(~col("is_unnamed"), col("name")))
    return materialize(
        named.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    )


def _allocate_budget(sources: DataFrame, volume: float, max_repeats: int) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing the excess from capped sources."""
    weight = col("weight")
    cap = col("source_size") * float(max_repeats)
    allocation, prev_capped_count = lit(0.0), -1
    while True:
        is_capped = allocation > cap
        capped_count, total_size, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", least(allocation, cap))
        allocation = weight * (volume * total_size - capped_size) / uncapped_weight
        prev_capped_count = capped_count
