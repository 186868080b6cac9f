"""Attendance reports from badge swipes: early arrivals, frequent exits and attendance streaks."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    lit,
    min_by,
    month,
    struct,
    trunc,
    unix_date,
)

from studyhall.functions.clock import NOON, format_month
from studyhall.functions.events import is_entry, is_exit
from studyhall.functions.numbers import rounded_percent
from studyhall.operators.joins import sift


def peers_no_exit(swipes: DataFrame, day: datetime.date) -> DataFrame:
    """Return peers with an entry but no exit on the given day."""
    return (
        swipes.filter(col("date") == day)
        .groupBy(col("peer").alias("peer_nickname"))
        .agg((bool_or(is_entry()) & ~bool_or(is_exit())).alias("stayed"))
        .filter("stayed")
        .drop("stayed")
    )


def early_peers(swipes: DataFrame, cutoff_seconds: int, min_swipes: int) -> DataFrame:
    """Return peers with at least ``min_swipes`` entries or exits before a cutoff time of day, sorted by name."""
    return (
        swipes.filter(col("time") < cutoff_seconds)
        .groupBy("peer")
        .agg(count("*").alias("early_events"))
        .filter(col("early_events") >= min_swipes)
        .orderBy("peer")
    )


def early_arrival_days(
    swipes: DataFrame, cutoff_seconds: int, min_days: int
) -> DataFrame:
    """Return peers whose first entry was before a cutoff time of day on at least ``min_days`` days."""
    return (
        swipes.filter(is_entry())
        .groupBy("peer", "date")
        .agg(F.min("time").alias("arrival"))
        .groupBy("peer")
        .agg(
            count_if(col("arrival") < cutoff_seconds).alias("early_days"),
            count("*").alias("arrival_days"),
        )
        .filter(col("early_days") >= min_days)
    )


def frequent_exits(
    swipes: DataFrame, lookback_days: int, min_exits: int, as_of: datetime.date
) -> DataFrame:
    """Return each peer's distinct daily exit counts of at least ``min_exits`` after ``as_of - lookback_days``."""
    daily_exits = _recent_daily_exits(swipes, lookback_days, as_of)
    return (
        daily_exits.filter(col("exits") >= min_exits).select("peer", "exits").distinct()
    )


def frequent_exits_in_period(
    swipes: DataFrame, lookback_days: int, min_exits: int, as_of: datetime.date
) -> DataFrame:
    """Return peers with at least ``min_exits`` total exits in the ``lookback_days`` days ending on ``as_of``."""
    return (
        _recent_daily_exits(swipes.filter(col("date") <= as_of), lookback_days, as_of)
        .groupBy("peer")
        .agg(F.sum("exits").alias("exits"), count("*").alias("exit_days"))
        .filter(col("exits") >= min_exits)
    )


def birth_month_early_share(swipes: DataFrame, peers: DataFrame) -> DataFrame:
    """Compute each month's percentage of swipes before noon among peers whose birthday falls in that month."""
    return _birth_month_swipes(swipes, peers).select("month", "percentage")


def birth_month_early_entries(swipes: DataFrame, peers: DataFrame) -> DataFrame:
    """Compute ``birth_month_early_share`` for entries only, including the underlying counts."""
    return _birth_month_swipes(swipes.filter(is_entry()), peers).withColumnsRenamed(
        {"swipes": "entries", "early_swipes": "early_entries"}
    )


def attendance_streaks(swipes: DataFrame) -> DataFrame:
    """Count each peer's streaks of consecutive days with an entry and find the longest (earliest on ties)."""
    # Gaps and islands: with one row per day attended, date minus row number is constant within a streak.
    row_number = F.row_number().over(Window.partitionBy("peer").orderBy("date"))
    return (
        swipes.filter(is_entry())
        .select("peer", "date")
        .distinct()
        .withColumn("run", unix_date("date") - row_number)
        .groupBy("peer", "run")
        .agg(count("*").alias("days"), F.min("date").alias("start"))
        .groupBy("peer")
        .agg(
            count("*").alias("streaks"),
            F.max("days").alias("longest_days"),
            min_by("start", struct(-col("days"), "start")).alias("longest_start"),
        )
    )


def _recent_daily_exits(
    swipes: DataFrame, lookback_days: int, as_of: datetime.date
) -> DataFrame:
    recent_exits = swipes.filter(
        is_exit() & (col("date") > date_sub(lit(as_of), lookback_days))
    )
    return recent_exits.groupBy("peer", "date").agg(count("*").alias("exits"))


def _birth_month_swipes(swipes: DataFrame, peers: DataFrame) -> DataFrame:
    birth_months = peers.select(
        col("nickname").alias("peer"), month("birthday").alias("birth_month")
    )
    swipes = sift(
        swipes.withColumn("birth_month", month("date")), birth_months, peers.count()
    )
    # Pre-aggregate to avoid join skew: even a shared badge contributes only one row per month.
    monthly_counts = swipes.groupBy("peer", trunc("date", "month").alias("month")).agg(
        count("*").alias("swipes"), count_if(col("time") < NOON).alias("early_swipes")
    )
    return (
        monthly_counts.join(
            peers, [col("peer") == col("nickname"), month("month") == month("birthday")]
        )
        .groupBy("month")
        .agg(
            F.sum("swipes").alias("swipes"), F.sum("early_swipes").alias("early_swipes")
        )
        .withColumns(
            {
                "month": format_month("month"),
                "percentage": rounded_percent(col("early_swipes"), col("swipes")),
            }
        )
    )
