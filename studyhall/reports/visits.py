"""Campus visit reports. A visit is an entry swipe immediately followed by an exit, ordered by date, time and id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    stack,
    struct,
    unix_date,
    when,
)

from studyhall.functions.clock import (
    DAY,
    epoch_to_date,
    to_epoch_seconds,
    epoch_to_time_of_day,
)
from studyhall.functions.events import is_start
from studyhall.lineage import materialize
from studyhall.operators.check_facts import rename_id_to_check_id
from studyhall.operators.joins import union_by_name
from studyhall.operators.ordering import adjacent_pairs, with_running_values
from studyhall.schema import ENTRY, EXIT


def campus_visits(swipes: DataFrame) -> DataFrame:
    """Return all visits, unmatched entries and unmatched exits."""
    has_entry = col("earlier.state") == ENTRY
    has_exit = col("later.state") == EXIT
    swipe = when(has_entry, col("earlier")).otherwise(col("later"))
    return (
        _pair_consecutive_swipes(swipes)
        .filter(has_entry | has_exit)
        .select(
            swipe["id"].alias("id"),
            "peer",
            epoch_to_date(swipe["moment"]).alias("date"),
            epoch_to_time_of_day(swipe["moment"]).alias("time"),
            when(has_entry & has_exit, "visit")
            .when(has_entry, "no_exit")
            .otherwise("no_entry")
            .alias("status"),
            when(has_entry & has_exit, col("later.id")).alias("exit_id"),
            when(
                has_entry & has_exit, col("later.moment") - col("earlier.moment")
            ).alias("seconds"),
        )
    )


def campus_time_per_day(swipes: DataFrame) -> DataFrame:
    """Return the total visit duration in seconds per peer and calendar day."""
    total_seconds = F.sum(col("leaves") - col("arrives"))
    return (
        _split_visits_by_day(swipes)
        .groupBy("peer", "date")
        .agg(total_seconds.alias("seconds"))
    )


def campus_peak_occupancy(swipes: DataFrame) -> DataFrame:
    """Return the peak number of concurrent visits per day and the second at which it was first reached."""
    occupancy_deltas = (
        _split_visits_by_day(swipes)
        .select(
            "date",
            stack(lit(2), "arrives", lit(1), "leaves", lit(-1)).alias("time", "change"),
        )
        .groupBy("date", "time")
        .agg(F.sum("change").alias("change"))
    )
    # Visits are split at midnight, so days are independent. Each window partition has at most one row per second.
    occupancy = F.sum("change").over(Window.partitionBy("date").orderBy("time"))
    return (
        occupancy_deltas.withColumn("occupancy", occupancy)
        .groupBy("date")
        .agg(
            F.max("occupancy").alias("peak"),
            min_by("time", struct(-col("occupancy"), "time")).alias("peak_time"),
        )
    )


def review_presence(p2p: DataFrame, checks: DataFrame, swipes: DataFrame) -> DataFrame:
    """Return the checked peer's latest swipe as of each review start, and whether it was an entry."""
    starts = materialize(
        p2p.filter(is_start())
        .join(rename_id_to_check_id(checks), "check_id")
        .select(
            "peer",
            to_epoch_seconds().alias("moment"),
            lit(True).alias("is_review"),
            "id",
            "check_id",
        )
    )
    badges = swipes.select(
        "peer",
        to_epoch_seconds().alias("moment"),
        lit(False).alias("is_review"),
        "id",
        "state",
    )
    last_swipe = {
        "badge_id": when(~col("is_review"), col("id")),
        "badge_state": col("state"),
    }
    return (
        with_running_values(
            union_by_name([starts, badges]),
            ["peer"],
            ["moment", "is_review", "id"],
            latest=last_swipe,
        )
        .filter("is_review")
        .select(
            col("id").alias("event_id"),
            "check_id",
            "peer",
            "badge_id",
            col("badge_state").eqNullSafe(ENTRY).alias("on_campus"),
        )
    )


def _pair_consecutive_swipes(swipes: DataFrame) -> DataFrame:
    return adjacent_pairs(
        swipes.withColumn("moment", to_epoch_seconds()),
        ["peer"],
        ["moment", "id", "state"],
    )


def _split_visits_by_day(swipes: DataFrame) -> DataFrame:
    """Split visits at midnight into rows of peer, date and ``arrives`` < ``leaves`` (seconds since midnight)."""
    start_ts = col("earlier.moment")
    end_ts = col("later.moment")
    date = col("date")
    midnight_ts = unix_date(date).cast("bigint") * DAY
    epoch_days = sequence(floor(start_ts / DAY), floor((end_ts - 1) / DAY))
    return (
        _pair_consecutive_swipes(swipes)
        .filter(
            (col("earlier.state") == ENTRY)
            & (col("later.state") == EXIT)
            & (start_ts < end_ts)
        )
        .withColumn("day", explode(epoch_days))
        .withColumn("date", date_from_unix_date(col("day").cast("int")))
        .select(
            "peer",
            date,
            greatest(start_ts - midnight_ts, lit(0)).cast("int").alias("arrives"),
            least(end_ts - midnight_ts, lit(DAY)).cast("int").alias("leaves"),
        )
    )
