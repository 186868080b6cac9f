"""Tables updated incrementally from events that may arrive out of order. Each batch writes only changed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, struct, when
from pyspark.sql.streaming import StreamingQuery

from studyhall.functions.clock import hour_of_day
from studyhall.functions.events import is_entry, is_exit
from studyhall.lineage import materialize
from studyhall.operators.check_facts import rename_id_to_check_id, paired_reviews
from studyhall.operators.joins import (
    lookup,
    semi_join,
    prefilter_by_keys,
    filter_to_batch_dates,
    union_by_name,
)
from studyhall.operators.pruning import KeyFilter
from studyhall.reports.days import attempts_per_day, leading_tasks
from studyhall.schema import ENTRY, FAILURE, SUCCESS
from studyhall.sources.store import Append, Change, Replace, Upsert
from studyhall.streaming.runner import StoreSink

DAILY_ATTEMPTS = "daily_attempts"
DAILY_TOP_TASKS = "daily_top_tasks"
XP_TOTALS = "xp_totals"
XP_LEADER = "xp_leader"
UNCOUNTED_AWARDS = "uncounted_awards"
REVIEW_STATUS = "review_status"
PRESENCE = "campus_presence"
DISTINCT_SWIPES = "distinct_swipes"
HOURLY_TRAFFIC = "hourly_traffic"


def keep_top_tasks(checks: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Maintain each day's most attempted tasks. A late-arriving check triggers a recomputation for its date."""

    def build_changes(batch_df: DataFrame) -> dict[str, Change]:
        existing_attempts = semi_join(
            sink.stored(DAILY_ATTEMPTS, batch_df), batch_df.select("date")
        )
        attempts = _upsert(existing_attempts, batch_df, ["date", "task"])
        return {
            DAILY_ATTEMPTS: Upsert(batch_df, ["date", "task"]),
            DAILY_TOP_TASKS: Upsert(leading_tasks(attempts), ["date"]),
        }

    return sink.maintain("top-tasks", attempts_per_day(checks), build_changes, "update")


def keep_xp_totals(awards: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Maintain each peer's award count and total XP, and the XP leader. Negative awards can also change the leader.

    All peers are re-ranked only when a batch reduces the leader's XP. Awards with no matching check are quarantined.
    """

    def build_changes(batch_df: DataFrame) -> dict[str, Change]:
        sum_exprs = [F.sum("awards").alias("awards"), F.sum("xp").alias("xp")]
        checks = KeyFilter(batch_df.select("check_id"))(
            rename_id_to_check_id(sink.store["checks"])
        )
        deltas = materialize(
            batch_df.groupBy("check_id")
            .agg(count("*").alias("awards"), F.sum("xp_amount").alias("xp"))
            .join(checks, "check_id")
            .groupBy("peer")
            .agg(*sum_exprs)
        )
        updated = candidates = deltas
        if XP_TOTALS in sink.store:
            peers = deltas.select("peer")
            existing = sink.store.subset(XP_TOTALS, KeyFilter(peers))
            updated = materialize(
                union_by_name([deltas, semi_join(existing, peers)])
                .groupBy("peer")
                .agg(*sum_exprs)
            )
            can_skip_rerank = (
                not sink.store[XP_LEADER]
                .join(deltas.filter("xp < 0"), "peer", "left_anti")
                .isEmpty()
            )
            candidates = _upsert(
                sink.store[XP_LEADER if can_skip_rerank else XP_TOTALS],
                updated,
                ["peer"],
            )
        leader = candidates.orderBy(desc("xp"), "peer").limit(1)
        unmatched = lookup(batch_df, checks, ["check_id"], "left_anti")
        return {
            XP_TOTALS: Upsert(updated, ["peer"]),
            XP_LEADER: Replace(leader),
            UNCOUNTED_AWARDS: Append(unmatched),
        }

    return sink.maintain(
        "xp-totals", awards, build_changes, looked_up=("checks", XP_TOTALS)
    )


def keep_review_status(events: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Maintain each check's review status: open, finished (with its duration), or decided without a Start event."""
    failed = col("failed")
    reviews = paired_reviews(events).select(
        "check_id",
        when(failed.isNull(), "open")
        .when(col("started_by").isNull(), "no_start")
        .otherwise("finished")
        .alias("status"),
        coalesce("started_by", "decided_by").alias("checking_peer"),
        when(failed, FAILURE).when(~failed, SUCCESS).alias("verdict"),
        "seconds",
    )
    return sink.maintain(
        "review-status",
        reviews,
        lambda df: {REVIEW_STATUS: Upsert(df, ["check_id"])},
        "update",
    )


def keep_presence(swipes: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Maintain each peer's latest swipe by event time, so late-arriving data cannot overwrite a newer swipe."""
    latest = F.max(struct("date", "time", "id", "state"))
    presence = swipes.groupBy("peer").agg(
        latest["id"].alias("last_id"),
        latest["date"].alias("last_date"),
        latest["time"].alias("last_time"),
        (latest["state"] == ENTRY).alias("on_campus"),
    )
    return sink.maintain(
        "presence", presence, lambda df: {PRESENCE: Upsert(df, ["peer"])}, "update"
    )


def keep_hourly_traffic(swipes: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Maintain hourly entry and exit counts, deduplicating swipes no matter how late a duplicate arrives.

    This requires retaining every swipe indefinitely. They are kept in a table instead of the state store, which
    would grow without bound, and each batch is deduplicated only against stored swipes from the same dates.
    """
    dedup_keys = ["peer", "date", "time", "state"]

    def build_changes(batch_df: DataFrame) -> dict[str, Change]:
        existing = filter_to_batch_dates(
            sink.stored(DISTINCT_SWIPES, batch_df), batch_df
        )
        new_swipes = materialize(
            batch_df.distinct().join(
                prefilter_by_keys(existing, batch_df), dedup_keys, "left_anti"
            )
        )
        deltas = new_swipes.groupBy("date", hour_of_day(col("time")).alias("hour")).agg(
            count_if(is_entry()).alias("entries"), count_if(is_exit()).alias("exits")
        )
        hourly_totals = (
            union_by_name(
                [
                    deltas,
                    semi_join(
                        sink.stored(HOURLY_TRAFFIC, deltas),
                        deltas.select("date", "hour"),
                    ),
                ]
            )
            .groupBy("date", "hour")
            .agg(F.sum("entries").alias("entries"), F.sum("exits").alias("exits"))
        )
        return {
            DISTINCT_SWIPES: Append(new_swipes),
            HOURLY_TRAFFIC: Upsert(hourly_totals, ["date", "hour"]),
        }

    return sink.maintain("traffic", swipes.select(*dedup_keys), build_changes)


def _upsert(target_df: DataFrame, updates_df: DataFrame, keys: list[str]) -> DataFrame:
    return target_df.join(updates_df, keys, "left_anti").unionByName(updates_df)
