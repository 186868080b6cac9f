"""Review point reports. A peer pays the reviewer one point per review, and the ledger stores totals per pair."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    least,
    lit,
    stack,
    when,
)

from studyhall.functions.events import is_start
from studyhall.operators.check_facts import aggregate_by_check_and_reviewer
from studyhall.operators.joins import join_many_to_many, union_by_name


def points_pair_net(ledger: DataFrame) -> DataFrame:
    """Net each ledger row against every row for the reversed pair. Unmatched rows keep their amount."""
    reversed_ledger = ledger.select(
        col("checked_peer").alias("checking_peer"),
        col("checking_peer").alias("checked_peer"),
        col("points_amount").alias("paid_back"),
        col("id").alias("opposite_id"),
    )
    net_amount = col("points_amount").cast("bigint") - coalesce("paid_back", lit(0))
    return join_many_to_many(
        ledger, reversed_ledger, ["checking_peer", "checked_peer"], "left"
    ).select(
        col("checking_peer").alias("peer1_nickname"),
        col("checked_peer").alias("peer2_nickname"),
        net_amount.alias("points_amount"),
    )


def points_change(ledger: DataFrame) -> DataFrame:
    """Compute points earned minus points paid for every peer in the ledger, largest gain first."""
    return _balances(ledger_postings(ledger))


def points_change_from_net(ledger: DataFrame) -> DataFrame:
    """Compute peer balances from the non-negative rows of ``points_pair_net``.

    This avoids the many-to-many join, where n forward rows and m reverse rows would produce n * m net rows. Each
    combination counts once, in the direction of the larger amount, so the total is m * forward_sum - n * reverse_sum.
    """
    is_forward = col("checking_peer") < col("checked_peer")
    amount = col("points_amount").cast("bigint")
    pair_totals = (
        ledger.filter(col("checking_peer") != col("checked_peer"))
        .groupBy(
            least("checking_peer", "checked_peer").alias("first"),
            greatest("checking_peer", "checked_peer").alias("second"),
        )
        .agg(
            (
                F.sum(when(is_forward, amount)) * count_if(~is_forward)
                - F.sum(when(~is_forward, amount)) * count_if(is_forward)
            ).alias("if_mutual"),
            F.sum(when(amount >= 0, when(is_forward, amount).otherwise(-amount))).alias(
                "if_one_way"
            ),
        )
    )
    net_amount = coalesce("if_mutual", "if_one_way")
    return _balances(
        pair_totals.filter(net_amount.isNotNull()).select(
            _postings("first", "second", net_amount)
        )
    )


def points_daily_balance(
    p2p: DataFrame, checks: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compute each peer's daily points earned and paid from review starts, with the end-of-day running balance."""
    review_starts = aggregate_by_check_and_reviewer(p2p.filter(is_start()), checks)
    review_postings = review_starts.select(
        "date", _postings("checking_peer", "peer", col("starts"))
    )
    # The opening balance is included as a row with a null date, which sorts first. After aggregation, each
    # window partition has at most one row per calendar day, regardless of the peer's activity.
    daily_totals = (
        union_by_name([review_postings, ledger_postings(ledger)])
        .groupBy("peer", "date")
        .agg(
            F.sum(greatest("points", lit(0))).alias("earned"),
            F.sum(greatest(-col("points"), lit(0))).alias("paid"),
            F.sum("points").alias("change"),
        )
    )
    running_balance = F.sum("change").over(
        Window.partitionBy("peer").orderBy(asc_nulls_first("date"))
    )
    return daily_totals.select(
        "peer", "date", "earned", "paid", running_balance.alias("balance")
    ).dropna(subset="date")


def ledger_postings(ledger: DataFrame) -> DataFrame:
    """Unpivot each ledger row into double-entry postings, with signed ``points`` for each ``peer``."""
    return ledger.select(
        _postings("checking_peer", "checked_peer", col("points_amount").cast("bigint"))
    )


def _postings(payee_col: str, payer_col: str, amount: Column) -> Column:
    return stack(lit(2), payee_col, amount, payer_col, -amount).alias("peer", "points")


def _balances(postings: DataFrame) -> DataFrame:
    totals = postings.groupBy("peer").agg(F.sum("points").alias("points_change"))
    return totals.orderBy(desc("points_change"), "peer")
