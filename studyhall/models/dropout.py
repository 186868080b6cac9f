"""Predict the probability that an active peer drops out, defined as a quarter with no checks or badge swipes."""

import datetime
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log,
    log1p,
    when,
)

from studyhall.lineage import materialize
from studyhall.models.logistic import fit_classifier, predict_probability
from studyhall.operators.check_facts import check_facts
from studyhall.operators.joins import union_by_name

# A peer is active if they have any activity in this many days before a cutoff, and is labelled a dropout
# if they have none in the same number of days starting at the cutoff.
HORIZON_DAYS = 90

# Training cutoffs, in days before the prediction cutoff. All their label windows are complete by then.
TRAINING_OFFSETS = (90, 150, 210, 270)

FEATURES = [
    "absence",
    "unusual_absence",
    "tenure",
    "last_fortnight",
    "last_month",
    "last_quarter",
    "failure_rate",
]


def daily_activity(checks: DataFrame, p2p: DataFrame, swipes: DataFrame) -> DataFrame:
    """Return one row per peer and date with a check or swipe, with daily ``attempts`` and ``failed`` counts."""
    attempts = check_facts(checks, p2p).select(
        "peer", "date", (col("failures") > 0).alias("failed")
    )
    return (
        union_by_name([attempts, swipes.select("peer", "date")])
        .groupBy("peer", "date")
        .agg(count("failed").alias("attempts"), count_if("failed").alias("failed"))
    )


@dataclass(frozen=True)
class DropoutModel:
    classifier: LogisticRegressionModel

    @classmethod
    def fit(
        cls,
        activity: DataFrame,
        cutoff: datetime.date,
        offsets: tuple[int, ...] = TRAINING_OFFSETS,
    ) -> Self:
        """Train on ``daily_activity`` rows before the cutoff, using feature snapshots at earlier cutoffs."""
        if min(offsets) < HORIZON_DAYS:
            raise ValueError(
                f"outcomes are known only for cutoffs at least {HORIZON_DAYS} days earlier"
            )
        training_cutoffs = [cutoff - datetime.timedelta(days) for days in offsets]
        examples = materialize(
            _build_feature_snapshots(
                activity.filter(col("date") < cutoff), training_cutoffs
            )
        )
        return cls(fit_classifier(examples, FEATURES, "dropped_out"))

    def predict(self, activity: DataFrame, cutoff: datetime.date) -> DataFrame:
        """Return the predicted ``risk`` and observed ``dropped_out`` label for each peer active at the cutoff."""
        risk = predict_probability(self.classifier, FEATURES)
        return _build_feature_snapshots(activity, [cutoff]).select(
            "peer", "dropped_out", risk.alias("risk")
        )

    def save(self, path: str) -> None:
        self.classifier.save(path)

    @classmethod
    def load(cls, path: str) -> Self:
        return cls(LogisticRegressionModel.load(path))


def _build_feature_snapshots(
    activity: DataFrame, cutoffs: list[datetime.date]
) -> DataFrame:
    """Build one row per cutoff and active peer, with features from before the cutoff and the label from then on."""
    age = col("age")

    def before_cutoff(column: str) -> Column:
        return when(age > 0, col(column))

    def count_active_days(lookback_days: int) -> Column:
        return count_if(age.between(1, lookback_days))

    absence = F.min(before_cutoff("age"))
    tenure = F.max(before_cutoff("age"))
    activity_rate = count(before_cutoff("age")) / (tenure - absence + 7)
    return (
        activity.withColumn("cutoff", explode(lit(cutoffs)))
        .withColumn("age", datediff("cutoff", "date"))
        .groupBy("peer", "cutoff")
        .agg(
            (count_active_days(HORIZON_DAYS) > 0).alias("active"),
            (count_if(age.between(1 - HORIZON_DAYS, 0)) == 0).alias("dropped_out"),
            (absence / 30).alias("absence"),
            log1p(absence * activity_rate).alias("unusual_absence"),
            log(tenure).alias("tenure"),
            log1p(count_active_days(14)).alias("last_fortnight"),
            log1p(count_active_days(30)).alias("last_month"),
            log1p(count_active_days(90)).alias("last_quarter"),
            (
                (F.sum(before_cutoff("failed")) + 1)
                / (F.sum(before_cutoff("attempts")) + 4)
            ).alias("failure_rate"),
        )
        .filter("active")
    )
