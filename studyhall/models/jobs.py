"""Job entry points for the models. Each reads ``data_dir``, a directory of Parquet tables or a store.

Models train on data before their ``cutoff`` and report the actual outcome alongside each prediction.
Artifacts are written under ``output_dir``, which defaults to a new directory in shared storage.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from studyhall.lineage import materialize, new_work_dir
from studyhall.models import collusion, difficulty, forecast, recommender, segments
from studyhall.models.dropout import TRAINING_OFFSETS, DropoutModel, daily_activity
from studyhall.models.failure import FailureModel
from studyhall.operators.check_facts import decided_checks
from studyhall.schema import LEDGER
from studyhall.sources.folders import publish_folder
from studyhall.sources.tables import publish_table, read_tables


def review_failure_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2024-10-01",
    output_dir: str | None = None,
    saved_model: str | None = None,
) -> DataFrame:
    """Predict the failure probability of each review on or after the cutoff, using a newly fitted or saved model."""
    examples = materialize(
        decided_checks(*read_tables(spark, data_dir, "checks", "p2p"))
    )
    is_before_cutoff = col("date") < datetime.date.fromisoformat(cutoff)
    if saved_model:
        model = FailureModel.load(spark, saved_model)
    else:
        model = FailureModel.fit(examples.filter(is_before_cutoff))
        publish_folder(
            spark,
            output_dir or new_work_dir(spark, "models"),
            "review_failure",
            model.save,
        )
    return model.predict(examples.filter(~is_before_cutoff)).select(
        "check_id", "failed", "p_failure"
    )


def dropout_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2024-10-01",
    output_dir: str | None = None,
    saved_model: str | None = None,
    training_offsets: tuple[int, ...] = TRAINING_OFFSETS,
) -> DataFrame:
    """Predict the dropout probability of each peer active at the cutoff, using a newly fitted or saved model.

    A new model trains on snapshots taken ``training_offsets`` days before the cutoff.
    """
    activity = materialize(
        daily_activity(*read_tables(spark, data_dir, "checks", "p2p", "time_tracking"))
    )
    cutoff_date = datetime.date.fromisoformat(cutoff)
    if saved_model:
        model = DropoutModel.load(saved_model)
    else:
        model = DropoutModel.fit(activity, cutoff_date, training_offsets)
        publish_folder(
            spark,
            output_dir or new_work_dir(spark, "models"),
            "dropout_risk",
            model.save,
        )
    return model.predict(activity, cutoff_date)


def task_difficulty_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate task difficulty and peer ability, so tasks attempted only by strong peers don't look easy."""
    return difficulty.fit_abilities_and_difficulties(
        decided_checks(*read_tables(spark, data_dir, "checks", "p2p"))
    )


def reviewer_recommender(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2024-10-01",
    count: int = 5,
    grouping_steps: int = recommender.GROUPING_STEPS,
) -> DataFrame:
    """Recommend new reviewers for each peer based on past review interactions.

    Recommendations come from a peer's study group, which roughly triples in size with each of the ``grouping_steps``.
    """
    checks, p2p = read_tables(spark, data_dir, "checks", "p2p")
    past_checks = checks.filter(col("date") < datetime.date.fromisoformat(cutoff))
    return recommender.suggest_reviewers(
        recommender.count_review_interactions(past_checks, p2p), count, grouping_steps
    )


def attendance_segments(
    spark: SparkSession,
    data_dir: str,
    count: int = 4,
    min_entries: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster peers by arrival time of day, and write each segment's size and mean profile."""
    profiles = segments.arrival_profiles(
        *read_tables(spark, data_dir, "time_tracking"), min_entries
    )
    segmented = segments.assign_segments(profiles, count)
    output_dir = output_dir or new_work_dir(spark, "models")
    publish_table(
        segments.describe_segments(segmented), output_dir, "attendance_segments"
    )
    return segmented.drop("profile")


def campus_entries_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-12-04", days: int = 28
) -> DataFrame:
    """Forecast hourly campus entries over the coming weeks for staff planning."""
    cutoff_date = datetime.date.fromisoformat(cutoff)
    return forecast.forecast_entries(
        *read_tables(spark, data_dir, "time_tracking"), cutoff_date, days
    )


def collusion_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank reviewer-reviewee pairs by indicators that they collude to pass each other's reviews."""
    return collusion.collusion_risk(
        *read_tables(spark, data_dir, "checks", "p2p", "verter", "friends", LEDGER)
    )
