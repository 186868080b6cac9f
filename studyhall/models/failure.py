"""Predict the probability that a review fails from the failure history of its peer, task and reviewer.

Each role is target-encoded as the log-odds of failure, smoothed toward the global rate for small samples.
A logistic regression combines the three. Only its coefficients are held in memory; the encodings stay in a DataFrame.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log, pmod, xxhash64

from studyhall.lineage import materialize, materialize_with_metrics
from studyhall.models.logistic import fit_classifier, predict_probability

ROLES = ("peer", "task", "reviewer")
FEATURES = [f"{role}_record" for role in ROLES]

# Smoothing strength: the global failure rate counts as this many reviews in every encoding.
PRIOR_REVIEWS = 8
FOLDS = 10


@dataclass(frozen=True)
class FailureModel:
    records: DataFrame
    classifier: LogisticRegressionModel

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Train on checks with ``check_id``, ``peer``, ``task``, ``reviewer`` and ``failed``.

        Training uses out-of-fold target encoding. Otherwise each label would leak into its own features,
        and the regression would overfit to encodings based on few reviews.
        """
        examples, metrics = materialize_with_metrics(
            examples.select(
                *ROLES, "failed", pmod(xxhash64("check_id"), FOLDS).alias("fold")
            ),
            rate=(count_if("failed") + 1) / (count("*") + 2),
        )
        category_window = Window.partitionBy("role", "name")
        counts = materialize(
            examples.unpivot(["fold", "failed"], list(ROLES), "role", "name")
            .groupBy("role", "name", "fold")
            .agg(
                count_if("failed").alias("failures"),
                count_if(~col("failed")).alias("passes"),
            )
            .withColumns(
                {
                    f"all_{column}": F.sum(column).over(category_window)
                    for column in ("failures", "passes")
                }
            )
        )
        failures = col("all_failures")
        passes = col("all_passes")
        out_of_fold = _smoothed_log_odds(
            failures - col("failures"), passes - col("passes"), metrics["rate"]
        )
        encoded = _add_encoded_features(
            examples, counts.select("role", "name", "fold", out_of_fold), "fold"
        )
        encodings = counts.select(
            "role", "name", _smoothed_log_odds(failures, passes, metrics["rate"])
        ).distinct()
        return cls(encodings, fit_classifier(encoded, FEATURES, "failed"))

    def predict(self, checks: DataFrame) -> DataFrame:
        """Add ``p_failure`` to rows with ``peer``, ``task`` and ``reviewer``. Unseen values use the global rate."""
        probability = predict_probability(self.classifier, FEATURES)
        return _add_encoded_features(checks, self.records).select(
            *checks.columns, probability.alias("p_failure")
        )

    def save(self, path: str) -> None:
        self.records.write.parquet(f"{path}/records")
        self.classifier.save(f"{path}/classifier")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        encodings = spark.read.schema(
            "role string, name string, record double"
        ).parquet(f"{path}/records")
        return cls(encodings, LogisticRegressionModel.load(f"{path}/classifier"))


def _smoothed_log_odds(failures: Column, passes: Column, base_rate: float) -> Column:
    """Return the smoothed log-odds of failure, relative to the log-odds of ``base_rate``."""
    return log(
        (failures / base_rate + PRIOR_REVIEWS)
        / (passes / (1 - base_rate) + PRIOR_REVIEWS)
    ).alias("record")


def _add_encoded_features(
    checks: DataFrame, encodings: DataFrame, *extra_keys: str
) -> DataFrame:
    for role, feature in zip(ROLES, FEATURES):
        mapping = encodings.filter(col("role") == role).drop("role")
        checks = checks.join(
            mapping.withColumnsRenamed({"name": role, "record": feature}),
            [role, *extra_keys],
            "left",
        )
    return checks.fillna(0.0, FEATURES)
