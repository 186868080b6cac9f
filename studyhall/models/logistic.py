"""Logistic regression helpers shared by the models that predict probabilities."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def fit_classifier(
    examples: DataFrame, features: list[str], label: str
) -> LogisticRegressionModel:
    """Fit a logistic regression for a boolean ``label``.

    One synthetic example per class acts as a prior, so the model is usable even when the training set
    is small, contains a single class or is empty.
    """
    observed = examples.select(
        col(label).cast("double").alias("label"),
        *(col(f).cast("double") for f in features)
    )
    prior = examples.sparkSession.range(0, 2, numPartitions=1).select(
        col("id").cast("double"), *(lit(0.0) for _ in features)
    )
    training = observed.union(prior).select(
        "label", array_to_vector(array(*features)).alias("features")
    )
    return LogisticRegression(regParam=1e-3, tol=1e-4).fit(training)


def predict_probability(
    classifier: LogisticRegressionModel, features: list[str]
) -> Column:
    """Return the predicted probability as a native column expression, so scoring stays in whole-stage codegen."""
    terms = (
        col(name) * float(weight)
        for name, weight in zip(features, classifier.coefficients.toArray())
    )
    return sigmoid(sum(terms, lit(classifier.intercept)))
