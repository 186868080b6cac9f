"""Jointly estimate task difficulty and peer ability using a Rasch model with a standard normal prior.

A peer with ability a passes a task with difficulty d with probability sigmoid(a - d). Given the difficulties, each
ability depends only on that peer's results, so it is solved locally within its partition. This leaves a convex
problem with one unknown per task. Each optimization step is a single scan that shuffles only per-task sums.
"""

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    lit,
    struct,
)

from studyhall.lineage import materialize, materialize_with_metrics
from studyhall.models.logistic import sigmoid
from studyhall.operators.joins import lookup
from studyhall.operators.ordering import number_rows
from studyhall.shipping import ship_library

TOLERANCE = 2e-4
_LBFGS_HISTORY_SIZE = 20
# Armijo condition: accept a step once it achieves this fraction of the loss decrease predicted by the gradient.
_SUFFICIENT_DECREASE = 1e-4

type Derivatives = tuple[float, np.ndarray, np.ndarray]


def fit_abilities_and_difficulties(outcomes: DataFrame) -> DataFrame:
    """Fit the model on ``peer``, ``task`` and ``failed``, and return a ``pass_chance`` for each peer and task.

    For a peer, this is the probability of passing a task of difficulty 0. For a task, it is the probability that a
    peer of ability 0 passes it.
    """
    peer_task_counts = materialize(
        outcomes.groupBy("peer", "task").agg(
            count("*").alias("tries"), count_if(~col("failed")).alias("passes")
        )
    )
    tasks = materialize(
        peer_task_counts.groupBy("task").agg(F.sum("tries").alias("observations"))
    )
    tasks, metrics = materialize_with_metrics(
        number_rows(tasks, ["task"], "slot", after=-1), tasks=count("*")
    )
    peers = materialize(
        lookup(peer_task_counts, tasks.select("task", "slot"), ["task"], "inner")
        .groupBy("peer")
        .agg(
            collect_list(struct("slot", "tries", "passes")).alias("results"),
            F.sum("tries").alias("observations"),
        )
    )

    spark = outcomes.sparkSession
    ship_library(spark)
    difficulties = _minimize(
        lambda params: _derivatives(peers, params), metrics["tasks"]
    )

    @arrow_udf("double")
    def estimate_ability(results: pa.Array) -> pa.Array:
        return pa.array(_fit_abilities(results, difficulties))

    peer_scores = peers.select(
        lit("peer").alias("kind"),
        col("peer").alias("name"),
        "observations",
        sigmoid(estimate_ability("results")).alias("pass_chance"),
    )
    task_params = spark.createDataFrame(
        pa.table({"slot": np.arange(len(difficulties)), "ease": -difficulties})
    )
    task_scores = tasks.join(task_params, "slot").select(
        lit("task"), "task", "observations", sigmoid(col("ease"))
    )
    return peer_scores.union(task_scores)


def _flatten_results(results: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten per-peer results into parallel arrays of peer index, task index, attempts and passes."""
    peer_idx = np.repeat(np.arange(len(results)), results.value_lengths().to_numpy())
    return peer_idx, *(column.to_numpy() for column in results.flatten().flatten())


def _fit_abilities(results: pa.Array, difficulties: np.ndarray) -> np.ndarray:
    """Estimate abilities for fixed difficulties using Newton's method, damped to prevent overshooting."""
    peer_idx, task_idx, attempts, passes = _flatten_results(results)
    abilities = np.zeros(len(results))
    step = np.ones(len(results))
    while np.abs(step).max(initial=0.0) > 1e-7:
        pass_prob = 1 / (1 + np.exp(difficulties[task_idx] - abilities[peer_idx]))
        gradient = np.bincount(peer_idx, passes - attempts * pass_prob) - abilities
        curvature = np.bincount(peer_idx, attempts * pass_prob * (1 - pass_prob)) + 1
        step = np.sign(gradient) * np.log1p(np.abs(gradient) / curvature)
        abilities += step
    return abilities


def _derivatives(peers: DataFrame, difficulties: np.ndarray) -> Derivatives:
    """Return the loss, and its gradient and curvature with respect to each difficulty, at the optimal abilities."""
    term_cols = ["loss", "slope", "curvature"]

    def compute_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            peer_idx, task_idx, attempts, passes = _flatten_results(batch["results"])
            ability = _fit_abilities(batch["results"], difficulties)[peer_idx]
            margin = ability - difficulties[task_idx]
            pass_prob = 1 / (1 + np.exp(-margin))
            loss = (
                attempts * np.logaddexp(0, margin)
                - passes * margin
                + ability**2 / 2 / np.bincount(peer_idx)[peer_idx]
            )
            terms = [
                loss,
                passes - attempts * pass_prob,
                attempts * pass_prob * (1 - pass_prob),
            ]
            yield pa.record_batch([task_idx, *terms], ["slot", *term_cols])

    terms_df = peers.select("results").mapInArrow(
        compute_terms, "slot long, loss double, slope double, curvature double"
    )
    sums = (
        terms_df.groupBy("slot")
        .agg(*(F.sum(name).alias(name) for name in term_cols))
        .toArrow()
        .sort_by("slot")
    )
    loss, gradient, curvature = (sums[name].to_numpy() for name in term_cols)
    return (
        loss.sum() + difficulties @ difficulties / 2,
        gradient + difficulties,
        curvature + 1,
    )


def _minimize(
    objective: Callable[[np.ndarray], Derivatives], num_params: int
) -> np.ndarray:
    """Minimize with curvature-preconditioned L-BFGS (Nocedal, 1980). Backtracking line search ensures convergence."""
    params = np.zeros(num_params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient, curvature = objective(params)
    while True:
        step = _search_direction(gradient, curvature, history)
        step_norm = np.abs(step).max(initial=0.0)
        if step_norm < TOLERANCE:
            return params + step
        step = step / max(step_norm, 1.0)
        while (trial := objective(params + step))[0] > loss + _SUFFICIENT_DECREASE * (
            gradient @ step
        ):
            step = step / 2
            if np.abs(step).max() < TOLERANCE**2:
                return params
        history.append((step, trial[1] - gradient))
        params, (loss, gradient, curvature) = params + step, trial


def _search_direction(
    gradient: np.ndarray, curvature: np.ndarray, history: deque
) -> np.ndarray:
    direction, alphas = -gradient, []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ direction / (param_delta @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    direction = direction / curvature
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = (
            direction
            + (alpha - grad_delta @ direction / (param_delta @ grad_delta))
            * param_delta
        )
    return direction
