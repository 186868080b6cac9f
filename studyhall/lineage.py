"""Checkpointing of intermediate results to shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from studyhall.session import unless_set


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = _get_local_temp_dir().name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the temporary directory used in local mode. It is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="studyhall-", ignore_cleanup_errors=True)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly evaluate ``rows`` and return a DataFrame backed by a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_stats(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with accurate size statistics, so that joins can broadcast a small result.

    A checkpoint inherits its source's size estimate. Estimates multiply with every join, so they are heavily
    inflated and can reach millions of digits in a loop. Caching the source provides a measured size instead.
    """
    with _cached(rows):
        return materialize(rows)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize_with_stats``, but also compute global aggregate metrics in the same pass."""
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    observation = Observation()
    with _cached(rows):
        return materialize(rows.observe(observation, *metric_cols)), observation.get


@contextmanager
def _cached(rows: DataFrame) -> Iterator[None]:
    with unless_set(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        rows.persist()
    try:
        yield
    finally:
        rows.unpersist()
