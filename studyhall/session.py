"""Spark session helpers with defaults tuned for this library. Any other session works as well."""

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative and streaming jobs checkpoint often; have Spark delete the files once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One micro-batch of the write path needs more generated classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Compile identical generated code once and reuse it across stages, executor threads and sessions.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Enough to write all ten tables and their logs concurrently.
MAX_CONCURRENT_JOBS = 12

_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("studyhall").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def unless_set(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config unless the user has set it. Holds a lock, so keep the block short."""
    with _settings_lock:
        already_set = spark.conf.get(name, None) is not None
        if not already_set:
            spark.conf.set(name, value)
        try:
            yield
        finally:
            if not already_set:
                spark.conf.unset(name)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit parallel file listing to one task per core instead of Spark's default of one per directory."""
    num_cores = str(spark.sparkContext.defaultParallelism)
    return unless_set(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", num_cores
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. Unlike ``createDataFrame([])``, this needs no Python worker."""
    return spark.range(0).select(lit(None).cast(schema).alias("row")).select("row.*")


def run_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run one Spark action per item concurrently, so small jobs can use cores that large ones leave idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
