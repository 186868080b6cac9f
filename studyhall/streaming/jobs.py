"""Streaming jobs, each consuming one table or feed from the Parquet folder ``data_dir``.

The other tables in that folder seed the store at ``store_dir``. A job processes all available files and
returns the resulting table; a rerun with the same store processes only new files.
``files_per_batch`` limits the micro-batch size. To run a stream continuously, start it with a ``StoreSink``
that has a trigger interval.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from studyhall.operators.calls import ACCEPTED, REVIEW, is_accepted
from studyhall.plans.write_path import CALL_LOG, recorded_reviews
from studyhall.schema import LEDGER
from studyhall.sources.store import Store
from studyhall.sources.tables import ParquetFolder, open_store
from studyhall.streaming import ingestion, live_tables
from studyhall.streaming.runner import StoreSink, read_parquet_stream


def ledger_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the points ledger as review events arrive."""
    store = _run_stream_job(
        spark, data_dir, "p2p", ingestion.keep_ledger, store_dir, files_per_batch
    )
    return store[LEDGER]


def xp_validate_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate incoming XP rows against the award rule, quarantining refused rows."""
    store = _run_stream_job(
        spark, data_dir, "xp", ingestion.screen_awards, store_dir, files_per_batch
    )
    accepted = store[ingestion.ACCEPTED_AWARDS].withColumn("outcome", lit(ACCEPTED))
    return accepted.unionByName(
        store[ingestion.REFUSED_AWARDS].withColumnRenamed("reason", "outcome")
    )


def review_calls_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply incoming review calls and return the events that they recorded."""

    def start(calls: DataFrame, sink: StoreSink) -> StreamingQuery:
        return ingestion.apply_call_stream(calls.filter(col("kind") == REVIEW), sink)

    store = _run_stream_job(
        spark, data_dir, "write_calls", start, store_dir, files_per_batch
    )
    return recorded_reviews(store, store[CALL_LOG])


def call_log_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Apply incoming calls of all kinds, read from ``inbox`` if given, and return the outcome of each."""
    store = _run_stream_job(
        spark,
        data_dir,
        "write_calls",
        ingestion.apply_call_stream,
        store_dir,
        files_per_batch,
        inbox,
    )
    id_columns = (
        when(is_accepted(), col(name)).alias(name) for name in ("check_id", "row_id")
    )
    return store[CALL_LOG].select(
        "seq", "kind", is_accepted().alias("accepted"), *id_columns
    )


def csv_import_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest badge files as they arrive, tolerating invalid records and duplicate deliveries."""

    def start(lines: DataFrame, sink: StoreSink) -> StreamingQuery:
        return ingestion.import_line_stream(lines, "time_tracking", sink)

    store = _run_stream_job(
        spark, data_dir, "csv_lines", start, store_dir, files_per_batch
    )
    return store[ingestion.FILE_COUNTS]


def top_task_per_day_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each day's most attempted tasks, updating past days for late-arriving checks."""
    store = _run_stream_job(
        spark,
        data_dir,
        "checks",
        live_tables.keep_top_tasks,
        store_dir,
        files_per_batch,
    )
    return store[live_tables.DAILY_TOP_TASKS]


def xp_totals_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each peer's XP total and the current leader as awards arrive."""
    store = _run_stream_job(
        spark, data_dir, "xp", live_tables.keep_xp_totals, store_dir, files_per_batch
    )
    leader = store[live_tables.XP_LEADER].select("peer").scalar()
    return store[live_tables.XP_TOTALS].withColumn("is_leader", col("peer") == leader)


def review_pairing_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match each review's Start event with its verdict as they arrive, and report which reviews are still open."""
    store = _run_stream_job(
        spark,
        data_dir,
        "p2p",
        live_tables.keep_review_status,
        store_dir,
        files_per_batch,
    )
    return store[live_tables.REVIEW_STATUS]


def campus_presence_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track who is currently on campus, tolerating late-arriving swipes."""
    store = _run_stream_job(
        spark,
        data_dir,
        "time_tracking",
        live_tables.keep_presence,
        store_dir,
        files_per_batch,
    )
    return store[live_tables.PRESENCE]


def badge_traffic_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count entries and exits per hour as swipes arrive, ignoring duplicates."""
    store = _run_stream_job(
        spark,
        data_dir,
        "time_tracking",
        live_tables.keep_hourly_traffic,
        store_dir,
        files_per_batch,
    )
    return store[live_tables.HOURLY_TRAFFIC]


def _run_stream_job(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start: Callable[[DataFrame, StoreSink], StreamingQuery],
    store_dir: str | None,
    files_per_batch: int | None,
    inbox: str | None = None,
) -> Store:
    store = open_store(spark, data_dir, store_dir)
    stream_df = read_parquet_stream(
        spark,
        inbox or ParquetFolder(spark, data_dir).path(table),
        table,
        files_per_batch,
    )
    start(stream_df, StoreSink(store)).awaitTermination()
    return store
