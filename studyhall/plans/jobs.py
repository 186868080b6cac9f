"""Write jobs and pre-load validation checks, each run on the tables and feeds in ``data_dir``.

``data_dir`` is read-only. Changes are written to the store at ``store_dir``, which is initialized from those tables if
it is new, and files are written to ``output_dir``. Each defaults to a new folder in shared storage.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from studyhall.functions.events import is_start, is_verdict
from studyhall.lineage import new_work_dir
from studyhall.operators import integrity
from studyhall.operators.calls import AUTOCHECK, AWARD, REVIEW, is_accepted
from studyhall.operators.erasure import find_inactive_peers
from studyhall.operators.ordering import highest_id, number_rows
from studyhall.operators.records import parse_records, parse_valid_records
from studyhall.plans import (
    badge_log,
    erasing,
    inserting,
    loading,
    publishing,
    refresh,
    repairing,
    write_path,
)
from studyhall.plans.bookkeeping import post_new_events, rebuild_ledger
from studyhall.reports.profiles import peer_totals
from studyhall.reports.table_health import profile_columns
from studyhall.schema import LEDGER, TABLES
from studyhall.session import run_concurrently
from studyhall.sources.csv_files import read_partitioned_lines, read_written_records
from studyhall.sources.store import Store
from studyhall.sources.tables import compute_fingerprint, open_store, open_tables


def initial_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    separator: str = ",",
) -> DataFrame:
    """Build a store from a folder of nine CSV tables, derive its ledger and profile the written tables."""
    store = loading.initial_load(
        spark, data_dir, store_dir or new_work_dir(spark, "store"), separator
    )
    return profile_columns(store)


def import_file(
    spark: SparkSession,
    data_dir: str,
    table: str,
    path: str,
    separator: str = ",",
    quarantine: bool = False,
    store_dir: str | None = None,
    bookkeeping: bool = False,
    crlf: bool = True,
    wide_counters: bool = True,
) -> DataFrame:
    """Append one CSV file or folder to a table; an invalid record fails the import or is quarantined.

    ``bookkeeping`` posts review events to the ledger and validates awards. ``crlf`` also accepts CRLF line endings,
    and ``wide_counters`` allows 64-bit ledger amounts, as found in exports.
    """
    store = open_store(spark, data_dir, store_dir)
    return loading.import_csv(
        store, table, path, separator, quarantine, bookkeeping, crlf, wide_counters
    )


def csv_file_import(
    spark: SparkSession,
    data_dir: str,
    path: str,
    store_dir: str | None = None,
    crlf: bool = False,
    wide_counters: bool = False,
) -> DataFrame:
    """Load valid records from raw CSV files into multiple tables, and quarantine the rest with a reason.

    Files under ``path`` are partitioned as ``table_name=<table>/sep=<separator>``. Returns each record's outcome and
    its first and last line numbers. See ``import_file``, which loads one table, for ``crlf`` and ``wide_counters``.
    """
    lines = read_partitioned_lines(spark, path, crlf)
    store = open_store(spark, data_dir, store_dir)
    outcomes = loading.import_valid_records(
        store,
        parse_records(lines, wide_counters),
        f"records {compute_fingerprint(lines)}",
    )
    return outcomes.selectExpr(
        "file_name",
        "line_no AS first_line",
        "line_no + line_breaks AS last_line",
        "outcome",
    )


def csv_import(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append the incoming CSV files to their tables, loading each file atomically."""
    lines = open_tables(spark, data_dir)["csv_lines"]
    return loading.import_new_files(open_store(spark, data_dir, store_dir), lines).drop(
        "reason"
    )


def csv_import_quarantine(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load valid records from the incoming CSV files and quarantine the rest with a reason."""
    lines = open_tables(spark, data_dir)["csv_lines"]
    outcomes = loading.import_new_records(open_store(spark, data_dir, store_dir), lines)
    return outcomes.select("line_id", "table_name", "outcome")


def append_rows(
    spark: SparkSession,
    data_dir: str,
    table: str = "time_tracking",
    store_dir: str | None = None,
    bookkeeping: bool = False,
) -> DataFrame:
    """Append the valid incoming rows for one table, quarantine the rest, and return the table.

    ``bookkeeping`` posts review events to the ledger and validates awards.
    """
    lines = open_tables(spark, data_dir)["csv_lines"].filter(col("table_name") == table)
    store = open_store(spark, data_dir, store_dir)
    loading.import_new_records(store, lines, table if bookkeeping else None)
    return store[table]


def guarded_insert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    quarantine: bool = True,
    table: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Insert typed rows with constraint checks, ledger posting and award validation, and return each row's outcome.

    Reads ``unchecked_rows`` by default, or the Parquet data at ``path`` for one ``table``. Invalid rows are
    quarantined; without ``quarantine``, any invalid row fails the whole batch. The outcome of an inserted review event
    includes its pair's updated points.
    """
    if (table is None) != (path is None):
        raise ValueError("table and path go together")
    store = open_store(spark, data_dir, store_dir)
    if path is None:
        return inserting.insert_feed(
            store, open_tables(spark, data_dir)["unchecked_rows"], quarantine
        )
    rows = spark.read.parquet(path)
    return inserting.insert_rows(
        store, table, rows, f"{table} rows {compute_fingerprint(rows)}", quarantine
    )


def peer_erasure(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2024-01-01",
    placeholder: str = "erased_peer",
    store_dir: str | None = None,
) -> DataFrame:
    """Erase peers last active before ``cutoff``, and return the rows that were deleted, renamed or added.

    Remaining peers keep their checks, verdicts, XP and points: ``placeholder`` replaces erased peers in shared rows.
    """
    cutoff_date = datetime.date.fromisoformat(cutoff)
    store = open_store(spark, data_dir, store_dir)
    inactive_peers = find_inactive_peers(
        store["peers"], store["checks"], store["time_tracking"], cutoff_date
    )
    return erasing.erase_peers(store, inactive_peers, placeholder)


def badge_log_by_date(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Add the badge events in ``data_dir`` to a date-partitioned log, and return a daily summary of the stored log."""
    store = Store(spark, store_dir or new_work_dir(spark, "store"))
    badge_log.store_badge_events(
        store, open_tables(spark, data_dir)[badge_log.BADGE_LOG]
    )
    return badge_log.daily_manifest(store[badge_log.BADGE_LOG])


def table_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report rows that violate a constraint, along with their dependent rows, and write the tables without them."""
    tables = open_tables(spark, data_dir)
    unchecked = tables["unchecked_rows"] if "unchecked_rows" in tables else None
    return repairing.repair_tables(
        tables, output_dir or new_work_dir(spark, "repaired"), unchecked
    )


def database_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Import new files, apply new calls, publish the standard reports, and return per-peer totals."""
    feeds = open_tables(spark, data_dir)
    store = open_store(spark, data_dir, store_dir)
    refresh.refresh_store(store, feeds["csv_lines"], feeds["write_calls"])
    publishing.publish_reports(
        spark, store.location, output_dir or new_work_dir(spark, "reports")
    )
    return peer_totals(
        *(
            store[name]
            for name in (
                "peers",
                "checks",
                "p2p",
                "verter",
                "xp",
                LEDGER,
                "time_tracking",
            )
        )
    )


def csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    separator: str = ";",
    names: tuple[str, ...] = tuple(TABLES),
) -> DataFrame:
    """Export tables to folders of CSV files with headers, and return the records as they were written."""
    tables, output_dir = open_tables(spark, data_dir), output_dir or new_work_dir(
        spark, "export"
    )
    paths = run_concurrently(
        spark,
        lambda name: publishing.export_csv(tables, name, output_dir, separator),
        names,
    )
    return read_written_records(spark, paths, separator)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every missing required value in the incoming files."""
    return integrity.missing_values(
        parse_valid_records(open_tables(spark, data_dir)["csv_lines"])
    )


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming records whose state is not one of the allowed values."""
    enum_tables = [
        table
        for table, fields in TABLES.items()
        if any(field.allowed for field in fields)
    ]
    lines = open_tables(spark, data_dir)["csv_lines"].filter(
        col("table_name").isin(enum_tables)
    )
    return integrity.disallowed_states(parse_valid_records(lines))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming primary keys that are duplicated within the delivery or conflict with stored rows."""
    tables = open_tables(spark, data_dir)
    return integrity.duplicate_keys(parse_valid_records(tables["csv_lines"]), tables)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming records that reference a peer, task or check missing from both the stored and incoming data."""
    tables = open_tables(spark, data_dir)
    return integrity.missing_parents(parse_valid_records(tables["csv_lines"]), tables)


def assign_ids(
    spark: SparkSession,
    data_dir: str,
    table: str = "time_tracking",
    order: tuple[str, ...] = ("date", "time"),
) -> DataFrame:
    """Map a table's ids to new consecutive ids in the given order, breaking ties by the old id."""
    rows = open_tables(spark, data_dir)[table]
    return number_rows(rows, [*order, "id"], "new_id", after=highest_id(rows)).select(
        "id", "new_id"
    )


def ledger_backfill(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the points ledger from the full review history."""
    store = open_store(spark, data_dir, store_dir)
    rebuild_ledger(store)
    return store[LEDGER]


def ledger_update(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Post the review events in ``data_dir`` that have not been posted yet, and return the ledger."""
    events = open_tables(spark, data_dir)["p2p"]
    store = open_store(spark, data_dir, store_dir)
    post_new_events(store, events)
    return store[LEDGER]


def review_calls_apply(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply the review calls: open checks, record verdicts and keep the ledger in sync."""
    _, outcomes = _apply_calls(spark, data_dir, store_dir, REVIEW)
    return outcomes.select(
        "seq", "outcome", col("row_id").alias("event_id"), "check_id"
    )


def review_start(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply the review calls and return the checks they opened, each with its Start event."""
    return write_path.recorded_reviews(
        *_apply_calls(spark, data_dir, store_dir, REVIEW)
    ).filter(is_start())


def review_finish(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply the review calls and return the verdicts they recorded, each with its associated check."""
    return write_path.recorded_reviews(
        *_apply_calls(spark, data_dir, store_dir, REVIEW)
    ).filter(is_verdict())


def autocheck_add(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Attach each auto-check call to the latest attempt that passed review, rejecting calls with no such attempt."""
    _, outcomes = _apply_calls(spark, data_dir, store_dir, AUTOCHECK)
    return outcomes.select(
        "seq", "outcome", col("row_id").alias("event_id"), "check_id"
    )


def xp_validate(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate the award calls against the task maximum and the check's verdicts, and store those that pass."""
    _, outcomes = _apply_calls(spark, data_dir, store_dir, AWARD)
    return outcomes.select("seq", "xp_id", "check_id", "xp_amount", "outcome")


def call_log_replay(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Replay the full call log, with earlier writes visible to each call, and return the accepted calls."""
    _, outcomes = _apply_calls(spark, data_dir, store_dir)
    return outcomes.filter(is_accepted()).select("seq", "kind", "check_id", "row_id")


def report_suite_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: tuple[str, ...] = publishing.STANDARD_REPORTS,
    parameters: dict | None = None,
) -> DataFrame:
    """Write reports, by default the seventeen standard ones, each to its own folder, and return their row counts."""
    output_dir = output_dir or new_work_dir(spark, "reports")
    return publishing.publish_reports(spark, data_dir, output_dir, names, parameters)


def _apply_calls(
    spark: SparkSession, data_dir: str, store_dir: str | None, kind: str | None = None
) -> tuple[Store, DataFrame]:
    calls = open_tables(spark, data_dir)["write_calls"]
    store = open_store(spark, data_dir, store_dir)
    if kind is not None:
        calls = calls.filter(col("kind") == kind)
    write_path.apply_calls(store, calls, check_tested_names=kind != AUTOCHECK)
    return store, write_path.get_call_outcomes(store, calls)
