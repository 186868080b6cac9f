"""Streaming ingestion for the write path. Each micro-batch runs through the same code as a batch job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from studyhall.lineage import materialize
from studyhall.operators.awards import judge_awards
from studyhall.operators.calls import is_accepted
from studyhall.operators.constraints import find_related_keys
from studyhall.operators.integrity import DUPLICATE_KEY, flag_orphans, parent_tables
from studyhall.operators.joins import semi_join, union_by_name
from studyhall.operators.pruning import KeyFilter
from studyhall.operators.records import parse_records, records_as_rows
from studyhall.plans.bookkeeping import post_review_events
from studyhall.plans.loading import LOADED, repartition_lines, sound_record_changes
from studyhall.plans.write_path import LOOKUP_TABLES, apply_calls
from studyhall.schema import LEDGER, SORT_ORDER, fields_of
from studyhall.sources.csv_files import read_lines
from studyhall.sources.folders import escape_glob
from studyhall.sources.store import Append, Change, Upsert, is_log_table
from studyhall.streaming.runner import StoreSink, read_file_names

ACCEPTED_AWARDS = "accepted_awards"
REFUSED_AWARDS = "refused_awards"
FILE_COUNTS = "streamed_files"


def keep_ledger(events: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Post review events, which arrive in id order, to the ledger. Events for unknown checks are quarantined."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        post_review_events(sink.store, batch_df, "ledger", batch_id)

    return sink.start("ledger", events, process_batch, looked_up=("checks", LEDGER))


def apply_call_stream(calls: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Apply calls, which arrive in ``seq`` order. The store's call log is used to detect duplicates and replays."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        apply_calls(sink.store, batch_df, keep_latest=True)

    return sink.start("calls", calls, process_batch, looked_up=LOOKUP_TABLES)


def screen_awards(awards: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Validate awards against the verdicts stored at arrival, and route them to the accepted or refused table."""

    def build_changes(batch_df: DataFrame) -> dict[str, Change]:
        validated = materialize(
            judge_awards(
                batch_df,
                *(sink.store[name] for name in ("checks", "tasks", "p2p", "verter")),
            )
        )
        return {
            ACCEPTED_AWARDS: Append(validated.filter(is_accepted()).drop("outcome")),
            REFUSED_AWARDS: Append(
                validated.filter(~is_accepted()).withColumnRenamed("outcome", "reason")
            ),
        }

    return sink.maintain(
        "awards", awards, build_changes, looked_up=("checks", "p2p", "verter")
    )


def import_line_stream(lines: DataFrame, table: str, sink: StoreSink) -> StreamingQuery:
    """Load a table's valid records from a stream of CSV lines, and maintain record counts per file."""
    query_name = f"{table}-lines"
    table_lines = lines.filter(col("table_name") == table)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _import_lines(batch_df, table, sink, query_name, batch_id)

    return sink.start(
        query_name, table_lines, process_batch, looked_up=_get_key_sorted_tables(table)
    )


def import_file_stream(
    folder: str,
    table: str,
    sink: StoreSink,
    separator: str = ",",
    files_per_batch: int = 1_000,
) -> StreamingQuery:
    """Like ``import_line_stream``, but read CSV files directly as they land in a folder."""
    query_name = f"{table}-files"
    spark = sink.store.spark

    def process_batch(new_files: DataFrame, batch_id: int) -> None:
        if paths := [escape_glob(row.path) for row in new_files.collect()]:
            _import_lines(
                read_lines(spark, {table: paths}, separator),
                table,
                sink,
                query_name,
                batch_id,
            )

    return sink.start(
        query_name,
        read_file_names(spark, folder, files_per_batch),
        process_batch,
        looked_up=_get_key_sorted_tables(table),
    )


def _get_key_sorted_tables(table: str) -> list[str]:
    """Return the tables, among this one and its parents, whose key lookups benefit from sorting."""
    names = {table, *parent_tables([table])} - SORT_ORDER.keys()
    return [
        name
        for name in names
        if not is_log_table(field.name for field in fields_of(name))
    ]


def _import_lines(
    lines: DataFrame, table: str, sink: StoreSink, query_name: str, batch_id: int
) -> None:
    """Commit one batch of lines together with the updated per-file counts.

    A record's parent rows must already be stored when it arrives. An orphan record counts as invalid even if
    its key is also a duplicate; only otherwise valid records count as duplicates.
    """
    records = materialize(parse_records(repartition_lines(lines, lines.count())))
    related_keys = find_related_keys(records_as_rows(records, table), table, sink.store)
    with sound_record_changes(
        related_keys, flag_orphans(records, related_keys, table), query_name
    ) as (changes, outcomes):
        outcome = col("outcome")
        batch_counts = outcomes.select(
            "file_name",
            (outcome == LOADED).cast("bigint").alias("loaded"),
            (outcome == DUPLICATE_KEY).cast("bigint").alias("duplicates"),
            (~outcome.isin(LOADED, DUPLICATE_KEY)).cast("bigint").alias("invalid"),
        )
        files = lines.select("file_name").distinct()
        previous_counts = (
            sink.store.subset(FILE_COUNTS, KeyFilter(files))
            if FILE_COUNTS in sink.store
            else batch_counts.limit(0)
        )
        totals = (
            union_by_name([files, batch_counts, semi_join(previous_counts, files)])
            .groupBy("file_name")
            .agg(
                *(
                    coalesce(F.sum(column), lit(0)).alias(column)
                    for column in batch_counts.columns[1:]
                )
            )
        )
        sink.store.commit(
            changes | {FILE_COUNTS: Upsert(totals, ["file_name"])}, query_name, batch_id
        )
