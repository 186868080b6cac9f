"""Load incoming files into the store while enforcing all of its constraints.

Each delivery is committed atomically with its log. It is identified by name or, for an incremental feed, by the
logged digests of its files or records, so reruns are idempotent.

For a single-table delivery, pass the table name as ``booked`` to post review events to the ledger in the same commit
and to validate awards. Otherwise both are loaded as is, as historical data whose points are already counted.
"""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import partial
from operator import call

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from studyhall.lineage import materialize
from studyhall.operators.admission import Delivery, find_rejected_files, refused_records
from studyhall.operators.constraints import has_violations
from studyhall.operators.integrity import (
    MAX_ERROR_EXAMPLES,
    IntegrityError,
    with_own_fault,
)
from studyhall.operators.joins import (
    broadcast_if_small,
    partition_for_hash_join,
    lookup,
    semi_join,
)
from studyhall.operators.ordering import number_rows
from studyhall.operators.records import (
    parse_lines,
    parse_records,
    parse_rows,
    records_as_rows,
    typed_fields,
)
from studyhall.plans.bookkeeping import (
    build_posting_changes,
    rebuild_ledger,
    flag_award_violations,
)
from studyhall.schema import LEDGER, TABLES, fields_of
from studyhall.session import run_concurrently
from studyhall.sources import folders
from studyhall.sources.csv_files import RawFiles, open_files, read_lines
from studyhall.sources.store import Append, Change, Store, is_log_table
from studyhall.sources.tables import StoredRows, compute_fingerprint

# Log tables in the store: file-level import outcomes, record-level import outcomes, and quarantined records.
FILE_LOG = "imported_files"
RECORD_LOG = "imported_records"
REFUSED_RECORDS = "refused_records"
LOADED = "loaded"

# Smaller deliveries are only a few megabytes, so a full scan is faster than listing date partitions.
MIN_ROWS_BY_DATE = 2_000_000
# Each task sorts its parsed lines by table before staging them, using about 300 bytes per line.
LINES_PER_TASK = 200_000

_FEED = "feed"
_INITIAL_LOAD = "initial load"
_INITIAL_LEDGER = "initial ledger"


def initial_load(
    spark: SparkSession, source_dir: str, store_dir: str, separator: str = ","
) -> Store:
    """Build a store from ``<table>.csv`` or ``<table>/`` in ``source_dir``, and derive the ledger.

    All nine non-ledger tables are required. Each is parsed directly into its schema and written once, and the tables
    are committed if they satisfy all constraints. Otherwise nothing is loaded, and a second pass over the files
    reports where validation failed.
    """
    store = Store(spark, store_dir)
    store.create_tables()
    if not store.has_applied(_INITIAL_LOAD):
        tables = [table for table in TABLES if table != LEDGER]
        files = open_files(
            spark,
            {table: _source_path(spark, source_dir, table) for table in tables},
            separator,
        )
        with suppress(IntegrityError), store.transaction(_INITIAL_LOAD) as txn:
            _write_parsed(txn, files, tables, separator)
            check_violations = partial(
                has_violations, {table: txn[table] for table in tables}, {}
            )
            if any(
                run_concurrently(
                    spark,
                    call,
                    [check_violations, partial(rebuild_ledger, txn, _INITIAL_LEDGER)],
                )
            ):
                raise IntegrityError
        if not store.has_applied(_INITIAL_LOAD):
            import_whole_files(store, files.lines(), _INITIAL_LOAD, strict=True)
    rebuild_ledger(store, _INITIAL_LEDGER)
    return store


def import_csv(
    store: Store,
    table: str,
    path: str,
    separator: str = ",",
    quarantine: bool = False,
    bookkeeping: bool = False,
    crlf: bool = True,
    wide_counters: bool = True,
) -> DataFrame:
    """Append a CSV file or folder to a table, and return the import log.

    An invalid record raises ``IntegrityError``; with ``quarantine``, it is quarantined and the rest are loaded.
    ``bookkeeping`` enables ledger posting and award validation. ``crlf`` also accepts CRLF line endings, and
    ``wide_counters`` allows any ledger amount the store can hold, so that every export can be re-imported.
    """
    fields_of(table)
    lines = read_lines(store.spark, {table: path}, separator, crlf)
    booked = table if bookkeeping else None
    delivery = f"{'records' if quarantine else 'files'} {compute_fingerprint(lines)}"
    if quarantine:
        return import_valid_records(
            store, parse_records(lines, wide_counters), delivery, booked
        )
    return _import_files_once(
        store, parse_lines(lines, wide_counters), delivery, strict=True, booked=booked
    )


def import_whole_files(
    store: Store, lines: DataFrame, delivery: str, strict: bool = False
) -> DataFrame:
    """Load each incoming file atomically; with ``strict``, any rejected file fails the whole delivery.

    Returns one row per file: its record count, whether it was loaded and, if not, the first invalid line and reason.
    """
    return _import_files_once(store, parse_lines(lines), delivery, strict)


def import_new_files(store: Store, lines: DataFrame) -> DataFrame:
    """Like ``import_whole_files``, for an incremental feed: already processed files keep their logged outcome."""
    new_lines = filter_new_files(store, lines)
    import_parsed_files(
        store, parse_lines(repartition_lines(new_lines, lines.count())), _FEED
    )
    if new_lines is lines:
        return _read_delivery_log(store, FILE_LOG, _FEED).drop("digest")
    # Deduplicate the log, since the same file may appear in several named deliveries.
    outcomes = semi_join(store[FILE_LOG], _file_digests(lines)).groupBy(
        "file_name", "table_name", "records"
    )
    outcomes = outcomes.agg(
        F.max(struct(LOADED, "first_bad_line", "reason")).alias("verdict")
    )
    return outcomes.select("file_name", "table_name", "records", "verdict.*")


def repartition_lines(lines: DataFrame, count: int) -> DataFrame:
    """Range-partition a large feed into about ``LINES_PER_TASK`` lines per task, with at least one task per core.

    ``count`` is an upper bound on the number of lines. Lines compress so well that one input split can hold millions.
    """
    if count <= LINES_PER_TASK:
        return lines
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return lines.repartitionByRange(max(count // LINES_PER_TASK + 1, cores), "line_id")


def filter_new_files(store: Store, lines: DataFrame) -> DataFrame:
    """Return the lines of unprocessed files, identifying each file by its name and content digest."""
    if FILE_LOG not in store:
        return lines
    processed_files = semi_join(
        _file_digests(lines), store[FILE_LOG].select("file_name", "digest")
    )
    return lookup(lines, processed_files, ["file_name"], "left_anti")


def import_new_records(
    store: Store, lines: DataFrame, booked: str | None = None
) -> DataFrame:
    """Like ``import_valid_records``, for a feed's lines: already processed records keep their logged outcome."""
    new_lines = lines
    dedup_keys = ["line_id", "digest"]
    if RECORD_LOG in store:
        new_lines = lines.withColumn("digest", _digest()).join(
            _read_delivery_log(store, RECORD_LOG, _FEED), dedup_keys, "left_anti"
        )
    with sound_record_changes(
        store, parse_records(repartition_lines(new_lines, lines.count())), _FEED, booked
    ) as (changes, _):
        store.commit(changes)
    log = _read_delivery_log(store, RECORD_LOG, _FEED)
    return (
        log
        if new_lines is lines
        else log.join(lines.withColumn("digest", _digest()), dedup_keys, "left_semi")
    )


def import_valid_records(
    store: Store, records: DataFrame, delivery: str, booked: str | None = None
) -> DataFrame:
    """Load valid records and quarantine the rest. Returns each record's ``outcome``."""
    if not store.has_applied(delivery):
        with sound_record_changes(store, records, delivery, booked) as (changes, _):
            store.commit(changes, delivery)
    return _read_delivery_log(store, RECORD_LOG, delivery)


@contextmanager
def sound_record_changes(
    store: StoredRows, records: DataFrame, delivery: str, booked: str | None = None
) -> Iterator[tuple[dict[str, Change], DataFrame]]:
    """Yield the changes and outcomes for ``import_valid_records``. Commit the changes before the context exits."""
    log_columns = {
        "delivery": lit(delivery),
        "digest": _digest(),
        "line_no": col("line_no").cast("bigint"),
    }
    with _stage_records(
        _validate_awards(store, records, booked).withColumns(log_columns)
    ) as (staged, _):
        records, rejections = staged.records, refused_records(staged, store)
        if staged.size > LINES_PER_TASK:
            rejections = partition_for_hash_join(rejections, "line_id")
        valid_records = records.join(rejections, "line_id", "left_anti")
        outcomes = records.join(rejections, "line_id", "left").select(
            *log_columns,
            "line_id",
            "file_name",
            "table_name",
            regexp_count("line_text", lit("\n")).alias("line_breaks"),
            coalesce("reason", lit(LOADED)).alias("outcome"),
        )
        quarantine = records.join(rejections, "line_id").select(
            "delivery", "table_name", "file_name", "line_no", "line_text", "reason"
        )
        changes = _build_appends(staged, valid_records) | _build_ledger_changes(
            store, valid_records, ["line_id"], booked
        )
        yield changes | {
            RECORD_LOG: Append(outcomes),
            REFUSED_RECORDS: Append(quarantine),
        }, outcomes


def import_parsed_files(
    store: Store,
    parsed: DataFrame,
    delivery: str,
    strict: bool = False,
    once: bool = False,
    booked: str | None = None,
) -> None:
    """Load and log whole files from parsed lines, including headers. ``once`` marks the delivery as applied."""
    parsed = _validate_awards(
        store, parsed.withColumn("digest", _digest()).drop("line_text"), booked
    )
    with _stage_records(parsed) as (staged, with_headers):
        valid_records, rejections = staged.records, find_rejected_files(staged, store)
        if strict:
            _raise_if_rejected(rejections)
        else:
            valid_records = lookup(
                valid_records,
                broadcast_if_small(rejections.select("file_name")),
                ["file_name"],
                "left_anti",
            )
        files = with_headers.groupBy("file_name", "table_name").agg(
            count_if(col("line_no") > 1).alias("records"),
            bit_xor("digest").alias("digest"),
        )
        log = files.join(rejections, "file_name", "left").select(
            lit(delivery).alias("delivery"),
            *files.columns,
            isnull("reason").alias(LOADED),
            "first_bad_line",
            "reason",
        )
        changes = _build_appends(staged, valid_records) | _build_ledger_changes(
            store, valid_records, ["file_name", "line_no", "line_id"], booked
        )
        store.commit(changes | {FILE_LOG: Append(log)}, delivery if once else None)


def _write_parsed(
    store: Store, files: RawFiles, tables: list[str], separator: str
) -> None:
    """Append each file scan to its table, parsing every line only once."""
    spark = store.spark
    by_date = files.size >= MIN_ROWS_BY_DATE
    with folders.scratch_folder(spark) as staging_dir:

        def build_append(table: str) -> Append:
            rows = parse_rows(files.lines(tables.index(table)), table, separator)
            if by_date and is_log_table(rows.columns):
                # Stage the rows because a date-partitioned write reads them twice, first to sample range boundaries.
                rows.write.parquet(f"{staging_dir}/{table}")
                rows = spark.read.schema(rows.schema).parquet(f"{staging_dir}/{table}")
            return Append(rows, by_date)

        store.commit(dict(zip(tables, run_concurrently(spark, build_append, tables))))


def _import_files_once(
    store: Store,
    parsed: DataFrame,
    delivery: str,
    strict: bool,
    booked: str | None = None,
) -> DataFrame:
    if not store.has_applied(delivery):
        import_parsed_files(store, parsed, delivery, strict, once=True, booked=booked)
    return _read_delivery_log(store, FILE_LOG, delivery)


def _build_appends(staged: Delivery, valid_records: DataFrame) -> dict[str, Change]:
    by_date = staged.size >= MIN_ROWS_BY_DATE
    num_partitions = staged.size // LINES_PER_TASK + 1
    return {
        table: Append(records_as_rows(valid_records, table), by_date, num_partitions)
        for table in staged.tables
    }


def _validate_awards(store: Store, records: DataFrame, booked: str | None) -> DataFrame:
    if booked != "xp":
        return records
    awards = materialize(with_own_fault(records).select("*", *typed_fields("xp")))
    return flag_award_violations(store, awards).select(*records.columns)


def _build_ledger_changes(
    store: Store, records: DataFrame, order_by: list[str], booked: str | None
) -> dict[str, Change]:
    if booked != "p2p":
        return {}
    events = materialize(records.select(*order_by, *typed_fields("p2p")).drop("id"))
    return build_posting_changes(
        store, materialize(number_rows(events, order_by, "id").drop(*order_by))
    )


def _digest() -> Column:
    return xxhash64(
        "table_name", "file_name", col("line_no").cast("bigint"), "line_text"
    )


def _file_digests(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name").agg(bit_xor(_digest()).alias("digest"))


@contextmanager
def _stage_records(parsed: DataFrame) -> Iterator[tuple[Delivery, DataFrame]]:
    """Parse once into temporary Parquet, partitioned by table so that later steps can prune partitions.

    Yields the records as a ``Delivery``, and all staged lines including headers.
    """
    spark = parsed.sparkSession
    table = col("table_name")
    with folders.scratch_folder(spark) as staging_dir:
        with_own_fault(parsed).write.partitionBy("table_name").parquet(
            f"{staging_dir}/records"
        )
        staged = spark.read.schema(parsed.schema).parquet(f"{staging_dir}/records")
        records = staged.filter("line_no > 1")
        counts = (
            records.groupBy(when(table.isin(*TABLES), table))
            .agg(F.count("*"), F.count("fault"))
            .collect()
        )
        tables, row_counts, fault_counts = zip(*counts) if counts else ((), (), ())
        yield Delivery(
            records, sorted(filter(None, tables)), sum(row_counts), sum(fault_counts)
        ), staged


def _raise_if_rejected(rejections: DataFrame) -> None:
    examples = rejections.orderBy("file_name").take(MAX_ERROR_EXAMPLES)
    if examples:
        details = "; ".join(
            f"{row.file_name}, line {row.first_bad_line}: {row.reason}"
            for row in examples
        )
        raise IntegrityError(
            f"{rejections.count()} file(s) refused, nothing loaded. {details}"
        )


def _read_delivery_log(store: Store, log: str, delivery: str) -> DataFrame:
    return store[log].filter(col("delivery") == delivery).drop("delivery")


def _source_path(spark: SparkSession, source_dir: str, table: str) -> str:
    for path in (f"{source_dir}/{table}.csv", f"{source_dir}/{table}"):
        if folders.exists(spark, path):
            return path
    raise FileNotFoundError(
        f"{source_dir} has neither {table}.csv nor a folder {table}"
    )
