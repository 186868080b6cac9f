"""Insert typed rows into a live store, enforcing all constraints with the same result as row-by-row inserts.

Parent tables are written first, review events after ledger rows, and awards last, so that awards are validated against
all verdicts. Each stage writes to an open transaction, which the next stage reads. The tables, ledger, log and
quarantine are then committed atomically, so an interrupted run changes nothing and reruns are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from studyhall.lineage import materialize, materialize_with_metrics
from studyhall.operators.check_facts import aggregate_review_events
from studyhall.operators.constraints import (
    cast_to_schema,
    validate_rows,
    row_level_violation,
    find_related_keys,
)
from studyhall.operators.integrity import MAX_ERROR_EXAMPLES, IntegrityError
from studyhall.operators.joins import lookup, union_by_name
from studyhall.operators.ledger import PAIR_KEY, running_pair_points
from studyhall.operators.pruning import KeyFilter
from studyhall.plans.bookkeeping import (
    get_ledger_rows,
    build_ledger_upsert,
    flag_award_violations,
)
from studyhall.schema import (
    DEPENDENCY_LEVELS,
    LEDGER,
    TABLES,
    fields_of,
    key_of,
    schema_of,
)
from studyhall.session import create_empty_df, run_concurrently
from studyhall.sources.store import Append, Change, Store

# Log tables in the store: the outcome of every input row, and the rejected rows in the ``unchecked_rows`` schema.
INSERT_LOG = "insert_outcomes"
REFUSED_ROWS = "refused_rows"
INSERTED = "inserted"

_STAGES = (
    *DEPENDENCY_LEVELS[:-1],
    tuple(table for table in DEPENDENCY_LEVELS[-1] if table != "xp"),
    ("xp",),
)
_FEED = "feed"
_OUTCOME_COLUMNS = ("row_id", "table_name", "outcome", "pair_points")
_LOG_SCHEMA = "digest bigint, fault string, pair_points bigint, as_offered string"


def insert_rows(
    store: Store,
    table: str,
    rows: DataFrame,
    delivery: str,
    quarantine: bool = False,
    bookkeeping: bool = True,
) -> DataFrame:
    """Insert rows into one table in DataFrame order and return their outcomes. Idempotent per ``delivery``.

    Any invalid row raises ``IntegrityError`` and aborts the insert. With ``quarantine``, invalid rows are quarantined
    and the rest are inserted. A value that doesn't fit its column type is flagged as ``bad_value``, and the original
    row is saved as JSON in ``as_offered``. Disable ``bookkeeping``, e.g. when restoring a backup, to skip ledger
    posting and award validation.
    """
    columns = [field.name for field in fields_of(table)]
    if not store.has_applied(delivery):
        raw_rows = rows.select(*columns, struct(*columns).alias("given"))
        typed = raw_rows.select(
            monotonically_increasing_id().alias("row_id"),
            *cast_to_schema(table),
            "given",
        )
        typed = typed.withColumn(
            "as_offered", when(isnotnull("fault"), to_json("given"))
        ).drop("given")
        batch, metrics = materialize_with_metrics(typed, size=F.count("*"))
        with store.transaction(delivery) as txn:
            _insert(
                txn,
                {table: (batch, metrics["size"])},
                delivery,
                quarantine,
                bookkeeping,
            )
    return (
        store[INSERT_LOG].filter(col("delivery") == delivery).select(*_OUTCOME_COLUMNS)
    )


def insert_feed(store: Store, feed: DataFrame, quarantine: bool = True) -> DataFrame:
    """Like ``insert_rows``, for a multi-table feed with the ``unchecked_rows`` schema, in ``row_id`` order.

    The feed may grow between runs: a row already processed with the same id and content keeps its logged outcome.
    """
    feed = feed.filter(col("table_name").isin(*TABLES))
    dedup_keys = ["row_id", "digest"]
    digests = (
        when(col("table_name") == table, xxhash64("table_name", table))
        for table in TABLES
    )
    new_rows = feed = feed.withColumn("digest", coalesce(*digests))
    if INSERT_LOG in store:
        new_rows = materialize(feed.join(_feed_log(store), dedup_keys, "left_anti"))

    def get_rows(table: str) -> DataFrame:
        table_rows = new_rows.filter(col("table_name") == table).withColumn(
            "digest", xxhash64("table_name", table)
        )
        return table_rows.select(
            *dedup_keys, f"{table}.*", lit(None).cast("string").alias("fault")
        )

    batches = {
        table: (get_rows(table), count)
        for table, count in new_rows.groupBy("table_name").count().collect()
    }
    if batches or INSERT_LOG not in store:
        with store.transaction() as txn:
            _insert(txn, batches, _FEED, quarantine, bookkeeping=True)
    return (
        _feed_log(store)
        if new_rows is feed
        else _feed_log(store).join(feed, dedup_keys, "left_semi")
    ).select(*_OUTCOME_COLUMNS)


def build_integrity_error(validated: DataFrame, table: str) -> IntegrityError:
    """Build the error for a batch containing rows with a ``fault``, listing the first few as examples."""
    rejected = validated.dropna(subset="fault")
    examples = (
        rejected.orderBy("row_id")
        .select(key_of(table), "fault")
        .take(MAX_ERROR_EXAMPLES)
    )
    details = "; ".join(f"{key_of(table)} {key!r}: {fault}" for key, fault in examples)
    return IntegrityError(
        f"{rejected.count()} row(s) for {table} refused, nothing inserted. {details}"
    )


def _insert(
    txn: Store,
    batches: dict[str, tuple[DataFrame, int]],
    delivery: str,
    quarantine: bool,
    bookkeeping: bool,
) -> None:
    """Validate and write each table's batch, given as ``(rows, row_count)``, then append to the logs."""
    txn.create_tables()
    validated = {}

    def validate_batch(table: str) -> DataFrame:
        rows, count = batches[table]
        rows = materialize(
            rows.withColumn("fault", coalesce("fault", row_level_violation(table)))
        )
        if table == "xp" and bookkeeping:
            rows = materialize(flag_award_violations(txn, rows))
        rows = materialize(
            validate_rows(rows, table, find_related_keys(rows, table, txn, count))
        )
        if not quarantine and not rows.dropna(subset="fault").isEmpty():
            raise build_integrity_error(rows, table)
        return rows

    for stage in _STAGES:
        tables = [table for table in stage if table in batches]
        validated |= zip(tables, run_concurrently(txn.spark, validate_batch, tables))
        txn.commit(
            {
                table: Append(validated[table].filter("fault IS NULL"))
                for table in tables
            }
        )
    if "p2p" in validated and bookkeeping:
        validated["p2p"] = validated["p2p"].join(
            _post_to_ledger(txn, validated["p2p"].filter("fault IS NULL")),
            "row_id",
            "left",
        )
    txn.commit(_build_log_appends(txn, validated, delivery))


def _post_to_ledger(txn: Store, inserted: DataFrame) -> DataFrame:
    """Post review events to the ledger in ``row_id`` order and return the running ``pair_points`` after each."""
    checks = txn["checks"].selectExpr("id AS check_id", "peer AS checked_peer")
    checks = KeyFilter(inserted.select("check_id"))(checks)
    events = materialize(
        lookup(inserted.withColumn("id", col("row_id")), checks, ["check_id"], "inner")
    )
    pairs = materialize(aggregate_review_events(events, PAIR_KEY))
    ledger_rows = materialize(get_ledger_rows(txn, pairs))
    txn.commit({LEDGER: build_ledger_upsert(txn, pairs, ledger_rows)})
    return running_pair_points(ledger_rows, pairs, events).toDF("row_id", "pair_points")


def _build_log_appends(
    txn: Store, validated: dict[str, DataFrame], delivery: str
) -> dict[str, Change]:
    def to_feed_schema(table: str) -> DataFrame:
        columns = [field.name for field in fields_of(table)]
        return (
            validated[table]
            .withColumns({"table_name": lit(table), table: struct(*columns)})
            .drop(*columns)
        )

    feed_schema = StructType.fromDDL(schema_of("unchecked_rows"))
    empty_df = create_empty_df(
        txn.spark, StructType([*feed_schema, *StructType.fromDDL(_LOG_SCHEMA)])
    ).limit(0)
    rows = union_by_name([empty_df, *map(to_feed_schema, validated)]).withColumns(
        {
            "delivery": lit(delivery),
            "outcome": coalesce("fault", lit(INSERTED)),
            "reason": col("fault"),
        }
    )
    return {
        INSERT_LOG: Append(rows.select("delivery", "digest", *_OUTCOME_COLUMNS)),
        REFUSED_ROWS: Append(
            rows.dropna(subset="reason").select(
                "delivery", *feed_schema.names, "as_offered", "reason"
            )
        ),
    }


def _feed_log(store: Store) -> DataFrame:
    return store[INSERT_LOG].filter(col("delivery") == _FEED)
