"""Test that small-batch scans do not grow with history size and that pruning never drops matching rows."""

import random
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from studyhall.definitions import discover_jobs
from studyhall.operators import joins, pruning
from studyhall.operators.calls import latest_checks
from studyhall.operators.pruning import KeyFilter
from studyhall.plans.latest_checks import LATEST_CHECKS
from studyhall.plans.write_path import CALL_LOG, apply_calls
from studyhall.schema import LEDGER, PAGE_ROWS, TABLES
from studyhall.session import run_concurrently
from studyhall.sources.store import Append, Store
from studyhall.sources.tables import open_store
from studyhall.streaming import jobs
from tests.helpers import (
    assert_same_rows,
    append_file,
    make_df,
    collect_rows,
    track_scanned_rows,
    write_tables,
)

SIZES = (20_000, 200_000)
NOW = datetime(2025, 1, 1)

# In the generated history, peer n has check n. Every check passed its review; even ones also passed the auto-check.
HISTORY_EXPRESSIONS = {
    "peers": ("'peer ' || id", "DATE '2000-01-01'"),
    "tasks": ("'T1'", "NULL", "9"),
    "checks": ("id", "'peer ' || id", "'T1'", "DATE '2024-01-01'"),
    "p2p": ("id", "pmod(id * 7919, size)", "'peer 0'", "'Success'", "0"),
    "verter": (
        "id",
        "pmod(id * 7919, size)",
        "if(id % 2 = 0, 'Success', 'Failure')",
        "0",
    ),
    "xp": ("id", "id", "5"),
    LEDGER: ("id", "'peer 0'", "'peer ' || id", "1"),
}


def make_write_call(seq: int, kind: str, peer: str, state: str) -> tuple:
    return seq, NOW, kind, peer, "peer 0", "T1", state, "12:00:00", None, None, None


def mixed_call(n: int, key: int) -> tuple:
    if n % 10 < 3:
        return n, NOW, "award", *[None] * 5, 10**6 + n, key, 5
    return make_write_call(
        n,
        "review" if n % 10 < 7 else "autocheck",
        f"peer {key}",
        "Start" if n % 2 else "Success",
    )


# Stream name -> (source table, factory for the n-th row given a key, predicate matching ten output rows per batch).
STREAMS = {
    "ledger_stream": (
        "p2p",
        lambda n, key: (10**6 + n, key, "peer 0", "Start", 0),
        "points_amount = 2",
    ),
    "xp_validate_stream": (
        "xp",
        lambda n, key: (10**6 + n, key, 5),
        "outcome = 'accepted'",
    ),
    "xp_totals_stream": ("xp", lambda n, key: (10**6 + n, key, 5), "xp = 5"),
    "call_log_stream": ("write_calls", mixed_call, "accepted"),
    "csv_import_stream": (
        "csv_lines",
        lambda n, key: (
            n,
            f"file {n}",
            "time_tracking",
            ",",
            2,
            f"{n},peer {key},2025-01-01,12:00:00,1",
        ),
        "loaded = 1",
    ),
}


@pytest.fixture(scope="module")
def run_batch(spark, tmp_path_factory):
    """Warm up each stream with one batch and return a runner for ten-row batches whose keys span the unsorted history."""
    root = tmp_path_factory.mktemp("histories")

    def write_history(size: int, table: str) -> None:
        ids_df = (
            spark.range(1 if table == "tasks" else size)
            .withColumn("size", lit(size))
            .repartition(2, "id")
        )
        cast_exprs = (
            f"CAST({expr} AS {f.spark_type}) AS {f.name}"
            for expr, f in zip(HISTORY_EXPRESSIONS[table], TABLES[table])
        )
        ids_df.sortWithinPartitions(xxhash64("id")).selectExpr(
            *cast_exprs
        ).write.parquet(f"{root}/{size}/{table}.parquet")

    def run_stream(name: str, size: int, batch: int) -> DataFrame:
        (source_table, make_row, _), data_dir = STREAMS[name], root / f"{name}-{size}"
        if batch == 0:
            append_file(data_dir, "time_tracking", [])
            for table in HISTORY_EXPRESSIONS.keys() - {source_table}:
                (data_dir / f"{table}.parquet").symlink_to(
                    root / str(size) / f"{table}.parquet"
                )
        append_file(
            data_dir,
            source_table,
            [make_row(10 * batch + n, n * size // 10 + 2 * batch) for n in range(10)],
        )
        return discover_jobs(jobs)[name](spark, str(data_dir), str(data_dir / "store"))

    run_concurrently(
        spark, lambda case: write_history(*case), product(SIZES, HISTORY_EXPRESSIONS)
    )
    run_concurrently(
        spark, lambda case: run_stream(*case, batch=0), product(STREAMS, SIZES)
    )
    return run_stream


@pytest.mark.parametrize("name", STREAMS)
def test_rows_scanned_per_batch_do_not_grow_with_history(
    spark, run_batch, record_property, name
):
    rows_scanned = []
    for size in SIZES:
        with track_scanned_rows(spark) as counts:
            result_df = run_batch(name, size, batch=1)
        assert result_df.filter(STREAMS[name][2]).count() == 20
        rows_scanned.append(sum(counts))
    record_property("rows_read", rows_scanned)
    assert 0 < rows_scanned[1] < 1.5 * rows_scanned[0]


@pytest.mark.parametrize(
    ("count", "broadcast_limit"),
    [(0, 10**6), (7, 10**6), (600, 10**6), (3_000, 10**6), (50, 9)],
)
def test_key_filter_retains_all_matching_rows(
    spark, monkeypatch, count, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    monkeypatch.setattr(pruning, "MAX_STRETCHES", broadcast_limit)
    rng = random.Random(count)
    rows = [
        (-(2**63), ""),
        (2**63 - 1, "😀" * 500),
        (0, "😀" * 400),
        (1, "it's \\ %_\n"),
    ]
    rows += [
        (rng.randrange(-(2 ** rng.randrange(63)), 2**40), f"name {n}")
        for n in range(4_000)
    ]
    key_rows = [*rows[:count], (None, None)] if count else []
    df, keys_df = (
        make_df(spark, data, "number bigint, name string") for data in (rows, key_rows)
    )
    for columns in (["number"], ["name"], ["name", "number"]):
        actual = set(collect_rows(KeyFilter(keys_df.select(*columns))(df)))
        assert actual >= set(rows[:count]) and (
            len(actual) == count or count > broadcast_limit
        )


def test_late_keys_in_large_batch_scan_one_page_each(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    unsorted_df = spark.range(300_000).selectExpr(
        "id * 7919 % 300000 AS id", "1 AS check_id", "1 AS xp_amount"
    )
    store.commit({"xp": Append(unsorted_df)})
    store.compact()
    keys = [*range(295_000, 300_000, 2), 7, 100_000, 200_000]
    key_filter = KeyFilter(make_df(spark, zip(keys), "id bigint"))
    with track_scanned_rows(spark) as counts:
        assert key_filter(store["xp"]).count() == len(keys)
    assert sum(counts) <= 5_000 + 4 * PAGE_ROWS


def test_latest_checks_table_reflects_calls_and_external_writes(spark, tmp_path):
    day = date(2024, 1, 1)
    tables = {
        "peers": [("ann", day), ("peer 0", day)],
        "tasks": [("T1", None, 9)],
        "checks": [(1, "ann", "T1", day)],
    }
    store = open_store(
        spark, write_tables(tmp_path / "data", **tables), str(tmp_path / "store")
    )

    def apply_and_verify(*calls: tuple) -> None:
        apply_calls(store, make_df(spark, calls, "write_calls"), keep_latest=True)
        assert_same_rows(
            store[LATEST_CHECKS],
            collect_rows(latest_checks(store["checks"], store["p2p"])),
        )

    apply_and_verify(make_write_call(1, "review", "ann", "Success"))
    apply_and_verify(
        make_write_call(2, "review", "ann", "Start"),
        make_write_call(3, "autocheck", "ann", "Start"),
    )
    store.commit({"p2p": Append(make_df(spark, [(50, 2, "ann", "Success", 0)], "p2p"))})
    apply_and_verify(make_write_call(4, "autocheck", "ann", "Start"))
    assert_same_rows(
        store[CALL_LOG].select("seq", "check_id"), [(1, 1), (2, 2), (3, 1), (4, 2)]
    )
