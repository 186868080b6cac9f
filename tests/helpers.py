"""Test helpers for writing, reading and comparing small tables."""

import os
import re
import uuid
from collections import Counter
from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from studyhall.schema import FEEDS, TABLES, schema_of

ALL_TABLES = (*TABLES, *FEEDS)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "boolean": pa.bool_(),
}


def _parse_arrow_fields(ddl: str) -> list[tuple[str, pa.DataType]]:
    fields = re.findall(r"(\w+):? (?:struct<(.*?)>|(\w+))", ddl)
    return [
        (
            name,
            pa.struct(_parse_arrow_fields(nested)) if nested else _ARROW_TYPES[dtype],
        )
        for name, nested, dtype in fields
    ]


def make_arrow_table(rows: Iterable[tuple], ddl: str) -> pa.Table:
    schema = pa.schema(_parse_arrow_fields(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows; ``schema`` is a DDL string or a table name."""
    ddl = schema_of(schema) if schema in ALL_TABLES else schema
    return spark.createDataFrame(make_arrow_table(rows, ddl), ddl)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all tables and feeds to ``data_dir``; any not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in ALL_TABLES:
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema_of(name)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def append_file(data_dir: Path, name: str, rows: list[tuple]) -> None:
    """Add a Parquet file to a table's directory, with a later modification time than the existing files."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(rows, schema_of(name)), table_dir / f"{file_index}.parquet"
    )
    os.utime(table_dir / f"{file_index}.parquet", (1_700_000_000 + file_index,) * 2)


def load_rows(
    data_dir: str, name: str, columns: list[str] | None = None
) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{name}.parquet", columns=columns
        ).to_pylist()
    ]


def load_tables(data_dir: str) -> dict[str, list[tuple]]:
    return {
        name: load_rows(
            data_dir, name, list(dict(_parse_arrow_fields(schema_of(name))))
        )
        for name in ALL_TABLES
    }


def query_duckdb(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in ALL_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        cursor = connection.execute(query)
        return [column[0] for column in cursor.description], cursor.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats approximately."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)
    if not any(isinstance(value, float) for row in expected for value in row):
        extra = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        assert (
            not extra and not missing
        ), f"extra rows: {list(extra)[:5]}, missing rows: {list(missing)[:5]}"
        return

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert actual_row == tuple(
            pytest.approx(value) if isinstance(value, float) else value
            for value in expected_row
        )


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session config values, restoring them on exit."""
    previous = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def track_shuffled_rows(spark):
    """Yield a list that is populated on exit with the shuffle write record count of each stage in the block."""
    return _track_stage_metric(spark, lambda stage: stage.shuffleWriteRecords())


def track_scanned_rows(spark):
    """Yield a list that is populated on exit with the input record count of each stage in the block."""
    return _track_stage_metric(spark, lambda stage: stage.inputRecords())


@contextmanager
def _track_stage_metric(spark, measure):
    """Collect a metric per stage. Stage IDs are sequential, so two marker jobs bound the stages from all threads."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    counts = []

    def run_marker_job() -> int:
        sc.setLocalProperty("spark.jobGroup.id", group_id := uuid.uuid4().hex)
        spark.range(0, 1, 1, 1).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return tracker.getJobInfo(tracker.getJobIdsForGroup(group_id)[0]).stageIds[0]

    first_stage_id = run_marker_job() + 1
    yield counts
    status_store = sc._jsc.sc().statusStore()
    counts += [
        measure(status_store.lastStageAttempt(n))
        for n in range(first_stage_id, run_marker_job())
        if tracker.getStageInfo(n)
    ]
