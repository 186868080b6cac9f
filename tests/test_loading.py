"""Imports match row-by-row insertion and are atomic and idempotent."""

import random
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from urllib.parse import quote

import pytest

from studyhall import lineage
from studyhall.operators import admission
from studyhall.operators.records import parse_records
from studyhall.plans import jobs, loading
from studyhall.plans.publishing import export_csv
from studyhall.schema import LEDGER, TABLES
from studyhall.sources.store import Store
from studyhall.sources.tables import open_tables
from tests.helpers import (
    assert_same_rows,
    make_df,
    load_tables,
    collect_rows,
    settings,
    write_tables,
)
from tests.one_by_one import ReferenceSchool, build_file_contents


def assert_store_equals(store: Store, reference: ReferenceSchool) -> None:
    for table in TABLES:
        assert_same_rows(store[table], reference.rows(table))


def make_csv_lines_df(spark, files: dict[str, tuple[str, list[str]]]):
    lines = [
        (name, table, ",", line_no, text)
        for name, (table, records) in files.items()
        for line_no, text in enumerate(["", *records], 1)
    ]
    return make_df(
        spark, [(line_id, *line) for line_id, line in enumerate(lines)], "csv_lines"
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    empty_store = Store(spark, str(tmp_path / "store"))
    empty_store.create_tables()
    return empty_store


@pytest.mark.parametrize("data", ["small_dir", "odd_dir", "empty_dir"])
def test_csv_import_matches_reference_and_is_idempotent(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    tables = load_tables(data_dir)
    reference = ReferenceSchool(tables)
    expected = reference.import_files(tables["csv_lines"])
    for _ in range(2):
        assert_same_rows(jobs.csv_import(spark, data_dir, str(tmp_path)), expected)
    assert_store_equals(Store(spark, str(tmp_path)), reference)


@pytest.mark.parametrize("data", ["small_dir", "odd_dir", "empty_dir"])
def test_csv_import_quarantine_matches_reference_and_is_idempotent(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    tables = load_tables(data_dir)
    reference = ReferenceSchool(tables)
    expected = reference.import_records(tables["csv_lines"])
    for _ in range(2):
        assert_same_rows(
            jobs.csv_import_quarantine(spark, data_dir, str(tmp_path)), expected
        )

    store = Store(spark, str(tmp_path))
    assert_store_equals(store, reference)
    reasons = {
        line_id: outcome for line_id, _, outcome in expected if outcome != "loaded"
    }
    assert_same_rows(
        store[loading.REFUSED_RECORDS].select(
            "file_name", "line_no", "line_text", "reason"
        ),
        [
            (name, no, text, reasons[id_])
            for id_, name, _, _, no, text in tables["csv_lines"]
            if id_ in reasons
        ],
    )


def test_file_rejection_releases_keys_and_cascades_to_dependent_files(spark, store):
    lines = make_csv_lines_df(
        spark,
        {
            "p1": ("peers", ["a,2000-01-01", "b,2000-01-01"]),
            "p2": ("peers", ["c,2000-01-01", "only here,2000-01-01", "b,2000-01-01"]),
            "p3": ("peers", ["c,2000-01-01", "d,2000-01-01"]),
            "p4": ("peers", ["d,2000-01-01"]),
            "t1": ("tasks", ["child,parent,1", "parent,parent,1"]),
            "t2": ("tasks", ["early,late,1"]),
            "t3": ("tasks", ["late,child,1"]),
            "c1": ("checks", ["1,only here,late,2024-01-01"]),
            "c2": ("checks", ["+01,d,late,2024-01-01"]),
        },
    )
    rejected_df = loading.import_whole_files(store, lines, "chain").filter("NOT loaded")
    assert_same_rows(
        rejected_df.select("file_name", "first_bad_line", "reason"),
        [
            ("p2", 4, "duplicate_key"),
            ("p4", 2, "duplicate_key"),
            ("t2", 2, "missing_parent"),
            ("c1", 2, "missing_parent"),
        ],
    )
    assert collect_rows(store["checks"]) == [(1, "d", "late", date(2024, 1, 1))]


@pytest.mark.parametrize(
    ("award", "reason"),
    [
        ("1,64,5", None),
        ("-65,64,5", "duplicate_key"),
        ("128,64,5", "duplicate_key"),
        ("1,0,5", "missing_parent"),
        ("1,65,5", "missing_parent"),
    ],
)
def test_detects_single_violation_among_adjacent_keys(spark, tmp_path, award, reason):
    check = (64, "ann", "T1", date(2024, 1, 1))
    store = Store(
        spark,
        str(tmp_path / "store"),
        write_tables(tmp_path / "data", checks=[check], xp=[(128, 64, 5)]),
    )
    valid_records = [
        f"{key},64,5"
        for key in (-(2**63), -65, -64, -1, 0, 63, 64, 127, 129, 2**63 - 1)
    ]
    log = loading.import_whole_files(
        store,
        make_csv_lines_df(spark, {"awards": ("xp", [*valid_records, award])}),
        "delivery",
    )
    assert collect_rows(log.select("reason")) == [(reason,)]


def test_record_import_requires_parent_task_to_be_loaded_first(spark, store):
    records = ["b,a,1", "a,,1", "c,b,1", "b,a,2", "c,b,2", "loop,loop,1"]
    outcomes = loading.import_valid_records(
        store,
        parse_records(make_csv_lines_df(spark, {"t": ("tasks", records)})),
        "tasks",
    )
    assert [
        row.outcome == "loaded" for row in outcomes.orderBy("line_id").collect()
    ] == [0, 1, 0, 1, 1, 0]
    assert_same_rows(store["tasks"], [("a", None, 1), ("b", "a", 2), ("c", "b", 2)])


def test_import_by_path_skips_blank_header(store, tmp_path):
    (tmp_path / "good.csv").write_bytes(
        b'\r\nann|2000-01-02\t\t\r\n"b\r\nob"|2001-02-03'
    )
    (tmp_path / "bad.csv").write_text(
        "nickname|birthday\ncy|2000-01-01\ndi|2000-02-30\n"
    )
    for _ in range(2):
        loading.import_csv(store, "peers", str(tmp_path / "good.csv"), "|")
    with pytest.raises(loading.IntegrityError, match="bad.csv, line 3: bad_value"):
        loading.import_csv(store, "peers", str(tmp_path / "bad.csv"), "|")
    assert_same_rows(
        store["peers"], [("ann", date(2000, 1, 2)), ("b\r\nob", date(2001, 2, 3))]
    )


def test_csv_export_round_trips_after_interrupted_load(
    spark, odd_dir, tmp_path, monkeypatch
):
    csv_dir = str(tmp_path / "csv")
    store_dir = str(tmp_path / "store")
    for table in TABLES:
        export_csv(open_tables(spark, odd_dir), table, csv_dir, ";")

    def interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(loading, "rebuild_ledger", interrupt)
        loading.initial_load(spark, csv_dir, store_dir, ";")
    monkeypatch.setattr(loading, "MIN_ROWS_BY_DATE", 100)
    monkeypatch.delattr(loading, "import_whole_files")
    store = loading.initial_load(spark, csv_dir, store_dir, ";")
    assert all("/date=" in file for file in store["time_tracking"].inputFiles())

    tables = load_tables(odd_dir) | {
        LEDGER: collect_rows(jobs.ledger_backfill(spark, odd_dir))
    }
    assert_store_equals(store, ReferenceSchool(tables))


def test_initial_load_keeps_first_record_after_blank_header(spark, tmp_path):
    records = {
        "peers": "ann,2000-01-01\nbo,2000-01-02\n",
        "tasks": "T1,,5\n",
        "checks": "1,ann,T1,2024-01-01\n",
    }
    records["p2p"] = "1,1,bo,Success,09:00:00\n"
    for table in set(TABLES) - {LEDGER}:
        (tmp_path / f"{table}.csv").write_text("\n" + records.get(table, ""))
    counts = (
        jobs.initial_load(spark, str(tmp_path))
        .filter("row_count > 0")
        .select("table_name", "row_count")
    )
    assert dict(collect_rows(counts)) == {
        "peers": 2,
        "tasks": 1,
        "checks": 1,
        "p2p": 1,
        LEDGER: 1,
    }


@pytest.mark.parametrize(
    ("table", "record", "reason"),
    [
        ("tasks", "T2,,5,", "malformed"),
        ("tasks", "T2,T3,5", "missing_parent"),
        ("peers", "ann,2000-01-02", "duplicate_key"),
        ("checks", "2,ann,T1,2024-02-30", "bad_value"),
        ("checks", "01,ann,T1,2024-01-01", "duplicate_key"),
        ("p2p", "1,65,ann,Start,09:00:00", "missing_parent"),
        ("friends", "1,ann,", "missing_value"),
        ("time_tracking", "1,ann,2024-01-01,09:00:00,3", "bad_state"),
    ],
)
def test_initial_load_aborts_and_reports_invalid_record(
    refused_loads, table, record, reason
):
    message, row_count = refused_loads[table, record].result()
    assert re.search(f"{table}.csv, line [23]: {reason}", message) and row_count == 0


@pytest.fixture(scope="module")
def refused_loads(request, spark, tmp_path_factory):
    """Return a future of (error, stored row count) per case. Small loads mostly wait, so they run concurrently."""
    valid_records = {
        "peers": "ann,2000-01-01\n",
        "tasks": "T1,,5\n",
        "checks": "1,ann,T1,2024-01-01\n",
    }

    def run_load(table: str, record: str, data_dir) -> tuple[str, int]:
        for name in set(TABLES) - {LEDGER}:
            (data_dir / f"{name}.csv").write_text(
                "\n" + valid_records.get(name, "") + record * (name == table)
            )
        with pytest.raises(loading.IntegrityError) as exc_info:
            loading.initial_load(spark, str(data_dir), str(data_dir / "store"))
        return str(exc_info.value), sum(
            Store(spark, str(data_dir / "store"))[name].count() for name in TABLES
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "refused_loads" in item.fixturenames
    ]
    cases = [(case["table"], case["record"]) for case in cases]
    with ThreadPoolExecutor(len(cases)) as pool:
        return {
            case: pool.submit(run_load, *case, tmp_path_factory.mktemp("load"))
            for case in cases
        }


@pytest.mark.parametrize("lenient", [False, True])
def test_path_based_importers_apply_parsing_options_consistently(
    spark, tmp_path, lenient
):
    data_dir = write_tables(tmp_path / "data", peers=[("ann", date(2000, 1, 1))])
    (partition_dir := tmp_path / "raw" / f"table_name={LEDGER}" / "sep=,").mkdir(
        parents=True
    )
    (partition_dir / "points.csv").write_bytes(
        b"\n1,ann,ann,3000000000\n2,ann,ann,5\r\n"
    )
    options = {"crlf": lenient, "wide_counters": lenient}
    single_table_log = jobs.import_file(
        spark, data_dir, LEDGER, str(partition_dir), quarantine=True, **options
    )
    for log in (
        single_table_log,
        jobs.csv_file_import(spark, data_dir, str(tmp_path / "raw"), **options),
    ):
        assert (
            collect_rows(log.select("outcome"))
            == [("loaded" if lenient else "bad_value",)] * 2
        )


def test_multiline_field_and_large_ledger_amount_round_trip(spark, store, tmp_path):
    name = 'a "line", and\n\n' * 10_000
    tables = {
        "peers": [(name, date(2000, 1, 1)), ("bo", date(2000, 1, 2))],
        LEDGER: [(1, "bo", name, 2**40)],
    }
    exported = jobs.csv_export(
        spark, write_tables(tmp_path / "data", **tables), str(tmp_path / "csv"), ","
    )
    assert exported.count() == 3
    for table, rows in tables.items():
        loading.import_csv(store, table, str(tmp_path / "csv" / table))
        assert_same_rows(store[table], rows)
    rebuilt_store = loading.initial_load(
        spark, str(tmp_path / "csv"), str(tmp_path / "new")
    )
    assert_same_rows(rebuilt_store["peers"], tables["peers"])


def test_stray_quote_invalidates_only_its_own_line(spark, store, tmp_path):
    records = [
        'bad"x,2000-01-01',
        '"ann\nghost,2001-01-01\nlee",2000-01-01',
        "ok,2000-01-01",
        '"bo\nb",2000-01-01',
    ]
    (tmp_path / "peers.csv").write_text("\n".join(["", *records]))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "24",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        loading.import_csv(store, "peers", str(tmp_path / "peers.csv"), quarantine=True)
    assert_same_rows(
        store["peers"].select("nickname"),
        zip(["ann\nghost,2001-01-01\nlee", "ok", "bo\nb"]),
    )
    assert collect_rows(
        store[loading.REFUSED_RECORDS].select("line_no", "line_text")
    ) == [(2, records[0])]


def test_csv_file_import_matches_reference_and_is_idempotent(spark, odd_dir, tmp_path):
    tables, files = load_tables(odd_dir), {}
    for (name, table, separator), content in build_file_contents(
        tables["csv_lines"]
    ).items():
        path = (
            tmp_path
            / "raw"
            / f"table_name={table}"
            / f"sep={quote(separator)}"
            / name.partition("/")[2]
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
        files[f"file:{path}", table, separator] = content
    reference = ReferenceSchool(tables)
    expected = reference.import_raw_files(files)
    for _ in range(2):
        assert_same_rows(
            jobs.csv_file_import(
                spark, odd_dir, str(tmp_path / "raw"), str(tmp_path / "store")
            ),
            expected,
        )
    assert_store_equals(Store(spark, str(tmp_path / "store")), reference)


@pytest.mark.parametrize(
    ("unit", "roots"),
    [
        ("record", ["0,nobody,1"]),
        ("record", ["0,nobody,1", "0,,1"]),
        ("file", ["0,nobody,1"]),
    ],
)
def test_long_task_dependency_chain_resolves_in_few_steps(
    spark, store, monkeypatch, unit, roots
):
    records = [*roots, *(f"{n},{n - 1},1" for n in range(1, 1_000))]
    lines = make_csv_lines_df(
        spark, {f"{n:04}": ("tasks", [record]) for n, record in enumerate(records)}
    )
    reference = ReferenceSchool(dict.fromkeys(TABLES, []))
    calls = []
    materialize = lineage.materialize
    monkeypatch.setattr(
        lineage, "materialize", lambda df: calls.append(1) or materialize(df)
    )
    if unit == "record":
        outcomes = loading.import_new_records(store, lines).select(
            "line_id", "table_name", "outcome"
        )
        assert_same_rows(outcomes, reference.import_records(collect_rows(lines)))
    else:
        assert_same_rows(
            loading.import_new_files(store, lines).drop("reason"),
            reference.import_files(collect_rows(lines)),
        )
    assert len(calls) < 50


def make_overlapping_files(shape: str) -> list[list[int | str]]:
    """Return each file's keys, in file name order. An empty key is a missing value and invalidates its file."""
    rng = random.Random(1)
    return {
        "chain": [[n, n + 1] for n in range(1_000)],
        "chain with corrections": [[n, n + 1, -n - 1] for n in range(500)]
        + [[-n - 1] for n in range(500)],
        "rolling": [
            [*range(n, n + 7 + n // 100), *[""] * (rng.random() < 0.1)]
            for n in range(1_000)
        ],
        "two rolling sources": [[*range(n, n + 8, 2)] for n in range(1_000)],
        "tangle": [rng.sample(range(n, n + 6), 3) for n in range(40)],
    }[shape]


@pytest.mark.parametrize(
    "shape",
    ["chain", "chain with corrections", "rolling", "two rolling sources", "tangle"],
)
def test_key_conflicts_between_files_resolve_in_few_passes(
    spark, store, monkeypatch, shape
):
    keys_by_file = make_overlapping_files(shape)
    passes = []
    validate = admission._judge
    lines = make_csv_lines_df(
        spark,
        {
            f"{n:04}": ("peers", [f"{key},2000-01-01" for key in keys])
            for n, keys in enumerate(keys_by_file)
        },
    )
    monkeypatch.setattr(
        admission, "_judge", lambda *args: passes.append(1) or validate(*args)
    )
    expected = ReferenceSchool(dict.fromkeys(TABLES, [])).import_files(
        collect_rows(lines)
    )
    assert_same_rows(loading.import_new_files(store, lines).drop("reason"), expected)
    assert len(passes) <= (20 if shape == "tangle" else 6)


@pytest.mark.parametrize(
    ("job", "log"),
    [
        (jobs.csv_import, loading.FILE_LOG),
        (jobs.csv_import_quarantine, loading.RECORD_LOG),
    ],
)
def test_incremental_import_validates_only_new_input(spark, tmp_path, job, log):
    files = {
        "a": ("peers", ["ann,2000-01-01"]),
        "b": ("peers", ["bo,never"]),
        "c": ("peers", ["cy,2000-01-01"]),
    }
    lines = sorted(collect_rows(make_csv_lines_df(spark, files)))
    store_dir = str(tmp_path / "store")
    job(spark, write_tables(tmp_path / "earlier", csv_lines=lines[:4]), store_dir)
    full_feed_dir = write_tables(tmp_path / "grown", csv_lines=lines)
    assert_same_rows(
        job(spark, full_feed_dir, store_dir), collect_rows(job(spark, full_feed_dir))
    )
    assert Store(spark, store_dir)[log].count() == 3


def test_date_partitioned_load_parses_records_only_once(spark, tmp_path, monkeypatch):
    swipes = "".join(f"{n},ann,2024-01-0{n},09:00:00,1\n" for n in range(1, 6))
    for table in set(TABLES) - {LEDGER}:
        records = {"peers": "ann,2000-01-01\n", "time_tracking": swipes}.get(table, "")
        (tmp_path / f"{table}.csv").write_text("\n" + records)
    parsed_count = spark.sparkContext.accumulator(0)
    parse_rows = loading.parse_rows

    def count_rows(batches):
        for batch in batches:
            parsed_count.add(len(batch))
            yield batch

    def parse_and_count(lines, table, separator):
        parsed_df = parse_rows(lines, table, separator)
        return (
            parsed_df.mapInArrow(count_rows, parsed_df.schema)
            if table == "time_tracking"
            else parsed_df
        )

    monkeypatch.setattr(loading, "parse_rows", parse_and_count)
    monkeypatch.setattr(loading, "MIN_ROWS_BY_DATE", 1)
    store = loading.initial_load(spark, str(tmp_path), str(tmp_path / "store"))
    assert parsed_count.value == store["time_tracking"].count() == 5
