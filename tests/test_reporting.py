"""Test report ordering, SQL table functions, publishing and the CLI."""

from datetime import date

import pytest

from studyhall import cli
from studyhall.definitions import load_reference_sql
from studyhall.plans.publishing import STANDARD_REPORTS, publish_reports
from studyhall.reports import jobs, points
from studyhall.reports.table_functions import (
    USED_TABLES,
    register_table_functions,
    run_sql,
)
from studyhall.schema import LEDGER
from studyhall.sources import catalog
from studyhall.sources.store import Append, Upsert
from studyhall.sources.tables import open_store, read_tables
from tests.helpers import (
    assert_same_rows,
    append_file,
    make_df,
    load_tables,
    query_duckdb,
    collect_rows,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (jobs.xp_awards, lambda row: row.peer),
        (jobs.points_change, lambda row: -row.points_change),
        (jobs.points_change_from_net, lambda row: -row.points_change),
        (jobs.top_task_per_day, lambda row: row.date),
        (jobs.friend_recommendations, lambda row: (row.peer, row.votes)),
        (jobs.completed_two_not_third, lambda row: row.peer),
        (jobs.early_peers, lambda row: row.peer),
    ],
)
def test_report_rows_are_sorted(spark, medium_dir, job, order):
    sort_keys = list(map(order, job(spark, medium_dir).collect()))
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)


def test_balance_reports_sum_to_zero_and_match_on_clean_ledger(spark, medium_dir):
    (ledger_df,) = read_tables(spark, medium_dir, LEDGER)
    for compute_balances in (points.points_change, points.points_change_from_net):
        assert (
            sum(change for _, change in collect_rows(compute_balances(ledger_df))) == 0
        )
    valid_df = ledger_df.filter("points_amount >= 0 AND checking_peer != checked_peer")
    clean_df = (
        valid_df.groupBy("checking_peer", "checked_peer")
        .sum("points_amount")
        .toDF(*ledger_df.columns[1:])
    )
    assert_same_rows(
        points.points_change_from_net(clean_df),
        collect_rows(points.points_change(clean_df)),
    )


@pytest.mark.parametrize(
    "call", ["points_pair_net()", "xp_awards()", "peers_no_exit(DATE '2023-10-10')"]
)
def test_table_functions_match_reference_sql(spark, odd_dir, call):
    columns, expected = query_duckdb(
        odd_dir, load_reference_sql("reports", call.partition("(")[0])
    )
    actual_df = run_sql(spark, odd_dir, f"SELECT * FROM {call}")
    assert actual_df.columns == columns
    assert_same_rows(actual_df, expected)


def test_table_functions_read_files_added_after_registration(spark, tmp_path):
    for table in USED_TABLES:
        append_file(tmp_path, table, [])
    register_table_functions(spark, str(tmp_path))
    query = "SELECT * FROM peers_no_exit(DATE '2024-05-06')"
    assert collect_rows(spark.sql(query)) == []
    append_file(tmp_path, "time_tracking", [(1, "ann", date(2024, 5, 6), 0, 1)])
    assert collect_rows(spark.sql(query)) == [("ann",)]


def test_run_sql_reads_latest_store_commit(spark, empty_dir, tmp_path):
    store = open_store(spark, empty_dir, str(tmp_path))
    for points in (1, 2):
        store.commit(
            {LEDGER: Upsert(make_df(spark, [(1, "ann", "bo", points)], LEDGER), ["id"])}
        )
        assert collect_rows(
            run_sql(spark, store.location, "SELECT * FROM points_pair_net()")
        ) == [("ann", "bo", points)]


def test_spark_sql_reads_commits_made_after_registration(spark, empty_dir, tmp_path):
    store = open_store(spark, empty_dir, str(tmp_path))
    store.commit({})
    register_table_functions(spark, store.location)
    for points in (1, 2):
        upsert = Upsert(make_df(spark, [(1, "ann", "bo", points)], LEDGER), ["id"])
        open_store(spark, empty_dir, f"file:{tmp_path}/").commit({LEDGER: upsert})
        assert collect_rows(spark.sql("SELECT * FROM points_pair_net()")) == [
            ("ann", "bo", points)
        ]


def test_spark_sql_reads_commits_from_another_session(
    spark, empty_dir, tmp_path, monkeypatch
):
    writer_session = spark.newSession()
    day = date(2024, 5, 6)
    store = open_store(writer_session, empty_dir, str(tmp_path))
    store.commit(
        {
            LEDGER: Append(
                make_df(
                    writer_session, [(1, "ann", "bo", 1), (2, "cy", "bo", 7)], LEDGER
                )
            )
        }
    )
    store.compact()
    register_table_functions(spark, store.location)

    def query_reports() -> tuple[list, list]:
        queries = (
            "SELECT points_amount FROM points_pair_net()",
            f"SELECT * FROM peers_no_exit(DATE '{day}')",
        )
        return tuple(
            sorted(value for (value,) in spark.sql(query).collect())
            for query in queries
        )

    def commit(points: int, *swipes: tuple) -> None:
        upsert = Upsert(
            make_df(writer_session, [(1, "ann", "bo", points)], LEDGER), ["id"]
        )
        store.commit(
            {
                LEDGER: upsert,
                "time_tracking": Append(
                    make_df(writer_session, swipes, "time_tracking")
                ),
            }
        )

    commit(2)
    assert query_reports() == ([2, 7], [])
    commit(3, (1, "ann", day, 0, 1))
    assert query_reports() == ([3, 7], ["ann"])

    with monkeypatch.context() as patch:
        patch.setattr(catalog, "renew_views", lambda *_: None)
        commit(4, (2, "ann", day, 9, 2))
    open_store(writer_session, empty_dir, store.location)
    assert query_reports() == ([4, 7], [])


def test_publishing_completes_partial_output_without_duplicates(
    spark, odd_dir, tmp_path
):
    empty_result_options = {"early_peers": {"before": "00:00:00"}}
    partial_manifest_df = publish_reports(
        spark,
        odd_dir,
        str(tmp_path),
        ["early_peers", "top_xp_peer"],
        empty_result_options,
    )
    assert_same_rows(partial_manifest_df, [("early_peers", 0), ("top_xp_peer", 1)])
    assert spark.read.parquet(str(tmp_path / "early_peers")).columns == [
        "peer",
        "early_events",
    ]

    manifest = dict(collect_rows(publish_reports(spark, odd_dir, str(tmp_path))))
    assert len(manifest) == 17
    for name in STANDARD_REPORTS:
        expected = query_duckdb(odd_dir, load_reference_sql("reports", name))[1]
        assert manifest[name] == len(expected)
        assert_same_rows(spark.read.parquet(str(tmp_path / name)), expected)


def test_unknown_reports_are_rejected_before_writing(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="unknown reports: nonsense"):
        publish_reports(spark, odd_dir, str(tmp_path), ["top_xp_peer", "nonsense"])
    assert not list(tmp_path.iterdir())


def test_cli_lists_and_runs_jobs(spark, odd_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "early_peers [before=09:00:00] [minimum=1]" in capsys.readouterr().out

    cli.main(
        [
            "run",
            "early_peers",
            odd_dir,
            "before=12:00:00",
            "minimum=9",
            "--save",
            str(tmp_path / "out"),
        ]
    )
    expected = collect_rows(jobs.early_peers(spark, odd_dir, "12:00:00", 9))
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), expected)

    cli.main(["sql", odd_dir, "SELECT count(*) AS awards FROM xp_awards()"])
    assert "160" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [["lucky_days", "dir", "colour=red"], ["import_file", "dir", "table=xp"]],
)
def test_cli_prints_job_usage_for_invalid_options(arguments, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments])
    assert f"\n{arguments[0]} " in capsys.readouterr().err


def test_table_audit_reports_exactly_the_injected_violations(spark, odd_dir, tmp_path):
    tables = load_tables(odd_dir)
    tables["peers"] += [("ann", None), ("ann", date(2000, 1, 1))]
    tables["tasks"] += [("orphan", "ann", 1)]
    tables["verter"] += [
        (-1_000, -404, "start", 0),
        (None, -404, None, 0),
        (None, None, "Start", 0),
    ]
    tables["time_tracking"] += [(-1_000, "ANN", date(2024, 1, 1), 0, 3)]
    audit_df = jobs.table_audit(spark, write_tables(tmp_path, **tables))
    assert audit_df.columns[2:] == [
        "missing_values",
        "bad_states",
        "missing_parents",
        "repeated_keys",
    ]
    assert {row[:2]: row[2:] for row in collect_rows(audit_df) if any(row[2:])} == {
        ("peers", "nickname"): (0, 0, 0, 2),
        ("peers", "birthday"): (1, 0, 0, 0),
        ("tasks", "parent_task"): (0, 0, 1, 0),
        ("verter", "id"): (2, 0, 0, 0),
        ("verter", "check_id"): (1, 0, 2, 0),
        ("verter", "state"): (1, 1, 0, 0),
        ("time_tracking", "peer"): (0, 0, 1, 0),
        ("time_tracking", "state"): (0, 1, 0, 0),
    }
