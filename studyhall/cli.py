"""Command-line interface for listing and running jobs, executing SQL queries and maintaining stores."""

import argparse
import inspect
import json
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from studyhall.definitions import Job, discover_jobs
from studyhall.models import jobs as models
from studyhall.plans import jobs as plans
from studyhall.plans.erasing import list_unreferenced_folders
from studyhall.reports import jobs as reports
from studyhall.reports.table_functions import run_sql
from studyhall.session import build_session
from studyhall.sources.store import Store, is_store
from studyhall.streaming import jobs as streaming

JOBS: dict[str, Job] = (
    discover_jobs(plans)
    | discover_jobs(reports)
    | discover_jobs(streaming)
    | discover_jobs(models)
)


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] = JOBS) -> None:
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    try:
        args.action(args)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"studyhall: {str(error).partition(';\n')[0]}\n")


def _list_jobs(args: argparse.Namespace) -> None:
    print("\n".join(_describe_job(name, job) for name, job in args.jobs.items()))


def _run_job(args: argparse.Namespace) -> None:
    job = args.jobs[args.job]
    try:
        options = _parse_options(job, args.options)
    except (TypeError, ValueError) as error:
        raise ValueError(f"{error}\n{_describe_job(args.job, job)}") from error
    for destination in {"store_dir", "output_dir"} & inspect.signature(
        job
    ).parameters.keys() - options.keys():
        print(
            f"studyhall: no {destination} given, so this is a trial run into the shared folder",
            file=sys.stderr,
        )
    _save_or_show(job(build_session(args.master), args.data, **options), args)


def _run_sql_statement(args: argparse.Namespace) -> None:
    _save_or_show(run_sql(build_session(args.master), args.data, args.statement), args)


def _compact_store(args: argparse.Namespace) -> None:
    _open_store(args).compact()


def _list_retired_folders(args: argparse.Namespace) -> None:
    for folder in list_unreferenced_folders(_open_store(args)):
        print(folder)


def _open_store(args: argparse.Namespace) -> Store:
    spark = build_session(args.master)
    if not is_store(spark, args.store):
        raise FileNotFoundError(f"there is no store at {args.store}")
    return Store(spark, args.store)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit, or local"
    )
    output_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    output_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new Parquet folder"
    )
    output_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print without --save",
    )

    parser = argparse.ArgumentParser(prog="studyhall", description=__doc__)
    parser.set_defaults(jobs=jobs)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs with their options").set_defaults(
        action=_list_jobs
    )

    run_parser = subparsers.add_parser("run", parents=[output_parser], help="run a job")
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument("data", help="a folder of Parquet tables, or a store")
    run_parser.add_argument(
        "options",
        nargs="*",
        metavar="NAME=VALUE",
        help="options of the job; lists are JSON",
    )
    run_parser.set_defaults(action=_run_job)

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[output_parser],
        help="run SQL on the tables and the report functions",
    )
    sql_parser.add_argument("data", help="a folder of Parquet tables, or a store")
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(action=_run_sql_statement)

    compact_parser = subparsers.add_parser(
        "compact",
        parents=[session_parser],
        help="merge each table of a store into one folder",
    )
    compact_parser.add_argument("store")
    compact_parser.set_defaults(action=_compact_store)

    retired_parser = subparsers.add_parser(
        "retired",
        parents=[session_parser],
        help="list the folders that a store no longer uses",
    )
    retired_parser.add_argument("store")
    retired_parser.set_defaults(action=_list_retired_folders)
    return parser


def _parse_options(job: Job, assignments: list[str]) -> dict:
    """Parse ``name=value`` strings into keyword arguments. Values are JSON unless the job expects a string."""
    signature, options = inspect.signature(job), {}
    for assignment in assignments:
        name, separator, raw_value = assignment.partition("=")
        if not separator or name not in signature.parameters:
            raise ValueError(f"not an option of this job: {assignment}")
        options[name] = (
            raw_value
            if signature.parameters[name].annotation in (str, str | None)
            else json.loads(raw_value)
        )
    signature.bind(None, None, **options)
    return options


def _describe_job(name: str, job: Job) -> str:
    _, _, *options = inspect.signature(job).parameters.values()
    usage = [
        (
            f"{o.name}=..."
            if o.default is o.empty
            else f"[{o.name}={_format_default(o.default)}]"
        )
        for o in options
    ]
    return f"{' '.join([name, *usage])}\n    {inspect.getdoc(job).splitlines()[0]}"


def _format_default(default: object) -> object:
    return (
        "..."
        if default is None or isinstance(default, tuple)
        else json.dumps(default).strip('"')
    )


def _save_or_show(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=60)
