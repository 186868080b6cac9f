"""Publish results for downstream consumers: reports as Parquet folders and tables as CSV folders.

A folder appears at its final path only once it is fully written, replacing any previous version. Reruns
therefore never duplicate rows, and readers never see partial output.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from studyhall.definitions import discover_jobs
from studyhall.operators.joins import union_by_name
from studyhall.reports import jobs as reports
from studyhall.session import run_concurrently
from studyhall.sources.csv_files import write_csv
from studyhall.sources.folders import publish_folder
from studyhall.sources.tables import Tables, publish_table

STANDARD_REPORTS = (
    "points_pair_net",
    "xp_awards",
    "peers_no_exit",
    "points_change",
    "points_change_from_net",
    "top_task_per_day",
    "block_finishers",
    "friend_recommendations",
    "block_participation",
    "birthday_outcomes",
    "completed_two_not_third",
    "task_depth",
    "lucky_days",
    "top_xp_peer",
    "early_peers",
    "frequent_exits",
    "birth_month_early_share",
)


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    names: Iterable[str] = STANDARD_REPORTS,
    parameters: dict[str, dict] | None = None,
) -> DataFrame:
    """Write each named report to ``output_dir/<name>`` and return the row count per report.

    ``parameters`` maps a report name to keyword arguments that override its defaults.
    """
    names, parameters, report_jobs = (
        list(dict.fromkeys(names)),
        parameters or {},
        discover_jobs(reports),
    )
    if unknown := {*names, *parameters} - report_jobs.keys():
        raise ValueError(f"unknown reports: {', '.join(sorted(unknown))}")

    def publish(name: str) -> DataFrame:
        written = publish_table(
            report_jobs[name](spark, data_dir, **parameters.get(name, {})),
            output_dir,
            name,
        )
        return written.agg(lit(name).alias("report"), count("*").alias("row_count"))

    return union_by_name(run_concurrently(spark, publish, names))


def export_csv(
    tables: Tables, table: str, output_dir: str, separator: str = ","
) -> str:
    """Write a table to CSV files with headers in ``output_dir/<table>``, and return that path."""
    return publish_folder(
        tables.spark,
        output_dir,
        table,
        lambda folder: write_csv(tables[table], table, folder, separator),
    )
