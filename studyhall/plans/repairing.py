"""Write a clean copy of tables containing rows that bypassed constraint validation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from studyhall.operators.joins import union_by_name
from studyhall.operators.repair import split_off_violations
from studyhall.schema import DEPENDENCY_LEVELS, key_of
from studyhall.session import run_concurrently
from studyhall.sources.tables import Tables, publish_table

QUARANTINE = "removed"


def repair_tables(
    tables: Tables, output_dir: str, unchecked: DataFrame | None = None
) -> DataFrame:
    """Write valid rows to ``output_dir`` and quarantine invalid rows, with all columns, in ``output_dir/removed``.

    ``unchecked`` holds additional rows in the ``unchecked_rows`` schema; stored rows take precedence on key conflicts.
    Each output table overwrites any previous version. Returns one row per removed row, with the reason for removal.
    """
    clean_tables, reports = {}, []

    def repair(table: str) -> tuple[DataFrame, DataFrame]:
        rows = tables[table].withColumn("row_id", lit(None).cast("bigint"))
        if unchecked is not None:
            rows = rows.unionByName(
                unchecked.filter(col("table_name") == table).select(
                    f"{table}.*", "row_id"
                )
            )
        valid_rows, invalid_rows = split_off_violations(rows, table, clean_tables)
        report = publish_table(
            invalid_rows, f"{output_dir}/{QUARANTINE}", f"{table}.parquet"
        ).select(
            lit(table).alias("table_name"),
            "row_id",
            col(key_of(table)).cast("string").alias("key_value"),
            "reason",
            "column_name",
        )
        return publish_table(valid_rows, output_dir, f"{table}.parquet"), report

    for level in DEPENDENCY_LEVELS:
        for table, (valid_rows, report) in zip(
            level, run_concurrently(tables.spark, repair, level)
        ):
            clean_tables[table] = valid_rows
            reports.append(report)
    return union_by_name(reports)
