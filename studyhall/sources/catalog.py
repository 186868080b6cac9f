"""Expose a store's tables as Spark catalog views, so commits are visible across sessions.

A store's views live in a database whose name is derived from its location. Once a reader has registered them, each
commit replaces the views of the tables it changed. The catalog is shared by all sessions of an application and by
all applications that use the same metastore.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from studyhall.sources import folders


@dataclass(frozen=True)
class TableLayout:
    """A table's data paths, oldest first. If ``key`` is set, rows supersede those with the same key in older paths."""

    schema: str
    paths: list[str]
    key: list[str] | None = None


def register_catalog_views(
    spark: SparkSession, location: str, tables: Mapping[str, TableLayout]
) -> str:
    """Register a store's tables as persistent catalog views and return their database name."""
    database = _get_database_name(spark, location)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    renew_views(spark, location, tables)
    return database


def renew_views(
    spark: SparkSession, location: str, tables: Mapping[str, TableLayout]
) -> None:
    """Replace a store's stale views. Does nothing if the store is not registered in the catalog."""
    database = _get_database_name(spark, location)
    if not spark.catalog.databaseExists(database):
        return
    existing = {
        view.viewName
        for view in spark.sql(f"SHOW VIEWS IN {database}").collect()
        if not view.isTemporary
    }
    for name in existing - tables.keys():
        spark.sql(f"DROP VIEW IF EXISTS {database}.{name}")
    for name, layout in tables.items():
        view, layout_hash = f"{database}.{name}", _digest(repr(layout))
        if (
            name not in existing
            or spark.catalog.getTable(view).description != layout_hash
        ):
            spark.sql(
                f"CREATE OR REPLACE VIEW {view} COMMENT '{layout_hash}' AS {_build_view_query(spark, layout)}"
            )


def build_scan_query(schema: StructType, path: str) -> str:
    """Build a SQL query that re-lists the Parquet files at ``path`` on every use and casts columns to ``schema``."""
    columns = ", ".join(
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return f"SELECT {columns} FROM parquet.`{path.replace('`', '``')}`"


def _build_view_query(spark: SparkSession, layout: TableLayout) -> str:
    schema = StructType.fromDDL(layout.schema)
    scans = [
        build_scan_query(schema, path)
        for path in layout.paths
        if any(folders.list_visible_names(spark, path))
    ]
    if not scans:
        return f"SELECT inline(CAST(array() AS array<{schema.simpleString()}>))"
    if len(scans) == 1 or not layout.key:
        return " UNION ALL ".join(scans)
    key_cols = ", ".join(layout.key)
    return f"""
        WITH newer AS ({" UNION ALL ".join(f"SELECT *, {n} AS _place FROM ({s})" for n, s in enumerate(scans[1:]))}),
             newest AS (SELECT {key_cols}, max(_place) AS _place FROM newer GROUP BY {key_cols})
        SELECT {", ".join(schema.names)} FROM ({scans[0]}) ANTI JOIN newest USING ({key_cols})
        UNION ALL
        SELECT {", ".join(schema.names)} FROM newer SEMI JOIN newest USING ({key_cols}, _place)
    """


def _get_database_name(spark: SparkSession, location: str) -> str:
    return f"spark_catalog.studyhall_{_digest(folders.qualify_path(spark, location))}"


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()[:16]
