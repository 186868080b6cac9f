"""Writable tables stored as Parquet directories, with a manifest that lists the committed ones.

One review call updates three tables, and a job can fail between any two writes. Writers therefore only
add new directories, then publish them atomically in the next manifest. A failure leaves the previous
snapshot readable, and uncommitted directories are never read. Concurrent writers are not supported.

Event log tables (those with ``date`` and ``time`` columns) are normally partitioned by date in each directory.
"""

import copy
import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import dropwhile, takewhile
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit
from pyspark.sql.types import StructType

from studyhall.schema import FEEDS, PAGE_ROWS, SORT_ORDER, TABLES, schema_of
from studyhall.session import (
    create_empty_df,
    limit_listing_parallelism,
    run_concurrently,
    get_shuffle_partitions,
)
from studyhall.sources import catalog, folders

MANIFESTS = "_manifests"

# Appended to a directory name once per merge level, i.e. per merge its rows have been through.
_MERGED_SUFFIX = "-merged"


@dataclass(frozen=True)
class Append:
    """Append rows to a table. Disable ``by_date`` to write a log table unpartitioned and avoid small files.

    When partitioning, each task sorts its rows by date, and ``shares`` is the minimum number of tasks.
    """

    rows: DataFrame
    by_date: bool = True
    shares: int = 1


@dataclass(frozen=True)
class Upsert:
    """Insert rows, replacing all existing rows with the same ``key``. Only the new rows are written."""

    rows: DataFrame
    key: list[str]


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with these rows."""

    rows: DataFrame


# None drops the table from the store.
type Change = Append | Upsert | Replace | None
type Filter = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class Store:
    """A snapshot of the tables at one location, as of when it was opened or its own latest commit."""

    def __init__(
        self, spark: SparkSession, location: str, opening_tables: str | None = None
    ):
        """Open a store. A new store is seeded from the Parquet tables in ``opening_tables``, read in place."""
        self.spark = spark
        self.location = location.rstrip("/")
        self._root = folders.qualify_path(spark, location)
        self._manifest = {"version": 0, "tables": {}, "progress": {}}
        self._is_draft = False
        self.refresh()
        if opening_tables is not None and self._manifest["version"] == 0:
            self._adopt(folders.qualify_path(spark, opening_tables))

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other writers."""
        if folders.exists(
            self.spark, self._manifest_path(self._manifest["version"] + 1)
        ):
            latest_path = folders.find_last_match(
                self.spark, f"{self.location}/{MANIFESTS}", "*.json"
            )
            self._manifest = json.loads(folders.read_text(self.spark, latest_path))

    def __iter__(self) -> Iterator[str]:
        return iter(self._manifest["tables"])

    def __getitem__(self, name: str) -> DataFrame:
        return self.subset(name, _identity)

    def subset(self, name: str, row_filter: Filter) -> DataFrame:
        """Read a table, filtering before upserts are resolved. The filter must keep all versions of a row or none."""
        if not (entry := self._entries().get(name)):
            raise KeyError(f"the store at {self.location} has no table {name!r}")
        return self._read(entry, entry["parts"], row_filter)

    def layouts(self) -> dict[str, catalog.TableLayout]:
        return {
            name: catalog.TableLayout(
                entry["schema"],
                [self._path(part) for part in entry["parts"]],
                entry["key"],
            )
            for name, entry in self._entries().items()
        }

    def written_in(self, name: str) -> int:
        """Return the version of the commit that last changed a table's rows, or 0 if none has."""
        return self._manifest["tables"].get(name, {}).get("written", 0)

    def create_tables(self) -> None:
        """Create any missing ``TABLES`` as empty tables with their declared schemas."""
        if TABLES.keys() - set(self):
            self._publish(self._entries())

    def has_applied(self, source: str, batch_id: int = 0) -> bool:
        """Return whether this batch, or a later one from the same source, has been committed."""
        return self._manifest["progress"].get(source, -1) >= batch_id

    def highest_id(self, name: str) -> int:
        """Return a table's maximum ``id``, or 0. The next commit persists it, so each directory is scanned once."""
        entry = self._entries()[name]
        cached = entry.get("highest", {"id": None, "parts": []})
        if new_parts := [
            part for part in entry["parts"] if part not in cached["parts"]
        ]:
            max_id_df = self._read(entry | {"key": None}, new_parts).agg(
                greatest(F.max("id"), lit(cached["id"]))
            )
            cached = entry["highest"] = {
                "id": max_id_df.first()[0],
                "parts": entry["parts"],
            }
        return cached["id"] or 0

    def commit(
        self, changes: dict[str, Change], source: str | None = None, batch_id: int = 0
    ) -> None:
        """Apply changes to several tables atomically. If ``source`` is given, the commit is idempotent per batch."""
        if source is not None and self.has_applied(source, batch_id):
            return
        entries = run_concurrently(
            self.spark, lambda name: self._write(name, changes[name]), changes
        )
        self._publish(
            dict(zip(changes, entries)), {} if source is None else {source: batch_id}
        )

    @contextmanager
    def transaction(self, source: str | None = None) -> Iterator[Self]:
        """Yield an isolated draft store whose commits are published atomically if the block succeeds."""
        draft = copy.copy(self)
        draft._is_draft = True
        yield draft
        entries = dict.fromkeys(self) | draft._manifest["tables"]
        self._publish(
            entries,
            draft._manifest["progress"] | ({} if source is None else {source: 0}),
        )

    def compact(self) -> None:
        """Rewrite each table as one sorted directory, so that Parquet statistics let filters skip most pages."""
        table_parts = {
            name: entry["parts"]
            for name, entry in self._manifest["tables"].items()
            if name not in FEEDS
        }
        self._merge(
            {
                name: len(parts)
                for name, parts in table_parts.items()
                if len(parts) > 1 or _unsorted(parts)
            }
        )

    def sort_for_lookups(self, names: Iterable[str], max_unsorted_rows: int) -> None:
        """Merge and sort each named table's unsorted directories if their row count exceeds ``max_unsorted_rows``."""

        def count_parts_to_merge(name: str) -> int:
            entry = self._manifest["tables"][name]
            parts = _unsorted(entry["parts"])
            return (
                len(parts)
                if parts
                and self._read(entry | {"key": None}, parts).count() > max_unsorted_rows
                else 0
            )

        names = [name for name in names if name in self]
        self._merge(
            dict(zip(names, run_concurrently(self.spark, count_parts_to_merge, names)))
        )

    def merge_recent(self, merge_factor: int) -> None:
        """Merge a table's newest directories once ``merge_factor`` of them are at the same merge level.

        Older, larger directories are untouched, so a stream of n batches rewrites a row only O(log n) times.
        """
        part_counts = {}
        for name, entry in self._manifest["tables"].items():
            levels = [
                part.count(_MERGED_SUFFIX) for part in reversed(entry["parts"][1:])
            ]
            part_counts[name] = (
                len(list(takewhile(levels[0].__eq__, levels))) if levels else 0
            )
        if to_merge := {
            name: count for name, count in part_counts.items() if count >= merge_factor
        }:
            self._merge(to_merge)
            self.merge_recent(merge_factor)

    def _merge(self, part_counts: dict[str, int]) -> None:
        def merge_table(name: str) -> dict:
            entry = self._manifest["tables"][name]
            retained = entry["parts"][: -part_counts[name]]
            df = self._read(entry, entry["parts"][-part_counts[name] :])
            df = df.orderBy(*dict.fromkeys([*SORT_ORDER.get(name, ()), *df.columns]))
            parts = [
                *retained,
                self._write_part(
                    name, df, entry["parts"][-1].count(_MERGED_SUFFIX) + 1
                ),
            ]
            if name in TABLES and "id" in df.columns:
                self.highest_id(name)
                return entry | {
                    "parts": parts,
                    "highest": entry["highest"] | {"parts": parts},
                }
            return entry | {"parts": parts}

        if names := [name for name, count in part_counts.items() if count]:
            self._publish(
                dict(zip(names, run_concurrently(self.spark, merge_table, names)))
            )

    def _entries(self) -> dict[str, dict]:
        """Return the manifest entries, with empty defaults for any ``TABLES`` not yet created."""
        return {
            name: _make_manifest_entry(schema_of(name), []) for name in TABLES
        } | self._manifest["tables"]

    def _adopt(self, source_dir: str) -> None:
        if is_store(self.spark, source_dir):
            source = Store(self.spark, source_dir)
            for name, entry in source._manifest["tables"].items():
                self._manifest["tables"][name] = entry | {
                    "parts": [*map(source._path, entry["parts"])],
                    "written": 0,
                }
            return
        for name in (*TABLES, *FEEDS):
            if folders.exists(self.spark, path := f"{source_dir}/{name}.parquet"):
                self._manifest["tables"][name] = _make_manifest_entry(
                    schema_of(name), [path]
                )

    def _manifest_path(self, version: int) -> str:
        return f"{self.location}/{MANIFESTS}/{version:012d}.json"

    def _path(self, part: str) -> str:
        """Resolve a part's path. Managed parts are relative so the store can be moved; external ones are absolute."""
        return part if ":/" in part else f"{self._root}/{part}"

    def _read(
        self, entry: dict, parts: list[str], row_filter: Filter = _identity
    ) -> DataFrame:
        schema = StructType.fromDDL(entry["schema"])
        if not parts:
            # limit(0) tells the optimizer that the table is empty, so it can eliminate joins against it.
            return create_empty_df(self.spark, schema).limit(0)
        with limit_listing_parallelism(self.spark):
            scans = [
                self.spark.read.schema(schema).parquet(self._path(part))
                for part in parts
            ]
        base_df, *delta_dfs = (row_filter(scan.select(*schema.names)) for scan in scans)
        if not delta_dfs or not entry["key"]:
            return reduce(DataFrame.union, delta_dfs, base_df)
        upserts_df = _latest_per_key(delta_dfs, entry["key"])
        unchanged_df = base_df.join(upserts_df, entry["key"], "left_anti")
        return unchanged_df.unionByName(upserts_df).select(*base_df.columns)

    def _write(self, name: str, change: Change) -> dict | None:
        """Write the change's rows and return the table's next manifest entry."""
        if change is None:
            return None
        entry = self._entries().get(name) or _make_manifest_entry(
            _get_schema_ddl(change.rows), []
        )
        if isinstance(change, Replace):
            entry = _make_manifest_entry(entry["schema"], [])
        write_options = (
            {"by_date": change.by_date, "shares": change.shares}
            if isinstance(change, Append)
            else {}
        )
        part = self._write_part(
            name, change.rows.to(StructType.fromDDL(entry["schema"])), **write_options
        )
        key = change.key if isinstance(change, Upsert) else entry["key"]
        return entry | {
            "parts": [*entry["parts"], part],
            "key": key,
            "written": self._manifest["version"] + 1,
        }

    def _write_part(
        self,
        name: str,
        rows: DataFrame,
        level: int = 0,
        by_date: bool = True,
        shares: int = 1,
    ) -> str:
        part = f"{name}/{self._manifest['version'] + 1:06d}-{uuid.uuid4().hex}{_MERGED_SUFFIX * level}"
        if by_date and is_log_table(rows.columns):
            # Range partitioning writes one file for a low-volume date and splits a high-volume date across tasks.
            num_partitions = max(get_shuffle_partitions(self.spark), shares)
            partitioned_df = rows.repartitionByRange(
                num_partitions, "date", "time", rows.columns[0]
            )
            partitioned_df.write.partitionBy("date").parquet(self._path(part))
        else:
            writer = (
                rows.write.option("parquet.page.row.count.limit", PAGE_ROWS)
                if level
                else rows.write
            )
            writer.parquet(self._path(part))
        return part

    def _publish(
        self, entries: dict[str, dict | None], progress: dict[str, int] | None = None
    ) -> None:
        manifest = {
            "version": self._manifest["version"] + (not self._is_draft),
            "tables": {
                name: entry
                for name, entry in (self._manifest["tables"] | entries).items()
                if entry
            },
            "progress": self._manifest["progress"] | (progress or {}),
        }
        if self._is_draft:
            self._manifest = manifest
            return
        folders.create_text(
            self.spark,
            self._manifest_path(manifest["version"]),
            json.dumps(manifest, indent=1),
        )
        self._manifest = manifest
        catalog.renew_views(self.spark, self.location, self.layouts())


def is_store(spark: SparkSession, location: str) -> bool:
    return folders.exists(spark, f"{location}/{MANIFESTS}")


def is_log_table(columns: Iterable[str]) -> bool:
    return {"date", "time"} <= set(columns)


def _make_manifest_entry(schema: str, parts: list[str]) -> dict:
    return {"schema": schema, "parts": parts, "key": None}


def _unsorted(parts: list[str]) -> list[str]:
    return list(dropwhile(lambda part: part.endswith(_MERGED_SUFFIX), parts))


def _get_schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in rows.dtypes)


def _latest_per_key(part_dfs: list[DataFrame], key_columns: list[str]) -> DataFrame:
    """Return each key's rows from the latest part that contains that key."""
    if len(part_dfs) == 1:
        return part_dfs[0]
    versions_df = reduce(
        DataFrame.unionByName,
        (df.withColumn("_age", lit(-i)) for i, df in enumerate(part_dfs)),
    )
    latest_df = versions_df.groupBy(*key_columns).agg(F.min("_age").alias("_age"))
    return versions_df.join(latest_df, [*key_columns, "_age"], "left_semi").drop("_age")
