"""Read tables by name, always with their declared schemas."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from studyhall.lineage import new_work_dir
from studyhall.schema import FEEDS, TABLES, schema_of
from studyhall.sources.catalog import renew_views
from studyhall.sources.folders import exists, publish_folder
from studyhall.sources.store import Store, is_store


class ParquetFolder:
    """Read-only tables in one folder, each a Parquet file or directory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.location}/{name}.parquet"

    def __iter__(self) -> Iterator[str]:
        return (
            name for name in (*TABLES, *FEEDS) if exists(self.spark, self.path(name))
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(schema_of(name)).parquet(self.path(name))


type Tables = ParquetFolder | Store
# Full tables, or only the rows relevant to a batch.
type StoredRows = Tables | Mapping[str, DataFrame]


def open_tables(spark: SparkSession, location: str) -> Tables:
    """Open the tables at a location, which is either a store or a plain folder of Parquet tables."""
    return (
        Store(spark, location)
        if is_store(spark, location)
        else ParquetFolder(spark, location)
    )


def read_tables(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    """Read the named tables from a single snapshot of a location."""
    tables = open_tables(spark, location)
    return [tables[name] for name in names]


def open_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> Store:
    """Open a job's output store. A new store is seeded with the tables in ``data_dir``, which are not modified.

    Without ``store_dir``, a new store is created in the shared work folder, which makes the job a dry run.
    """
    store = Store(
        spark, store_dir or new_work_dir(spark, "store"), opening_tables=data_dir
    )
    # The previous writer may have failed after committing but before refreshing the views.
    renew_views(spark, store.location, store.layouts())
    return store


def publish_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a DataFrame as Parquet to ``output_dir/name``, replacing any previous output, and read it back."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        publish_folder(spark, output_dir, name, df.write.parquet)
    )


def compute_fingerprint(df: DataFrame) -> str:
    """Return a short, order-independent digest of the rows, used to detect duplicate batches."""
    hash_sum = F.sum(xxhash64(*df.columns).cast("decimal(38, 0)"))
    row_count, checksum = df.agg(count("*"), hash_sum).first()
    return f"{row_count}-{int(checksum or 0) % 2**64:016x}"
