"""File stream readers and a sink that writes micro-batches to a store."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from studyhall.lineage import materialize
from studyhall.schema import PAGE_ROWS, schema_of
from studyhall.session import create_empty_df, unless_set
from studyhall.sources.store import Change, Store

# Number of a table's micro-batch directories to compact at a time.
MERGE_WIDTH = 16
# A lookup table is sorted once its unsorted rows amount to this many batches plus one page.
MAX_UNSORTED_BATCHES = 2 * MERGE_WIDTH

# State grows with the number of checks or peers, so it is not kept on the executors' heaps.
_ROCKSDB_STATE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving at ``path``, oldest first, using the table's declared schema."""
    reader = spark.readStream.schema(schema_of(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob. Converting the path to a glob also supports a single file.
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent or '.'}/{{{name}}}")


def read_file_names(
    spark: SparkSession, directory: str, files_per_batch: int
) -> DataFrame:
    """Stream the ``path`` of each file that appears in a directory, oldest first, without reading its content."""
    reader = spark.readStream.format("binaryFile").option(
        "maxFilesPerTrigger", files_per_batch
    )
    files = reader.schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    ).load(directory)
    return files.select("path")


@dataclass(frozen=True)
class StoreSink:
    """Streaming sink backed by a store. Without a trigger ``interval``, queries process available input and stop."""

    store: Store
    interval: str | None = None

    def start(
        self,
        name: str,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        mode: str = "append",
        looked_up: Iterable[str] = (),
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with the DataFrame and ID of each uncommitted micro-batch.

        The first batch that is small relative to the ``looked_up`` tables triggers a sort of those tables, so later
        batches read only a few pages. After that, the store has its own copy of any that came from the initial data.
        """

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The union rebinds the batch to the store's session, where adaptive query execution is not disabled.
            batch_df = create_empty_df(self.store.spark, batch_df.schema).union(
                batch_df
            )
            if mode == "update":
                # Evaluating the batch updates the state store, so it must happen once, even on replay.
                batch_df = materialize(batch_df)
            self.store.refresh()
            if not self.store.has_applied(name, batch_id):
                process_batch(batch_df, batch_id)
                self.store.merge_recent(MERGE_WIDTH)
                if looked_up:
                    self.store.sort_for_lookups(
                        looked_up, MAX_UNSORTED_BATCHES * batch_df.count() + PAGE_ROWS
                    )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .trigger(**trigger)
            .foreachBatch(handle_batch)
        )
        with unless_set(
            stream.sparkSession,
            "spark.sql.streaming.stateStore.providerClass",
            _ROCKSDB_STATE_PROVIDER,
        ):
            return writer.start(
                checkpointLocation=f"{self.store.location}/_checkpoints/{name}"
            )

    def maintain(
        self,
        name: str,
        stream: DataFrame,
        build_changes: Callable[[DataFrame], dict[str, Change]],
        mode: str = "append",
        looked_up: Iterable[str] = (),
    ) -> StreamingQuery:
        """Start a query that commits the result of ``build_changes`` for each micro-batch."""
        return self.start(
            name,
            stream,
            lambda df, batch_id: self.store.commit(build_changes(df), name, batch_id),
            mode,
            looked_up,
        )

    def stored(self, table: str, template_df: DataFrame) -> DataFrame:
        """Return a stored table, or an empty DataFrame with the schema of ``template_df`` if it does not exist yet."""
        return self.store[table] if table in self.store else template_df.limit(0)
