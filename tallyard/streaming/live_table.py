"""Base class for streaming tables, providing checkpointing, exactly-once writes and read access."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyard.errors import CheckpointMismatchError
from tallyard.filesystem import exists, join, touch
from tallyard.session import default_settings
from tallyard.sinks.stored_table import StoredTable
from tallyard.sources.files import stream_parquet
from tallyard.sources.logs import LINES_SCHEMA

# RocksDB keeps state on executor disks, off the heap, and each micro-batch uploads only its changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingTable:
    """A table stored in ``folder``, written by a streaming query that resumes from its checkpoint.

    Subclasses declare the table's ``schema`` and ``key``. They either aggregate the stream in
    :meth:`transform`, whose changed rows are then upserted, or merge each micro-batch into the
    table in :meth:`apply`. The query uses ``settings`` unless the session overrides them.
    """

    input_schema = LINES_SCHEMA
    schema: str
    key: Sequence[str] = ()
    compacted = True
    settings = STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        location = join(folder, "table")
        self.table = StoredTable(
            spark, location, self.schema, self.key, self.compacted, self.shard()
        )

    def shard(self) -> Column | None:
        """Return the shard expression, for tables that each micro-batch reads only partially."""
        return None

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply streaming transformations before the sink. Defaults to a no-op."""
        return stream

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. The main table must be committed last, after any helper tables."""
        self.table.commit(batch_id, batch)

    def read(self) -> DataFrame:
        """Read the latest committed table snapshot. Safe from any session while the query runs."""
        return self.table.read()

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query triggered every ``interval``; if unset, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with default_settings(self.spark, self.settings):
            return (
                self.transform(stream)
                .writeStream.outputMode("update")
                .option("checkpointLocation", join(self.folder, "checkpoint"))
                .trigger(**trigger)
                .foreachBatch(self._apply_once)
                .start()
            )

    def follow(
        self,
        source: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream Parquet from ``source`` via :meth:`start` and return the table on termination."""
        stream = stream_parquet(self.spark, source, self.input_schema, files_per_batch)
        self.start(stream, interval).awaitTermination()
        return self.read()

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        next_version = self.table.next_version()
        self._check_checkpoint(batch_id, next_version)
        if batch_id == next_version:
            self.apply(batch, batch_id)
        else:
            # This batch is already committed, but it must still run for Spark to save its state.
            batch.write.format("noop").mode("append").save()

    def _check_checkpoint(self, batch_id: int, next_version: int) -> None:
        """Batch numbers mean something only to the stream that filled the table."""
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        marker_path = join(self.folder, "table", "_streams", query_id)
        if batch_id == next_version == 0:
            touch(self.spark, marker_path)
        elif batch_id not in (next_version - 1, next_version) or not exists(
            self.spark, marker_path
        ):
            raise CheckpointMismatchError(
                f"The checkpoint in {self.folder} is not the one that filled the table's {next_version} "
                "batches. Restore that checkpoint, or start again in a new folder."
            )
