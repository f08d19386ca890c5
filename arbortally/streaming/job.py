"""Base class for streaming jobs, with a single job directory and an exactly-once sink."""

from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from arbortally import settings
from arbortally.scratch import scratch_scope
from arbortally.sinks.tables import MergingTable, SnapshotTable

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Prevents a starting job from mistaking another job's temporary override for the caller's config.
_start_lock = Lock()


class StreamingJob:
    """Incrementally updates a result table from a stream.

    The checkpoint and the result share a directory, because neither is usable without the other.
    On restart, Spark replays the uncommitted batch with the same id. Writes are labelled with that
    id, and the tables skip labels they have already committed, which makes replays idempotent.

    No job sets a watermark: reports arrive months late, and all of them must be counted. State
    therefore grows with the number of parks and trees, and is kept off-heap in RocksDB unless the
    session configures another state store.
    """

    def __init__(self, job_dir: str, table: MergingTable | SnapshotTable):
        self._checkpoint = f"{job_dir}/checkpoint"
        self.table = table

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger `interval` like "1 minute", or `availableNow` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
            .option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
        )
        spark = stream_df.sparkSession
        with _start_lock:
            with settings.overridden(
                spark, {STATE_STORE: spark.conf.get(STATE_STORE, _ROCKS_DB)}
            ):
                return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all currently available input and return the stored result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state is managed by Spark."""
        return stream_df

    def store(self, batch_df: DataFrame, label: str) -> None:
        """Write one batch of the transformed stream. Writing `table` must be the last step."""
        self.table.merge(batch_df, label)

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.table.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch {batch_id}"
        if self.table.has(label):
            # Spark commits a batch's state only if all of its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            self.store(batch_df, label)
