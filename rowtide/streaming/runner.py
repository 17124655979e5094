"""Run streaming queries with a `foreachBatch` sink."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowtide.operators.sizes import estimate_size_bytes
from rowtide.storage.versions import VersionedFolder

AfterBatchCallback = Callable[[int], None]

_LEAST_TASK_BYTES = 8 * 2**20
_MOST_TASK_BYTES = 128 * 2**20


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. Spark may replay the last one after a restart.

    Attributes:
        stream_id: Query ID stored in the stream's checkpoint. Batch numbers restart with a new
            checkpoint, and the ID prevents those batches from being mistaken for replays.
    """

    rows: DataFrame
    number: int
    stream_id: str

    def marks(self) -> dict[str, str]:
        """Return the metadata to commit with the batch so that `is_stored_in` can detect replays."""
        return {"last_batch": f"{self.stream_id}/{self.number}"}

    def is_stored_in(self, table: VersionedFolder) -> bool:
        return self.marks().items() <= table.marks().items()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and checkpoint location.

    `store` must be idempotent, because a batch can be replayed.
    """

    stream: DataFrame
    store: Callable[[MicroBatch], object]
    progress: str
    output_mode: str = "append"

    def drain(self, after_batch: AfterBatchCallback | None = None) -> None:
        """Process all data that has arrived since the last run, then stop.

        Args:
            after_batch: Called with the batch ID after each batch is written and before it is
                committed to the checkpoint. An exception from it stops the query at that point.
        """
        self._writer(after_batch).trigger(availableNow=True).start().awaitTermination()

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Run continuously in the background until the returned query is stopped."""
        return self._writer(None).trigger(processingTime=interval).start()

    def _writer(self, after_batch: AfterBatchCallback | None) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            _tune_batch_parallelism(batch_df)
            stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.store(MicroBatch(batch_df, batch_id, stream_id))
            if after_batch:
                after_batch(batch_id)

        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        return writer.option("checkpointLocation", self.progress)


def _tune_batch_parallelism(batch_df: DataFrame) -> None:
    """Tune AQE partition sizes to use all cores, since even a small batch may write many files.

    The settings apply only to the stream's cloned session.
    """
    session = batch_df.sparkSession
    bytes_per_core = (
        estimate_size_bytes(batch_df) // session.sparkContext.defaultParallelism
    )
    task_bytes = min(max(bytes_per_core, _LEAST_TASK_BYTES), _MOST_TASK_BYTES)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", task_bytes)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")
