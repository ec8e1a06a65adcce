"""A durable FIFO queue of batches that a streaming query consumes one at a time."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.batch_log import Batch, BatchLog
from ledgerloom.sources.storage import Storage


class BatchQueue:
    """A single-producer queue stored at ``path``.

    Each batch may span any number of files and is signaled by one small marker file (a ticket).
    The stream reads one marker per trigger, so micro-batch n corresponds to enqueued batch n.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._tickets = f"{path}/tickets"
        self._batches = BatchLog(spark, f"{path}/batches")
        self._storage = Storage(spark, path)
        self._length = len(self._storage.names_in(self._tickets))

    def push(self, df: DataFrame) -> int:
        """Enqueue ``df`` as a batch and return its batch number."""
        # Recover a batch whose producer stopped after writing the data but before the marker.
        if self._batches.contains(_make_pushed_batch(self._length)):
            self._announce()
        self._batches.append(df, _make_pushed_batch(self._length))
        return self._announce()

    def tickets(self) -> DataFrame:
        """Return a stream of marker files, with one micro-batch per enqueued batch."""
        return self.spark.readStream.option("maxFilesPerTrigger", 1).text(
            f"{self._tickets}/*.txt"
        )

    def batch(self, batch_no: int) -> DataFrame:
        """Read the rows of an enqueued batch."""
        return self._batches.read([_make_pushed_batch(batch_no)]).drop(
            "stream", "batch_no"
        )

    def _announce(self) -> int:
        batch_no = self._length
        self._storage.publish_text(f"{self._tickets}/{batch_no}.txt", f"{batch_no}\n")
        self._length += 1
        return batch_no


def _make_pushed_batch(batch_no: int) -> Batch:
    return Batch("pushed", batch_no)
