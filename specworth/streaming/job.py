"""Base classes for streaming jobs, with a common directory layout and startup logic."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from specworth.sources.keyed_table import KeyedTable
from specworth.sources.store import AppendTable, SnapshotTable


class StreamingJob(ABC):
    """A streaming query that stores its result under ``path``.

    The checkpoint and output share a directory because neither is valid without the other.
    Starting a job on a previously used directory resumes from its checkpoint.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger at interval ``every`` (e.g. "1 minute")."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(stream).trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.path}/checkpoint")

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the query that writes ``stream`` to the sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""


class TableJob(StreamingJob):
    """A job that ends each micro-batch with one commit to ``output``, versioned by batch ID."""

    output: AppendTable | KeyedTable | SnapshotTable

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede ``foreachBatch``."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream, committing to ``output`` last."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self.transform(stream).writeStream.foreachBatch(self._store_once)

    def result(self) -> DataFrame:
        return self.output.read()

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.output.has(batch_id):
            self.store(batch_df, batch_id)
