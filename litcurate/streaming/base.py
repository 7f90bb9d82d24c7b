"""Shared streaming infrastructure: a file source and a restartable micro-batch job base class.

No job sets a watermark. Packages can arrive weeks late and must still be processed, so precedence
is always determined by row values, never by arrival time.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from litcurate.scratch import discarding_scratch
from litcurate.sources.tables import SCHEMAS, stream_reader


def read_stream(
    spark: SparkSession, table: str, input_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream an input table from the Parquet files in a directory and its subdirectories."""
    reader = stream_reader(spark, SCHEMAS[table], files_per_batch)
    return reader.parquet(input_dir, recursiveFileLookup=True)


class StreamingJob(ABC):
    """Base class for jobs that incrementally update tables stored alongside their checkpoint.

    Each micro-batch is written under its own run number, so a batch that Spark replays after a
    restart overwrites the output of its first attempt. Batches append to the large tables, and
    `result` is a query over them. Those tables are compacted only on request.
    """

    def __init__(self, path: str) -> None:
        self.path = path

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the single stream whose micro-batches are passed to `absorb`."""
        (stream,) = streams
        return stream

    @abstractmethod
    def absorb(self, batch: DataFrame, run: int) -> None:
        """Apply one micro-batch to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the cumulative result of all batches processed so far."""

    def compact(self) -> None:
        """Rewrite the tables that batches append to, dropping superseded rows."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. '5 minutes').

        Without an interval, process the available data and stop.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._take_in)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def run(
        self, *streams: DataFrame, interval: str | None = None, compact: bool = False
    ) -> DataFrame:
        """Run the query until it terminates, optionally compact, and return the result."""
        self.start(*streams, interval=interval).awaitTermination()
        if compact:
            self.compact()
        return self.result()

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        with discarding_scratch(batch.sparkSession):
            self.absorb(batch, run=batch_id + 1)
