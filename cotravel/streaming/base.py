"""Base classes for streaming jobs: working directory, checkpoints and delivery validation."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cotravel.defaults import MAX_DELAY_S
from cotravel.scratch import scratch_scope
from cotravel.sources.batches import BatchLog
from cotravel.sources.feed import ON_TIME, delivery_status
from cotravel.sources.tables import FEED_SCHEMA

MIN_TIMESTAMP = -(2**63)
MAX_TIMESTAMP = 2**63 - 1

# Sentinel batch number used by ``finish``, higher than any that a stream reaches.
_MAX_BATCH_ID = 999_999_999_999

BatchWriter = Callable[[int, DataFrame], object]


class StreamJob(ABC):
    """A set of streaming queries that store their checkpoints and tables in ``folder``.

    A new job created on the same folder resumes where the previous one stopped.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(self, source_df: DataFrame, **trigger: object) -> list[StreamingQuery]:
        """Start the streaming queries, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        return [
            (sink.trigger(**trigger) if trigger else sink).start(
                checkpointLocation=f"{self.folder}/_checkpoints/{name}"
            )
            for name, sink in self._sinks(source_df).items()
        ]

    def catch_up(self, source_df: DataFrame) -> None:
        """Process all available data, then stop."""
        queries = self.start(source_df, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def finish(self) -> None:
        """Mark the source as permanently ended and flush any buffered data."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    @abstractmethod
    def _sinks(self, source_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, ready to start."""

    def _each_batch(
        self, stream_df: DataFrame, write_fn: BatchWriter
    ) -> DataStreamWriter:
        """Call ``write_fn(batch_no, batch_df)`` per micro-batch. A restart may replay a batch."""

        def write_batch(batch_df: DataFrame, batch_no: int) -> None:
            with scratch_scope(self.spark):
                write_fn(batch_no, batch_df)

        return stream_df.writeStream.foreachBatch(write_batch)


class FeedJob(StreamJob):
    """A job that processes on-time deliveries and quarantines the rest with their status."""

    def __init__(
        self, spark: SparkSession, folder: str, max_delay_s: int = MAX_DELAY_S
    ) -> None:
        super().__init__(spark, folder)
        self.max_delay_s = max_delay_s

    def set_aside(self) -> DataFrame:
        """Return the quarantined deliveries: incomplete, early or late."""
        reader = self.spark.read.schema(f"{FEED_SCHEMA}, status STRING")
        return reader.parquet(f"{self.folder}/set_aside")

    @abstractmethod
    def _sink(self, valid_df: DataFrame) -> DataStreamWriter:
        """Return the job's main stream writer, which processes the on-time deliveries."""

    def _sinks(self, source_df: DataFrame) -> dict[str, DataStreamWriter]:
        classified_df = source_df.withColumn(
            "status", delivery_status(self.max_delay_s)
        )
        is_valid = F.col("status") == ON_TIME
        quarantine_writer = classified_df.filter(~is_valid).writeStream.format(
            "parquet"
        )
        return {
            "main": self._sink(classified_df.filter(is_valid).drop("status")),
            "set_aside": quarantine_writer.option("path", f"{self.folder}/set_aside"),
        }


class BufferedWindowJob(FeedJob):
    """A job that buffers deliveries until their day or session window closes.

    They are buffered in a table rather than Spark's state store, where one day or one busy road
    would be a single hot key. The job tracks its own watermark, stored as ``horizon``: no future
    valid delivery has an earlier event time. Only a file that arrives out of order can contain
    such a delivery, which is quarantined as out_of_order.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_delay_s: int = MAX_DELAY_S
    ) -> None:
        super().__init__(spark, folder, max_delay_s)
        self._usable = BatchLog(
            spark, f"{folder}/usable", f"{FEED_SCHEMA}, status STRING"
        )

    def set_aside(self) -> DataFrame:
        """Return the quarantined deliveries: incomplete, early, late or behind the watermark."""
        return (
            super().set_aside().unionByName(self._usable.read().filter(~_is_on_time()))
        )

    def finish(self) -> None:
        self._usable.write(
            _MAX_BATCH_ID, self._usable.read([]), horizon=F.lit(MAX_TIMESTAMP)
        )
        with scratch_scope(self.spark):
            self._close(
                _MAX_BATCH_ID, self._horizon_before(_MAX_BATCH_ID), MAX_TIMESTAMP
            )

    @abstractmethod
    def _close(self, batch_no: int, previous_watermark: int, watermark: int) -> None:
        """Write the windows finalized by this batch advancing the watermark."""

    def _sink(self, valid_df: DataFrame) -> DataStreamWriter:
        return self._each_batch(valid_df, self._take_in)

    def _take_in(self, batch_no: int, batch_df: DataFrame) -> None:
        if self._usable.has(_MAX_BATCH_ID):
            raise RuntimeError(
                f"the stream in {self.folder} was finished and cannot go on"
            )
        previous_watermark = self._horizon_before(batch_no)
        batch_watermark = F.try_subtract(F.max("received_ts"), F.lit(self.max_delay_s))
        watermark = F.greatest(batch_watermark, F.lit(previous_watermark))
        status = F.when(F.col("ts") < previous_watermark, "out_of_order").otherwise(
            ON_TIME
        )
        metrics = self._usable.write(
            batch_no, batch_df.withColumn("status", status), horizon=watermark
        )
        self._close(batch_no, previous_watermark, metrics["horizon"])

    def _horizon_before(self, batch_no: int) -> int:
        previous_batches = self._usable.batch_nos(before=batch_no)
        return (
            self._usable.facts(previous_batches[-1])["horizon"]
            if previous_batches
            else MIN_TIMESTAMP
        )

    def _usable_in(self, batch_nos: Iterable[int]) -> DataFrame:
        return self._usable.read(batch_nos).filter(_is_on_time()).drop("status")

    def _usable_since(self, from_ts: int) -> DataFrame:
        """Read deliveries with event time >= ``from_ts``, skipping batches received before then."""
        recent_batches = takewhile(
            lambda batch_no: self._usable.facts(batch_no)["horizon"] + self.max_delay_s
            >= from_ts,
            reversed(self._usable.batch_nos()),
        )
        return self._usable_in(recent_batches).filter(F.col("ts") >= from_ts)


def _is_on_time() -> Column:
    return F.col("status") == ON_TIME
