"""Ingest raw log files into day partitions as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cotravel.functions.parsing import GOOD
from cotravel.keys import SIGHTING_KEY
from cotravel.operators.sightings import with_day
from cotravel.sources.day_folders import read_day_partitions
from cotravel.sources.lines import to_file_lines
from cotravel.sources.logs import parse_log
from cotravel.streaming.base import StreamJob


def stream_lines(
    spark: SparkSession, inbox: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream lines from text files arriving in ``inbox`` or its subdirectories."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return to_file_lines(reader.text(inbox))


class LogIngest(StreamJob):
    """Append valid lines to their day partition and invalid lines to a quarantine table.

    Both outputs are Spark file sinks, whose manifests provide exactly-once semantics.
    """

    def result(self) -> DataFrame:
        return read_day_partitions(self.spark, f"{self.folder}/days")

    def quarantine(self) -> DataFrame:
        """Return the invalid lines with their file name and error status."""
        reader = self.spark.read.schema("file_name STRING, line STRING, status STRING")
        return reader.parquet(f"{self.folder}/quarantine")

    def _sinks(self, source_df: DataFrame) -> dict[str, DataStreamWriter]:
        parsed_df = parse_log(source_df)
        valid_df = with_day(parsed_df.select(*SIGHTING_KEY)).hint("rebalance", "day_no")
        invalid_df = parsed_df.filter(F.col("status") != GOOD).select(
            "file_name", "line", "status"
        )
        sinks = {
            "days": valid_df.writeStream.partitionBy("day_no"),
            "quarantine": invalid_df.writeStream,
        }
        return {
            name: sink.format("parquet").option("path", f"{self.folder}/{name}")
            for name, sink in sinks.items()
        }
