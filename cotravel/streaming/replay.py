"""Replay stored data through a streaming job to backfill its tables or test settings."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotravel.scratch import scratch_path
from cotravel.sources.feed import stream_feed
from cotravel.streaming.base import MIN_TIMESTAMP, MAX_TIMESTAMP, StreamJob
from cotravel.streaming.ingest import stream_lines

REPLAY_BATCHES = 3


def replay_feed(
    feed_df: DataFrame, job: StreamJob, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored feed in roughly equal batches by ``received_ts`` and return the result.

    The job stops after each batch and resumes from its checkpoint, as it would on a schedule.
    """
    landing_path = scratch_path(job.spark, "inbox")
    probabilities = [index / n_batches for index in range(1, n_batches)]
    boundaries = sorted(
        {
            int(quantile)
            for quantile in feed_df.approxQuantile("received_ts", probabilities, 0.01)
        }
    )
    for from_ts, until_ts in pairwise([MIN_TIMESTAMP, *boundaries, MAX_TIMESTAMP + 1]):
        batch_df = feed_df.filter(F.col("received_ts").between(from_ts, until_ts - 1))
        batch_df.write.mode("append").parquet(landing_path)
        job.catch_up(stream_feed(job.spark, landing_path))
    job.finish()
    return job.result()


def replay_files(
    lines_df: DataFrame, job: StreamJob, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay stored lines as text files grouped by ``file_name`` and return the job's result."""
    landing_path = scratch_path(job.spark, "inbox")
    keyed_df = lines_df.select(F.xxhash64("file_name").alias("file"), "line")
    keyed_df.write.partitionBy("file").text(landing_path)
    n_files = (
        job.spark.read.text(landing_path)
        .select("_metadata.file_path")
        .distinct()
        .count()
    )
    job.catch_up(
        stream_lines(job.spark, landing_path, max(1, math.ceil(n_files / n_batches)))
    )
    job.finish()
    return job.result()
