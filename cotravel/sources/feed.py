"""Read the camera feed: sightings with a ``delivery_id`` and a ``received_ts``."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotravel.defaults import MAX_DELAY_S
from cotravel.folders import list_child_names
from cotravel.functions.clock import epoch_day, follows_within
from cotravel.operators.sightings import is_complete
from cotravel.scratch import scratch_path
from cotravel.sources.tables import FEED_SCHEMA

ON_TIME = "on_time"


def delivery_status(max_delay_s: int = MAX_DELAY_S) -> Column:
    """Classify a delivery as incomplete, early (received before event time), on_time or late."""
    return (
        F.when(~is_complete(), "incomplete")
        .when(F.col("received_ts") < F.col("ts"), "early")
        .when(follows_within("received_ts", "ts", max_delay_s + 1), ON_TIME)
        .otherwise("late")
    )


def stream_feed(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream the Parquet files in ``inbox``, which should arrive in ``received_ts`` order."""
    return spark.readStream.schema(FEED_SCHEMA).parquet(inbox)


def iter_daily_batches(feed_df: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Partition a stored feed by arrival day in one pass and yield the daily batches in order."""
    spark = feed_df.sparkSession
    path = scratch_path(spark, "deliveries")
    daily_df = feed_df.withColumn("arrival_day", epoch_day("received_ts")).hint(
        "rebalance", "arrival_day"
    )
    daily_df.write.partitionBy("arrival_day").parquet(path)
    for day_no in sorted(
        int(name.partition("=")[2]) for name in list_child_names(spark, path)
    ):
        yield day_no, spark.read.schema(feed_df.schema).parquet(
            f"{path}/arrival_day={day_no}"
        )
