"""A table of deduplicated feed sightings, each stored in the batch that first delivered it."""

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotravel.keys import SIGHTING_KEY
from cotravel.scratch import materialize_with_metric
from cotravel.sources.batches import BatchLog
from cotravel.sources.tables import SIGHTING_SCHEMA
from cotravel.streaming.base import MIN_TIMESTAMP, MAX_TIMESTAMP


class FirstDeliveries(BatchLog):
    """Deduplicated sightings with their ``first_received_ts``.

    Each batch is deduplicated only against batches written since the feed reached its minimum
    event time. For an in-order feed, these are the batches within the maximum allowed delay.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, f"{SIGHTING_SCHEMA}, first_received_ts BIGINT")

    def add(self, batch_no: int, deliveries_df: DataFrame) -> int:
        """Write the sightings not seen in any earlier batch and return their count."""
        ts_range = F.array(F.min("ts"), F.max("ts"))
        deduped_df = deliveries_df.groupBy(*SIGHTING_KEY).agg(
            F.min("received_ts").alias("first_received_ts")
        )
        deduped_df, (from_ts, to_ts) = materialize_with_metric(deduped_df, ts_range)
        if from_ts is None:
            return 0
        new_df = deduped_df.join(
            self._earlier_between(batch_no, from_ts, to_ts), SIGHTING_KEY, "left_anti"
        )
        max_event_ts = max(
            [to_ts, *map(self._reached_ts, self.batch_nos(before=batch_no)[-1:])]
        )
        return self.write(
            batch_no, new_df, reached_ts=F.lit(max_event_ts), span=ts_range
        )["n_rows"]

    def earlier_near(self, batch_no: int, margin_s: int) -> DataFrame:
        """Read earlier batches' rows within ``margin_s`` of a non-empty batch's time range."""
        from_ts, to_ts = self.facts(batch_no)["span"]
        return self._earlier_between(
            batch_no,
            max(from_ts - margin_s, MIN_TIMESTAMP),
            min(to_ts + margin_s, MAX_TIMESTAMP),
        )

    def _earlier_between(self, batch_no: int, from_ts: int, to_ts: int) -> DataFrame:
        batches_desc = reversed(self.batch_nos(before=batch_no))
        recent_batches = takewhile(
            lambda other_no: self._reached_ts(other_no) >= from_ts, batches_desc
        )
        return self.read(recent_batches).filter(F.col("ts").between(from_ts, to_ts))

    def _reached_ts(self, batch_no: int) -> int:
        """Return the maximum event time seen up to and including ``batch_no``."""
        return self.facts(batch_no)["reached_ts"]
